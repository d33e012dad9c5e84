"""Weekly totals, competitor segment statistics and the strategy comparison.

Group counts are tiny (segments x video types, or weeks), so every aggregate here
is a partial aggregate in each map task, one shuffle of at most a few rows per
task, and a final merge. The competitor half of the comparison reads the cohort
once: plain and similar-scale figures come out of one aggregate with conditional
inputs, instead of two aggregates joined back together.

The own channel's subscriber count is one value. It is attached as a scalar
subquery, which Spark evaluates once and inlines as a literal, so no join or cross
product is planned for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.config import (
    COMPARED_SEGMENTS,
    DURATION_CAP_SECONDS,
    REGULAR,
    SELF_SEGMENT,
    SHORT_MAX_SECONDS,
    SIMILAR_SCALE_MAX_SUBSCRIBERS,
)
from peerlens.functions.numeric import MART_DECIMAL, exact_mean, exact_ratio, mean_of_parts, scaled_units
from peerlens.functions.typing import to_long
from peerlens.operators.clean import keep_dated_rows
from peerlens.operators.cohort import classify_video_type
from peerlens.schemas import COMPARISON_COLUMNS

SEGMENT_KEYS = ("strategy_segment", "video_type")

COMPETITOR_SEGMENT_COLUMNS = (
    "strategy_segment", "video_type", "avg_view_count", "avg_like_count", "avg_comment_count",
    "avg_duration_seconds", "video_count", "avg_channel_subscriber_count",
)
SELF_WEEKLY_COLUMNS = (
    "week_start", "total_views", "total_watch_time_minutes", "total_subscribers_net",
    "total_engaged_views", "total_likes", "total_shares", "total_comments",
)


def _mean_columns() -> list[Column]:
    return [
        exact_mean("view_count").alias("avg_view_count"),
        exact_mean("like_count").alias("avg_like_count"),
        exact_mean("comment_count").alias("avg_comment_count"),
        exact_mean("duration_seconds").alias("avg_duration_seconds"),
        F.count(F.lit(1)).alias("video_count"),
    ]


def _similar(max_subscribers: int) -> Column:
    return F.col("channel_subscriber_count") <= F.lit(max_subscribers)


def similar_columns(max_subscribers: int) -> list[Column]:
    small = _similar(max_subscribers)
    return [
        exact_mean(F.when(small, F.col("view_count"))).alias("similar_scale_avg_view_count"),
        F.nullif(F.count_if(F.coalesce(small, F.lit(False))), F.lit(0)).alias(
            "similar_scale_video_count"
        ),
    ]


def competitor_segment(cohort: DataFrame) -> DataFrame:
    """Per segment and video type: row count and exact means of the counters,
    duration and channel size, averaged per video row rather than per channel."""
    return cohort.groupBy(*SEGMENT_KEYS).agg(
        *_mean_columns(),
        exact_mean("channel_subscriber_count").alias("avg_channel_subscriber_count"),
    ).select(*COMPETITOR_SEGMENT_COLUMNS)


_MEASURES = (
    ("view_count", "avg_view_count"),
    ("like_count", "avg_like_count"),
    ("comment_count", "avg_comment_count"),
    ("duration_seconds", "avg_duration_seconds"),
    ("channel_subscriber_count", "avg_channel_subscriber_count"),
)


def segment_accumulators(cohort: DataFrame) -> DataFrame:
    """Per segment and video type: the sums and non-NULL counts behind each mean,
    and the row count. Accumulators of disjoint row sets add up, so the segment
    mart can be maintained batch by batch."""
    aggs = []
    for col, _ in _MEASURES:
        aggs.append(F.sum(F.col(col).cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"sum_{col}"))
        aggs.append(F.count(col).alias(f"n_{col}"))
    return cohort.groupBy(*SEGMENT_KEYS).agg(*aggs, F.count(F.lit(1)).alias("video_count"))


def merge_accumulators(acc: DataFrame) -> DataFrame:
    """Add up accumulator rows of the same segment and video type."""
    sums = [F.sum(c).cast("decimal(38,0)" if c.startswith("sum_") else "bigint").alias(c)
            for c in acc.columns if c.startswith(("sum_", "n_")) or c == "video_count"]
    return acc.groupBy(*SEGMENT_KEYS).agg(*sums)


def segment_from_accumulators(acc: DataFrame) -> DataFrame:
    """The competitor segment mart from (merged) accumulators."""
    means = {out: mean_of_parts(F.col(f"sum_{col}"), F.col(f"n_{col}")).alias(out) for col, out in _MEASURES}
    return acc.select(
        "strategy_segment", "video_type",
        means["avg_view_count"], means["avg_like_count"], means["avg_comment_count"],
        means["avg_duration_seconds"], F.col("video_count"), means["avg_channel_subscriber_count"],
    )


def similar_scale_stats(cohort: DataFrame,
                        max_subscribers: int = SIMILAR_SCALE_MAX_SUBSCRIBERS) -> DataFrame:
    """Mean views and row count per group over channels of at most ``max_subscribers``.

    Zero subscribers qualify; NULL does not. Groups without such rows are absent.
    """
    return (
        cohort.where(_similar(max_subscribers))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            exact_mean("view_count").alias("similar_scale_avg_view_count"),
            F.count(F.lit(1)).alias("similar_scale_video_count"),
        )
    )


def attach_peer_stats(segment_stats: DataFrame, peers: DataFrame) -> DataFrame:
    """Left join of peer figures on (segment, video type); no peers gives NULLs."""
    return segment_stats.join(peers, list(SEGMENT_KEYS), "left")


def latest_subscribers(raw_daily: DataFrame, dated_only: bool = False) -> DataFrame:
    """Zero or one row: the own channel's latest subscriber count.

    The row with the greatest ``date_raw`` in binary text order among rows with a
    non-blank count. The raw text is compared, so a totals line with a count would
    outrank every date unless ``dated_only``.
    """
    rows = raw_daily.where(
        F.col("channel_subscribers").isNotNull() & (F.trim("channel_subscribers") != F.lit(""))
    )
    if dated_only:
        rows = keep_dated_rows(rows)
    top = rows.agg(F.max(F.struct("date_raw", "channel_subscribers")).alias("top"))
    return top.where(F.col("top").isNotNull()).select(
        F.col("top.date_raw").alias("date_raw"),
        to_long(F.col("top.channel_subscribers"), "fail", "channel_subscribers").alias(
            "own_subscribers"
        ),
    )


def own_audience(latest: DataFrame) -> Column:
    """The latest subscriber count as a scalar column; NULL when there is none."""
    return latest.select("own_subscribers").scalar()


def attach_own_audience(segment_stats: DataFrame, latest: DataFrame) -> DataFrame:
    """Every row with ``own_subscribers``; empty when there is no latest count."""
    own = own_audience(latest)
    return segment_stats.withColumn("own_subscribers", own).where(F.col("own_subscribers").isNotNull())


def normalized_views(avg_views: Column, avg_subscribers: Column, own: Column,
                     video_type: Column) -> Column:
    """round(avg views x own / avg subscribers, 2) for regular rows, from the
    already rounded means; NULL for shorts or a zero or NULL divisor."""
    numerator = scaled_units(avg_views) * own.cast("decimal(20,0)")
    ratio = exact_ratio(numerator, scaled_units(avg_subscribers))
    return F.when(video_type == F.lit(REGULAR), ratio).cast(MART_DECIMAL)


def normalize_by_audience(segment_stats: DataFrame, latest: DataFrame) -> DataFrame:
    """Scale regular mean views to the own channel's audience size."""
    with_own = attach_own_audience(segment_stats, latest)
    return with_own.select(
        "strategy_segment",
        "video_type",
        normalized_views(
            F.col("avg_view_count"), F.col("avg_channel_subscriber_count"),
            F.col("own_subscribers"), F.col("video_type"),
        ).alias("normalized_avg_view_count"),
    )


def segment_peer_stats(cohort: DataFrame, segments: tuple[str, ...] | None = None,
                       max_subscribers: int = SIMILAR_SCALE_MAX_SUBSCRIBERS) -> DataFrame:
    """Segment statistics with their similar-scale peer figures, from one aggregate.

    Equal to ``attach_peer_stats(competitor_segment(c), similar_scale_stats(c))``:
    the peer mean is over rows of small channels only, and the peer count is NULL
    rather than 0 when a group has no such row.
    """
    rows = cohort if segments is None else cohort.where(F.col("strategy_segment").isin(*segments))
    return rows.groupBy(*SEGMENT_KEYS).agg(
        *_mean_columns(),
        exact_mean("channel_subscriber_count").alias("avg_channel_subscriber_count"),
        *similar_columns(max_subscribers),
    )


def competitor_comparison(cohort: DataFrame, own: Column,
                          segments: tuple[str, ...] = COMPARED_SEGMENTS,
                          max_subscribers: int = SIMILAR_SCALE_MAX_SUBSCRIBERS) -> DataFrame:
    """The competitor half of the comparison from one aggregate over the cohort."""
    stats = segment_peer_stats(cohort, segments, max_subscribers)
    return stats.select(
        F.col("strategy_segment").alias("segment"),
        "video_type", "avg_view_count", "avg_like_count", "avg_comment_count",
        "avg_duration_seconds", "video_count", "avg_channel_subscriber_count",
        normalized_views(
            F.col("avg_view_count"), F.col("avg_channel_subscriber_count"), own,
            F.col("video_type"),
        ).alias("normalized_avg_view_count"),
        "similar_scale_avg_view_count",
        "similar_scale_video_count",
    ).where(own.isNotNull())


def self_summary(content: DataFrame, own: Column,
                 short_max: int = SHORT_MAX_SECONDS,
                 cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """Own videos per video type in the comparison's eleven columns.

    No keyword filter. The subscriber column is the own count, the normalized
    value is NULL and the similar-scale columns repeat the own mean and count.
    """
    typed = classify_video_type(content, short_max=short_max, cap=cap)
    stats = typed.groupBy("video_type").agg(*_mean_columns())
    return stats.select(
        F.lit(SELF_SEGMENT).alias("segment"),
        "video_type", "avg_view_count", "avg_like_count", "avg_comment_count",
        "avg_duration_seconds", "video_count",
        own.cast(MART_DECIMAL).alias("avg_channel_subscriber_count"),
        F.lit(None).cast(MART_DECIMAL).alias("normalized_avg_view_count"),
        F.col("avg_view_count").alias("similar_scale_avg_view_count"),
        F.col("video_count").alias("similar_scale_video_count"),
    ).where(own.isNotNull())


def stack_segments(competitor_rows: DataFrame, self_rows: DataFrame) -> DataFrame:
    """UNION ALL of the two halves in the eleven comparison columns."""
    cols = list(COMPARISON_COLUMNS)
    return competitor_rows.select(*cols).unionByName(self_rows.select(*cols))


def strategy_comparison(cohort: DataFrame, content: DataFrame, latest: DataFrame | None,
                        own_subscribers: int | None = None) -> DataFrame:
    """Up to six rows: own-strategy, mainstream and own videos per video type.

    Plain means, audience-normalized mean views for regular videos, and
    similar-scale figures. The own subscriber count comes from ``latest``, or
    from ``own_subscribers`` when given; the result is empty when it is unknown.
    """
    if own_subscribers is not None:
        own = F.lit(int(own_subscribers)).cast("bigint")
    elif latest is not None:
        own = own_audience(latest)
    else:
        raise ValueError("give the latest subscriber rows or own_subscribers")
    return stack_segments(competitor_comparison(cohort, own), self_summary(content, own))


def comparison_report(comparison: DataFrame) -> DataFrame:
    """The comparison sorted by segment, then video type, in binary text order."""
    return comparison.orderBy("segment", "video_type")


def self_weekly(daily: DataFrame) -> DataFrame:
    """Monday-start weekly sums of the clean daily rows; empty weeks are absent.

    NULLs are skipped and an all-NULL sum stays NULL.
    """
    return (
        daily.groupBy(F.trunc("date", "week").alias("week_start"))
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("watch_time_minutes").cast(MART_DECIMAL).alias("total_watch_time_minutes"),
            F.sum("subscribers_net").alias("total_subscribers_net"),
            F.sum("engaged_views").alias("total_engaged_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("shares").alias("total_shares"),
            F.sum("comments_added").alias("total_comments"),
        )
        .select(*SELF_WEEKLY_COLUMNS)
    )
