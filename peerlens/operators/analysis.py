"""Further views over the cohort and the marts: genre subsets, keyword hit rates,
audience profiles, pivots, lift against the own channel, channel rosters, segment
overlap and period splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.config import (
    ALL_SEGMENTS,
    COMPARED_SEGMENTS,
    REGULAR,
    SELF_SEGMENT,
    SHORTS,
    SIMILAR_SCALE_MAX_SUBSCRIBERS,
)
from peerlens.functions.numeric import MART_DECIMAL, exact_mean, exact_ratio, scaled_units
from peerlens.functions.text import contains_any
from peerlens.functions.typing import to_iso_timestamp, to_long
from peerlens.operators.cohort import assign_period
from peerlens.operators.marts import SEGMENT_KEYS
from peerlens.operators.medians import exact_medians


def genre_subset_stats(cohort: DataFrame, genre: tuple[str, ...]) -> DataFrame:
    """Per group: plain mean views and count, and the same over genre titles.

    The genre count is 0 and its mean NULL when no row of the group matches.
    """
    hit = F.coalesce(contains_any("title", genre), F.lit(False))
    return cohort.groupBy(*SEGMENT_KEYS).agg(
        exact_mean("view_count").alias("avg_view_count"),
        F.count(F.lit(1)).alias("video_count"),
        exact_mean(F.when(hit, F.col("view_count"))).alias("genre_avg_view_count"),
        F.count_if(hit).alias("genre_video_count"),
    )


def keyword_hit_rate(clean: DataFrame, keywords: tuple[str, ...]) -> DataFrame:
    """Rows, keyword hits and their share per segment, and an overall row (NULL segment)."""
    hit = F.coalesce(contains_any("title", keywords), F.lit(False))
    counted = clean.rollup("strategy_segment").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.count_if(hit).alias("hit_count"),
    )
    return counted.select(
        "strategy_segment",
        "video_count",
        "hit_count",
        (F.col("hit_count") / F.col("video_count")).cast("double").alias("hit_share"),
    )


def audience_profile(clean: DataFrame) -> DataFrame:
    """Exact median and largest channel subscribers of video rows, per segment and overall
    (NULL segment). Rows without a subscriber count are left out."""
    sizes = clean.select("strategy_segment", "channel_subscriber_count")
    overall = sizes.withColumn("strategy_segment", F.lit(None).cast("string"))
    return exact_medians(sizes.unionByName(overall), ["strategy_segment"], "channel_subscriber_count").select(
        "strategy_segment",
        F.col("median").alias("median_subscribers"),
        F.col("largest").alias("max_subscribers"),
        F.col("row_count").alias("video_count"),
    )


def approx_audience_profile(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (rank error at most 1/``accuracy`` of the count), exact
    maximum and count of channel subscribers, per segment and overall."""
    subs = clean.where(F.col("channel_subscriber_count").isNotNull())
    return subs.rollup("strategy_segment").agg(
        F.percentile_approx("channel_subscriber_count", 0.5, accuracy).cast("bigint").alias(
            "median_subscribers"
        ),
        F.max("channel_subscriber_count").alias("max_subscribers"),
        F.count(F.lit(1)).alias("video_count"),
    )


def approx_distinct_channels(cohort: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct channels (HyperLogLog++, relative error ``rsd``) and exact
    row count per cohort group."""
    return cohort.groupBy(*SEGMENT_KEYS).agg(
        F.approx_count_distinct("channel_id", rsd).cast("bigint").alias("channel_count"),
        F.count(F.lit(1)).alias("video_count"),
    )


def segment_size_pivot(segment_stats: DataFrame) -> DataFrame:
    """Video counts with a column per video type and their total."""
    wide = segment_stats.groupBy("strategy_segment").pivot("video_type", [REGULAR, SHORTS]).agg(
        F.first("video_count")
    )
    return wide.select(
        "strategy_segment",
        F.col(REGULAR).cast("bigint").alias("regular_count"),
        F.col(SHORTS).cast("bigint").alias("shorts_count"),
        (F.coalesce(F.col(REGULAR), F.lit(0)) + F.coalesce(F.col(SHORTS), F.lit(0)))
        .cast("bigint")
        .alias("total_count"),
    )


def lift_vs_self(comparison: DataFrame) -> DataFrame:
    """Each competitor segment against the own channel, per video type.

    Regular videos compare audience-normalized views with the own mean views;
    shorts compare similar-scale views on both sides. ``ratio`` is rounded half
    away from zero to one place.
    """
    rivals = comparison.where(F.col("segment").isin(*COMPARED_SEGMENTS))
    own = comparison.where(F.col("segment") == F.lit(SELF_SEGMENT)).select(
        "video_type",
        F.col("avg_view_count").alias("_self_avg"),
        F.col("similar_scale_avg_view_count").alias("_self_similar"),
    )
    joined = rivals.join(own, "video_type")
    regular = F.col("video_type") == F.lit(REGULAR)
    cv = F.when(regular, F.col("normalized_avg_view_count")).otherwise(
        F.col("similar_scale_avg_view_count")
    ).cast(MART_DECIMAL)
    sv = F.when(regular, F.col("_self_avg")).otherwise(F.col("_self_similar")).cast(MART_DECIMAL)
    ratio = exact_ratio(scaled_units(cv), scaled_units(sv), places=1).cast("double")
    winner = (
        F.when(cv.isNull() | sv.isNull(), F.lit(None).cast("string"))
        .when(cv > sv, F.lit("competitor"))
        .when(cv < sv, F.lit("self"))
        .otherwise(F.lit("even"))
    )
    return joined.select(
        "segment",
        "video_type",
        cv.alias("competitor_value"),
        sv.alias("self_value"),
        ratio.alias("ratio"),
        winner.alias("winner"),
    )


def channel_roster(raw: DataFrame) -> DataFrame:
    """One row per channel: latest name and size, distinct videos and segments.

    The latest line is the greatest ``collected_at``, ties going to the later line
    in arrival order. Lines are first reduced to (channel, video, segment) in each
    map task, so a channel with a tenth of all lines shuffles its distinct videos,
    not its lines; the segment set holds at most the few segment names.
    """
    lines = raw.where(F.col("video_id").isNotNull() & F.col("title").isNotNull()).select(
        "channel_id",
        "video_id",
        "strategy_segment",
        F.struct(
            to_iso_timestamp("collected_at", "fail", "collected_at").alias("t"),
            F.col("source_file"),
            F.col("line_no"),
            F.col("channel_title"),
            F.col("channel_subscriber_count"),
        ).alias("_line"),
    )
    per_video = lines.groupBy("channel_id", "video_id", "strategy_segment").agg(
        F.max("_line").alias("_line")
    )
    per_channel = per_video.groupBy("channel_id").agg(
        F.max("_line").alias("_line"),
        F.count_distinct("video_id").alias("video_count"),
        F.array_sort(F.collect_set("strategy_segment")).alias("segments"),
    )
    return per_channel.select(
        "channel_id",
        F.col("_line.channel_title").alias("channel_title"),
        to_long(F.col("_line.channel_subscriber_count"), "fail", "channel_subscriber_count").alias(
            "channel_subscriber_count"
        ),
        "video_count",
        "segments",
    )


def segment_overlap(clean: DataFrame, segments: tuple[str, ...] = ALL_SEGMENTS) -> DataFrame:
    """Distinct videos shared by each pair of segments, zero pairs included."""
    ordered = sorted(segments)
    flags = clean.groupBy("video_id").agg(
        *[F.max(F.col("strategy_segment") == F.lit(s)).alias(f"_in_{i}") for i, s in enumerate(ordered)]
    )
    pairs = [(i, j) for i in range(len(ordered)) for j in range(i + 1, len(ordered))]
    counts = flags.agg(
        *[
            F.count_if(F.col(f"_in_{i}") & F.col(f"_in_{j}")).alias(f"_p_{i}_{j}")
            for i, j in pairs
        ]
    )
    rows = F.array(*[
        F.struct(
            F.lit(ordered[i]).alias("segment_a"),
            F.lit(ordered[j]).alias("segment_b"),
            F.col(f"_p_{i}_{j}").alias("shared_videos"),
        )
        for i, j in pairs
    ])
    return counts.select(F.inline(rows))


def comparison_by_period(cohort: DataFrame, periods, max_subscribers: int = SIMILAR_SCALE_MAX_SUBSCRIBERS) -> DataFrame:
    """Video counts, mean views and similar-scale figures per period and group."""
    tagged = assign_period(cohort, periods)
    small: Column = F.col("channel_subscriber_count") <= F.lit(max_subscribers)
    return tagged.groupBy("period", *SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("video_count"),
        exact_mean("view_count").alias("avg_view_count"),
        exact_mean(F.when(small, F.col("view_count"))).alias("similar_scale_avg_view_count"),
        F.nullif(F.count_if(F.coalesce(small, F.lit(False))), F.lit(0)).alias(
            "similar_scale_video_count"
        ),
    )


def competitor_weekly(cohort_rows: DataFrame) -> DataFrame:
    """Comparable competitor videos per publish week (Monday start), segment and type.

    ``video_count`` and the exact mean views of the videos published that week;
    weeks without videos are absent. Videos without a publish date drop out.
    """
    dated = cohort_rows.where(F.col("published_at").isNotNull())
    return dated.groupBy(
        F.trunc("published_at", "week").alias("week_start"), *SEGMENT_KEYS
    ).agg(
        F.count(F.lit(1)).alias("video_count"),
        exact_mean("view_count").alias("avg_view_count"),
    )


def channel_concentration(cohort_rows: DataFrame) -> DataFrame:
    """How much of each segment's comparable videos and views its largest channel holds.

    Per segment: distinct channels, videos, total views, the channel with the
    most views (ties to the smaller channel id) and its shares of the segment's
    videos and views. Videos are first summed per (segment, channel) inside each
    map task, so a channel with a third of all rows shuffles one row per task.
    """
    per_channel = cohort_rows.groupBy("strategy_segment", "channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("decimal(38,0)").alias("views"),
    )
    per_segment = per_channel.groupBy("strategy_segment").agg(
        F.count(F.lit(1)).alias("channel_count"),
        F.sum("videos").cast("bigint").alias("video_count"),
        F.sum("views").cast("decimal(38,0)").alias("total_views"),
        # The smallest (-views, channel_id) is the most viewed channel, ties to the smaller id.
        F.min(F.struct((-F.col("views")).alias("_neg_views"), F.col("channel_id").alias("_rank_id"),
                       F.col("views").alias("views"), F.col("videos").alias("videos"))).alias("_top"),
    )
    return per_segment.select(
        "strategy_segment",
        "channel_count",
        "video_count",
        F.col("total_views").cast("bigint").alias("total_views"),
        F.col("_top._rank_id").alias("top_channel_id"),
        F.round(F.col("_top.videos") / F.col("video_count"), 4).cast("double").alias("top_video_share"),
        F.round(F.try_divide(F.col("_top.views").cast("double"), F.col("total_views").cast("double")), 4).alias(
            "top_view_share"
        ),
    )
