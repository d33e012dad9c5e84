"""Tables that analysts read video by video or search by search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.config import MAINSTREAM, OWN_STRATEGY, SELF_SEGMENT, SIMILAR_SCALE_MAX_SUBSCRIBERS, KeywordRules
from peerlens.functions.numeric import exact_mean
from peerlens.functions.text import contains_any, contains_none
from peerlens.functions.typing import to_iso_timestamp, to_long
from peerlens.operators.clean import drop_non_records
from peerlens.operators.clean import drop_non_records
from peerlens.operators.cohort import classify_video_type, period_of, segment_rule
from peerlens.operators.marts import SEGMENT_KEYS, similar_columns
from peerlens.operators.medians import exact_medians
from peerlens.sources.responses import flatten_search_pages

HANDOVER_COLUMNS = (
    "segment", "video_id", "title", "published_at", "period", "video_type", "duration_seconds", "view_count",
    "like_count", "comment_count", "channel_subscriber_count", "similar_scale", "genre_match",
)


def analyst_handover(cohort: DataFrame, content: DataFrame, own: Column, rules: KeywordRules) -> DataFrame:
    """Own and comparable competitor videos in one table, with the flags behind every comparison figure.

    ``own`` is the own channel's subscriber count. Videos outside every period stay, with NULL.
    """
    small = F.coalesce(F.col("channel_subscriber_count") <= SIMILAR_SCALE_MAX_SUBSCRIBERS, F.lit(False))
    rivals = cohort.withColumn("segment", F.col("strategy_segment")).withColumn("similar_scale", small)
    mine = classify_video_type(content).withColumns({
        "segment": F.lit(SELF_SEGMENT), "similar_scale": F.lit(True), "channel_subscriber_count": own,
    })

    def finished(videos: DataFrame) -> DataFrame:
        return videos.withColumns({
            "period": period_of(F.col("published_at"), rules.periods),
            "genre_match": F.coalesce(contains_any("title", rules.genre), F.lit(False)),
        }).select(*HANDOVER_COLUMNS)

    return finished(rivals).unionByName(finished(mine))


def _seconds(time: str) -> Column:
    """Seconds since 1970 of a local time, the same in every session time zone."""
    day = F.unix_date(F.col(time).cast("date")).cast("bigint")
    return day * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def view_history(raw: DataFrame) -> DataFrame:
    """Each video's views at each collection, and the gain since the collection before.

    A collection that read a video several times counts its greatest view count, so
    repeated lines and files change nothing. A video has one row per collection, however
    many lines it has, before its rows are put in order.
    """
    readings = drop_non_records(raw, total_label=None).select(
        "video_id",
        to_iso_timestamp("collected_at", "fail", "collected_at").alias("collected_at"),
        to_long("view_count", "fail", "view_count").alias("view_count"),
    )
    read = readings.where(F.col("view_count").isNotNull()).groupBy("video_id", "collected_at").agg(F.max("view_count").alias("view_count"))
    order = Window.partitionBy("video_id").orderBy("collected_at")
    steps = read.withColumns({
        "previous_collected_at": F.lag("collected_at").over(order),
        "previous_view_count": F.lag("view_count").over(order),
    })
    days = (_seconds("collected_at") - _seconds("previous_collected_at")) / 86_400
    gained = F.col("view_count") - F.col("previous_view_count")
    return steps.withColumn("views_gained", gained).withColumn("views_per_day", F.try_divide(F.col("views_gained").cast("double"), days))


def search_yield(search_pages: DataFrame, rules: KeywordRules) -> DataFrame:
    """Pages, videos, matching videos and matching videos of no other search, per search.

    A video matches when its title names the topic, has no exclusion keyword and passes
    the rule of the search's own segment, the first part of ``work_key``.
    """
    pages = search_pages.select("work_key", "work_seq", "page_no").distinct().groupBy("work_key").agg(F.count("*").alias("pages"))
    hits = flatten_search_pages(search_pages, distinct=False).where(F.col("video_id").isNotNull())
    hits = hits.withColumn("segment", F.substring_index("work_key", "|", 1))
    matches = (
        contains_any("title", rules.topic, ignore_case=False) & contains_none("title", rules.exclude)
        & segment_rule(rules, segment_col="segment")
    )
    found = hits.groupBy("work_key", "video_id").agg(F.max(F.coalesce(matches, F.lit(False))).alias("matches"))
    videos = found.groupBy("work_key").agg(F.count("*").alias("video_count"), F.count_if("matches").alias("matching_count"))
    searches = found.where("matches").groupBy("video_id").agg(F.count("*").alias("searches"), F.min("work_key").alias("work_key"))
    exclusive = searches.where("searches = 1").groupBy("work_key").agg(F.count("*").alias("exclusive_count"))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [pages, videos, exclusive])
    counts = ("pages", "video_count", "matching_count", "exclusive_count")
    return parts.groupBy("work_key").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def own_video_ranking(content: DataFrame, peers: DataFrame) -> DataFrame:
    """Own videos ranked by views within their type, against small competitors' mean views.

    ``peers`` has the similar-scale figures per segment and video type. The ranking sorts
    one channel's own videos, never the competitors'.
    """
    order = Window.partitionBy("video_type").orderBy(F.desc_nulls_last("view_count"))
    ranked = classify_video_type(content).withColumn("view_rank", F.when(F.col("view_count").isNotNull(), F.rank().over(order)).cast("bigint"))

    def mean_of(segment: str) -> Column:
        return F.max(F.when(F.col("strategy_segment") == segment, F.col("similar_scale_avg_view_count")))

    means = {f"{segment}_avg_view_count": mean_of(segment) for segment in (OWN_STRATEGY, MAINSTREAM)}
    ratios = {
        f"{segment}_ratio": F.try_divide(F.col("view_count").cast("double"), F.col(f"{segment}_avg_view_count").cast("double"))
        for segment in (OWN_STRATEGY, MAINSTREAM)
    }
    by_type = peers.groupBy("video_type").agg(*[mean.alias(name) for name, mean in means.items()])
    return ranked.join(by_type, "video_type", "left").withColumns(ratios).select(
        "video_type", "view_rank", "video_id", "title", "published_at", "view_count", *means, *ratios
    )


def views_vs_channel_norm(cohort: DataFrame) -> DataFrame:
    """Each comparable video's views against the median of its channel, segment and video type."""
    keys = ("channel_id", *SEGMENT_KEYS)
    viewed = cohort.where(F.col("view_count").isNotNull())
    usual = exact_medians(viewed, keys, "view_count").select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("row_count").alias("channel_video_count"), F.col("median").alias("channel_median_views")
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return viewed.join(usual, same).select(
        "video_id", "strategy_segment", "video_type", "title", "channel_id", "view_count", "channel_video_count",
        "channel_median_views", F.try_divide(F.col("view_count").cast("double"), F.col("channel_median_views")).alias("view_ratio"),
    )


def footage_bottleneck(cohort: DataFrame, content: DataFrame, searched: DataFrame, keywords: tuple[str, ...]) -> DataFrame:
    """Views of competitor and own videos with and without hand footage, per segment and video type.

    ``footage`` is 'title' when the title names it, 'search' when only a footage search found
    the video (``searched`` has those ids), else 'none'. Own videos count as similar in scale.
    """
    measures = ("segment", "video_id", "title", "video_type", "view_count", "channel_subscriber_count")
    rivals = cohort.withColumnRenamed("strategy_segment", "segment").select(*measures)
    own = classify_video_type(content).withColumns({"segment": F.lit(SELF_SEGMENT), "channel_subscriber_count": F.lit(0).cast("bigint")}).select(*measures)
    found = searched.select("video_id").distinct().withColumn("searched", F.lit(True))
    named = F.coalesce(contains_any("title", keywords), F.lit(False))
    footage = F.when(named, F.lit("title")).when(F.col("searched"), F.lit("search")).otherwise(F.lit("none"))
    videos = rivals.unionByName(own).join(found, "video_id", "left").withColumn("footage", footage)
    return videos.groupBy("segment", "video_type", "footage").agg(
        F.count("*").alias("video_count"), exact_mean("view_count").alias("avg_view_count"), *similar_columns(SIMILAR_SCALE_MAX_SUBSCRIBERS)
    )


def title_terms(text: str) -> Column:
    """The distinct runs of letters, marks and digits in the lower-cased text that hold a letter or digit."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.filter(runs, lambda run: run.rlike(r"[\p{L}\p{Nd}]")))


def new_search_terms(videos: DataFrame, rules: KeywordRules) -> DataFrame:
    """Title terms of matching competitor videos that no planned search of their segment uses.

    A video matches when it has no exclusion keyword and passes its segment's rule. Terms are
    counted in the map tasks first, so one that most titles share gathers in no single task.
    """
    planned = [(segment, word) for segment, own in rules.attributes.items() for word in (*rules.game, *rules.skill, *own)]
    used = videos.sparkSession.createDataFrame(planned, "strategy_segment string, keyword string")
    used = used.select("strategy_segment", F.explode(title_terms("keyword")).alias("term")).distinct()
    matches = contains_none("title", rules.exclude) & segment_rule(rules)
    terms = videos.select("strategy_segment", "channel_id", matches.alias("matches"), F.explode(title_terms("title")).alias("term"))
    by_channel = terms.groupBy("strategy_segment", "term", "channel_id").agg(F.count("*").alias("videos"), F.count_if("matches").alias("matching"))
    counted = by_channel.groupBy("strategy_segment", "term").agg(
        F.sum("videos").alias("video_count"), F.sum("matching").alias("matching_count"),
        F.count_if((F.col("matching") > 0) & F.col("channel_id").isNotNull()).alias("channel_count"),
    )
    share = (F.col("matching_count") / F.col("video_count")).alias("matching_share")
    return counted.where("matching_count > 0").join(used, ["strategy_segment", "term"], "left_anti").select("*", share)
