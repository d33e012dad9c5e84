"""Jobs that compare the own channel with its competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.config import KeywordRules
from peerlens.operators import analysis, clean, cohort, dedup, feed, marts
from peerlens.plans import inputs
from peerlens.plans.sql_parts import (
    rounded_ratio_sql as _ratio,
    with_relations as _with,
)
from peerlens.sources import responses


def comparison_from_clean(spark: SparkSession, folder: str, clean_rows: DataFrame,
                          rules: KeywordRules) -> DataFrame:
    """The strategy comparison over given clean competitor rows."""
    return comparison_from_cohort(spark, folder, cohort.competitor_cohort(clean_rows, rules))


def comparison_from_cohort(spark: SparkSession, folder: str, comparable: DataFrame) -> DataFrame:
    """The strategy comparison over a given competitor cohort."""
    return marts.strategy_comparison(
        comparable,
        inputs.clean_self_content_of(spark, folder),
        inputs.latest_subscribers_of(spark, folder),
    )


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Own videos against own-strategy and mainstream competitors, per video type."""
    return comparison_from_cohort(spark, folder, inputs.cohort_measures_of(spark, folder))


def comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strategy comparison sorted by segment and video type."""
    return marts.comparison_report(strategy_comparison(spark, folder))


def comparison_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison when each competitor video keeps only its first landed line."""
    rules = inputs.keyword_rules(spark, folder)
    first = dedup.dedup_first_seen(inputs.raw_competitor(spark, folder))
    return comparison_from_clean(spark, folder, clean.clean_competitor(first, keep=inputs.MART_COLUMNS), rules)


def stack_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The competitor and own halves of the comparison, stacked."""
    rules = inputs.keyword_rules(spark, folder)
    own = marts.own_audience(inputs.latest_subscribers_of(spark, folder))
    competitor_rows = marts.competitor_comparison(inputs.cohort_measures_of(spark, folder, rules), own)
    self_rows = marts.self_summary(inputs.clean_self_content_of(spark, folder), own)
    return marts.stack_segments(competitor_rows, self_rows)


def self_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Own videos per video type in the comparison's columns."""
    own = marts.own_audience(inputs.latest_subscribers_of(spark, folder))
    return marts.self_summary(inputs.clean_self_content_of(spark, folder), own)


def attach_own_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor segment rows with the own channel's latest subscriber count."""
    stats = marts.competitor_segment(inputs.cohort_measures_of(spark, folder))
    return marts.attach_own_audience(stats, inputs.latest_subscribers_of(spark, folder))


def normalize_by_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Regular competitor mean views scaled to the own channel's audience."""
    stats = marts.competitor_segment(inputs.cohort_measures_of(spark, folder))
    return marts.normalize_by_audience(stats, inputs.latest_subscribers_of(spark, folder))


def lift_vs_self(spark: SparkSession, folder: str) -> DataFrame:
    """Each competitor segment against the own channel: ratio and winner."""
    return analysis.lift_vs_self(strategy_comparison(spark, folder))


def responses_feed_as_raw(spark: SparkSession, folder: str, rules: KeywordRules) -> DataFrame:
    """The feed built from stored responses, rendered as landed text lines."""
    video_stats = responses.flatten_video_stats(inputs.video_pages(spark, folder))
    channel_stats = responses.flatten_channel_stats(inputs.channel_pages(spark, folder))
    rows = feed.competitor_feed(
        inputs.search_pages(spark, folder), video_stats, channel_stats, rules.topic, keep_order=True
    )
    return feed.feed_as_text(rows)


def responses_to_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain from stored API responses to the strategy comparison."""
    rules = inputs.keyword_rules(spark, folder)
    raw = responses_feed_as_raw(spark, folder, rules)
    clean_rows = clean.clean_competitor(raw, order=feed.HIT_ORDER, keep=inputs.MART_COLUMNS)
    return comparison_from_clean(spark, folder, clean_rows, rules)



# DuckDB statements of what the jobs above return, over the input tables.

STRATEGY_COMPARISON_SQL = _with("SELECT * FROM comparison", "comparison")

COMPARISON_REPORT_SQL = _with("SELECT * FROM comparison ORDER BY segment, video_type", "comparison")

COMPARISON_FIRST_SEEN_SQL = _with("SELECT * FROM comparison", "comparison", overrides={
    "record_lines": ((), """
        SELECT * FROM raw_competitor
        WHERE video_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_file, line_no) = 1"""),
    "first_lines": (("record_lines",), """
        SELECT * FROM record_lines
        WHERE video_id <> '' AND title IS NOT NULL AND title <> '' AND video_id <> '合計'"""),
})

STACK_SEGMENTS_SQL = STRATEGY_COMPARISON_SQL

SELF_SUMMARY_SQL = _with("SELECT * FROM self_rows", "self_rows")

ATTACH_OWN_AUDIENCE_SQL = _with("""
SELECT s.*, l.own_subscribers FROM segment_stats s JOIN latest_subs l ON TRUE""",
    "segment_stats", "latest_subs")

NORMALIZE_BY_AUDIENCE_SQL = _with(f"""
SELECT s.strategy_segment, s.video_type,
  CASE WHEN s.video_type = 'regular' THEN
    {_ratio('(s.avg_view_count * 100)::HUGEINT * l.own_subscribers', '(s.avg_channel_subscriber_count * 100)::HUGEINT')}
  END::DECIMAL(18,2) AS normalized_avg_view_count
FROM segment_stats s JOIN latest_subs l ON TRUE""", "segment_stats", "latest_subs")

LIFT_VS_SELF_SQL = _with("""
SELECT c.segment, c.video_type,
  CASE WHEN c.video_type = 'regular' THEN c.normalized_avg_view_count ELSE c.similar_scale_avg_view_count END
    AS competitor_value,
  CASE WHEN c.video_type = 'regular' THEN s.avg_view_count ELSE s.similar_scale_avg_view_count END AS self_value,
  CASE WHEN competitor_value IS NULL OR self_value IS NULL OR self_value = 0 THEN NULL
       ELSE ((2 * 10 * (competitor_value * 100)::HUGEINT + (self_value * 100)::HUGEINT)
             // (2 * (self_value * 100)::HUGEINT))::DOUBLE / 10 END AS ratio,
  CASE WHEN competitor_value IS NULL OR self_value IS NULL THEN NULL
       WHEN competitor_value > self_value THEN 'competitor'
       WHEN competitor_value < self_value THEN 'self' ELSE 'even' END AS winner
FROM comparison c JOIN comparison s ON s.segment = 'self' AND s.video_type = c.video_type
WHERE c.segment IN ('own_strategy', 'mainstream')""", "comparison")

RESPONSES_TO_COMPARISON_SQL = _with("SELECT * FROM comparison", "comparison", overrides={
    "record_lines": (("feed_rows",), """
        SELECT video_id, title, published_at, channel_id, channel_title,
          CAST(channel_subscriber_count AS VARCHAR) AS channel_subscriber_count,
          CAST(view_count AS VARCHAR) AS view_count, CAST(like_count AS VARCHAR) AS like_count,
          CAST(comment_count AS VARCHAR) AS comment_count, duration, strategy_segment, collected_at,
          work_seq, page_no, item_pos
        FROM feed_rows
        WHERE video_id <> '' AND title IS NOT NULL AND title <> '' AND video_id <> '合計'"""),
    "first_lines": (("record_lines",), """
        SELECT * FROM record_lines
        QUALIFY row_number() OVER (PARTITION BY video_id, strategy_segment ORDER BY work_seq, page_no, item_pos) = 1"""),
})
