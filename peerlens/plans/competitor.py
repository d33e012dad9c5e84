"""Jobs over the landed competitor feed: typing, dedup, cohort and segment marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import analysis, clean, cohort, dedup, marts
from peerlens.plans import inputs
from peerlens.plans.sql_parts import (
    TYPED_COMPETITOR_COLUMNS as _TYPED,
    contains_keyword_sql as _kw,
    duration_seconds_sql as _dur,
    exact_mean_sql as _mean,
    with_relations as _with,
)


def type_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with typed dates, timestamp and counters; nothing dropped."""
    return clean.type_columns(inputs.raw_competitor(spark, folder))


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line's duration text and its whole seconds."""
    raw = inputs.raw_competitor(spark, folder)
    return clean.normalize_durations(raw.select("source_file", "line_no", "duration"))


def drop_non_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that are video records, unchanged."""
    return clean.drop_non_records(inputs.raw_competitor(spark, folder))


def dedup_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed line of each video across segments."""
    return dedup.dedup_first_seen(inputs.raw_competitor(spark, folder))


def dedup_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed line of each video within each segment."""
    return dedup.dedup_per_segment(inputs.raw_competitor(spark, folder))


def clean_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Typed competitor videos, one per (video, segment), earliest line first."""
    return inputs.clean_competitor_of(spark, folder)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently collected values of each (video, segment)."""
    return clean.latest_snapshot(inputs.raw_competitor(spark, folder))


def exclude_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Clean competitor videos without an exclusion keyword in the title."""
    rules = inputs.keyword_rules(spark, folder)
    return cohort.exclude_keywords(inputs.clean_competitor_of(spark, folder), rules.exclude)


def match_segment_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Clean competitor videos that pass their own segment's keyword rule."""
    rules = inputs.keyword_rules(spark, folder)
    return cohort.match_segment_rules(inputs.clean_competitor_of(spark, folder), rules)


def classify_video_type(spark: SparkSession, folder: str) -> DataFrame:
    """Clean competitor videos of at most 600 s, labeled shorts or regular."""
    return cohort.classify_video_type(inputs.clean_competitor_of(spark, folder))


def competitor_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The comparable competitor videos."""
    return inputs.cohort_of(spark, folder)


def competitor_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and exact means per segment and video type."""
    return marts.competitor_segment(inputs.cohort_measures_of(spark, folder))


def similar_scale_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean views and counts over channels of at most 400 subscribers."""
    return marts.similar_scale_stats(inputs.cohort_measures_of(spark, folder))


def attach_peer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Segment rows with their similar-scale peer figures, NULL when none.

    Both figures come from one aggregate over the cohort rather than a join of two.
    """
    stats = marts.segment_peer_stats(inputs.cohort_measures_of(spark, folder))
    return stats.select(
        "strategy_segment", "video_type", "avg_view_count", "video_count",
        "similar_scale_avg_view_count", "similar_scale_video_count",
    )


def filter_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort videos whose title carries a genre keyword."""
    rules = inputs.keyword_rules(spark, folder)
    return cohort.filter_genre(inputs.cohort_of(spark, folder, rules), rules.genre)


def genre_subset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Segment figures with genre-subset means and counts beside them."""
    rules = inputs.keyword_rules(spark, folder)
    return analysis.genre_subset_stats(inputs.mart_cohort_of(spark, folder, rules), rules.genre)


def keyword_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clean competitor titles naming a footage keyword."""
    rules = inputs.keyword_rules(spark, folder)
    titles = clean.clean_competitor(inputs.raw_competitor(spark, folder), keep=("video_id", "strategy_segment", "title"))
    return analysis.keyword_hit_rate(titles, rules.footage_keywords())


def audience_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and maximum channel size of competitor videos."""
    return analysis.audience_profile(inputs.channel_sizes_of(spark, folder))


def approx_audience_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, exact maximum channel size of competitor videos."""
    return analysis.approx_audience_profile(inputs.channel_sizes_of(spark, folder))


def approx_distinct_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct channels per cohort group."""
    return analysis.approx_distinct_channels(inputs.mart_cohort_of(spark, folder))


def segment_size_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Segment video counts with a column per video type."""
    return analysis.segment_size_pivot(marts.competitor_segment(inputs.cohort_measures_of(spark, folder)))


def assign_period(spark: SparkSession, folder: str) -> DataFrame:
    """Clean competitor videos tagged with their collection period."""
    rules = inputs.keyword_rules(spark, folder)
    return cohort.assign_period(inputs.clean_competitor_of(spark, folder), rules.periods)


def comparison_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort figures per collection period."""
    rules = inputs.keyword_rules(spark, folder)
    return analysis.comparison_by_period(inputs.mart_cohort_of(spark, folder, rules), rules.periods)


def channel_roster(spark: SparkSession, folder: str) -> DataFrame:
    """One row per competitor channel with its latest name and size."""
    return analysis.channel_roster(inputs.raw_competitor(spark, folder))


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Videos shared by each pair of segments."""
    return analysis.segment_overlap(inputs.clean_competitor_of(spark, folder))


def competitor_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Comparable competitor videos and their mean views per publish week."""
    return analysis.competitor_weekly(inputs.mart_cohort_of(spark, folder))


def channel_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The largest channel's share of each segment's comparable videos and views."""
    return analysis.channel_concentration(inputs.mart_cohort_of(spark, folder))


# DuckDB statements of what the jobs above return, over the input tables.

TYPE_COLUMNS_SQL = """
SELECT video_id, title, CAST(nullif(published_at, '') AS DATE) AS published_at, channel_id, channel_title,
  CAST(nullif(channel_subscriber_count, '') AS BIGINT) AS channel_subscriber_count,
  CAST(nullif(view_count, '') AS BIGINT) AS view_count,
  CAST(nullif(like_count, '') AS BIGINT) AS like_count,
  CAST(nullif(comment_count, '') AS BIGINT) AS comment_count,
  duration, strategy_segment, CAST(nullif(collected_at, '') AS TIMESTAMP) AS collected_at,
  source_file, line_no
FROM raw_competitor"""

NORMALIZE_DURATIONS_SQL = f"""
SELECT source_file, line_no, duration, {_dur('duration')} AS duration_seconds FROM raw_competitor"""

DROP_NON_RECORDS_SQL = _with("SELECT * FROM record_lines", "record_lines")

DEDUP_FIRST_SEEN_SQL = """
SELECT * FROM raw_competitor WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY source_file, line_no) = 1"""

DEDUP_PER_SEGMENT_SQL = """
SELECT * FROM raw_competitor WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, strategy_segment ORDER BY source_file, line_no) = 1"""

CLEAN_COMPETITOR_SQL = _with("SELECT * FROM clean_comp", "clean_comp")

LATEST_SNAPSHOT_SQL = _with(f"""
SELECT {_TYPED} FROM titled_lines
QUALIFY row_number() OVER (PARTITION BY video_id, strategy_segment
                           ORDER BY CAST(collected_at AS TIMESTAMP) DESC, source_file DESC, line_no DESC) = 1""",
    "titled_lines")

EXCLUDE_KEYWORDS_SQL = _with(f"SELECT * FROM clean_comp c WHERE NOT {_kw('c.title', 'exclude')}",
                             "clean_comp", "kw")

MATCH_SEGMENT_RULES_SQL = _with(f"""
SELECT * FROM clean_comp c
WHERE c.strategy_segment IN ('own_strategy', 'mainstream')
  AND {_kw('c.title', 'attribute', 'c.strategy_segment')} AND {_kw('c.title', 'skill')}""",
    "clean_comp", "kw")

CLASSIFY_VIDEO_TYPE_SQL = _with("""
SELECT *, CASE WHEN duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END AS video_type
FROM clean_comp WHERE duration_seconds IS NOT NULL AND duration_seconds <= 600""", "clean_comp")

COMPETITOR_COHORT_SQL = _with("SELECT * FROM cohort", "cohort")

COMPETITOR_SEGMENT_SQL = _with("SELECT * FROM segment_stats", "segment_stats")

SIMILAR_SCALE_STATS_SQL = _with("SELECT * FROM similar_stats", "similar_stats")

ATTACH_PEER_STATS_SQL = _with("""
SELECT s.strategy_segment, s.video_type, s.avg_view_count, s.video_count,
  p.similar_scale_avg_view_count, p.similar_scale_video_count
FROM segment_stats s LEFT JOIN similar_stats p USING (strategy_segment, video_type)""",
    "segment_stats", "similar_stats")

FILTER_GENRE_SQL = _with(f"SELECT * FROM cohort c WHERE {_kw('c.title', 'genre')}", "cohort", "kw")

GENRE_SUBSET_STATS_SQL = _with(f"""
SELECT strategy_segment, video_type, {_mean('view_count')} AS avg_view_count, count(*) AS video_count,
  {_mean('CASE WHEN g THEN view_count END')} AS genre_avg_view_count,
  count(*) FILTER (WHERE g) AS genre_video_count
FROM (SELECT c.*, {_kw('c.title', 'genre')} AS g FROM cohort c)
GROUP BY strategy_segment, video_type""", "cohort", "kw")

KEYWORD_HIT_RATE_SQL = _with(f"""
SELECT strategy_segment, count(*) AS video_count, count(*) FILTER (WHERE h) AS hit_count,
  (count(*) FILTER (WHERE h))::DOUBLE / count(*) AS hit_share
FROM (SELECT c.*, {_kw('c.title', 'footage')} AS h FROM clean_comp c)
GROUP BY ROLLUP (strategy_segment)""", "clean_comp", "kw")

AUDIENCE_PROFILE_SQL = _with("""
SELECT strategy_segment, median(channel_subscriber_count)::DOUBLE AS median_subscribers,
  max(channel_subscriber_count) AS max_subscribers, count(*) AS video_count
FROM clean_comp WHERE channel_subscriber_count IS NOT NULL
GROUP BY ROLLUP (strategy_segment)""", "clean_comp")

APPROX_DISTINCT_CHANNELS_SQL = _with("""
SELECT strategy_segment, video_type, count(DISTINCT channel_id) AS channel_count, count(*) AS video_count
FROM cohort GROUP BY strategy_segment, video_type""", "cohort")

SEGMENT_SIZE_PIVOT_SQL = _with("""
SELECT strategy_segment,
  max(CASE WHEN video_type = 'regular' THEN video_count END) AS regular_count,
  max(CASE WHEN video_type = 'shorts' THEN video_count END) AS shorts_count,
  sum(video_count)::BIGINT AS total_count
FROM segment_stats GROUP BY strategy_segment""", "segment_stats")

ASSIGN_PERIOD_SQL = _with("""
SELECT c.*, p.period FROM clean_comp c JOIN periods p ON c.published_at BETWEEN p.lo AND p.hi""",
    "clean_comp", "periods")

COMPARISON_BY_PERIOD_SQL = _with(f"""
SELECT p.period, c.strategy_segment, c.video_type, count(*) AS video_count,
  {_mean('c.view_count')} AS avg_view_count,
  {_mean('CASE WHEN c.channel_subscriber_count <= 400 THEN c.view_count END')} AS similar_scale_avg_view_count,
  nullif(count(*) FILTER (WHERE c.channel_subscriber_count <= 400), 0) AS similar_scale_video_count
FROM cohort c JOIN periods p ON c.published_at BETWEEN p.lo AND p.hi
GROUP BY p.period, c.strategy_segment, c.video_type""", "cohort", "periods")

CHANNEL_ROSTER_SQL = """
WITH lines AS (SELECT * FROM raw_competitor WHERE video_id IS NOT NULL AND title IS NOT NULL),
latest AS (
  SELECT channel_id, channel_title, CAST(channel_subscriber_count AS BIGINT) AS channel_subscriber_count
  FROM lines
  QUALIFY row_number() OVER (PARTITION BY channel_id
                             ORDER BY CAST(collected_at AS TIMESTAMP) DESC, source_file DESC, line_no DESC) = 1),
agg AS (SELECT channel_id, count(DISTINCT video_id) AS video_count,
          list_sort(list_distinct(list(strategy_segment))) AS segments
        FROM lines GROUP BY channel_id)
SELECT l.channel_id, l.channel_title, l.channel_subscriber_count, a.video_count, a.segments
FROM latest l JOIN agg a USING (channel_id)"""

SEGMENT_OVERLAP_SQL = _with("""
SELECT p.segment_a, p.segment_b,
  (SELECT count(DISTINCT a.video_id) FROM clean_comp a JOIN clean_comp b USING (video_id)
   WHERE a.strategy_segment = p.segment_a AND b.strategy_segment = p.segment_b) AS shared_videos
FROM (VALUES ('footage_search', 'mainstream'), ('footage_search', 'own_strategy'),
             ('mainstream', 'own_strategy')) p(segment_a, segment_b)""", "clean_comp")

COMPETITOR_WEEKLY_SQL = _with(f"""
SELECT CAST(date_trunc('week', published_at) AS DATE) AS week_start, strategy_segment, video_type,
  count(*) AS video_count, {_mean('view_count')} AS avg_view_count
FROM cohort WHERE published_at IS NOT NULL
GROUP BY 1, strategy_segment, video_type""", "cohort")

CHANNEL_CONCENTRATION_SQL = _with("""
SELECT strategy_segment, count(*) AS channel_count, sum(videos)::BIGINT AS video_count,
  sum(views)::BIGINT AS total_views,
  arg_min(channel_id, (-views, channel_id)) AS top_channel_id,
  round(arg_min(videos, (-views, channel_id)) / sum(videos), 4)::DOUBLE AS top_video_share,
  round(CASE WHEN sum(views) = 0 THEN NULL ELSE arg_min(views, (-views, channel_id))::DOUBLE / sum(views)::DOUBLE END, 4)
    AS top_view_share
FROM (SELECT strategy_segment, channel_id, count(*) AS videos, coalesce(sum(view_count), 0)::HUGEINT AS views
      FROM cohort GROUP BY strategy_segment, channel_id)
GROUP BY strategy_segment""", "cohort")
