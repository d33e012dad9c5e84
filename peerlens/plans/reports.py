"""Jobs whose tables analysts read video by video or search by search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.config import COMPARED_SEGMENTS, FOOTAGE_SEARCH
from peerlens.operators import marts, reports
from peerlens.operators.clean import clean_competitor, drop_non_records
from peerlens.plans import inputs
from peerlens.plans.sql_parts import contains_keyword_sql as _kw, exact_mean_sql as _mean, with_relations as _with


def analyst_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Own and comparable competitor videos, from which every comparison figure can be recomputed."""
    rules = inputs.keyword_rules(spark, folder)
    own = marts.own_audience(inputs.latest_subscribers_of(spark, folder))
    return reports.analyst_handover(inputs.mart_cohort_of(spark, folder, rules), inputs.clean_self_content_of(spark, folder), own, rules)


def competitor_view_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each competitor video's views from one collection to the next."""
    return reports.view_history(inputs.raw_competitor(spark, folder))


def search_yield(spark: SparkSession, folder: str) -> DataFrame:
    """What each collection search costs in pages and brings in videos."""
    return reports.search_yield(inputs.search_pages(spark, folder), inputs.keyword_rules(spark, folder))


def self_video_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Own videos by views within their type, against small competitors' means."""
    peers = marts.similar_scale_stats(inputs.cohort_measures_of(spark, folder))
    return reports.own_video_ranking(inputs.clean_self_content_of(spark, folder), peers)


def views_vs_channel_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Each comparable competitor video against its own channel's usual views."""
    return reports.views_vs_channel_norm(inputs.mart_cohort_of(spark, folder))


def footage_bottleneck(spark: SparkSession, folder: str) -> DataFrame:
    """Videos with and without hand footage under each strategy."""
    rules = inputs.keyword_rules(spark, folder)
    searched = drop_non_records(inputs.raw_competitor(spark, folder), total_label=None).where(F.col("strategy_segment") == FOOTAGE_SEARCH)
    return reports.footage_bottleneck(
        inputs.mart_cohort_of(spark, folder, rules), inputs.clean_self_content_of(spark, folder), searched, rules.footage_keywords()
    )


def new_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Title terms that mark matching competitor videos and that no planned search uses yet."""
    lines = inputs.raw_competitor(spark, folder).where(F.col("strategy_segment").isin(*COMPARED_SEGMENTS))
    videos = clean_competitor(lines, keep=("video_id", "strategy_segment", "title", "channel_id"))
    return reports.new_search_terms(videos, inputs.keyword_rules(spark, folder))


# DuckDB statements of what the jobs above return, over the input tables.

_HANDOVER_FLAGS = f"""(SELECT min(p.period) FROM periods p WHERE v.published_at BETWEEN p.lo AND p.hi) AS period,
  coalesce({_kw('v.title', 'genre')}, FALSE) AS genre_match"""

ANALYST_HANDOVER_SQL = _with(f"""
SELECT segment, video_id, title, published_at, period, video_type, duration_seconds, view_count, like_count,
  comment_count, channel_subscriber_count, similar_scale, genre_match
FROM (
  SELECT v.*, v.strategy_segment AS segment, coalesce(v.channel_subscriber_count <= 400, FALSE) AS similar_scale,
    {_HANDOVER_FLAGS}
  FROM cohort v
  UNION ALL BY NAME
  SELECT v.*, 'self' AS segment, CASE WHEN v.duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END AS video_type,
    (SELECT own_subscribers FROM latest_subs) AS channel_subscriber_count, TRUE AS similar_scale, {_HANDOVER_FLAGS}
  FROM clean_content v WHERE v.duration_seconds <= 600)""", "cohort", "clean_content", "latest_subs", "periods", "kw")

COMPETITOR_VIEW_HISTORY_SQL = """
WITH readings AS (
  SELECT video_id, CAST(collected_at AS TIMESTAMP) AS collected_at, max(CAST(view_count AS BIGINT)) AS view_count
  FROM raw_competitor WHERE video_id IS NOT NULL AND title IS NOT NULL AND nullif(view_count, '') IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT *, lag(collected_at) OVER w AS previous_collected_at, lag(view_count) OVER w AS previous_view_count
  FROM readings WINDOW w AS (PARTITION BY video_id ORDER BY collected_at))
SELECT *, view_count - previous_view_count AS views_gained,
  (view_count - previous_view_count) / (epoch(collected_at - previous_collected_at) / 86400) AS views_per_day
FROM steps"""

_FOUND = f"""
  SELECT work_key, video_id, bool_or(coalesce(
    EXISTS (SELECT 1 FROM kw k WHERE k.role = 'topic' AND contains(h.title, k.keyword))
    AND NOT {_kw('h.title', 'exclude')} AND {_kw('h.title', 'skill')}
    AND split_part(h.work_key, '|', 1) IN ('own_strategy', 'mainstream')
    AND {_kw('h.title', 'attribute', "split_part(h.work_key, '|', 1)")}, FALSE)) AS m
  FROM hits h WHERE video_id IS NOT NULL GROUP BY work_key, video_id"""

SEARCH_YIELD_SQL = _with("""
SELECT p.work_key, count(*) AS pages,
  (SELECT count(*) FROM found f WHERE f.work_key = p.work_key) AS video_count,
  (SELECT count(*) FROM found f WHERE f.work_key = p.work_key AND f.m) AS matching_count,
  (SELECT count(*) FROM found f WHERE f.work_key = p.work_key AND f.m
   AND f.video_id NOT IN (SELECT o.video_id FROM found o WHERE o.m GROUP BY o.video_id HAVING count(*) > 1)) AS exclusive_count
FROM search_pages p GROUP BY p.work_key""", "search_pages", "found", overrides={"found": (("hits", "kw"), _FOUND)})

SELF_VIDEO_RANKING_SQL = _with("""
SELECT v.video_type, CASE WHEN view_count IS NOT NULL THEN
    1 + (SELECT count(*) FROM typed o WHERE o.video_type = v.video_type AND o.view_count > v.view_count) END AS view_rank,
  video_id, title, published_at, view_count,
  s.similar_scale_avg_view_count AS own_strategy_avg_view_count, m.similar_scale_avg_view_count AS mainstream_avg_view_count,
  view_count / nullif(s.similar_scale_avg_view_count::DOUBLE, 0) AS own_strategy_ratio,
  view_count / nullif(m.similar_scale_avg_view_count::DOUBLE, 0) AS mainstream_ratio
FROM typed v
LEFT JOIN similar_stats s ON s.video_type = v.video_type AND s.strategy_segment = 'own_strategy'
LEFT JOIN similar_stats m ON m.video_type = v.video_type AND m.strategy_segment = 'mainstream'""",
    "similar_stats", "typed", overrides={"typed": (("clean_content",), """
        SELECT *, CASE WHEN duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END AS video_type
        FROM clean_content WHERE duration_seconds <= 600""")})

VIEWS_VS_CHANNEL_NORM_SQL = _with("""
SELECT video_id, strategy_segment, video_type, title, channel_id, view_count, count(*) OVER w AS channel_video_count,
  (median(view_count) OVER w)::DOUBLE AS channel_median_views,
  view_count / nullif((median(view_count) OVER w)::DOUBLE, 0) AS view_ratio
FROM cohort WHERE view_count IS NOT NULL
WINDOW w AS (PARTITION BY channel_id, strategy_segment, video_type)""", "cohort")

FOOTAGE_BOTTLENECK_SQL = _with(f"""
SELECT segment, video_type, footage, count(*) AS video_count, {_mean('view_count')} AS avg_view_count,
  {_mean('CASE WHEN small THEN view_count END')} AS similar_scale_avg_view_count,
  nullif(count(*) FILTER (WHERE small), 0) AS similar_scale_video_count
FROM (
  SELECT *, CASE WHEN coalesce({_kw('v.title', 'footage')}, FALSE) THEN 'title'
    WHEN v.video_id IN (SELECT video_id FROM clean_comp WHERE strategy_segment = 'footage_search') THEN 'search' ELSE 'none' END AS footage
  FROM (
    SELECT strategy_segment AS segment, video_id, title, video_type, view_count, channel_subscriber_count <= 400 AS small FROM cohort
    UNION ALL
    SELECT 'self', video_id, title, CASE WHEN duration_seconds <= 60 THEN 'shorts' ELSE 'regular' END, view_count, TRUE
    FROM clean_content WHERE duration_seconds <= 600) v)
GROUP BY segment, video_type, footage""", "cohort", "clean_comp", "clean_content", "kw")

_TERMS = r"list_distinct(list_filter(regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{Nd}}]+'), lambda t: regexp_matches(t, '[\p{{L}}\p{{Nd}}]')))"

NEW_SEARCH_TERMS_SQL = _with(f"""
SELECT strategy_segment, term, count(*) AS video_count, count(*) FILTER (WHERE m) AS matching_count,
  count(DISTINCT channel_id) FILTER (WHERE m) AS channel_count, count(*) FILTER (WHERE m) / count(*) AS matching_share
FROM (
  SELECT strategy_segment, channel_id, unnest({_TERMS.format('title')}) AS term,
    NOT {_kw('c.title', 'exclude')} AND {_kw('c.title', 'attribute', 'c.strategy_segment')} AND {_kw('c.title', 'skill')} AS m
  FROM clean_comp c WHERE strategy_segment IN ('own_strategy', 'mainstream')) v
WHERE NOT EXISTS (
  SELECT 1 FROM kw k WHERE (k.role IN ('game', 'skill') OR k.role = 'attribute' AND k.segment = v.strategy_segment)
    AND list_contains({_TERMS.format('k.keyword')}, v.term))
GROUP BY strategy_segment, term HAVING count(*) FILTER (WHERE m) > 0""", "clean_comp", "kw")
