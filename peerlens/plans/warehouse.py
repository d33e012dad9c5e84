"""Rebuilding the warehouse, and the audits over its nine tables.

``refresh_warehouse`` lands the three raw feeds, then builds each clean and mart
table from the published table before it, so every layer is read back from
storage and no lineage runs from a mart to the raw scans. Each clean and mart
table is staged, its keys are checked on the staged files, and only then is it
published; the first refused table stops the run before any later table is
written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.config import FOOTAGE_SEARCH, KeywordRules
from peerlens.operators import clean, cohort, marts, quality
from peerlens.plans import inputs
from peerlens.plans.sql_parts import (
    with_relations as _with,
)
from peerlens.schemas import RAW_COMPETITOR_COLUMNS, SELF_CONTENT_COLUMNS, SELF_DAILY_COLUMNS, TABLE_KEYS
from peerlens.sources.catalog import Version, publish_table, refresh_table, stage_table
from peerlens.sources.csv import load_raw_csv

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (
    "raw.self_daily", "raw.self_content", "raw.competitor",
    "clean.self_daily", "clean.self_content", "clean.competitor",
    "mart.self_weekly", "mart.competitor_segment", "mart.strategy_comparison",
)


def staged_version(name: str, df: DataFrame, root: str | None) -> Version:
    """``df`` written as a version of table ``name``; a clean or mart table with a NULL or repeated key is refused."""
    version = stage_table(df, name, root)
    if name in TABLE_KEYS:
        quality.assert_valid_keys(name, df.sparkSession.read.parquet(version.location), TABLE_KEYS[name])
    return version


def refresh_warehouse_tables(
    spark: SparkSession,
    raw_daily: DataFrame,
    raw_content: DataFrame,
    raw_competitor: DataFrame,
    rules_table: DataFrame,
    root: str | None = None,
) -> DataFrame:
    """Rebuild all nine tables from the feeds and return ``(table_name, row_count)``.

    A rerun over the same inputs replaces every table with identical content. The rows are
    counted while they are written.
    """
    rules = KeywordRules.from_table(rules_table)
    rows: dict[str, int] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        version = staged_version(name, df, root)
        rows[name] = version.rows
        return publish_table(spark, name, version.location)

    daily = publish("raw.self_daily", raw_daily)
    content = publish("raw.self_content", raw_content)
    competitor = publish("raw.competitor", raw_competitor.select(*RAW_COMPETITOR_COLUMNS))

    clean_daily = publish("clean.self_daily", clean.clean_self_daily(daily))
    clean_content = publish("clean.self_content", clean.clean_self_content(content))
    clean_comp = publish("clean.competitor", clean.clean_competitor(competitor))

    comparable = cohort.competitor_cohort(clean_comp, rules)
    publish("mart.self_weekly", marts.self_weekly(clean_daily))
    publish("mart.competitor_segment", marts.competitor_segment(comparable))
    publish(
        "mart.strategy_comparison",
        marts.strategy_comparison(comparable, clean_content, marts.latest_subscribers(daily)),
    )
    return spark.createDataFrame([(name, rows[name]) for name in WAREHOUSE_TABLES], "table_name string, row_count bigint")


def refresh_from_csv(
    spark: SparkSession, daily_path: str, content_path: str, competitor_path: str, rules_table: DataFrame, root: str | None = None
) -> DataFrame:
    """Rebuild all nine tables from the three exported CSV feeds; returns the published comparison.

    Columns are bound by position, and a line of another width fails the run. Row counts,
    days with missing values and repeated competitor keys are logged.
    """
    daily = load_raw_csv(spark, daily_path, SELF_DAILY_COLUMNS).select(*SELF_DAILY_COLUMNS)
    content = load_raw_csv(spark, content_path, SELF_CONTENT_COLUMNS).select(*SELF_CONTENT_COLUMNS)
    counts = refresh_warehouse_tables(spark, daily, content, load_raw_csv(spark, competitor_path), rules_table, root)
    for table, rows in counts.collect():
        log.info("%s: %d rows", table, rows)
    log.info("days missing date, views or watch minutes: %d", quality.null_audit(spark.table("clean.self_daily")).first()[0])
    log.info("competitor videos landed more than once in a segment: %d", quality.duplicate_keys(spark.table("raw.competitor")).count())
    return spark.table("mart.strategy_comparison")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from the input folder and return its row-count audit."""
    return refresh_warehouse_tables(
        spark,
        inputs.raw_self_daily(spark, folder),
        inputs.raw_self_content(spark, folder),
        inputs.raw_competitor(spark, folder),
        inputs.rules_table(spark, folder),
    )


def refresh_clean_competitor(spark: SparkSession, folder: str) -> DataFrame:
    """Publish clean competitor videos as ``clean.competitor`` and read it back."""
    return refresh_table(inputs.clean_competitor_of(spark, folder), "clean.competitor")


def migrate_legacy_feed(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Move the stored competitor table ``name`` from the retired layout to the present one.

    The flag column ``has_footage`` goes, and the segment that had its name becomes
    ``footage_search``; every line and all other values stay. The old version stays published
    until the new one is complete and has as many lines, and can then be restored. A table
    in the present layout is left alone.
    """
    stored = spark.table(name)
    if "has_footage" not in stored.columns:
        return stored
    segment = F.when(F.col("strategy_segment") == "has_footage", F.lit(FOOTAGE_SEARCH)).otherwise(F.col("strategy_segment"))
    version = stage_table(stored.withColumn("strategy_segment", segment).select(*RAW_COMPETITOR_COLUMNS), name, root)
    if version.rows != stored.count():
        raise RuntimeError(f"{name} changed while it was migrated; its old version stays")
    return publish_table(spark, name, version.location)


def warehouse_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine warehouse tables as unpublished DataFrames over the inputs."""
    rules = inputs.keyword_rules(spark, folder)
    comparable = inputs.cohort_of(spark, folder, rules)
    return {
        "raw.self_daily": inputs.raw_self_daily(spark, folder),
        "raw.self_content": inputs.raw_self_content(spark, folder),
        "raw.competitor": inputs.raw_competitor(spark, folder),
        "clean.self_daily": inputs.clean_self_daily_of(spark, folder),
        "clean.self_content": inputs.clean_self_content_of(spark, folder),
        "clean.competitor": inputs.clean_competitor_of(spark, folder),
        "mart.self_weekly": marts.self_weekly(inputs.clean_self_daily_of(spark, folder)),
        "mart.competitor_segment": marts.competitor_segment(comparable),
        "mart.strategy_comparison": marts.strategy_comparison(
            comparable,
            inputs.clean_self_content_of(spark, folder),
            inputs.latest_subscribers_of(spark, folder),
        ),
    }


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each warehouse table, computed from the inputs."""
    return quality.row_counts(warehouse_views(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys of the three clean tables."""
    return quality.key_violations({
        "clean.self_daily": (inputs.clean_self_daily_of(spark, folder), TABLE_KEYS["clean.self_daily"]),
        "clean.self_content": (inputs.clean_self_content_of(spark, folder), TABLE_KEYS["clean.self_content"]),
        "clean.competitor": (inputs.clean_competitor_of(spark, folder), TABLE_KEYS["clean.competitor"]),
    })


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(video, segment) keys on more than one landed line."""
    return quality.duplicate_keys(inputs.raw_competitor(spark, folder))


def cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed feed column, the values that would fail typing."""
    return quality.cast_failures(inputs.raw_competitor(spark, folder))


def duplicate_appends(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return quality.duplicate_appends(inputs.raw_competitor(spark, folder))




# DuckDB statements of what the jobs above return, over the input tables.

_COUNTS = """
SELECT 'raw.self_daily' AS table_name, (SELECT count(*) FROM raw_self_daily) AS row_count
UNION ALL SELECT 'raw.self_content', (SELECT count(*) FROM raw_self_content)
UNION ALL SELECT 'raw.competitor', (SELECT count(*) FROM raw_competitor)
UNION ALL SELECT 'clean.self_daily', (SELECT count(*) FROM clean_daily)
UNION ALL SELECT 'clean.self_content', (SELECT count(*) FROM clean_content)
UNION ALL SELECT 'clean.competitor', (SELECT count(*) FROM clean_comp)
UNION ALL SELECT 'mart.self_weekly', (SELECT count(DISTINCT date_trunc('week', date)) FROM clean_daily)
UNION ALL SELECT 'mart.competitor_segment', (SELECT count(*) FROM segment_stats)
UNION ALL SELECT 'mart.strategy_comparison', (SELECT count(*) FROM comparison)"""

ROW_COUNTS_SQL = _with(_COUNTS, "clean_daily", "clean_content", "clean_comp", "segment_stats", "comparison")

REFRESH_WAREHOUSE_SQL = ROW_COUNTS_SQL

KEY_VIOLATIONS_SQL = _with("""
SELECT 'clean.self_daily' AS table_name, coalesce(strftime(date, '%Y-%m-%d'), '') AS key_text, count(*) AS cnt
FROM clean_daily GROUP BY date HAVING date IS NULL OR count(*) > 1
UNION ALL
SELECT 'clean.self_content', coalesce(video_id, ''), count(*) FROM clean_content
GROUP BY video_id HAVING video_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'clean.competitor', coalesce(video_id, '') || '|' || coalesce(strategy_segment, ''), count(*)
FROM clean_comp GROUP BY video_id, strategy_segment
HAVING video_id IS NULL OR strategy_segment IS NULL OR count(*) > 1""", "clean_daily", "clean_content", "clean_comp")

DUPLICATE_KEYS_SQL = """
SELECT video_id, strategy_segment, count(*) AS cnt FROM raw_competitor
WHERE video_id IS NOT NULL GROUP BY video_id, strategy_segment HAVING count(*) > 1"""

REFRESH_TABLE_SQL = _with("SELECT * FROM clean_comp", "clean_comp")

_RULES = (
    ("published_at", "NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(v AS DATE) IS NULL"),
    ("collected_at", "NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
                     "OR try_cast(v AS TIMESTAMP) IS NULL"),
    ("channel_subscriber_count", "NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL"),
    ("view_count", "NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL"),
    ("like_count", "NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL"),
    ("comment_count", "NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL"),
    ("duration", "NOT regexp_full_match(v, 'P([0-9]+W)?([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?') "
                 "OR v = 'P' OR v LIKE '%T' OR regexp_full_match(v, 'P[0-9WD]*T.*') AND NOT "
                 "regexp_full_match(v, 'P[0-9WD]*T[0-9].*')"),
)

CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE v IS NOT NULL AND v <> '') AS values_count, "
    f"count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND ({rule})) AS failures "
    f"FROM (SELECT {c} AS v FROM raw_competitor)"
    for c, rule in _RULES
)

DUPLICATE_APPENDS_SQL = """
WITH files AS (SELECT source_file, count(*) AS lines FROM raw_competitor GROUP BY source_file),
pairs AS (
  SELECT a.source_file, b.source_file AS earlier_file, a.lines
  FROM files a JOIN files b ON b.source_file < a.source_file AND b.lines = a.lines),
matched AS (
  SELECT p.source_file, p.earlier_file, p.lines, count(*) AS same
  FROM pairs p
  JOIN raw_competitor x ON x.source_file = p.source_file
  JOIN raw_competitor y ON y.source_file = p.earlier_file AND y.line_no = x.line_no
  WHERE x.video_id IS NOT DISTINCT FROM y.video_id AND x.title IS NOT DISTINCT FROM y.title
    AND x.published_at IS NOT DISTINCT FROM y.published_at AND x.channel_id IS NOT DISTINCT FROM y.channel_id
    AND x.channel_title IS NOT DISTINCT FROM y.channel_title
    AND x.channel_subscriber_count IS NOT DISTINCT FROM y.channel_subscriber_count
    AND x.view_count IS NOT DISTINCT FROM y.view_count AND x.like_count IS NOT DISTINCT FROM y.like_count
    AND x.comment_count IS NOT DISTINCT FROM y.comment_count AND x.duration IS NOT DISTINCT FROM y.duration
    AND x.strategy_segment IS NOT DISTINCT FROM y.strategy_segment
    AND x.collected_at IS NOT DISTINCT FROM y.collected_at
  GROUP BY p.source_file, p.earlier_file, p.lines)
SELECT source_file, min(earlier_file) AS earlier_file, any_value(lines) AS lines
FROM matched WHERE same = lines GROUP BY source_file"""
