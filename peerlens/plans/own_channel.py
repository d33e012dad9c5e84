"""Jobs over the own channel's daily and per-video exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.operators import clean, marts, quality
from peerlens.plans import inputs
from peerlens.plans.sql_parts import (
    with_relations as _with,
)


def keep_dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily export rows whose date text is shaped YYYY-MM-DD, unchanged."""
    return clean.keep_dated_rows(inputs.raw_self_daily(spark, folder))


def derive_activity_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Net subscribers and watch minutes of each dated daily row."""
    dated = clean.keep_dated_rows(inputs.raw_self_daily(spark, folder))
    return clean.derive_activity_metrics(dated).select(
        "date_raw", "subscribers_net", "watch_time_minutes"
    )


def clean_self_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per dated day."""
    return inputs.clean_self_daily_of(spark, folder)


def clean_self_content(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per own video."""
    return inputs.clean_self_content_of(spark, folder)


def self_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-start weekly totals of the own channel."""
    return marts.self_weekly(inputs.clean_self_daily_of(spark, folder))


def latest_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The own channel's latest subscriber count, zero or one row."""
    return inputs.latest_subscribers_of(spark, folder)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean daily rows missing the date, views or watch minutes."""
    return quality.null_audit(inputs.clean_self_daily_of(spark, folder))


# DuckDB statements of what the jobs above return, over the input tables.

KEEP_DATED_ROWS_SQL = _with("SELECT * FROM dated_daily", "dated_daily")

DERIVE_ACTIVITY_METRICS_SQL = _with("""
SELECT date_raw,
  CAST(nullif(subscribers_gained, '') AS BIGINT) - CAST(nullif(subscribers_lost, '') AS BIGINT) AS subscribers_net,
  round(CAST(nullif(watch_time_hours, '') AS DECIMAL(24,10)) * 60, 2)::DECIMAL(18,2) AS watch_time_minutes
FROM dated_daily""", "dated_daily")

CLEAN_SELF_DAILY_SQL = _with("SELECT * FROM clean_daily", "clean_daily")

CLEAN_SELF_CONTENT_SQL = _with("SELECT * FROM clean_content", "clean_content")

SELF_WEEKLY_SQL = _with("""
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start,
  sum(views)::BIGINT AS total_views, sum(watch_time_minutes)::DECIMAL(18,2) AS total_watch_time_minutes,
  sum(subscribers_net)::BIGINT AS total_subscribers_net, sum(engaged_views)::BIGINT AS total_engaged_views,
  sum(likes)::BIGINT AS total_likes, sum(shares)::BIGINT AS total_shares,
  sum(comments_added)::BIGINT AS total_comments
FROM clean_daily GROUP BY 1""", "clean_daily")

LATEST_SUBSCRIBERS_SQL = _with("SELECT * FROM latest_subs", "latest_subs")

NULL_AUDIT_SQL = _with("""
SELECT count(*) FILTER (WHERE date IS NULL OR views IS NULL OR watch_time_minutes IS NULL) AS null_count
FROM clean_daily""", "clean_daily")
