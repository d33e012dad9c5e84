"""Shared steps of the jobs: reading the inputs and building the common stages.

Each job takes a Spark session and the folder holding the input tables, and
returns a DataFrame whose plan starts at the Parquet scans, so Catalyst prunes
columns and pushes filters through the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.operators.clean import (
    ARRIVAL_ORDER,
    clean_competitor,
    clean_self_content,
    clean_self_daily,
    typed_competitor_lines,
)
from peerlens.operators.cohort import classify_video_type, comparable_title, competitor_cohort, ruled_segments
from peerlens.operators.dedup import dedup_per_segment
from peerlens.operators.marts import latest_subscribers
from peerlens.sources.tables import read_input


def rules_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "keyword_rules")


def keyword_rules(spark: SparkSession, folder: str) -> KeywordRules:
    return KeywordRules.from_table(rules_table(spark, folder))


def raw_competitor(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "raw_competitor")


def raw_self_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "raw_self_daily")


def raw_self_content(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "raw_self_content")


def search_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "search_responses")


def video_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "video_responses")


def channel_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "channel_responses")


def clean_competitor_of(spark: SparkSession, folder: str) -> DataFrame:
    return clean_competitor(raw_competitor(spark, folder))


def channel_sizes_of(spark: SparkSession, folder: str) -> DataFrame:
    """Clean competitor videos with only their segment and channel size."""
    return clean_competitor(raw_competitor(spark, folder), keep=("video_id", "strategy_segment", "channel_subscriber_count"))


def ruled_lines(spark: SparkSession, folder: str, rules: KeywordRules) -> DataFrame:
    """Landed lines of the segments that have a cohort rule.

    The landed text is tested, before any cleaning, so that the test reaches the scan.
    """
    return raw_competitor(spark, folder).where(F.col("strategy_segment").isin(*ruled_segments(rules)))


def cohort_of(spark: SparkSession, folder: str, rules: KeywordRules | None = None) -> DataFrame:
    rules = rules or keyword_rules(spark, folder)
    return competitor_cohort(clean_competitor(ruled_lines(spark, folder, rules)), rules)


# Clean columns that jobs over single cohort videos read.
MART_COLUMNS = (
    "video_id", "title", "published_at", "channel_id", "channel_subscriber_count", "view_count",
    "like_count", "comment_count", "duration_seconds", "strategy_segment",
)


def mart_cohort_of(spark: SparkSession, folder: str, rules: KeywordRules | None = None) -> DataFrame:
    """The cohort with only the columns the marts read, so the dedup shuffle is narrower."""
    rules = rules or keyword_rules(spark, folder)
    narrow = clean_competitor(ruled_lines(spark, folder, rules), keep=MART_COLUMNS)
    return competitor_cohort(narrow, rules)


# What the segment marts and the comparison measure.
MEASURES = (
    "video_id", "channel_subscriber_count", "view_count", "like_count", "comment_count", "duration_seconds", "strategy_segment",
)


def cohort_measures_of(spark: SparkSession, folder: str, rules: KeywordRules | None = None) -> DataFrame:
    """The measures of the cohort's videos.

    Every line's title is judged before the dedup, which then carries the verdict and not the title.
    """
    rules = rules or keyword_rules(spark, folder)
    lines = typed_competitor_lines(ruled_lines(spark, folder, rules), keep=(*MEASURES, "title"))
    judged = lines.select(*MEASURES, *ARRIVAL_ORDER, comparable_title(rules).alias("comparable"))
    return classify_video_type(dedup_per_segment(judged, ARRIVAL_ORDER).where("comparable").select(*MEASURES))


def clean_self_daily_of(spark: SparkSession, folder: str) -> DataFrame:
    return clean_self_daily(raw_self_daily(spark, folder))


def clean_self_content_of(spark: SparkSession, folder: str) -> DataFrame:
    return clean_self_content(raw_self_content(spark, folder))


def latest_subscribers_of(spark: SparkSession, folder: str) -> DataFrame:
    return latest_subscribers(raw_self_daily(spark, folder))
