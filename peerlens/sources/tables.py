"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "raw_competitor", "search_responses", "video_responses", "channel_responses",
    "raw_self_daily", "raw_self_content", "keyword_rules",
)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
