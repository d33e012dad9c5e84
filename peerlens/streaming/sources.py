"""Streaming reads of landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlens.schemas import FEED_COLUMNS, SELF_DAILY_COLUMNS, feed_schema_ddl
from peerlens.sources.csv import READ_OPTIONS, landing_file
from peerlens.sources.storage import many_small_folders

# Landed stream files carry each line's number after the feed columns, since a
# stream cannot number lines itself; the file's name is its folder.
STREAM_FEED_SCHEMA = feed_schema_ddl(FEED_COLUMNS) + ", `line_no` bigint"
RESPONSE_SCHEMA = (
    "work_key string, work_seq bigint, page_no int, strategy_segment string, collected_at string, body string"
)
# Spark skips files this much older than the newest one it has read. A file may land at
# any age, so the limit lies beyond any real delay.
MAX_FILE_AGE = "36500d"
SELF_DAILY_SCHEMA = feed_schema_ddl(SELF_DAILY_COLUMNS)


def feed_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed CSV files as a stream, oldest file first.

    Files live in ``source_file=`` folders, so each line carries its landing
    file's name, and hold the 12 feed columns and the line number.
    """
    reader = spark.readStream.schema(STREAM_FEED_SCHEMA).options(**READ_OPTIONS, recursiveFileLookup="true", maxFileAge=MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    with many_small_folders(spark):
        return reader.csv(landing).withColumn("source_file", landing_file())


def parquet_file_stream(spark: SparkSession, landing: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files with the given schema as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)
