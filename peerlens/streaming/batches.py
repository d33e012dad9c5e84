"""Per-batch output folders that make ``foreachBatch`` sinks idempotent.

A micro-batch that is replayed after a failure gets the same batch id, so each
batch writes its output to ``{table}/batch_id={id}`` in overwrite mode: a replay
replaces its own earlier attempt and never duplicates rows. Readers take the
whole folder, or only the batches before the current one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.sources.storage import many_small_folders

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}", partitionBy=partition_by)


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """One batch of ``table``, found without listing the others; None if it was not written."""
    try:
        return spark.read.parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def read_batches(spark: SparkSession, table: str, before: int | None = None,
                 upto: int | None = None) -> DataFrame | None:
    """All batches of ``table`` (optionally those below ``before`` or up to ``upto``),
    with their ``batch_id``; None when nothing has been written yet."""
    try:
        df = spark.read.parquet(table)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    if BATCH_COLUMN not in df.columns:
        return None
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(before))
    if upto is not None:
        df = df.where(F.col(BATCH_COLUMN) <= F.lit(upto))
    return df


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.

    The checkpoint records which input files each batch took and which batches
    committed, so a stopped run resumes without losing or repeating a file.
    """
    with many_small_folders(SparkSession.active()):  # file sources list with the session's present settings
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
