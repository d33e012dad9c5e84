"""A table that takes in changed rows by rewriting only the buckets they fall into.

Rows are spread over buckets by a hash of their key. Every change writes the buckets it
touches as a new version, then a short list that names the version holding each bucket.
The list is written last: readers take the newest one, so they see a change in full or not
at all, and a change that is repeated after a failure replaces its own earlier attempt.

    {root}/rows/batch_id=7/bucket=12/...   the rows of bucket 12 since change 7
    {root}/changes/batch_id=7/...          what change 7 brought
    {root}/buckets/batch_id=7/...          (bucket, held_by) for all buckets after change 7

Versions that no list in use names any more are left for a retention job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.operators.dedup import keep_extreme
from peerlens.streaming.batches import read_batch, read_batches, write_batch

BUCKETS = 256


def _held(buckets: DataFrame | None) -> dict[int, int | None]:
    """The version that holds each bucket; one short row per bucket."""
    return {} if buckets is None else {r.bucket: r.held_by for r in buckets.select("bucket", "held_by").collect()}


def _rows(spark: SparkSession, root: str, held: dict[int, int | None]) -> DataFrame | None:
    paths = [f"{root}/rows/batch_id={version}/bucket={bucket}" for bucket, version in held.items() if version is not None]
    return spark.read.parquet(*paths) if paths else None


def merge_rows(root: str, version: int, rows: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int = BUCKETS) -> None:
    """Merge ``rows`` into the table at ``root`` as change ``version``; versions count up from 0.

    Of the stored and the new rows of a key, the one greatest by ``order`` stays. The number
    of ``buckets`` is settled by the first change.
    """
    spark = rows.sparkSession
    held = _held(read_batch(spark, f"{root}/buckets", version - 1)) or dict.fromkeys(range(buckets))
    # Rows of a bucket meet in one task and one file; the shuffle serves the per-key choice as well.
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(held))).cast("int")
    by_bucket = lambda df: df.withColumn("bucket", bucket).repartition("bucket")
    newest = keep_extreme(rows, keys, order, latest=True)
    write_batch(newest.withColumn("bucket", bucket), f"{root}/changes", version)
    changes = read_batch(spark, f"{root}/changes", version)
    touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
    if touched:
        stored = _rows(spark, root, {b: held[b] for b in touched})
        changed = changes.select(*rows.columns)
        merged = changed if stored is None else stored.select(*rows.columns).unionByName(changed)
        merged = keep_extreme(by_bucket(merged), ["bucket", *keys], order, latest=True)
        write_batch(merged, f"{root}/rows", version, partition_by="bucket")
    listed = [(b, version if b in touched else v) for b, v in held.items()]
    write_batch(spark.createDataFrame(listed, "bucket int, held_by int").coalesce(1), f"{root}/buckets", version)


def merged_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's current rows; None if nothing has been merged yet."""
    lists = read_batches(spark, f"{root}/buckets")
    if lists is None:
        return None
    newest = lists.agg(F.max("batch_id")).first()[0]
    return _rows(spark, root, _held(read_batch(spark, f"{root}/buckets", newest)))
