"""Incremental jobs over landed files: ingestion, first-seen dedup, the segment
mart, weekly own-channel totals, the latest-snapshot merge and the feed built
from arriving stored responses.

Every job reads its landing folder as a file stream with
``trigger(availableNow=True)``: one run processes all files not yet recorded in
its checkpoint and stops, and a run that is stopped part-way resumes from the
checkpoint without losing or repeating a file. No batch scans what earlier ones
wrote: which videos have been seen is kept in the stream's own state store, running
totals are carried from batch to batch, and the snapshot rewrites only the buckets
that a batch changes.

The state store holds the first line of every video. Beyond some millions of videos,
set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which
keeps state on disk, and choose ``spark.sql.shuffle.partitions`` before the first run,
since it stays fixed for a checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.operators import clean, cohort, feed, marts
from peerlens.operators.dedup import keep_extreme
from peerlens.schemas import CLEAN_COMPETITOR_COLUMNS, FEED_COLUMNS, RAW_COMPETITOR_COLUMNS, feed_schema_ddl
from peerlens.plans import competitor as _competitor_sql
from peerlens.plans import own_channel as _own_channel_sql
from peerlens.plans import responses as _responses_sql
from peerlens.sources import responses
from peerlens.streaming import merge_table
from peerlens.streaming.batches import BATCH_COLUMN, read_batch, read_batches, run_available, write_batch
from peerlens.streaming.sources import (
    RESPONSE_SCHEMA,
    SELF_DAILY_SCHEMA,
    feed_file_stream,
    parquet_file_stream,
)

ARRIVAL = ("source_file", "line_no")
# Stored response pages lie in one folder per this many searches.
SEARCHES_PER_RANGE = 1000


def ingest_incremental(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed feed files to the raw table at ``target``.

    Each file is added exactly once across runs, stops and restarts: the file
    sink commits a batch's files together with the checkpoint's record of the
    input files. Lines are kept as landed text; repeated lines stay.
    """
    lines = feed_file_stream(spark, landing, max_files_per_trigger).select(*RAW_COMPETITOR_COLUMNS)
    run_available(lines.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target).select(*RAW_COMPETITOR_COLUMNS)


def new_first_lines(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The stream's first line of each key, in the batch that brings the key, and never again.

    The state store keeps each key's earliest line with the times of the first and the latest
    batch that had it; they are equal only in the batch that brings the key. Spark logs a
    batch's time before running it, so a batch repeated after a failure gives the same lines.
    """
    columns = [*ARRIVAL, *[c for c in lines.columns if c not in (*ARRIVAL, *keys)]]
    timed = lines.select(*keys, F.struct(*columns).alias("line"), F.current_timestamp().alias("at"))
    known = timed.groupBy(*keys).agg(F.min("line").alias("line"), F.min("at").alias("first"), F.max("at").alias("latest"))
    return known.where("first = latest").select(*keys, "line.*").select(*lines.columns)


def stream_first_seen(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each video's first landed line once, as files arrive in arrival order.

    Each batch appends the lines of videos that no earlier batch had.
    """
    lines = feed_file_stream(spark, landing, max_files_per_trigger).select(*RAW_COMPETITOR_COLUMNS)
    firsts = new_first_lines(lines.where(F.col("video_id").isNotNull()), ("video_id",))
    emit = lambda batch, batch_id: write_batch(batch, target, batch_id)
    run_available(firsts.writeStream.outputMode("update").foreachBatch(emit), checkpoint)
    out = read_batches(spark, target)
    return _empty_raw(spark) if out is None else out.select(*RAW_COMPETITOR_COLUMNS)


def stream_segment_stats(spark: SparkSession, landing: str, work: str, checkpoint: str,
                         rules: KeywordRules, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the competitor segment mart while feed files land.

    A key (video, segment) counts once, with its earliest record line (lines without an id or
    title never count). Titles are judged as lines arrive, so the state store carries the verdict
    and not the text, and only lines of segments that have a cohort rule. Each batch types the
    first lines of new keys, adds the sums and counts of the comparable ones to the totals of
    the batch before, and rewrites the mart.
    """
    totals, mart_table = f"{work}/totals", f"{work}/mart"

    def update(batch: DataFrame, batch_id: int) -> None:
        typed = clean.normalize_durations(clean.type_columns(batch))
        chosen = cohort.classify_video_type(typed).where("comparable")
        added, before = marts.segment_accumulators(chosen), read_batch(spark, totals, batch_id - 1)
        write_batch(marts.merge_accumulators(added if before is None else before.unionByName(added)), totals, batch_id)
        marts.segment_from_accumulators(read_batch(spark, totals, batch_id)).write.mode("overwrite").parquet(mart_table)

    lines = feed_file_stream(spark, landing, max_files_per_trigger).select(*RAW_COMPETITOR_COLUMNS)
    ruled = lines.where(F.col("strategy_segment").isin(*cohort.ruled_segments(rules)))
    records = clean.drop_non_records(ruled, total_label=None).withColumn("comparable", cohort.comparable_title(rules))
    firsts = new_first_lines(records.drop("title", "channel_id", "channel_title"), ("video_id", "strategy_segment"))
    run_available(firsts.writeStream.outputMode("update").foreachBatch(update), checkpoint)
    try:
        return spark.read.parquet(mart_table)
    except AnalysisException:  # no file has landed yet
        return marts.competitor_segment(cohort.competitor_cohort(clean.clean_competitor(_empty_raw(spark)), rules))


def stream_self_weekly(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain weekly own-channel totals while daily rows arrive, late ones included.

    Rows are cleaned as they arrive and summed per Monday-start week in the
    stream's state store; every batch rewrites the complete weekly table, so a
    late day updates its week rather than adding a second row for it. The state
    holds one row per week.
    """
    daily = clean.clean_self_daily(parquet_file_stream(spark, landing, SELF_DAILY_SCHEMA, max_files_per_trigger))
    weekly = marts.self_weekly(daily)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_available(weekly.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(target)


def upsert_competitor_snapshot(spark: SparkSession, landing: str, work: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, buckets: int = merge_table.BUCKETS) -> DataFrame:
    """Merge landed files into a snapshot keyed by (video, segment), newest collection winning.

    The greatest ``collected_at`` wins and equal times go to the later line in arrival order,
    so incoming lines replace stored ones at equal times and a repeated batch changes nothing.
    A batch rewrites only the buckets of the snapshot that its videos fall into.
    """
    snapshot = f"{work}/snapshot"

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = clean.typed_competitor_lines(batch.select(*RAW_COMPETITOR_COLUMNS))
        merge_table.merge_rows(snapshot, batch_id, incoming, ["video_id", "strategy_segment"], ["collected_at", *ARRIVAL], buckets)

    stream = feed_file_stream(spark, landing, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    merged = merge_table.merged_rows(spark, snapshot)
    return clean.latest_snapshot(_empty_raw(spark)) if merged is None else merged.select(*CLEAN_COMPETITOR_COLUMNS)


def stream_feed_from_responses(spark: SparkSession, search_landing: str, video_landing: str,
                               channel_landing: str, work: str, checkpoint: str, topic: tuple[str, ...],
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Build the competitor feed while stored response pages arrive.

    The three response streams are unioned with a ``kind`` tag. Each batch stores
    its pages by ranges of ``work_seq``, and recomputes the hits of every search it
    touched from all pages of that search stored so far, reading no other range; a
    search contributes once it is finished, and its rows are refreshed when more of
    its look-ups arrive. The feed is the
    newest computation of each search, reduced to the earliest hit per video.
    Identical pages stored twice count once.
    """
    pages_table, hits_table = f"{work}/pages", f"{work}/hits"

    def tagged(path: str, kind: str) -> DataFrame:
        return parquet_file_stream(spark, path, RESPONSE_SCHEMA, max_files_per_trigger).withColumn(
            "kind", F.lit(kind)
        )

    stream = tagged(search_landing, "search").unionByName(tagged(video_landing, "videos")).unionByName(
        tagged(channel_landing, "channels")
    )

    def recompute(batch: DataFrame, batch_id: int) -> None:
        ranged = batch.withColumn("searches", F.floor(F.col("work_seq") / SEARCHES_PER_RANGE))
        write_batch(ranged, pages_table, batch_id, partition_by="searches")
        # Read the stored batch back rather than the source files a second time.
        touched = read_batch(spark, pages_table, batch_id)
        ranges = [r.searches for r in touched.select("searches").distinct().collect()]
        if not ranges:
            return
        paths = [f"{pages_table}/{BATCH_COLUMN}=*/searches={r}" for r in ranges]
        stored = spark.read.option("basePath", pages_table).parquet(*paths).where(F.col(BATCH_COLUMN) <= batch_id)
        stored = stored.join(touched.select("work_seq").distinct(), "work_seq", "left_semi").drop("searches")
        by_kind = {k: stored.where(F.col("kind") == F.lit(k)).drop("kind", BATCH_COLUMN)
                   for k in ("search", "videos", "channels")}
        rows = feed.competitor_feed(
            by_kind["search"],
            responses.flatten_video_stats(by_kind["videos"]),
            responses.flatten_channel_stats(by_kind["channels"]),
            topic,
            first_seen=False,
            keep_order=True,
        )
        write_batch(rows, hits_table, batch_id)

    run_available(stream.writeStream.foreachBatch(recompute), checkpoint)
    hits = read_batches(spark, hits_table)
    if hits is None:
        return _empty_feed(spark)
    newest = hits.groupBy("work_seq").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    current = hits.join(newest, ["work_seq", BATCH_COLUMN], "left_semi")
    first = keep_extreme(current.where(F.col("video_id").isNotNull()).drop(BATCH_COLUMN),
                         ["video_id"], list(feed.HIT_ORDER))
    return first.select(*FEED_COLUMNS)


def _empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], feed_schema_ddl(tuple(RAW_COMPETITOR_COLUMNS[:-1])) + ", line_no bigint")


def _empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "video_id string, title string, published_at string, channel_id string, channel_title string, "
        "channel_subscriber_count bigint, view_count bigint, like_count bigint, comment_count bigint, "
        "duration string, strategy_segment string, collected_at string",
    )


# DuckDB statements of what each incremental job holds once every file has
# arrived: the batch result over the whole input tables.
INGEST_INCREMENTAL_SQL = "SELECT * FROM raw_competitor"
STREAM_FIRST_SEEN_SQL = _competitor_sql.DEDUP_FIRST_SEEN_SQL
STREAM_SEGMENT_STATS_SQL = _competitor_sql.COMPETITOR_SEGMENT_SQL
STREAM_SELF_WEEKLY_SQL = _own_channel_sql.SELF_WEEKLY_SQL
STREAM_FEED_FROM_RESPONSES_SQL = _responses_sql.COLLECT_COMPETITOR_FEED_SQL
UPSERT_COMPETITOR_SNAPSHOT_SQL = _competitor_sql.LATEST_SNAPSHOT_SQL
