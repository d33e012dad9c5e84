"""Adding newly landed competitor lines to a finished warehouse.

Only the new lines are typed. The clean table takes their videos where it has none, or where
a line that landed late comes before the one it holds; its other rows are carried over as
they are. The competitor marts are then recomputed from the clean table. All changed tables
are staged and their keys checked before the first is published. The raw lines are added
last: they record what has landed, so a run that stopped half-way is completed by the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.functions.typing import blank_to_null
from peerlens.operators import clean, cohort, dedup, feed, marts
from peerlens.plans import inputs, warehouse
from peerlens.schemas import ARRIVAL_COLUMNS, CLEAN_COMPETITOR_COLUMNS, RAW_COMPETITOR_COLUMNS, TABLE_KEYS
from peerlens.sources import responses
from peerlens.sources.catalog import publish_table, stage_table

KEY = TABLE_KEYS["clean.competitor"]
CHANGES = (
    "video_count", "avg_view_count", "normalized_avg_view_count", "similar_scale_avg_view_count", "similar_scale_video_count",
)


def _position(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL_COLUMNS])


def winning_rows(raw: DataFrame, new: DataFrame) -> DataFrame:
    """Clean rows of the new lines that precede every landed line of their video and segment."""
    firsts = dedup.dedup_per_segment(clean.typed_competitor_lines(new))
    # Positions come from the raw text: no landed line is typed again.
    landed = clean.drop_non_records(raw, total_label=None).select("video_id", blank_to_null("strategy_segment").alias("strategy_segment"), *ARRIVAL_COLUMNS)
    held = landed.join(firsts.select(*KEY), list(KEY), "left_semi").groupBy(*KEY).agg(F.min(_position()).alias("held"))
    return firsts.join(held, list(KEY), "left").where(F.col("held").isNull() | (_position() < F.col("held"))).select(*CLEAN_COMPETITOR_COLUMNS)


def land_competitor_lines(spark: SparkSession, lines: DataFrame, rules: KeywordRules, root: str | None = None) -> int:
    """Bring all nine tables to what a full rebuild over old and new lines gives; returns the number of lines added.

    ``lines`` has the raw table's columns. Lines that have landed before, by file and line number, are left out.
    """
    raw = spark.table("raw.competitor")
    unseen = lines.select(*RAW_COMPETITOR_COLUMNS).join(raw.select(*ARRIVAL_COLUMNS), list(ARRIVAL_COLUMNS), "left_anti")
    added = stage_table(unseen.select(*RAW_COMPETITOR_COLUMNS), "raw.competitor", root)
    if not added.rows:
        return 0
    new = spark.read.parquet(added.location)
    winners = spark.read.parquet(stage_table(winning_rows(raw, new), "clean.competitor", root).location)
    kept = spark.table("clean.competitor").join(winners.select(*KEY), list(KEY), "left_anti").select(*CLEAN_COMPETITOR_COLUMNS)
    staged = {"clean.competitor": warehouse.staged_version("clean.competitor", kept.unionByName(winners), root)}
    comparable = cohort.competitor_cohort(spark.read.parquet(staged["clean.competitor"].location), rules)
    changed = {
        "mart.competitor_segment": marts.competitor_segment(comparable),
        "mart.strategy_comparison": marts.strategy_comparison(comparable, spark.table("clean.self_content"), marts.latest_subscribers(spark.table("raw.self_daily"))),
    }
    staged |= {name: warehouse.staged_version(name, df, root) for name, df in changed.items()}
    for name, version in staged.items():
        publish_table(spark, name, version.location)
    new.write.insertInto("raw.competitor")
    return added.rows


def collection_lines(spark: SparkSession, folder: str, rules: KeywordRules, collection: str) -> DataFrame:
    """The feed built from stored responses as raw lines that sort after all landed ones.

    Each search is a file, named after the last file that landed before the collection, so
    the same collection gets the same names when it is built again.
    """
    mark = f".{collection}-"
    earlier = F.max(F.when(F.col("source_file").contains(mark), F.substring_index("source_file", mark, 1)))
    last = spark.table("raw.competitor").agg(F.coalesce(earlier, F.max("source_file"), F.lit(""))).first()[0]
    rows = feed.competitor_feed(
        inputs.search_pages(spark, folder), responses.flatten_video_stats(inputs.video_pages(spark, folder)),
        responses.flatten_channel_stats(inputs.channel_pages(spark, folder)), rules.topic, keep_order=True,
    )
    return feed.feed_as_text(rows).select(
        "*", F.concat(F.lit(last + mark), F.lpad(F.col("work_seq").cast("string"), 19, "0")).alias("source_file"),
        (F.col("page_no").cast("bigint") * 1_000_000 + F.col("item_pos")).alias("line_no"),
    ).select(*RAW_COMPETITOR_COLUMNS)


def add_stored_collection(spark: SparkSession, folder: str, collection: str = "responses") -> DataFrame:
    """Build the warehouse, add the collection of the stored responses, and compare the comparison before and after."""
    warehouse.refresh_warehouse(spark, folder)
    rules = inputs.keyword_rules(spark, folder)
    comparison = lambda: spark.table("mart.strategy_comparison").select("segment", "video_type", *CHANGES)
    # At most one row for each segment and video type.
    before = spark.createDataFrame(comparison().collect(), comparison().schema)
    land_competitor_lines(spark, collection_lines(spark, folder, rules, collection), rules)
    before = reduce(lambda df, c: df.withColumnRenamed(c, f"previous_{c}"), CHANGES, before)
    pairs = [name for c in CHANGES for name in (f"previous_{c}", c)]
    return before.join(comparison(), ["segment", "video_type"], "full").select("segment", "video_type", *pairs)
