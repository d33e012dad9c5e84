"""Lines added to a finished warehouse give the tables of a full rebuild. All rows are made up."""

import uuid

import pytest
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.plans import landings, warehouse
from peerlens.sources import catalog
from tests import fixture_tables as fx


def contents(spark):
    return {name: sorted(map(str, spark.table(name).collect())) for name in warehouse.WAREHOUSE_TABLES}


def rebuild(spark, raw, root):
    counts = warehouse.refresh_warehouse_tables(spark, fx.raw_daily(spark), fx.raw_content(spark), raw, fx.rules_table(spark), root)
    return {r.table_name: r.row_count for r in counts.collect()}


@pytest.fixture()
def root(scratch):
    return str(scratch / f"warehouse-{uuid.uuid4().hex}")


@pytest.fixture()
def lines(spark):
    """Old lines, and new ones: a new video, other values of a stored one, and a file that should have come first."""
    old = fx.raw_competitor(spark)
    changed = old.where("video_id in ('v1', 'v6')").withColumn("view_count", F.lit("5"))
    later = changed.withColumn("source_file", F.lit("feed-001.csv"))
    late = changed.where("strategy_segment = 'own_strategy'").withColumn("source_file", F.lit("feed-!.csv"))
    other = old.where("video_id = 'v3'").withColumn("video_id", F.lit("w1")).withColumn("source_file", F.lit("feed-001.csv"))
    return old, later.union(late).union(other.withColumn("line_no", F.lit(99).cast("bigint")))


def test_same_tables_as_a_full_rebuild_and_no_line_twice(spark, root, lines):
    old, new = lines
    counts = rebuild(spark, old.union(new), root)
    expected = contents(spark)
    assert counts == {name: len(rows) for name, rows in expected.items()}
    rebuild(spark, old, root)
    rules = KeywordRules.from_table(fx.rules_table(spark))
    assert contents(spark) != expected
    assert landings.land_competitor_lines(spark, new, rules, root) == new.count()
    assert contents(spark) == expected
    assert landings.land_competitor_lines(spark, new, rules, root) == 0
    assert contents(spark) == expected


def test_old_lines_are_not_typed_again(spark, root, lines):
    old, new = lines
    rebuild(spark, old, root)
    unreadable = old.where("video_id = 'v1'").withColumn("view_count", F.lit("many")).withColumn("source_file", F.lit("feed-000.csv~"))
    unreadable.write.insertInto("raw.competitor")
    rules = KeywordRules.from_table(fx.rules_table(spark))
    assert landings.land_competitor_lines(spark, new, rules, root) == new.count()
    with pytest.raises(Exception, match="malformed"):
        landings.land_competitor_lines(spark, unreadable.withColumn("line_no", F.col("line_no") + 100), rules, root)


def test_refused_lines_change_nothing(spark, root, lines):
    old, new = lines
    rebuild(spark, old, root)
    before = contents(spark)
    with pytest.raises(ValueError, match="NULL or repeated"):
        landings.land_competitor_lines(spark, new.withColumn("strategy_segment", F.lit("")), KeywordRules.from_table(fx.rules_table(spark)), root)
    assert contents(spark) == before


def test_stored_collection_changes_the_comparison(spark, small_folder):
    rows = landings.add_stored_collection(spark, small_folder)
    first = sorted(map(str, rows.collect()))
    assert rows.where("segment = 'self'").count() > 0
    stored, rules = contents(spark), KeywordRules.from_table(spark.read.parquet(f"{small_folder}/keyword_rules.parquet"))
    assert landings.land_competitor_lines(spark, landings.collection_lines(spark, small_folder, rules, "responses"), rules) == 0
    old = spark.read.parquet(f"{small_folder}/raw_competitor.parquet")
    new = spark.table("raw.competitor").join(old, ["source_file", "line_no"], "left_anti")
    assert new.count() > 0 and new.agg(F.min("source_file")).first()[0] > old.agg(F.max("source_file")).first()[0]
    read = lambda name: spark.read.parquet(f"{small_folder}/{name}.parquet")
    everything = spark.createDataFrame(spark.table("raw.competitor").collect(), spark.table("raw.competitor").schema)
    warehouse.refresh_warehouse_tables(spark, read("raw_self_daily"), read("raw_self_content"), everything, read("keyword_rules"))
    assert contents(spark) == stored and len(first) == rows.count()


def test_versions_of_a_table_with_other_columns(spark, root, monkeypatch):
    name = "raw.versions_check"
    catalog.refresh_table(spark.range(3), name, root)
    two = spark.range(5).withColumn("extra", F.lit("it's"))
    sql = spark.sql

    def fail_last_rename(text, *rest, **named):
        if "__new` RENAME" in text:
            raise RuntimeError("stopped")
        return sql(text, *rest, **named)

    monkeypatch.setattr(spark, "sql", fail_last_rename)
    with pytest.raises(RuntimeError, match="stopped"):
        catalog.refresh_table(two, name, root)
    monkeypatch.undo()
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 3
    catalog.refresh_table(two, name, root)
    assert spark.table(name).columns == ["id", "extra"] and spark.table(name).count() == 5
    assert catalog.restore_previous(spark, name).count() == 3
    assert catalog.restore_previous(spark, name).count() == 5
    assert spark.read.parquet(catalog.forget_previous(spark, name)).count() == 3
    with pytest.raises(ValueError, match="no earlier version"):
        catalog.restore_previous(spark, name)


def test_legacy_feed_moves_to_the_present_layout(spark, root):
    raw = fx.raw_competitor(spark).withColumn("title", F.when(F.col("video_id") == "v2", F.lit(" ")).otherwise(F.col("title")))
    old_name = F.when(F.col("strategy_segment") == "footage_search", F.lit("has_footage")).otherwise(F.col("strategy_segment"))
    legacy = raw.select(*raw.columns[:11], F.lit("x").alias("has_footage"), *raw.columns[11:]).withColumn("strategy_segment", old_name)
    catalog.refresh_table(legacy, "raw.legacy_check", root)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(warehouse.migrate_legacy_feed(spark, "raw.legacy_check", root)) == rows(raw)
    assert rows(warehouse.migrate_legacy_feed(spark, "raw.legacy_check", root)) == rows(raw)
    assert rows(catalog.restore_previous(spark, "raw.legacy_check")) == rows(legacy)
