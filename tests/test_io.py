"""Loading and exporting feed CSV, publishing catalog tables and the warehouse."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from peerlens.plans import inputs, warehouse
from peerlens.sources.catalog import refresh_table
from tests import fixture_tables as fx


def fresh(scratch, label):
    path = scratch / f"{label}-{uuid.uuid4().hex}"
    return str(path)


def write_text(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_refresh_table_replaces_and_survives_a_failing_query(spark, small_folder):
    first = refresh_table(inputs.clean_competitor_of(spark, small_folder), "clean.competitor_check")
    n = first.count()
    again = refresh_table(inputs.clean_competitor_of(spark, small_folder), "clean.competitor_check")
    assert again.count() == n
    bad = inputs.raw_competitor(spark, small_folder).select(
        F.raise_error(F.lit("boom")).cast("string").alias("video_id"))
    with pytest.raises(Exception):
        refresh_table(bad, "clean.competitor_check")
    assert spark.table("clean.competitor_check").count() == n


def test_warehouse_rerun_is_identical_and_repeated_keys_are_refused(spark, small_folder):
    first = sorted((tuple(r) for r in warehouse.refresh_warehouse(spark, small_folder).collect()), key=str)
    snapshot = sorted((tuple(r) for r in spark.table("mart.strategy_comparison").collect()), key=str)
    second = sorted((tuple(r) for r in warehouse.refresh_warehouse(spark, small_folder).collect()), key=str)
    assert first == second
    assert sorted((tuple(r) for r in spark.table("mart.strategy_comparison").collect()), key=str) == snapshot

    daily = fx.raw_daily(spark)
    repeated = daily.unionByName(daily.where(F.col("date_raw") == "2024-12-28"))
    with pytest.raises(ValueError, match="clean.self_daily"):
        warehouse.refresh_warehouse_tables(spark, repeated, fx.raw_content(spark), fx.raw_competitor(spark),
                                           fx.rules_table(spark))
    # The refused table and every later one keep their earlier content.
    assert sorted((tuple(r) for r in spark.table("mart.strategy_comparison").collect()), key=str) == snapshot
