"""The invented worked example end to end: clean tables, marts and variations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from peerlens.config import KeywordRules
from peerlens.operators import clean, cohort, dedup, marts, quality
from tests import fixture_tables as fx


def D(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def rules(spark):
    return KeywordRules.from_table(fx.rules_table(spark))


def comparison(spark, rules, raw=None, daily=None):
    clean_rows = clean.clean_competitor(raw if raw is not None else fx.raw_competitor(spark))
    comparable = cohort.competitor_cohort(clean_rows, rules)
    content = clean.clean_self_content(fx.raw_content(spark))
    latest = marts.latest_subscribers(daily if daily is not None else fx.raw_daily(spark))
    return marts.strategy_comparison(comparable, content, latest)


def test_self_weekly(spark):
    weekly = marts.self_weekly(clean.clean_self_daily(fx.raw_daily(spark)))
    got = sorted(tuple(r) for r in weekly.collect())
    assert got == [
        (dt.date(2024, 12, 23), 30, D("104.07"), 0, 23, 3, 1, 0),
        (dt.date(2024, 12, 30), 30, D("0.01"), 5, 25, 3, 0, 1),
        (dt.date(2025, 1, 13), 5, D("15.00"), 0, 4, 0, 0, 0),
    ]


def test_strategy_comparison(spark, rules):
    got = sorted(tuple(r) for r in comparison(spark, rules).collect())
    assert got == [
        ("mainstream", "regular", D("50.00"), D("1.00"), D("0.00"), D("120.00"), 1, D("0.00"), None,
         D("50.00"), 1),
        ("mainstream", "shorts", D("4000.00"), D("40.00"), D("4.00"), D("15.00"), 2, D("5000.00"), None,
         None, None),
        ("own_strategy", "regular", D("1500.50"), D("10.00"), D("2.00"), D("330.50"), 2, D("400.50"),
         D("753.06"), D("1000.00"), 1),
        ("own_strategy", "shorts", D("300.00"), D("3.00"), D("0.00"), D("60.00"), 1, D("400.00"), None,
         D("300.00"), 1),
        ("self", "regular", D("500.00"), D("6.00"), D("2.00"), D("61.00"), 1, D("201.00"), None,
         D("500.00"), 1),
        ("self", "shorts", D("800.50"), D("8.00"), D("0.50"), D("45.00"), 2, D("201.00"), None,
         D("800.50"), 2),
    ]


def test_layer_row_counts(spark, rules):
    daily = clean.clean_self_daily(fx.raw_daily(spark))
    content = clean.clean_self_content(fx.raw_content(spark))
    comp = clean.clean_competitor(fx.raw_competitor(spark))
    assert (daily.count(), content.count(), comp.count()) == (5, 5, 11)
    assert quality.null_audit(daily).first()["null_count"] == 1
    assert quality.duplicate_keys(comp).count() == 0
    dups = [tuple(r) for r in quality.duplicate_keys(fx.raw_competitor(spark)).collect()]
    assert dups == [("v1", "own_strategy", 2)]


def test_first_seen_changes_mainstream_shorts(spark, rules):
    first = dedup.dedup_first_seen(fx.raw_competitor(spark))
    assert first.count() == 10
    rows = {(r.segment, r.video_type): r for r in comparison(spark, rules, raw=first).collect()}
    assert rows[("mainstream", "shorts")].video_count == 1
    assert rows[("mainstream", "shorts")].avg_view_count == D("7000.00")


def test_totals_line_wins_unless_dated_only(spark):
    rows = fx.raw_daily(spark).collect()
    patched = [r.asDict() for r in rows]
    for r in patched:
        if r["date_raw"] == "合計":
            r["channel_subscribers"] = "999"
    daily = spark.createDataFrame(patched, fx.raw_daily(spark).schema)
    assert marts.latest_subscribers(daily).first().own_subscribers == 999
    assert marts.latest_subscribers(daily, dated_only=True).first().own_subscribers == 201


def test_no_subscriber_count_empties_comparison(spark, rules):
    blank = fx.raw_daily(spark).withColumn("channel_subscribers", F.lit(None).cast("string"))
    assert comparison(spark, rules, daily=blank).count() == 0


@pytest.mark.parametrize("column, bad", [("collected_at", "2026-03-01 09:00"), ("published_at", "2024-02-30"),
                                         ("view_count", "1,234"), ("duration", "PT1.5S")])
def test_malformed_value_fails_full_and_narrow_reads(spark, rules, column, bad):
    raw = fx.raw_competitor(spark).withColumn(
        column, F.when(F.col("line_no") == 3, F.lit(bad)).otherwise(F.col(column)))
    with pytest.raises(Exception, match="malformed"):
        clean.clean_competitor(raw).collect()
    narrow = clean.clean_competitor(raw, keep=("video_id", "title", "strategy_segment", "duration_seconds"))
    if column != "duration":
        with pytest.raises(Exception, match="malformed"):
            narrow.collect()
    with pytest.raises(Exception, match="malformed"):
        clean.clean_competitor(raw, keep=("video_id", "title", "strategy_segment")).collect()


def test_explicit_own_subscribers_override(spark, rules):
    clean_rows = clean.clean_competitor(fx.raw_competitor(spark))
    content = clean.clean_self_content(fx.raw_content(spark))
    rows = {(r.segment, r.video_type): r for r in marts.strategy_comparison(
        cohort.competitor_cohort(clean_rows, rules), content, None, own_subscribers=402).collect()}
    assert rows[("own_strategy", "regular")].normalized_avg_view_count == D("1506.12")
    assert rows[("self", "shorts")].avg_channel_subscriber_count == D("402.00")


def test_jobs_reading_only_keys_still_fail_on_malformed_values(spark):
    from peerlens.operators import analysis

    raw = fx.raw_competitor(spark).withColumn(
        "like_count", F.when(F.col("line_no") == 5, F.lit("1,5")).otherwise(F.col("like_count")))
    with pytest.raises(Exception, match="malformed values: like_count=1,5"):
        analysis.segment_overlap(clean.clean_competitor(raw)).collect()
    with pytest.raises(Exception, match="malformed values: like_count=1,5"):
        clean.clean_competitor(raw).count()
    lenient = clean.clean_competitor(raw, on_error="null")
    assert lenient.where(F.col("video_id") == "v5").first().like_count is None
