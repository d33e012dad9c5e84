"""Column helpers: exact means and ratios, strict typing, durations, keywords."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from peerlens.functions import (
    contains_any,
    contains_none,
    exact_mean,
    exact_ratio,
    iso_duration_seconds,
    scaled_units,
    to_iso_date,
    to_long,
    to_month_day_year,
)
from peerlens.operators.marts import normalized_views


def mean_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    return df.agg(exact_mean("x").alias("m")).first().m


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1] * 199 + [2], "1.01"),
        ([1] + [0] * 200, "0.00"),
        ([201, 200], "200.50"),
        ([1, 2, None], "1.50"),
        ([2, 1, 0], "1.00"),
        ([-1, -2], "-1.50"),
        ([10**14, 10**14, 10**14 + 1], "100000000000000.33"),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, values, expected):
    assert mean_of(spark, values) == Decimal(expected)


def test_exact_mean_of_only_nulls_is_null(spark):
    assert mean_of(spark, [None, None]) is None


def test_exact_mean_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    groups = []
    for g in range(300):
        n = rng.randint(1, 400)
        groups += [(g, rng.randint(0, 5000)) for _ in range(n)]
    df = spark.createDataFrame(groups, "g int, x bigint")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    sums: dict[int, list[int]] = {}
    for g, x in groups:
        sums.setdefault(g, []).append(x)
    for g, xs in sums.items():
        s, n = sum(xs), len(xs)
        assert got[g] == Decimal((200 * s + n) // (2 * n)) / 100


@pytest.mark.parametrize(
    "views, subscribers, own, expected",
    [("39789.95", "24978.00", 201, "320.19"), ("22821.44", "14357.91", 201, "319.48")],
)
def test_published_normalization(spark, views, subscribers, own, expected):
    df = spark.createDataFrame([(Decimal(views), Decimal(subscribers), own, "regular")],
                               "v decimal(18,2), s decimal(18,2), o bigint, t string")
    got = df.select(normalized_views(F.col("v"), F.col("s"), F.col("o"), F.col("t")).alias("n")).first().n
    assert got == Decimal(expected)


def test_normalization_is_null_for_shorts_and_zero_divisor(spark):
    df = spark.createDataFrame([(Decimal("50.00"), Decimal("0.00"), 201, "regular"),
                                (Decimal("50.00"), Decimal("10.00"), 201, "shorts")],
                               "v decimal(18,2), s decimal(18,2), o bigint, t string")
    got = [r.n for r in df.select(normalized_views(F.col("v"), F.col("s"), F.col("o"), F.col("t")).alias("n")).collect()]
    assert got == [None, None]


@pytest.mark.parametrize("a, b, expected", [("3891.39", "896.19", "4.3"), ("2583.88", "896.19", "2.9")])
def test_lift_ratio_one_place(spark, a, b, expected):
    df = spark.createDataFrame([(Decimal(a), Decimal(b))], "a decimal(18,2), b decimal(18,2)")
    got = df.select(exact_ratio(scaled_units(F.col("a")), scaled_units(F.col("b")), 1).alias("r")).first().r
    assert got == Decimal(expected)


@pytest.mark.parametrize(
    "text, seconds",
    [("PT8M38S", 518), ("PT15M33S", 933), ("P1DT2H", 93600), ("P1W", 604800), ("P0D", 0),
     ("PT10M1S", 601), ("PT45S", 45), ("PT1H2M3S", 3723), (None, None), ("", None)],
)
def test_iso_durations(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(iso_duration_seconds("d").alias("s")).first().s == seconds


@pytest.mark.parametrize("text", ["P1Y", "PT1.5S", "P", "PT", "P1DT", "10M", " PT1S", "PT1S\n"])
def test_malformed_durations_fail_or_become_null(spark, text):
    df = spark.createDataFrame([(text,)], "d string")
    with pytest.raises(Exception, match="malformed duration"):
        df.select(iso_duration_seconds("d")).collect()
    assert df.select(iso_duration_seconds("d", on_error="null").alias("s")).first().s is None


@pytest.mark.parametrize("text", ["1,234", " 12", "12 ", "1.5", "99999999999999999999", "x"])
def test_malformed_integers_fail(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(Exception, match="malformed"):
        df.select(to_long("v")).collect()
    assert df.select(to_long("v", on_error="null").alias("n")).first().n is None


def test_integers_accept_sign_and_blank(spark):
    df = spark.createDataFrame([("-5",), ("",), (None,), ("2147483648",)], "v string")
    assert [r.n for r in df.select(to_long("v").alias("n")).collect()] == [-5, None, None, 2147483648]


@pytest.mark.parametrize("text", ["2024-02-30", "2024-1-05", "2024-01-05 ", "20240105"])
def test_impossible_or_misshaped_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(Exception, match="malformed"):
        df.select(to_iso_date("v")).collect()


def test_month_day_year_dates(spark):
    import datetime as dt

    df = spark.createDataFrame([("Sep 4, 2024",), ("Oct 14, 2024",), ("Jan 02, 2025",), (None,)], "v string")
    got = [r.d for r in df.select(to_month_day_year("v").alias("d")).collect()]
    assert got == [dt.date(2024, 9, 4), dt.date(2024, 10, 14), dt.date(2025, 1, 2), None]


def test_keyword_matching_is_literal_and_case_folded(spark):
    df = spark.createDataFrame([("Orbit on iPad",), ("100% aim_bot",), ("ＰＡＤ play",), (None,)], "t string")
    hits = [r.h for r in df.select(contains_any("t", ["PAD", "%", "m_b"]).alias("h")).collect()]
    assert hits == [True, True, False, None]
    kept = [r.k for r in df.select(contains_none("t", ["pad"]).alias("k")).collect()]
    assert kept == [False, True, True, True]
    exact = [r.h for r in df.select(contains_any("t", ["orbit"], ignore_case=False).alias("h")).collect()]
    assert exact == [False, False, False, None]
    assert [r.h for r in df.select(contains_any("t", []).alias("h")).collect()] == [False] * 4


def test_keyword_rules_trim_and_skip_blanks():
    from peerlens.config import KeywordRules

    rules = KeywordRules.from_rows([
        (3, "skill", None, "AIM"), (1, "skill", None, " aim"), (2, "genre", None, "ハイライト　"),
        (4, "exclude", None, "   "), (5, "attribute", "own_strategy", "fast "),
        (6, "period", "active", "2024-07-01/2026-02-28"),
    ])
    assert rules.skill == ("aim", "AIM")
    assert rules.genre == ("ハイライト",)
    assert rules.exclude == ()
    assert rules.attributes == {"own_strategy": ("fast",)}
    assert rules.periods[0].name == "active" and str(rules.periods[0].end) == "2026-02-28"
