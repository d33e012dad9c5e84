"""Generated cases, checked in bulk: each example is a whole DataFrame of cases."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peerlens.functions import exact_mean, iso_duration_seconds

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_away(q: Fraction) -> Decimal:
    d = Decimal(q.numerator) / Decimal(q.denominator)
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@SLOW
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=30),
                min_size=1, max_size=40))
def test_exact_mean_equals_fraction_rounding(spark, groups):
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, x bigint")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    for g, values in enumerate(groups):
        present = [v for v in values if v is not None]
        if not present:
            assert got[g] is None
            continue
        q = Fraction(sum(present), len(present))
        # Half away from zero: round the magnitude half up, then restore the sign.
        expected = half_away(abs(q)) * (1 if q >= 0 else -1)
        assert got[g] == expected, (g, present)


parts = st.tuples(*[st.one_of(st.none(), st.integers(0, 999)) for _ in range(5)])


@SLOW
@given(st.lists(parts, min_size=1, max_size=60))
def test_duration_text_round_trip(spark, cases):
    texts, expected = [], []
    for w, d, h, m, s in cases:
        date_part = "".join(f"{n}{u}" for n, u in ((w, "W"), (d, "D")) if n is not None)
        time_part = "".join(f"{n}{u}" for n, u in ((h, "H"), (m, "M"), (s, "S")) if n is not None)
        if not date_part and not time_part:
            date_part = "0D"
        text = "P" + date_part + (f"T{time_part}" if time_part else "")
        texts.append((text,))
        expected.append(sum((n or 0) * k for n, k in zip((w, d, h, m, s), (604800, 86400, 3600, 60, 1))))
    df = spark.createDataFrame(texts, "d string")
    got = [r.s for r in df.select(iso_duration_seconds("d").alias("s")).collect()]
    assert got == expected
