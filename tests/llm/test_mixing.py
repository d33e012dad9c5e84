"""Targets against a loop that fills sources one by one, and copies against the targets."""

import math
import random

import pytest

from peerlens.llm import mixing


def expected_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full) or 1
        over = {s for s in sizes if s not in full and weight[s] * left / open_ > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * left / open_ for s in sizes}
        full |= over


def test_targets_and_copies(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "é", "Z", None, "tiny"][: 5 + (i % 40 == 0)]), " ".join("w" * rng.randint(1, 50))) for i in range(900)]
    rows += [(2000, "empty", None), (2001, "empty", " \n"), (2002, "a", "x " * 3000), (2003, "a", "x " * 3000), (2003, "a", "x " * 3000)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, source string, text string, size string")
    got = mixing.mix(df).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 3 and (r["size"] or r.copies == 0)
    targets = expected_targets(sizes, mixing.SOURCE_WEIGHTS, 3)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 5
    again = mixing.mix(df.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_common_lengths_are_split(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 50)
    df = spark.range(3000).selectExpr("id doc_id", "if(id < 2000, 'a', 'b') source", "'one two three' text")
    taken = mixing.mix(df).groupBy("source").agg({"copies": "sum", "target": "max"}).collect()
    for r in taken:
        assert abs(3 * r["sum(copies)"] / r["max(target)"] - 1) < 0.02


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id bigint, source string, text string")).count() == 0


def test_duals_solve_the_token_constraints(spark):
    rng = random.Random(5)
    sources = []
    for name, share in (("shrinks", 0.3), ("nearly none", 0.0001), ("same", 1.0), ("grows", 1.7), ("nearly full", 2.999), ("full", 3.0)):
        lengths = [(size, rng.randint(1, 90)) for size in [90_000, 20_000, *sorted(rng.sample(range(1, 900), 300), reverse=True), 0]]
        total = sum(size * docs for size, docs in lengths)
        sources.append((name, total, total * share, lengths))
    sources.append(("no words", 0, 0.0, [(0, 7)]))
    kind = "source string, source_size bigint, target double, lengths array<struct<size:bigint,docs:bigint>>"
    for r in mixing.balancing_duals(spark.createDataFrame(sources, kind)).collect():
        rate = {size: math.exp(min(r.dual * size, math.log(3))) for size, _ in r.lengths}
        assert sum(size * docs * rate[size] for size, docs in r.lengths) == pytest.approx(r.target, rel=1e-6), r.source
        if r.source in ("shrinks", "grows"):
            assert len({round(x, 6) for x in rate.values()}) > 10


def test_rates_follow_the_length_of_documents(spark):
    """A source that shrinks keeps short documents, one that grows repeats long ones."""
    texts = [(i, source, "w " * size) for i, (source, size) in enumerate([(s, n) for s in "abc" for n in range(1, 301)])]
    rows = mixing.mix(spark.createDataFrame(texts, "doc_id bigint, source string, text string")).collect()
    used = lambda source, long: sum(r.copies for r in rows if r.source == source and (r["size"] > 150) == long)
    assert used("a", True) > used("a", False) >= 150
    assert used("c", True) < used("c", False) <= 150
