"""Hard negatives against a plain comparison of all rows, in whole numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlens.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, `rank` int"


def brute_force(rows, is_anchor):
    """The same choice from plain Python integers."""
    found, rows = [], sorted(rows)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, vector, label in rows:
        if not is_anchor(anchor):
            continue
        others = sorted((-score(vector, v), i, l) for i, v, l in rows if i != anchor)
        for top, positive, _ in [row for row in others if row[2] == label][: mining.POSITIVES]:
            near = [(i, -s) for s, i, l in others if l != label and 30 * -top <= 100 * -s <= 90 * -top]
            found += [(anchor, positive, rank + 1, i, -top, s) for rank, (i, s) in enumerate(near[: mining.NEGATIVES])]
    return sorted(found)


def test_exact_products_of_long_vectors():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(2**20), 2**20, (40, 50)), rng.integers(-(2**20), 2**20, (30, 50))
    primes = mining.moduli(50, 50 * 2**40)
    assert (mining.products(mining.remainders(left, primes), mining.remainders(right, primes), primes) == left @ right.T).all()
    assert len(primes) > 4 and 50 * (max(primes) // 2) ** 2 < 2**24
    with pytest.raises(ValueError):
        mining.moduli(2**23, 2**40)


def test_same_as_brute_force_over_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(mining, "TILE", (3, 16))
    rng = np.random.default_rng(2)
    rows = [(int(i), [int(x) for x in rng.integers(-3, 6, 5)], int(rng.integers(0, 3))) for i in rng.permutation(240)]
    df = spark.createDataFrame([(i, [x / 256 for x in v], l, "", 0) for i, v, l in rows], SCHEMA)
    got = mining.hard_negatives(df, F.col("vec_id") % 9 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 9 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    used = [(0, [4, 0], 1), (5, [4, 0], 1), (3, [4, 0], 1), (4, [2], 2), (2, [2, 9], 2), (7, [-4, 0], 1), (8, [1, 0], 2)]
    rows = [(i, [x / 256 for x in v], l) for i, v, l in used] + [(4, [2 / 256], 3), (3, [4 / 256, 0.0], 1)]  # the ids 4 and 3 once more
    rows += [(10, None, 1), (11, [nan, 0.0], 1), (12, [None, 0.0], 1), (13, [inf, 0.0], 2), (14, [1.0, 0.0], None), (None, [1.0, 0.0], 2)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    padded = [(i, (v + [0])[:2], l) for i, v, l in used]
    got = sorted(map(tuple, mining.hard_negatives(df, F.col("vec_id") == 0).collect()))
    assert got == brute_force(padded, lambda i: i == 0) and [r[3] for r in got if r[1] == 3] == [2, 4]
    assert mining.hard_negatives(df, F.col("vec_id") == 99).count() == 0
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
    with pytest.raises(ValueError):
        mining.hard_negatives(spark.createDataFrame([(0, [1e9], 1, "", 0)], SCHEMA), F.col("vec_id") == 0)
