"""Groups of near duplicates against a comparison of all pairs over small rows."""

import random

import numpy as np
import pytest

from peerlens.llm import similar_sets
from peerlens.llm.components import components


def ngrams(text, size):
    words = (text or "").lower().split(" ")
    words = [word for word in words if word]
    return {tuple(words[at:at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs_groups(docs, size, percent):
    sets = {doc_id: ngrams(text, size) for doc_id, text in docs}
    group = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                shared = len(sets[a] & sets[b])
                if shared and group[a] < group[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    old, new = group[b], group[a]
                    group = {doc_id: new if own == old else own for doc_id, own in group.items()}
                    changed = True
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in ids}


def near_copies(seed):
    rng = random.Random(seed)
    sentence = lambda count: [f"w{rng.randint(0, 300)}" for _ in range(count)]
    shared, docs = sentence(30), []
    for _ in range(12):
        base = sentence(rng.randint(5, 90)) + (shared if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 9999)}"
            docs.append(" ".join(copy))
    long = sentence(1010)  # and a longer copy, whose sketch has twice as many bits
    docs += [" ".join(long), " ".join(long + sentence(50))]
    docs += ["One two", "one  two", "one", None, "", "  ", "long " * 20_000]
    return list(enumerate(docs))


@pytest.mark.parametrize("size, percent, frequent", [(5, 80, 1 << 17), (4, 85, 1 << 17), (3, 60, 4)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, frequent):
    monkeypatch.setattr(similar_sets, "FREQUENT_NGRAMS", frequent)
    docs = near_copies(size)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, component int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(df, size, percent).collect()}
    assert got == all_pairs_groups(docs, size, percent)


def test_empty_table(spark):
    assert similar_sets.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(103, 101), (101, 102)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 101: 101, 102: 101, 103: 101}


def test_bitmap_of_ids_grows_with_them(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "ID_PLACES", (1 << 16, 1 << 20))
    for ids, expected in ((100, 1 << 16), (20_000, 1 << 19), (200_000, 1 << 20)):
        packed, places = similar_sets._bitmap(spark.range(ids))
        assert places == expected and len(packed) == places // 8
        there = {r.place for r in spark.range(ids).selectExpr(f"pmod(xxhash64(id), {places}) place").collect()}
        assert set(np.flatnonzero(np.unpackbits(packed, bitorder="little")).tolist()) == there
