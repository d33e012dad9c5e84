"""Positional index search against a brute-force scan over small rows."""

import random
import re

from peerlens.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    found = {}
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            size = min(window, len(item))
            for at in range(len(item) - size + 1 if size else 0):
                for start in range(len(own) - size + 1):
                    if own[start:start + size] == item[at:at + size]:
                        hit.update(range(start, start + size))
                        if item_id is not None:
                            ids.add(item_id)
        found[doc_id] = (len(own), len(hit), sorted(ids))
    return found


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["The", "a", "of", "é1", "cat-dog", "x"]) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(60)]
    items = [(i, text(rng.randint(1, 16))) for i in range(12)] + [(None, "of of a"), (50, None), (51, " - "), (3, text(12))]
    docs += [(100, None), (101, ""), (102, "!?"), (103, items[0][1] + "."), (104, "a " * 5000 + items[1][1])]
    expected = brute_force(docs, items, 4)
    docs_df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, items string").repartition(3)
    items_df = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (500_000, 5):  # one block of items, then several
        monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
        rows = phrase_index.find_phrases(phrase_index.build_index(docs_df), items_df, window=4).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected


def test_segments_are_searched_where_they_are_built(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i} " * 12 + "end") for i in range(9)], "doc_id bigint, text string").repartition(3)
    items = spark.createDataFrame([(i, f"w{i} " * 11) for i in range(0, 9, 2)], "item_id bigint, text string")
    expected = {i: (13, 0 if i % 2 else 12, [] if i % 2 else [i]) for i in range(9)}
    stored, store = [], phrase_index._stored
    monkeypatch.setattr(phrase_index, "_stored", lambda index: stored.append(index) or store(index))
    found = lambda: {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items).collect()}
    assert found() == expected and not stored
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 5)
    assert found() == expected and stored


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in phrase_index.contamination(docs, items).collect()] == [(1, 3, 0, [])]
    assert phrase_index.contamination(docs.limit(0), items).count() == 0


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "a x x b c"), (2, "c b a")], "doc_id bigint, text string").coalesce(1)
    row = phrase_index.build_index(docs).toArrow().to_batches()[0]
    segment = phrase_index.Segment({name: row.column(name)[0] for name in row.schema.names})
    code = {term: i for i, term in enumerate(segment.terms.to_pylist())}
    import numpy as np

    of = lambda *terms: np.array([code.get(t, -1) for t in terms])
    assert segment.near(of("a", "b"), 2).tolist() == [6]
    assert segment.near(of("a", "b"), 4).tolist() == [0, 6]
    assert segment.near(of("a", "z"), 9).tolist() == []


def test_ids_stay_exact_beside_a_missing_one(spark):
    large = 2**53 + 1
    docs = spark.createDataFrame([(None, "a b c"), (large, "a b c d"), (0, "x")], "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(large, "b c"), (None, "x")], "item_id bigint, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items).collect()}
    assert rows == {None: (3, 2, [large]), large: (4, 2, [large]), 0: (1, 1, [])}


def test_long_repetitive_texts(spark):
    rng = random.Random(4)
    grid = lambda n: " ".join(rng.choices("01", k=n))
    docs = spark.createDataFrame([(1, "same " * 100_000), (2, grid(100_000)), (3, "same " * 9)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "same " * 2000), (2, grid(2000)), (3, "same " * 10)], "item_id bigint, text string")
    rows = {r.doc_id: (r.n_hit, r["items"]) for r in phrase_index.contamination(docs, items).collect()}
    assert rows[1] == (100_000, [1, 3]) and rows[3] == (0, []) and rows[2][1] == [2] and rows[2][0] > 90_000


def test_near_words_equal_brute_force(spark):
    rng = random.Random(5)
    docs = [(i if i else None, " ".join(rng.choices("abcdefg", k=rng.randint(0, 30)))) for i in range(80)]
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3))
    expected = []
    for doc_id, text in docs:
        own = text.split()
        expected += [(doc_id, at) for at in range(len(own)) if own[at] in "abc" and {"a", "b", "c"} <= set(own[at:at + 5])]
    got = [tuple(r) for r in phrase_index.find_near(index, ["A", "b c"], 5).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and expected
    assert phrase_index.find_near(index, ["a", "missing"], 5).count() == 0
