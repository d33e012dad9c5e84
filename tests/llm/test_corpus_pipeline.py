"""Stages of the corpus pipeline on rows that repeat an id or have none."""

from collections import Counter

import corpus_pipeline
from peerlens.llm import mixing

SCHEMA = "doc_id bigint, text string, source string"


def words(name, count=30):
    return " ".join(f"{name}{i}" for i in range(count))


def test_one_row_of_each_group_and_id(spark):
    rows = [(1, words("a"), "x")] * 3 + [(2, words("a"), "x"), (None, words("a"), "x"), (3, words("b"), "x"), (3, words("c"), "x")]
    rows += [(None, words("d"), "x"), (None, words("d"), "y"), (None, words("e"), "x"), (4, None, "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, 3: 1, 4: 1, 5: 1, None: 2}
    assert {r.text for r in kept if r.doc_id is None} == {words("d"), words("e")}


def test_mix_uses_each_row_as_planned(spark):
    rows = [(7, words(f"r{i}_", 10), "a") for i in range(40)] + [(None, words(f"n{i}_", 10), "b") for i in range(40)]
    rows += [(100 + i, words(f"u{i}_", 10), "c") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    used = corpus_pipeline.mix_sources(spark, docs, "").collect()
    taken = Counter(r.source for r in used)
    for source, target in targets.items():
        assert abs(10 * taken[source] - target) <= 10
    assert max(Counter(r.text for r in used).values()) <= mixing.MOST_COPIES
    assert len({(r.text, r.copy) for r in used}) == len(used)


def test_benchmark_stage_judges_rows_without_or_with_equal_ids(spark, tmp_path):
    spark.createDataFrame([(1, words("q", 12))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, words("a") + " " + words("q", 12)), (0, words("b")), (None, words("c")), (5, words("q", 12)), (5, words("d")), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, text, 9) for i, text in rows], "doc_id bigint, text string, row_number int").repartition(3)
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[1], rows[2], rows[4], rows[5], rows[6]])


def test_columns_named_like_those_of_the_stages(spark):
    rows = [(i % 4, words(f"t{i % 6}_"), "x", i, 5, "f") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA + ", row_number int, copies int, _extra string")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert once.columns == docs.columns and once.count() == 2 and all(r.copies == 5 for r in once.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copy"] and sorted(r.row_number for r in mixed.collect()) == list(range(12))


def test_all_stages_of_a_small_sample(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small_folder)
    assert mixed.columns == [*docs.columns, "copy"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = mixed.collect()
    assert rows and all(texts[r.doc_id] == r.text for r in rows) and len({r.doc_id for r in rows}) < len(texts)
