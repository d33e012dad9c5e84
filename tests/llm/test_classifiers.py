"""Classifiers: exact chain inference, held-out accuracy, and defined results for odd rows."""

import itertools
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest

from peerlens.llm import chain, languages, line_quality, samples, toxicity

ODD = [(9001, None), (9002, ""), (9003, "\n \n"), (9004, "12 34 !?"), (9005, "word " * 30_000)]
ROWS = "doc_id bigint, text string, lang string"


def with_odd(docs):
    return docs.select("doc_id", "text", "lang").unionByName(docs.sparkSession.createDataFrame([(i, t, None) for i, t in ODD], ROWS))


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    scores, transitions = rng.normal(size=(19, 3)), rng.normal(size=(3, 3))
    first = np.zeros(19, bool)
    first[[0, 6, 7, 13]] = True
    run = chain.run_chain(scores, first, transitions)
    marginals, pairs = np.zeros((19, 3)), np.zeros((3, 3))
    bounds = [*np.flatnonzero(first), 19]
    for start, end in itertools.pairwise(bounds):
        found, own_pairs, total = np.zeros((end - start, 3)), np.zeros((3, 3)), 0
        for labels in itertools.product(range(3), repeat=end - start):
            steps = list(itertools.pairwise(labels))
            weight = np.exp(scores[np.arange(start, end), labels].sum() + sum(transitions[step] for step in steps))
            total += weight
            found[np.arange(end - start), labels] += weight
            for step in steps:
                own_pairs[step] += weight
        marginals[start:end] = found / total
        pairs += own_pairs / total
    assert np.allclose(run.marginals(), marginals)
    assert np.allclose(run.pair_counts(), pairs)


def test_languages_of_held_out_texts(spark, folder, docs):
    rows = languages.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_language_switches_and_odd_texts(spark, docs):
    model = languages.fit_languages(docs, per_language=80)
    texts = {r.lang: r.text for r in docs.where("lang in ('de', 'es') and length(text) between 300 and 900").orderBy("doc_id").collect()}
    mixed = texts["de"] + "\n" + texts["es"]
    rows = {r.doc_id: r for r in languages.label_languages(with_odd(docs.limit(0)).unionByName(spark.createDataFrame([(1, mixed, None)], ROWS)), model).collect()}
    assert [span.lang for span in rows[1].spans] == ["de", "es"]
    for doc_id in (9001, 9002, 9003, 9004):
        assert (rows[doc_id].lang_pred, rows[doc_id].score) == ("und", 0)
    assert len(rows) == 6 and rows[9005].lang_pred in model.languages
    untaught = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.label_languages(docs.limit(5), untaught).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = line_quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert len(rows) > 80
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_of_odd_texts(spark, folder, docs):
    model = line_quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows = {r.doc_id: r.quality for r in line_quality.score_quality(with_odd(docs.limit(0)), model).collect()}
    assert rows[9001] == rows[9002] == 0 and len(rows) == 5
    assert all(0 <= score <= 1 for score in rows.values())
    assert rows[9005] < 0.5  # one word over and over
    untaught = line_quality.fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.quality for r in line_quality.score_quality(docs.limit(3), untaught).collect()} == {0.5}


def toxic_rows(spark):
    """Made-up words: two mild insults and one invented stem mark the toxic texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ba", "ne", "ko", "ti", "lu", "sha"]) for _ in range(rng.randint(1, 3)))
    rows = []
    for doc_id in range(900):
        words, bad = [word() for _ in range(rng.randint(20, 120))], doc_id % 4 == 0
        for _ in range(3 * bad):
            words[rng.randrange(len(words))] = rng.choice(["silly", "clumsy", "grumpf" + word()])
        rows.append((doc_id, " ".join(words), rng.choice(["aa", "bb", None]), int(bad)))
    return spark.createDataFrame(rows, f"{ROWS}, toxic int")


def test_toxicity_of_held_out_texts(spark):
    rows = toxic_rows(spark)
    model = toxicity.fit_toxicity(rows, rows.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(with_odd(rows), model).join(rows, "doc_id", "left").collect()
    held = [r for r in scored if r.toxic is not None and r.doc_id in held_out(spark, rows)]
    assert len(scored) == 905 and len(held) > 100
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in held]) > 0.95
    odd = {r.doc_id: r.toxicity for r in scored if r.toxic is None}
    assert odd[9001] == odd[9002] == odd[9003] == 0
    kept = toxicity.keep_civil(rows, model)
    assert kept.columns == rows.columns and kept.count() == sum(r.toxicity < 0.5 for r in scored if r.toxic is not None)


def held_out(spark, rows):
    from peerlens.llm.samples import fold

    return {r.doc_id for r in rows.where(fold("doc_id", toxicity.HELD_OUT_PARTS) == 0).select("doc_id").collect()}


def test_toxicity_without_both_labels(spark):
    rows = toxic_rows(spark).where("toxic = 0")
    model = toxicity.fit_toxicity(rows, rows.select("doc_id", "toxic"))
    assert {r.toxicity for r in toxicity.score_toxicity(rows.limit(5), model).collect()} == {0.0}


@pytest.mark.skipif(sys.platform != "linux", reason="reads memory use from /proc")
def test_learning_gives_its_memory_back(docs):
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def fit(texts):
        parts = [np.ones(12_000) for _ in range(2_000)]  # 192 MB; the part that stays lies behind the others
        return parts[-1]

    labels = docs.select("doc_id", (docs.doc_id % 2).alias("label"))
    samples.learn(len, docs, labels, 10)
    before = held()
    kept = samples.learn(fit, docs, labels, 10)
    assert len(kept) == 12_000 and held() < before + 50
