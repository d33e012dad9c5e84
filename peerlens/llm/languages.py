"""Language labels for every word of a text, also where the language switches.

A linear-chain conditional random field scores each word by its affixes, letter
sequences (both as runs of UTF-8 bytes with the word's borders) and a hashed lexicon of
whole words. Learned transitions carry the language over names, numbers and words that
several languages share. Forward-backward gives each word's language probabilities; a
document gets the language with the largest share of its words.

Defined results: a text that is null or holds no letter is ``und`` with score 0. Without
any labelled text, or for a model with no language, every text is ``und``. Repeated rows
are each labelled, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.chain import Adam, run_chain
from peerlens.llm.samples import TRAINING_CHARS, fold, learn
from peerlens.llm.words import BY_SYMBOL, Words, slices, split_words, text_bytes

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 400
FEATURES = 1 << 16
ROUNDS = 30
HELD_OUT_PARTS = 5


@dataclass
class WordModel:
    """Weights by hashed feature and language, and log transition weights between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        features, begins = word_features(words.vocabulary)
        return np.add.reduceat(self.weights[features], begins, axis=0)[words.codes]


def word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word end to end, and where each word's begin.

    A word has itself and its 3- and 4-byte runs, with a space at either end.
    """
    data, starts = text_bytes(vocabulary)
    spaced = np.append(np.insert(data, starts[:-1], 32), [32, 32, 32]).astype(np.uint32)
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    offset = np.arange(len(owner)) - np.repeat(starts[:-1] + np.arange(len(lengths)), lengths + 1)
    run = (spaced[:-3] * 961 + spaced[1:-2] * 31 + spaced[2:-1]) * np.uint32(2654435761)
    longer = (run ^ spaced[3:]) * np.uint32(2246822519)
    whole = pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    size = len(owner)
    features = np.concatenate([run[:size] >> 16, longer[:size] >> 16, whole >> np.uint64(48)]).astype(np.int64)
    keep = np.concatenate([offset < lengths[owner], offset < lengths[owner] - 1, np.ones(len(lengths), bool)])
    owners = np.concatenate([owner, owner, np.arange(len(lengths))])[keep]
    order = np.argsort(owners, kind="stable")
    return features[keep][order], np.searchsorted(owners[order], np.arange(len(lengths)))


def fit(texts: pa.Table, rounds: int = ROUNDS) -> WordModel:
    """Learn from (text, label) rows, one language each.

    The texts follow each other in one chain, so the borders between them teach how
    often the language changes.
    """
    languages = sorted(set(texts["label"].to_pylist()))
    model = WordModel(languages, np.zeros((FEATURES, len(languages))), np.eye(len(languages)) * 2)
    if not languages:
        return model
    texts = texts.take(np.random.default_rng(0).permutation(len(texts)))
    words = split_words(texts["text"].combine_chunks(), BY_SYMBOL)
    if not len(words.codes):
        return model
    truth = np.repeat([languages.index(x) for x in texts["label"].to_pylist()], np.diff(words.starts))
    features, begins = word_features(words.vocabulary)
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(features))))
    first = np.zeros(len(truth), bool)
    first[0] = True
    pairs = np.zeros_like(model.transitions)
    np.add.at(pairs, (truth[:-1], truth[1:]), 1)
    climb = Adam(0.2)
    for climb.steps in range(1, rounds + 1):
        chain = run_chain(np.add.reduceat(model.weights[features], begins, axis=0)[words.codes], first, model.transitions)
        missing = np.eye(len(languages))[truth] - chain.marginals()
        for label in range(len(languages)):
            by_word = np.bincount(words.codes, missing[:, label], len(begins))
            gradient = np.bincount(features, by_word[owner], FEATURES) / len(truth) - 1e-6 * model.weights[:, label]
            climb.step(str(label), model.weights[:, label], gradient)
        climb.step("transitions", model.transitions, (pairs - chain.pair_counts()) / len(truth))
    return model


def label_languages(docs: DataFrame, model: WordModel) -> DataFrame:
    """``docs`` (doc_id, text) with each text's language, its score and its spans.

    Returns doc_id, lang_pred, score (the share of the words' probability that the
    language holds) and spans: runs of words in one language, in order.
    """
    kinds = {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64(),
             "spans": pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))}

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in slices(batches):
            words = split_words(batch.column("text"), BY_SYMBOL)
            lengths = np.diff(words.starts)
            known = batch.column("has_letter").fill_null(False).to_numpy(zero_copy_only=False) & (lengths > 0) & bool(model.languages)
            choice, score = np.full(len(lengths), len(names) - 1), np.zeros(len(lengths))
            runs, bounds = np.zeros(0, np.int64), np.zeros(len(lengths) + 1, np.int64)
            run_label = run_words = runs
            if known.any():
                first = np.zeros(len(words.codes), bool)
                first[words.starts[:-1][lengths > 0]] = True
                chances = run_chain(model.scores(words), first, model.transitions).marginals()
                totals = np.zeros((len(lengths), len(model.languages)))
                totals[lengths > 0] = np.add.reduceat(chances, words.starts[:-1][lengths > 0], axis=0)
                choice[known] = totals[known].argmax(axis=1)
                score[known] = totals[known].max(axis=1) / lengths[known]
                best = chances.argmax(axis=1)
                runs = np.flatnonzero(first | np.append(True, best[1:] != best[:-1]))
                run_label, run_words = best[runs], np.diff(np.append(runs, len(best)))
                bounds = np.searchsorted(runs, words.starts)
            spans = pa.StructArray.from_arrays([names.take(pa.array(run_label)), pa.array(run_words)], ["lang", "words"])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), names.take(pa.array(choice)), pa.array(np.minimum(score, 1.0)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans).cast(kinds["spans"]),
            ], schema=pa.schema(list(kinds.items())))

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("text").rlike(r"\p{L}").alias("has_letter")
    )
    return rows.mapInArrow(label, "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, words: bigint>>")


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, most_chars: int = TRAINING_CHARS) -> WordModel:
    """Learn from the languages stated for ``docs`` (doc_id, text, lang), held-out ids aside, with at most so many texts of a label and characters of a text."""
    labels = docs.where(fold("doc_id", HELD_OUT_PARTS) != 0).select("doc_id", F.col("lang").alias("label"))
    return learn(fit, docs, labels, per_language, most_chars)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that state one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = label_languages(docs, fit_languages(docs))
    return found.select("doc_id", (fold("doc_id", HELD_OUT_PARTS) == 0).alias("held_out"), "lang_pred", "score", "spans")
