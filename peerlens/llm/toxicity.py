"""Toxicity scores from a convolutional text classifier, with thresholds by language.

Each word has a hashed embedding: the sum of a vector for the word and one for its first
bytes, so inflected and unseen forms share what their stem taught. Filters over one, two
and three words take their strongest response anywhere in the text, and a logistic layer
adds these up. Since a filter is linear in its words, every distinct word's share is
computed once per batch, which makes scoring a few lookups per word.

The decision threshold is calibrated for each language, as guessed from the words
themselves, and moved to a score of 0.5.

Defined results: a null text, or one without words, scores 0. With labels of one kind
only, or none, every text scores 0. Repeated rows are each scored, and other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.chain import Adam
from peerlens.llm.samples import TRAINING_CHARS, fold, learn
from peerlens.llm.words import BY_SYMBOL, Words, keep_rows, slices, split_words

TEXTS_PER_LABEL = 3000
#: A word or stem of fewer training texts has no vector of its own: it would only name those texts.
LEAST_TEXTS = 3
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
STEM_BYTES = 4
STEPS = 600
BATCH_TEXTS = 64
EMBEDDING_RATE = 0.1
HELD_OUT_PARTS = 5
#: A language needs this many texts of each label for a threshold of its own.
CALIBRATION_TEXTS = 20


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Two hashes for each word: one of the word, one of its first bytes."""
    stems = pc.binary_slice(vocabulary.cast(pa.large_binary()), 0, STEM_BYTES).dictionary_encode()
    hashed = lambda values: Words(np.arange(len(values)), np.zeros(1), values).hashes().astype(np.uint64)
    return np.stack([hashed(vocabulary), ~hashed(stems.dictionary)[stems.indices.to_numpy()]], axis=1)


@dataclass
class TextModel:
    """Embeddings by sorted hash (the last row is for all others), filters by width, output layer, thresholds by language."""

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    language_words: np.ndarray | None = None
    thresholds: np.ndarray | None = None

    def rows(self, vocabulary: pa.Array) -> np.ndarray:
        """The embedding rows of each word and its stem."""
        wanted = word_hashes(vocabulary)
        at = np.searchsorted(self.hashes, wanted)
        return np.where(np.append(self.hashes, 0)[at] == wanted, at, len(self.hashes))

    def pooled(self, vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each text's strongest response to each filter, 0 at least. Texts without words get 0."""
        filled = np.flatnonzero(np.diff(starts))
        best = np.zeros((len(starts) - 1, len(WIDTHS) * FILTERS), np.float32)
        if len(filled):
            for group, filters in enumerate(self.filters):
                response = self.responses(vectors, codes, starts, filters)
                best[filled, group * FILTERS:(group + 1) * FILTERS] = np.maximum.reduceat(response, starts[:-1][filled], axis=0)
        return np.maximum(best, 0)

    @staticmethod
    def responses(vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray, filters: np.ndarray) -> np.ndarray:
        """Each filter's response at each word; past the end of a text there is nothing to add."""
        response = (vectors @ filters[0])[codes]
        for offset in range(1, len(filters)):
            share = (vectors @ filters[offset])[codes[offset:]]
            ends = starts[1:-1][starts[1:-1] < len(codes)]
            for back in range(offset):  # the next text's words
                crossing = ends - 1 - back
                share[crossing[(crossing >= 0) & (crossing < len(share))]] = 0
            response[:len(share)] += share
        return response

    def evidence(self, words: Words) -> np.ndarray:
        """Log odds of "toxic" for each text, from its language's threshold."""
        buckets = self.rows(words.vocabulary)
        vectors = self.embeddings[buckets].sum(axis=1)
        odds = self.pooled(vectors, words.codes, words.starts) @ self.output + self.bias[0]
        return odds - self.thresholds[self.language(buckets, words)]

    def language(self, buckets: np.ndarray, words: Words) -> np.ndarray:
        shares = self.language_words[buckets[:, 0]][words.codes]
        sums = np.zeros((len(words.starts) - 1, shares.shape[1]))
        filled = np.flatnonzero(np.diff(words.starts))
        if len(filled):
            sums[filled] = np.add.reduceat(shares, words.starts[:-1][filled], axis=0)
        return sums.argmax(axis=1)


def fit(texts: pa.Table, steps: int = STEPS) -> TextModel | None:
    """Learn from (text, label, lang) rows; None if they do not hold both labels.

    A fifth of the rows is kept for the thresholds. ``lang`` only teaches which words
    mark which language; no text's own language is read when it is scored.
    """
    truth = np.asarray(texts["label"].to_numpy(), np.float64)
    if len(np.unique(truth)) < 2:
        return None
    random = np.random.default_rng(0)
    words = split_words(texts["text"].combine_chunks(), BY_SYMBOL)
    hashes = _frequent(words)
    model = TextModel(
        hashes, np.append(random.normal(0, 0.1, (len(hashes), DIMENSIONS)), np.zeros((1, DIMENSIONS)), axis=0).astype(np.float32),
        [random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), np.full(1, -1, np.float32),
    )
    buckets = model.rows(words.vocabulary)
    order = random.permutation(len(truth))
    held, order = order[: len(order) // 5], order[len(order) // 5:]
    climb, seen = Adam(0.01), np.zeros(len(model.embeddings), np.float32)
    while climb.steps < steps:
        for batch in np.array_split(random.permutation(order), max(1, len(order) // BATCH_TEXTS)):
            climb.steps += 1
            _climb(model, climb, seen, words, buckets, batch, truth[batch])
    _calibrate(model, texts, words, buckets, truth, held if len(np.unique(truth[held])) == 2 else order)
    return model


def _frequent(words: Words) -> np.ndarray:
    """The sorted hashes of the words and stems that stand in ``LEAST_TEXTS`` texts or more."""
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    text, code = np.divmod(np.unique(text * np.int64(len(words.vocabulary) + 1) + words.codes), len(words.vocabulary) + 1)
    found = []
    for own in word_hashes(words.vocabulary).T:
        values, place = np.unique(own, return_inverse=True)
        pairs = np.unique(text * np.int64(len(values) + 1) + place[code]) % (len(values) + 1)
        found.append(values[np.bincount(pairs, minlength=len(values)) >= LEAST_TEXTS])
    return np.unique(np.concatenate(found))


def _climb(model: TextModel, climb: Adam, seen: np.ndarray, words: Words, buckets: np.ndarray, batch: np.ndarray, truth: np.ndarray) -> None:
    """One step on a batch of texts. Only each filter's strongest words carry a gradient."""
    lengths = words.starts[batch + 1] - words.starts[batch]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    picked, codes = np.unique(words.codes[np.repeat(words.starts[batch] - starts[:-1], lengths) + np.arange(starts[-1])], return_inverse=True)
    rows = buckets[picked]
    vectors = model.embeddings[rows].sum(axis=1)
    best, place = np.zeros((len(batch), len(model.output)), np.float32), np.full((len(batch), len(model.output)), -1)
    for group, filters in enumerate(model.filters):
        response = model.responses(vectors, codes, starts, filters)
        for text in np.flatnonzero(lengths):
            own = response[starts[text]:starts[text + 1]]
            at = own.argmax(axis=0)
            best[text, group * FILTERS:(group + 1) * FILTERS] = own[at, np.arange(FILTERS)]
            place[text, group * FILTERS:(group + 1) * FILTERS] = starts[text] + at
    active = (best > 0) & (place >= 0)
    missing = truth - 1 / (1 + np.exp(-np.clip(np.where(active, best, 0) @ model.output + model.bias[0], -30, 30)))
    missing = missing.astype(np.float32) / len(batch)
    back = missing[:, None] * model.output * active
    into_words = np.zeros_like(vectors)
    for group, filters in enumerate(model.filters):
        gradient = np.zeros_like(filters)
        text, filter_ = np.nonzero(active[:, group * FILTERS:(group + 1) * FILTERS])
        at, pull = place[text, group * FILTERS + filter_], back[text, group * FILTERS + filter_]
        for offset in range(len(filters)):
            inside = at + offset < starts[text + 1]
            word = codes[at[inside] + offset]
            np.add.at(gradient[offset].T, filter_[inside], pull[inside, None] * vectors[word])
            np.add.at(into_words, word, pull[inside, None] * filters[offset].T[filter_[inside]])
        climb.step(f"filters {group}", filters, gradient - 1e-5 * filters)
    climb.step("output", model.output, missing @ np.where(active, best, 0) - 1e-5 * model.output)
    climb.step("bias", model.bias, missing.sum(keepdims=True))
    changed, which = np.unique(rows, return_inverse=True)
    pull = np.zeros((len(changed), DIMENSIONS), np.float32)
    np.add.at(pull, which.ravel(), np.repeat(into_words, 2, axis=0))
    moved = pull.any(axis=1)
    moved &= changed < len(model.hashes)  # other words keep the zero vector
    changed, pull = changed[moved], pull[moved]
    seen[changed] += (pull**2).mean(axis=1)
    model.embeddings[changed] += EMBEDDING_RATE * pull / np.sqrt(seen[changed] + 1e-10)[:, None]


def _calibrate(model: TextModel, texts: pa.Table, words: Words, buckets: np.ndarray, truth: np.ndarray, held: np.ndarray) -> None:
    """Learn which words mark which language, and the threshold with the fewest errors in each."""
    named = texts["lang"].to_pylist()
    languages = sorted({x for x in named if x is not None}) or [None]
    counts = np.full((len(model.embeddings), len(languages)), 0.1)
    for at, language in enumerate(languages):
        rows = np.flatnonzero([x == language for x in named])
        mask = np.repeat(np.isin(np.arange(len(named)), rows), np.diff(words.starts))
        counts[:, at] += np.bincount(buckets[words.codes[mask], 0], minlength=len(counts))
    model.language_words = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    model.language_words[-1] = 0
    odds = model.pooled(model.embeddings[buckets].sum(axis=1), words.codes, words.starts) @ model.output + model.bias[0]
    guessed = model.language(buckets, words)[held]
    odds, truth = odds[held], truth[held]
    whole = _threshold(odds, truth)
    model.thresholds = np.array([
        _threshold(odds[own], truth[own]) if min((truth[own] == 1).sum(), (truth[own] == 0).sum()) >= CALIBRATION_TEXTS else whole
        for own in (guessed == at for at in range(len(languages)))
    ])


def _threshold(odds: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the widest gap between scores among the cuts with the fewest errors, both labels weighing alike."""
    order = np.argsort(odds)
    odds, truth = odds[order], truth[order]
    missed = np.cumsum(truth == 1)[:-1] / (truth == 1).sum()
    accused = 1 - np.cumsum(truth == 0)[:-1] / (truth == 0).sum()
    errors, gaps = missed + accused, np.diff(odds)
    cuts = np.flatnonzero(errors <= errors.min() + 1e-9)
    cut = cuts[gaps[cuts].argmax()]
    return float((odds[cut] + odds[cut + 1]) / 2)


def toxicity(texts: pa.Array, model: TextModel | None) -> np.ndarray:
    """Each text's score from 0 to 1."""
    words = split_words(texts, BY_SYMBOL)
    filled, scores = np.diff(words.starts) > 0, np.zeros(len(texts))
    if model is not None and filled.any():
        scores[filled] = 1 / (1 + np.exp(-np.clip(model.evidence(words)[filled], -30, 30)))
    return scores


def keep_civil(docs: DataFrame, model: TextModel | None, below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a toxicity below ``below``."""
    return keep_rows(docs, lambda texts: toxicity(texts, model) < below)


def score_toxicity(docs: DataFrame, model: TextModel | None) -> DataFrame:
    """doc_id and toxicity (0 to 1; from 0.5 on the text counts as toxic) of every row of ``docs``."""
    kind = pa.schema([("doc_id", pa.int64()), ("toxicity", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(toxicity(batch.column("text"), model))], schema=kind)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, toxicity double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, most_chars: int = TRAINING_CHARS) -> TextModel | None:
    """Learn from ``labels`` (doc_id, toxic), held-out ids aside, with at most so many texts of a label and characters of a text."""
    known = labels.where(fold("doc_id", HELD_OUT_PARTS) != 0).select("doc_id", F.col("toxic").alias("label"))
    return learn(fit, docs, known, per_label, most_chars)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select(
        "doc_id", (fold("doc_id", HELD_OUT_PARTS) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
