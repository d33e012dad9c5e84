"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from what it looks like (share of capitals, digits
and symbols, word lengths, repeated words) and from the lines before and after it.
Learned transitions let a doubtful line follow its neighbours. A document's quality is
the probability of good lines, weighted by line length, so a stray heading or license
line does not condemn a good text.

Defined results: a null or empty text, or one of line breaks only, has quality 0. With
no labelled text every other document scores 0.5. Repeated rows are each scored, and
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.chain import Adam, run_chain
from peerlens.llm.samples import TRAINING_CHARS, fold, learn
from peerlens.llm.words import BY_SPACE, keep_rows, slices, split_words, text_bytes

TEXTS_PER_LABEL = 1500
#: Odd: as many edges follow the good lines as the bad ones.
BINS = 21
ROUNDS = 60
HELD_OUT_PARTS = 3

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_SMALL = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_PROSE = np.isin(_BYTES, list(b".,'"))
#: Byte classes whose share of a line is a feature.
_CLASSES = [_CAPITAL, _SMALL, _DIGIT, ~(_CAPITAL | _SMALL | _DIGIT | _SPACE | _PROSE) & (_BYTES < 0x80)]


@dataclass
class Lines:
    """The non-empty lines of several texts: features, bytes, and where each text's begin."""

    features: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    def first(self) -> np.ndarray:
        marks = np.zeros(len(self.sizes), bool)
        marks[self.starts[:-1][np.diff(self.starts) > 0]] = True
        return marks


@dataclass
class LineModel:
    """Feature bin edges, weights towards "good" by place (before, own, after) and bin, and transitions."""

    edges: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def bins(self, lines: Lines) -> np.ndarray:
        """Weight indexes of each line: its own features and those of its neighbours in the text."""
        count, features = lines.features.shape
        own = np.stack([np.searchsorted(self.edges[k], lines.features[:, k]) for k in range(features)], axis=1)
        outside = BINS  # no neighbour there
        before, after = np.full_like(own, outside), np.full_like(own, outside)
        first = lines.first()
        before[1:], after[:-1] = own[:-1], own[1:]
        before[first] = outside
        after[np.append(first[1:], True)[:count]] = outside
        return np.concatenate([before, own, after], axis=1) + np.arange(3 * features) * (BINS + 1)

    def good(self, lines: Lines) -> np.ndarray:
        """The probability that each line is good."""
        return self.chain(lines, self.bins(lines)).marginals()[:, 1]

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's quality, and its numbers of lines and of bad lines."""
        lines = read_lines(texts)
        good = self.good(lines) if len(lines.sizes) else np.zeros(0)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[lines.starts])
        quality = np.clip(total(good * lines.sizes) / np.maximum(total(lines.sizes), 1), 0, 1)
        return quality, np.diff(lines.starts), total(good < 0.5)

    def chain(self, lines: Lines, bins: np.ndarray):
        score = self.weights[bins].sum(axis=1)
        return run_chain(np.stack([np.zeros_like(score), score], axis=1), lines.first(), self.transitions)


def read_lines(texts: pa.Array) -> Lines:
    """Split texts into lines and measure each line."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lists = pc.split_pattern(texts, "\n")
    flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat, starts = flat.filter(pa.array(filled)), np.concatenate([[0], np.cumsum(filled)])[bounds]
    if not len(flat):
        return Lines(np.zeros((0, len(_CLASSES) + 4)), np.zeros(0, np.int64), starts)
    data, at = text_bytes(flat)
    sizes = np.diff(at)
    shares = [np.add.reduceat(kind[data], at[:-1], dtype=np.int64) / sizes for kind in _CLASSES]
    words = split_words(flat, BY_SPACE)
    counts = np.diff(words.starts)
    owner = np.repeat(np.arange(len(sizes)), counts)
    distinct = np.unique(owner * np.int64(len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1)
    same = np.zeros(len(words.codes))
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    some = np.maximum(counts, 1)
    return Lines(np.stack([
        *shares, np.log1p(counts), sizes / some, np.bincount(distinct, minlength=len(sizes)) / some,
        np.bincount(owner, same, len(sizes)) / some,
    ], axis=1), sizes, starts)


def fit(texts: pa.Table, rounds: int = ROUNDS) -> LineModel:
    """Learn from (text, label) rows, label 1 for good; each line takes its text's label."""
    lines = read_lines(texts["text"].combine_chunks())
    features = lines.features.shape[1]
    edges = np.zeros((features, BINS - 1))
    model = LineModel(edges, np.zeros(3 * features * (BINS + 1)), np.zeros((2, 2)))
    if not len(lines.sizes):
        return model
    truth = np.repeat(np.asarray(texts["label"].to_numpy(), np.int64), np.diff(lines.starts))
    # Half of the edges follow the good lines and half the bad ones, so either kind is told apart finely.
    cuts = np.arange(1, BINS // 2 + 1) / (BINS // 2 + 1)
    kinds = [lines.features[truth == label] if (truth == label).any() else lines.features for label in (0, 1)]
    edges[:] = np.sort(np.concatenate([np.quantile(kind, cuts, axis=0) for kind in kinds]), axis=0).T
    # A text weighs 1, shared by length among its lines; each label weighs as much as the other.
    own = np.repeat(np.add.reduceat(lines.sizes, lines.starts[:-1][np.diff(lines.starts) > 0]), np.diff(lines.starts)[np.diff(lines.starts) > 0])
    weigh = lines.sizes / own
    weigh *= np.where(truth == 1, 0.5 / max(1, weigh[truth == 1].sum()), 0.5 / max(1, weigh[truth == 0].sum()))
    bins, inside = model.bins(lines), ~lines.first()[1:]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (truth[:-1][inside], truth[1:][inside]), 1)
    climb = Adam(0.1)
    for climb.steps in range(1, rounds + 1):
        chain = model.chain(lines, bins)
        missing = (truth - chain.marginals()[:, 1]) * weigh
        gradient = np.bincount(bins.ravel(), np.repeat(missing, bins.shape[1]), len(model.weights))
        climb.step("weights", model.weights, gradient - 1e-5 * model.weights)
        climb.step("transitions", model.transitions, (pairs - chain.pair_counts()) / len(truth) - 1e-3 * model.transitions)
    return model


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and quality (0 to 1) of every row of ``docs`` (doc_id, text), with its line counts."""
    kind = pa.schema([("doc_id", pa.int64()), ("quality", pa.float64()), ("n_lines", pa.int64()), ("n_bad_lines", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            quality, lines, bad = model.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality), pa.array(lines), pa.array(bad)], schema=kind)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, quality double, n_lines bigint, n_bad_lines bigint")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a quality of ``least`` or more."""
    return keep_rows(docs, lambda texts: model.judge(texts)[0] >= least)


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, most_chars: int = TRAINING_CHARS) -> LineModel:
    """Learn from ``labels`` (doc_id, quality), held-out ids aside, with at most so many texts of a label and characters of a text."""
    known = labels.where(fold("doc_id", HELD_OUT_PARTS) != 1).select("doc_id", F.col("quality").alias("label"))
    return learn(fit, docs, known, per_label, most_chars)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select(
        "doc_id", (fold("doc_id", HELD_OUT_PARTS) == 1).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"), "n_lines", "n_bad_lines",
    )
