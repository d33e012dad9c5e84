"""What each text filter removes, alone and in every order with the others.

Five filters look at whole texts (``LETTERS``): A drops short texts, B repetitive ones, C
those with many capitals, D those with markup or table symbols, E exact copies of a text
with a smaller id. The report tells, for each order in which the filters may run, how many
documents each step removes, how many an earlier step had already taken, and how many good
or toxic ones go; a filter's Shapley total sums its removals over all orders.

A, B, C and D come from one pass of a byte transducer. Its tables give the next state
(within a word or between words) and the output of each byte: word begins, word ends,
capital, continuation of a character, symbol. The state after a byte depends on that byte
alone, so numpy takes all steps of a pass at once. Word spans go into an open hash table,
where a span counts as seen only if its bytes equal those of the occupant.

Defined results: a null text is empty; it has too few words and fails A alone, and E where
an empty text has a smaller id. Rows with equal ids are not copies of each other, and a row
without an id neither is a copy nor makes others copies. A null source counts as ''. A
document is good or toxic if any of its label rows says so. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.components import stored
from peerlens.llm.words import slices, text_bytes

LETTERS = "ABCDE"
LEAST_WORDS = 200
#: Distinct words, and capitals among all characters, in percent.
LEAST_DISTINCT = 50
MOST_CAPITALS = 2
SYMBOLS = b"#$%&*|"

BEGINS, ENDS, CAPITAL, CONTINUES, SYMBOL = 1, 2, 4, 8, 16
_BYTES = np.arange(256)
#: The state after each byte: 1 within a word, 0 after white space.
STATE = (~np.isin(_BYTES, list(b" \t\n\v\f\r"))).astype(np.uint8)
#: The output of each byte in each state.
OUTPUT = (
    BEGINS * (STATE > np.array([[0], [1]])) + ENDS * (STATE < np.array([[0], [1]]))
    + CAPITAL * ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) + CONTINUES * (_BYTES >> 6 == 2) + SYMBOL * np.isin(_BYTES, list(SYMBOLS))
).astype(np.uint8)

#: Longer words are hashed and compared one by one.
LONG_WORD = 64
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Spans:
    """Words as places in a byte array, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, texts: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.begins, self.lengths, self.texts = begins, lengths, texts
        self.rounds = range(0, int(lengths.max(initial=0)), 8)

    def read(self, spans: np.ndarray, offset: int) -> np.ndarray:
        """Up to eight bytes of each span from ``offset`` on."""
        return self.eights[self.begins[spans] + offset] & _LOW_BYTES[np.minimum(self.lengths[spans] - offset, 8)]

    def hashes(self) -> np.ndarray:
        mixed = (self.texts.astype(np.uint64) << np.uint64(8)) + self.lengths.astype(np.uint64)
        for offset in self.rounds:
            spans = np.flatnonzero(self.lengths > offset)
            mixed[spans] = (mixed[spans] ^ self.read(spans, offset)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether spans are the same word of the same text."""
        same = (self.texts[some] == self.texts[others]) & (self.lengths[some] == self.lengths[others])
        for offset in self.rounds:
            left = np.flatnonzero(same & (self.lengths[some] > offset))
            same[left] = self.read(some[left], offset) == self.read(others[left], offset)
        return same


def distinct_words(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """The number of different words in each of ``count`` texts; word i lies in texts[i]."""
    long = np.flatnonzero(lengths > LONG_WORD)
    seen = {(texts[i], data[begins[i] : begins[i] + lengths[i]].tobytes()) for i in long}
    found = np.bincount(np.array([text for text, _ in seen], np.int64), minlength=count)
    short = lengths <= LONG_WORD
    spans = Spans(data, begins[short], lengths[short], texts[short])
    waiting = np.arange(len(spans.begins))
    slots = np.full(1 << max(4, (2 * len(waiting)).bit_length()), -1, np.int64)
    places = (spans.hashes() % np.uint64(len(slots))).astype(np.int64)
    while len(waiting):
        wanted = places[waiting]
        free = slots[wanted] < 0
        slots[wanted[free]] = waiting[free]
        waiting = waiting[~spans.equal(waiting, slots[wanted])]
        places[waiting] = (places[waiting] + 1) % len(slots)
    return found + np.bincount(spans.texts[slots[slots >= 0]], minlength=count)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, distinct words, characters, capitals and symbols of each text."""
    # A space after each text ends its last word, and every text starts between words.
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    data, starts = text_bytes(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), empty, space))
    states = STATE[data]
    output = OUTPUT.ravel()[np.concatenate([[0], states[:-1]]).astype(np.uint16) * 256 + data] if len(data) else data
    places = {kind: np.flatnonzero(output & kind) for kind in (BEGINS, ENDS, CAPITAL, CONTINUES, SYMBOL)}
    count = lambda kind: np.diff(np.searchsorted(places[kind], starts))
    words = count(BEGINS)
    owners = np.repeat(np.arange(len(words)), words)
    return {
        "words": words, "distinct": distinct_words(data, places[BEGINS], places[ENDS] - places[BEGINS], owners, len(words)),
        "characters": np.diff(starts) - 1 - count(CONTINUES), "capitals": count(CAPITAL), "symbols": count(SYMBOL),
    }


def filter_outcomes(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``failed`` of every document: bit i is set if it fails filter i of ``LETTERS``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = measure(batch.column("text"))
            failed = (found["words"] < LEAST_WORDS) + 2 * (100 * found["distinct"] < LEAST_DISTINCT * found["words"])
            failed = failed + 4 * (100 * found["capitals"] > MOST_CAPITALS * found["characters"]) + 8 * (found["symbols"] > 0)
            digests = [hashlib.blake2b(text.as_buffer() or b"", digest_size=16).digest() for text in batch.column("text").fill_null("")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "source": batch.column("source"), "failed": failed.astype(np.int32), "digest": pa.array(digests, pa.binary())})

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    judged = stored(plain.mapInArrow(judge, "doc_id bigint, source string, failed int, digest binary"), "filter-outcomes")
    # Only the smallest id of each text passes E. It is looked up by text and id, so copies of one text never meet.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("failed") + F.when(copy, F.lit(1 << LETTERS.index("E"))).otherwise(F.lit(0))
    return judged.join(firsts, ["digest", "doc_id"], "left").select("doc_id", "source", failed.alias("failed"))


def order_report(outcomes: DataFrame, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of the filters and step, from part, failed, good and toxic of each document.

    A document counts once for its set of failed filters, so the work of the orders does not grow with the documents.
    """
    steps = [
        {"filter_order": "".join(order), "step": step + 1, "own": 1 << letters.index(letter), "earlier": sum(1 << letters.index(x) for x in order[:step])}
        for order in itertools.permutations(letters) for step, letter in enumerate(order)
    ]
    orders = len(steps) // len(letters)
    cells = outcomes.groupBy("part", "failed").agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    ).groupBy("part").agg(F.collect_list(F.struct("failed", "rows", "good", "toxic")).alias("cells"))
    step = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>"))
    table = cells.select("part", "cells", step.alias("at")).select("part", "cells", "at.*")

    def total(test, field: str = "rows", weight=lambda cell: F.lit(1)) -> Column:
        add = lambda sum_, cell: sum_ + F.when(test(cell["failed"]), cell[field] * weight(cell["failed"])).otherwise(F.lit(0))
        return F.aggregate("cells", F.lit(0).cast("bigint"), add)

    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda failed: failed.bitwiseAND(own) != 0
    reaches = lambda failed: failed.bitwiseAND(earlier) == 0
    here = lambda failed: fails(failed) & reaches(failed)
    # Of the filters that a document fails, each is the first in an equal share of all orders.
    return table.select(
        "part", "filter_order", "step",
        total(lambda failed: reaches(failed) & ~fails(failed)).alias("kept"),
        total(here).alias("removed"),
        total(lambda failed: fails(failed) & ~reaches(failed)).alias("redundant"),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
        total(fails, weight=lambda failed: (F.lit(orders) / F.bit_count(failed)).cast("bigint")).alias("shapley"),
    )


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The report over all documents, by source."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    outcomes = filter_outcomes(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id", "left")
    return order_report(outcomes.withColumn("part", F.coalesce("source", F.lit(""))))
