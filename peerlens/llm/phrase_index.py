"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores the postings of every training word: one row per segment (a few
megabytes of whole documents) holds its sorted words, and per word the positions where
it stands. ``find_phrases`` intersects the offset-adjusted posting lists of each phrase,
rarest word first, so most phrases end at their first list. Segments split documents,
not words, so a frequent word never gathers in one task, and no step shuffles text.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.

Defined results: a null or empty text has no words and no hits. Repeated documents, and
those without an id, are each reported. Repeated items count once, by id; an item with a null id marks words but
is not listed. An empty benchmark leaves every document clean. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.words import BY_SYMBOL, slices, split_words
from peerlens.sources.storage import new_work_folder

WINDOW_WORDS = 10
#: Text of one index segment, and words of one block of benchmark items (held in memory by a task).
SEGMENT_BYTES = 4 << 20
BLOCK_WORDS = 500_000
#: Postings with which a search step starts, and those of its last phrase.
STEP_POSTINGS = 1 << 20

_INDEX = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.binary()), ("terms", pa.list_(pa.string())),
    ("bounds", pa.binary()), ("postings", pa.binary()), ("hits", pa.binary()),
    ("found_docs", pa.list_(pa.int64())), ("found_items", pa.list_(pa.int64())),
])
_INDEX_SQL = (
    "doc_ids array<bigint>, starts binary, terms array<string>, bounds binary, postings binary, hits binary, "
    "found_docs array<bigint>, found_items array<bigint>"
)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index row of every few megabytes of (doc_id, text) rows."""
    for batch in slices(batches, "text", SEGMENT_BYTES):
        words = split_words(batch.column("text"), BY_SYMBOL)
        order = np.argsort(words.codes, kind="stable").astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(words.codes, minlength=len(words.vocabulary)))])
        one_list = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        columns = {
            "doc_ids": one_list(batch.column("doc_id")), "starts": [words.starts.tobytes()], "terms": one_list(words.vocabulary.cast(pa.string())),
            "bounds": [bounds.astype(np.int64).tobytes()], "postings": [order.tobytes()], "hits": [b""], "found_docs": [[]], "found_items": [[]],
        }
        yield pa.record_batch([columns[field.name] if isinstance(columns[field.name], pa.Array) else pa.array(columns[field.name], field.type) for field in _INDEX], schema=_INDEX)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def build_index(docs: DataFrame) -> DataFrame:
    """The positional inverted index of ``docs`` (doc_id, text), one row per segment."""
    return _texts(docs).mapInArrow(_segments, _INDEX_SQL)


class Segment:
    """One index row: its words' posting lists, and exact search over them."""

    def __init__(self, row: dict[str, pa.Scalar]):
        read = lambda name, kind: np.frombuffer(row[name].as_buffer() or b"", kind)
        self.terms = row["terms"].values
        self.starts, self.bounds = read("starts", np.int64), read("bounds", np.int64)
        self.postings = read("postings", np.int32)
        self.size = len(self.postings)
        hits = read("hits", np.uint8)
        self.hit = np.unpackbits(hits, count=self.size).astype(bool) if len(hits) else np.zeros(self.size, bool)
        self.keys = np.repeat(np.arange(len(self.terms)), np.diff(self.bounds)) * np.int64(self.size + 1) + self.postings

    def has(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether each position is in its term's posting list."""
        key = term * np.int64(self.size + 1) + position
        at = np.minimum(np.searchsorted(self.keys, key), max(self.size - 1, 0))
        return self.keys[at] == key

    def doc_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, position, side="right") - 1

    def phrases(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase row, start position) of every exact occurrence; terms is a phrase-by-word matrix, -1 for unknown words.

        Phrases come a few at a time, so that common words never fill the memory.
        """
        known = np.flatnonzero((terms >= 0).all(axis=1))
        if not len(known) or not self.size:
            return
        counts = np.diff(self.bounds)[terms[known]]
        rarity = np.argsort(counts, axis=1, kind="stable")
        steps = np.cumsum(counts.min(axis=1)) // STEP_POSTINGS
        for part in np.split(np.arange(len(known)), np.flatnonzero(np.diff(steps)) + 1):
            yield self._occurrences(terms, known[part], rarity[part])

    def _occurrences(self, terms: np.ndarray, known: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = terms[known, rarity[:, 0]]
        lengths = self.bounds[first + 1] - self.bounds[first]
        which = np.repeat(np.arange(len(known)), lengths)
        within = np.arange(len(which)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        begin = self.postings[self.bounds[first][which] + within] - rarity[which, 0]
        keep = (begin >= 0) & (begin + terms.shape[1] <= self.size)
        which, begin = which[keep], begin[keep]
        for k in range(1, terms.shape[1]):
            offset = rarity[which, k]
            keep = self.has(terms[known[which], offset], begin + offset)
            which, begin = which[keep], begin[keep]
        keep = self.doc_of(begin) == self.doc_of(begin + terms.shape[1] - 1)
        return known[which[keep]], begin[keep].astype(np.int64)

    def near(self, terms: np.ndarray, span: int) -> np.ndarray:
        """Starts of the stretches of ``span`` words in one document that hold all ``terms``, in any order."""
        terms = np.unique(terms)
        if not self.size or not len(terms) or terms[0] < 0:
            return np.zeros(0, np.int64)
        begin = np.sort(np.concatenate([self.postings[self.bounds[t]:self.bounds[t + 1]] for t in terms])).astype(np.int64)
        ends = np.minimum(begin + span, self.starts[self.doc_of(begin) + 1])
        for term in terms[np.argsort(np.diff(self.bounds)[terms])]:
            list_ = np.append(self.postings[self.bounds[term]:self.bounds[term + 1]], np.iinfo(np.int32).max)
            keep = list_[np.searchsorted(list_, begin)] < ends
            begin, ends = begin[keep], ends[keep]
        return begin


def _windows(codes: np.ndarray, starts: np.ndarray, window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window length its distinct windows as word codes, and the items that hold them.

    Window i is in items[bounds[i]:bounds[i + 1]]. An item shorter than a window is one window.
    """
    lengths, found = np.diff(starts), []
    for size in np.unique(np.minimum(lengths, window)):
        items = np.flatnonzero(lengths == size if size < window else lengths >= window)
        if size:
            count = lengths[items] - size + 1
            item = np.repeat(items, count)
            first = starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            distinct, number = np.unique(codes[first[:, None] + np.arange(size)].astype(np.int32), axis=0, return_inverse=True)
            holders = np.unique(np.stack([number.ravel(), item]), axis=1)
            found.append((distinct, np.searchsorted(holders[0], np.arange(len(distinct) + 1)), holders[1]))
    return found


def _blocks(items: DataFrame) -> list[Callable[[], tuple[list[int | None], list[str]]]]:
    """Readers of the benchmark's (item_id, text) rows in blocks of about ``BLOCK_WORDS`` words."""
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + letters // (5 * BLOCK_WORDS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))

    def read(number: int) -> tuple[list[int | None], list[str]]:
        rows = items.where(block == number).collect()
        return [row.item_id for row in rows], [row.text for row in rows]

    return [partial(read, number) for number in range(count)]


def find_phrases(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per indexed document: doc_id, n_words, n_hit and the items found in it.

    A word is hit if it lies in an occurrence of ``window`` consecutive item words. Items
    are searched block by block, so a task holds one block whatever the benchmark's size;
    between blocks, the index is written with its hits so far.
    """
    return _found(index, iter, items, window)


def _found(rows: DataFrame, segments: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], items: DataFrame, window: int) -> DataFrame:
    """The hits in the index that ``segments`` makes of ``rows``, inside the task that searches it."""
    *earlier, last = _blocks(items)
    for read in earlier:
        search = _search(*read(), window)
        rows, segments = _stored(rows.mapInArrow(lambda batches: search(segments(batches)), _INDEX_SQL)), iter
    search = _search(*last(), window)
    # One pass, and so one Python process for each task, searches and reports.
    return rows.mapInArrow(lambda batches: _document_hits(search(segments(batches))), "doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>")


def _search(ids: list[int | None], texts: list[str], window: int):
    words = split_words(pa.array(texts, pa.string()), BY_SYMBOL)
    windows, vocabulary = _windows(words.codes, words.starts, window), words.vocabulary.cast(pa.string())
    named, names = np.array([i is not None for i in ids], bool), np.array([i or 0 for i in ids], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                segment = Segment(row)
                known = pc.index_in(vocabulary, value_set=segment.terms).fill_null(-1).to_numpy().astype(np.int64)
                docs, found = [np.array(row["found_docs"].as_py(), np.int64)], [np.array(row["found_items"].as_py(), np.int64)]
                edges = np.zeros(segment.size + 1, np.int32)
                for codes, bounds, items in windows:
                    for phrase, begin in segment.phrases(known[codes]):
                        np.add.at(edges, begin, 1)
                        np.add.at(edges, begin + codes.shape[1], -1)
                        doc, phrase = np.unique(np.stack([segment.doc_of(begin), phrase]), axis=1)
                        counts = bounds[phrase + 1] - bounds[phrase]
                        held = items[np.repeat(bounds[phrase + 1] - np.cumsum(counts), counts) + np.arange(counts.sum())]
                        pairs = np.unique(np.stack([np.repeat(doc, counts), held])[:, named[held]], axis=1)
                        docs.append(pairs[0])
                        found.append(names[pairs[1]])
                segment.hit |= np.cumsum(edges[:-1]) > 0
                changed = {"hits": np.packbits(segment.hit).tobytes(), "found_docs": np.concatenate(docs), "found_items": np.concatenate(found)}
                yield pa.RecordBatch.from_arrays([
                    pa.array([changed[field.name]], field.type) if field.name in changed else batch.column(field.name).slice(at, 1).cast(field.type)
                    for field in _INDEX
                ], schema=_INDEX)

    return search


def find_near(index: DataFrame, words: list[str], span: int) -> DataFrame:
    """Where ``words`` stand together, in any order: doc_id and first_word of every stretch of ``span`` words that holds them all.

    A stretch starts with one of the words, and first_word counts the document's words from 0.
    """
    wanted = split_words(pa.array(words, pa.string()), BY_SYMBOL).vocabulary.cast(pa.string())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[at] for name in batch.schema.names})
                begin = segment.near(pc.index_in(wanted, value_set=segment.terms).fill_null(-1).to_numpy().astype(np.int64), span)
                doc = segment.doc_of(begin)
                yield pa.record_batch({"doc_id": batch.column("doc_ids")[at].values.take(pa.array(doc)), "first_word": begin - segment.starts[doc]})

    return index.mapInArrow(search, "doc_id bigint, first_word bigint")


def _document_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64()))])
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            ids, starts = row["doc_ids"].values, np.frombuffer(row["starts"].as_buffer() or b"", np.int64)
            hit = np.unpackbits(np.frombuffer(row["hits"].as_buffer() or b"", np.uint8), count=starts[-1]).astype(np.int64)
            marked = np.concatenate([[0], np.cumsum(hit)])[starts]
            items: list[set[int]] = [set() for _ in ids]
            for doc, item in zip(row["found_docs"].as_py(), row["found_items"].as_py()):
                items[doc].add(item)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.diff(starts)), pa.array(np.diff(marked)), pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
            ], schema=kind)


def _stored(index: DataFrame) -> DataFrame:
    folder = new_work_folder(index.sparkSession, "phrase-index")
    index.write.parquet(folder)
    return index.sparkSession.read.parquet(folder)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document of ``docs``: doc_id, n_words, n_hit and the benchmark items found.

    Each segment of the index is searched where it is built. It is several megabytes long, and
    many of them in Spark's buffers at once would need more memory than the search itself.
    """
    return _found(_texts(docs), _segments, items, WINDOW_WORDS)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark: word counts, items found and their digest."""
    hits = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
