"""Token ids of whole documents in compact binary files, and back.

A file holds whole documents in ascending order of doc_id. Its ids are ranked by how often
they occur in the file, and each rank takes one to four bytes, so frequent ids take one.
The byte counts stand apart from the data, four to a control byte, and numpy decodes a
whole file through a table of all control bytes. Every file has its own ranking: it can be
read alone, and writing needs no earlier pass over the tokens.

Layout, little-endian: the header (``HEADER``), then doc_id (int64), whether it is null
(uint8) and the id count (int64) of each document, the ids by rank (uint32), the control
bytes and the data bytes, and a line feed, with which Spark's text writer ends a file.

Defined results: a null or empty text has only the end id. Documents without an id come
first. Rows that share a doc_id all stay, ordered by a hash of their texts. An empty table
gives a folder without documents.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm.components import stored
from peerlens.llm.words import slices, text_bytes
from peerlens.sources.storage import new_work_folder

#: A file is closed once it has this many ids, so a task holds no more and one document.
FILE_TOKENS = 4 << 20
#: Text bytes of one task, and of the texts that it encodes together.
PART_BYTES = 32 << 20
SLICE_BYTES = 8 << 20
#: A task forgets its encoded pieces beyond this many.
CACHED_PIECES = 500_000
END_ID = 2

HEADER = np.dtype([("magic", "S4"), ("version", "<u4"), ("part", "<i8"), ("piece", "<i8"), ("documents", "<i8"), ("tokens", "<i8"), ("ranks", "<i8")])
MAGIC = b"RBVT"

#: Byte counts of the four ids that a control byte describes, first id in the lowest bits.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

#: Kinds of bytes: 0 white space, 1 letters, 2 digits, 3 marks that never belong to a longer token's name, 4 all others.
KINDS = np.full(256, 4, np.uint8)
for _kind, _bytes in enumerate([b" \t\n\v\f\r", string.ascii_letters.encode(), string.digits.encode(), b"!\"#$%&()*+,-./:;=?@[]{}"]):
    KINDS[list(_bytes)] = _kind
#: Whether a text is cut between two kinds: around white space, digits beside any of 1 to 3, and letters beside marks.
CUTS = np.zeros((5, 5), bool)
CUTS[0] = CUTS[2, 1:4] = CUTS[1:4, 2] = CUTS[1, 3] = CUTS[3, 1] = True


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of several adjoining stretches of up to four items starts; in 32 bits if they suffice, to halve the memory."""
    ends = np.cumsum(sizes, dtype=np.int32 if len(sizes) < 1 << 29 else np.int64)
    return np.subtract(ends, sizes, out=ends)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids by falling frequency (ties: smaller id), the control bytes and the data bytes."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    extra = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        extra[: len(ids)] += ranks >= 1 << bits
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    extra = extra[: len(ids)]
    starts = _starts(extra + np.uint8(1))
    data = np.zeros(len(ids) + extra.sum(dtype=np.int64), np.uint8)
    data[starts] = ranks & 255
    for byte in (1, 2, 3):
        longer = np.flatnonzero(extra >= byte)
        data[starts[longer] + byte] = ranks[longer] >> np.uint32(8 * byte) & 255
    return ranked, control, data


def unpack(ranked: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids behind the control and data bytes."""
    sizes = SIZES[control].ravel()[:count]
    starts = _starts(sizes)
    ranks = data[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(sizes > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranked[ranks]


def pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut at white space, which is dropped, and at ``CUTS``; and where each text's pieces end."""
    data, starts = text_bytes(texts)
    kinds = KINDS[data]
    begins = CUTS.ravel()[np.concatenate([[0], kinds[:-1]]).astype(np.uint8) * len(CUTS) + kinds] if len(data) else np.zeros(0, bool)
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    kept = kinds > 0
    begins = np.flatnonzero(begins & kept)
    offsets = np.append(np.cumsum(kept, dtype=np.int32)[begins] - 1, np.count_nonzero(kept)).astype(np.int64)
    cut = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[kept]))
    return cut.dictionary_encode(), np.searchsorted(begins, starts[1:])


class Encoder:
    """Texts to token ids.

    With ``by_piece`` every distinct piece of the texts is encoded once. That is right only
    for tokenizers that drop white space, take every digit alone and part letters from marks.
    """

    def __init__(self, tokenizer: bytes, by_piece: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer, self.by_piece = Tokenizer.from_buffer(tokenizer), by_piece
        # Where plain letters reach the model in lower case and whole, they can be given to it directly.
        self.direct = by_piece and self.tokenizer.normalizer.normalize_str("Az") == "az" and self.tokenizer.pre_tokenizer.pre_tokenize_str("az") == [("az", (0, 2))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        model = self.tokenizer.model
        found = [[token.id for token in model.tokenize(text.lower())] if self.direct and text.isascii() and text.isalpha() else None for text in texts]
        rest = [place for place, ids in enumerate(found) if ids is None]
        for place, encoded in zip(rest, self.tokenizer.encode_batch_fast([texts[place] for place in rest], add_special_tokens=False)):
            found[place] = encoded.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), np.cumsum(counts)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids end."""
        if not self.by_piece:
            return self._encode(texts.fill_null("").to_pylist())
        if len(self.known) > CACHED_PIECES:
            self.forget()
        cut, text_ends = pieces(texts)
        vocabulary, before = cut.dictionary.to_pylist(), len(self.known)
        places = np.array([self.known.setdefault(piece, len(self.known)) for piece in vocabulary], np.int64)
        if len(self.known) > before:
            ids, ends = self._encode([vocabulary[i] for i in np.flatnonzero(places >= before)])
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + ends])
        places = places[cut.indices.to_numpy()]
        firsts = self.ends[places]
        counts = self.ends[places + 1] - firsts
        ends = np.cumsum(counts)
        total = ends[-1] if len(ends) else 0
        small = np.int32 if total < 1 << 31 else np.int64
        positions = np.repeat((firsts - ends + counts).astype(small), counts)
        positions += np.arange(total, dtype=small)
        return self.ids[positions], np.concatenate([[0], ends])[text_ends]


def _file(part: int, piece: int, rows: list[tuple]) -> bytes:
    names, ids, counts = (np.concatenate(column) if len(rows) > 1 else column[0] for column in zip(*rows))
    ranked, control, data = pack(ids)
    head = np.array([(MAGIC, 1, part, piece, len(names), len(ids), len(ranked))], HEADER)
    return b"".join(piece.tobytes() for piece in (head, names["id"], names["null"], counts, ranked, control, data))


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, by_piece: bool = False) -> None:
    """Encode the texts of ``docs`` (doc_id, text) with the tokenizer file and write them to ``folder``."""
    with open(tokenizer, "rb") as file:
        vocabulary = file.read()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hashed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    order = ("doc_id", "text_hash", "row")
    ordered = hashed.repartitionByRange(max(1, -(-size // PART_BYTES)), *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, piece, rows, held = Encoder(vocabulary, by_piece), TaskContext.get().partitionId(), 0, [], 0
        for batch in slices(batches, most=SLICE_BYTES):
            ids, ends = encoder.texts(batch.column("text"))
            names = np.zeros(batch.num_rows, [("id", "<i8"), ("null", "u1")])
            names["id"], names["null"] = batch.column("doc_id").fill_null(0), batch.column("doc_id").is_null()
            rows.append((names, np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1))
            held += len(ids) + len(ends)
            if held >= FILE_TOKENS:
                yield pa.record_batch({"file": pa.array([_file(part, piece, rows)], pa.binary())})
                piece, rows, held = piece + 1, [], 0
        if rows:
            yield pa.record_batch({"file": pa.array([_file(part, piece, rows)], pa.binary())})

    # A text file of one line without an encoding is the bytes themselves and a line feed.
    files = ordered.select("doc_id", "text").mapInArrow(write, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder: doc_id, its file (part and piece), its place among the file's ids, and its ids as uint32 bytes."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _documents(np.frombuffer(content.as_buffer(), np.uint8))

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(documents, "part long, piece long, doc_id long, place long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """``start``, the number of ids of all documents before it, in the place of part, piece and place.

    ``documents`` has all rows of a folder with their ``n_tokens``, written beforehand, as
    they are read twice; their ids should be gone, since rows may be shuffled.
    """
    sizes = documents.groupBy("part", "piece").agg(F.sum("n_tokens").alias("tokens"))
    # Offsets within each part, then of the parts: no window holds more than one part's files, or one row a part.
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("earlier_parts"))
    starts = sizes.withColumn("earlier_files", before(Window.partitionBy("part").orderBy("piece"))).join(parts, "part")
    start = (F.col("earlier_parts") + F.col("earlier_files") + F.col("place")).alias("start")
    rest = [c for c in documents.columns if c not in ("part", "piece", "place", "doc_id")]
    return documents.join(starts, ["part", "piece"]).select("doc_id", start, *rest)


def _documents(content: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The documents of one file, in batches of bounded size."""
    head, at = content[: HEADER.itemsize].view(HEADER)[0], HEADER.itemsize
    if head["magic"] != MAGIC:
        raise ValueError("not a token file")

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        at += count * np.dtype(kind).itemsize
        return np.frombuffer(content[at - count * np.dtype(kind).itemsize : at].tobytes(), kind)

    count = int(head["documents"])
    doc_ids, nulls, counts = take(count, "<i8"), take(count, "u1"), take(count, "<i8")
    ranked, control = take(int(head["ranks"]), "<u4"), take(-(-int(head["tokens"]) // 4), "u1")
    ids, ends = unpack(ranked, control, content[at:-1], int(head["tokens"])).astype("<u4", copy=False), np.cumsum(counts)
    begin = 0
    while begin < count:
        first = ends[begin] - counts[begin]
        end = max(begin + 1, int(np.searchsorted(ends, first + (1 << 20), side="right")))
        places = np.append(ends[begin:end] - counts[begin:end], ends[end - 1])
        values = pa.BinaryArray.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer((4 * (places - first)).astype(np.int32)), pa.py_buffer(ids[first : places[-1]])])
        yield pa.record_batch({
            "part": np.full(end - begin, head["part"], np.int64), "piece": np.full(end - begin, head["piece"], np.int64),
            "doc_id": pa.array(doc_ids[begin:end], mask=nulls[begin:end].astype(bool)), "place": places[:-1], "ids": values,
        })
        begin = end


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and return each one's place, length and checksum.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    target = new_work_folder(spark, "token-files")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", target, by_piece=True)
    length = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    digests = read_tokens(spark, target).select("doc_id", "part", "piece", "place", length, F.crc32("ids").alias("ids_crc32"))
    return with_starts(stored(digests, "token-digests"))
