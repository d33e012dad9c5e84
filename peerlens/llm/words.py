"""Whole texts to word codes, a batch at a time, without a Python loop over words.

Arrow splits the UTF-8 bytes and encodes each distinct word once; numpy then works on
the integer codes. Slices of bounded bytes keep memory flat however large a batch is;
a single text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: Lower-cases A-Z; white space (space, tab to carriage return) separates words.
BY_SPACE = _LOWER
#: Lower-cases A-Z; everything but digits, letters and non-ASCII characters separates words.
BY_SYMBOL = np.where(
    ((_LOWER >= 0x30) & (_LOWER <= 0x39)) | ((_LOWER >= 0x61) & (_LOWER <= 0x7A)) | (_LOWER >= 0x80), _LOWER, 0x20
).astype(np.uint8)


@dataclass
class Words:
    """The words of several texts in order: text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal in every task."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[self.codes]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each starts (one more than texts). Null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split texts into words after mapping each byte through ``table``."""
    data, starts = text_bytes(texts)
    mapped = table[data]
    array = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.tobytes()), pa.py_buffer(mapped.tobytes()))
    lists = pc.ascii_split_whitespace(array)
    flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not filled.all():
        flat = flat.filter(pa.array(filled))
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
    encoded = flat.dictionary_encode()
    return Words(encoded.indices.to_numpy().astype(np.int64), bounds.astype(np.int64), encoded.dictionary)


_LIBC = ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system, since Spark keeps idle Python workers alive beside the JVM."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):  # the GNU C library only
        _LIBC.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
            release_memory()


def keep_rows(docs: DataFrame, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose texts are ``wanted``, unchanged and where they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(wanted(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
