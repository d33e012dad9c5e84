"""License notices in texts: fingerprints find them, alignment measures them.

Each notice is cut into overlapping three-word runs, of which winnowing keeps the least
hash in every window, so any shared run of ``RUN + WINDOW - 1`` words keeps a common
fingerprint. An inverted index from fingerprint to notice and position picks candidate
places in a text, and a banded alignment there reports how much of the notice is present
and where, with words changed, missing or added along the way. A full text may stand in
several stretches, with a passage added or left out between them: the band then spans them all.

Versions and variants of a license differ in few words. A short notice is therefore only
named if its name, its version number and words such as Lesser or NC are in the text, and no such
word of another variant is. Full texts are told apart by how many of their words match.

The notices are a small table that every task holds; ``MOST_NOTICE_WORDS`` checks it.
Texts never move between tasks.

Defined results: a null or empty text has no notices. A notice that occurs several times
is reported each time, and of overlapping notices the one with the most matching words; repeated rows are each scanned; an empty table gives no rows.
Notices shorter than a run cannot be found and are an error. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlens.llm.words import BY_SYMBOL, slices, split_words

RUN = 3
WINDOW = 2
BAND = 6
LEAST_COVERAGE = 0.8
MOST_NOTICE_WORDS = 200_000

#: Notices from this length on are full texts.
FULL_TEXT_WORDS = 120
#: The least share of a full text's words that start a fingerprint found in its stretches. With
#: ``LEAST_COVERAGE`` of the words in place there are about twice as many.
LEAST_IN_LINE = 0.05
#: The same for one stretch, which tells it from a few common phrases.
LEAST_IN_STRETCH = 0.02
#: Words that stand for a variant of a license.
VARIANT_WORDS = "lesser library affero documentation sa nc nd sharealike noncommercial noderivatives noderivs"
#: Names that a notice does not go without.
NAME_WORDS = "apache bsd cc creative gnu isc mit mozilla"

#: License notices as they stand in documents and source files.
NOTICES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
}

_CC_PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}."
        NOTICES[f"CC-{_kind}-{_version} name"] = f"Creative Commons {'-'.join(_CC_PARTS[part] for part in _kind.split('-'))} {_version}"
for _short, _name, _versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
    for _version in _versions:
        _id = f"{_short}-{_version}" + ".0" * ("." not in _version)
        NOTICES[_id] = f"This work is licensed under the GNU {_name}General Public License, version {_version}."
        _thing = "library" if _short == "LGPL" else "program"
        NOTICES[f"{_id} header"] = (
            f"This {_thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}General Public "
            f"License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."
        )
NOTICES |= {
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "ISC": "Licensed under the ISC License.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# What follows the terms, as instructions for use, is often left out.
NOTICES |= {
    f"{path.stem} text": path.read_text(encoding="utf-8").split("END OF TERMS AND CONDITIONS")[0]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
}


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of every run of ``RUN`` words, by its first word."""
    runs = hashes[: max(0, len(hashes) - RUN + 1)].copy()
    for offset in range(1, RUN):
        runs = (runs * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[offset : offset + len(runs)]
        runs ^= runs >> np.uint64(29)
    return runs


class NoticeIndex:
    """Winnowed fingerprints of the notices, each with its notice and position."""

    def __init__(self, notices: Mapping[str, str]):
        self.names = list(notices)
        words = split_words(pa.array(notices.values(), pa.string()), BY_SYMBOL)
        if len(words.codes) > MOST_NOTICE_WORDS:
            raise ValueError(f"more than {MOST_NOTICE_WORDS} words of notices")
        self.words, found = [], []
        hashes = words.hashes()
        self.variants = set(split_words(pa.array([VARIANT_WORDS]), BY_SYMBOL).hashes().tolist())
        numbers = {code for code, word in enumerate(words.vocabulary.to_pylist()) if word.isdigit()}
        names = set(split_words(pa.array([NAME_WORDS]), BY_SYMBOL).hashes().tolist())
        needed = self.variants | names | {int(hash_) for hash_, code in zip(hashes, words.codes.tolist()) if code in numbers}
        for notice, (start, end) in enumerate(zip(words.starts, words.starts[1:])):
            runs = _runs(hashes[start:end])
            if not len(runs):
                raise ValueError(f"notice {self.names[notice]!r} has fewer than {RUN} words")
            self.words.append(hashes[start:end])
            size = min(WINDOW, len(runs))
            kept = {at + int(runs[at : at + size].argmin()) for at in range(len(runs) - size + 1)}
            found += [(int(runs[at]), notice, at) for at in sorted(kept)]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for run, notice, at in found:
            self.places[run].append((notice, at))
        self.fingerprints = np.unique(np.array([run for run, _, _ in found], np.uint64))
        self.telling = [set(own.tolist()) & needed for own in self.words]

    def fits(self, notice: int, span: list[int]) -> bool:
        """Whether the words in a text are those of this variant of the license."""
        if len(self.words[notice]) >= FULL_TEXT_WORDS:
            return True
        there = set(span)
        return self.telling[notice] <= there and there & self.variants <= self.telling[notice]


def align(notice: np.ndarray, text: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """(matching words, first word, end) of the best alignment that stays within ``band`` of ``start``."""
    notice, text = np.asarray(notice, np.uint64), np.asarray(text, np.uint64)
    if start >= 0 and np.array_equal(text[start : start + len(notice)], notice):
        return len(notice), start, start + len(notice)
    # A cell holds the matches so far and, below them, the latest place where so many begin.
    one, width = 1 << 40, 2 * band + 1
    low = start - band
    places = np.arange(low, low + len(notice) + width)
    inside = (places >= 0) & (places < len(text))
    words = np.zeros(len(places), np.uint64)
    words[inside] = text[places[inside]]
    before = np.zeros(width + 1, np.int64)
    best = (0, 0, 0)
    for at, word in enumerate(notice):
        here = slice(at, at + width)
        row = np.maximum(before[:-1], before[1:])
        same = np.flatnonzero((words[here] == word) & inside[here])
        if len(same):
            earlier = before[same]
            row[same] = np.maximum(row[same], np.where(earlier > 0, earlier, places[here][same]) + one)
        row = np.maximum.accumulate(row)
        count = int(row[-1]) >> 40
        if count > best[0]:
            first = int(np.searchsorted(row, count << 40))
            best = (count, int(row[first]) & (one - 1), low + at + first + 1)
        before[:-1] = row
    return best


def _likely_places(starts: Counter[int], size: int) -> Iterator[tuple[int, int]]:
    """(start, band) of the places where a notice of ``size`` words may stand.

    ``starts`` counts fingerprints by where the notice would begin. Words added or left out
    shift that beginning, so a full text is searched across all stretches that lie less than
    half its length apart; a second copy of it begins further on.
    """
    band = min(BAND, size // 2)
    if size < FULL_TEXT_WORDS:
        last = None
        for start in sorted(starts):
            if last is None or start - last > band:  # else the same place, seen through another fingerprint
                last = start
                yield start, band
        return
    near = lambda start: sum(starts[start + shift] for shift in range(-band, band + 1))
    groups: list[list[int]] = []
    for start in sorted(start for start in starts if near(start) >= LEAST_IN_STRETCH * size):
        if groups and start - groups[-1][-1] < size // 2:
            groups[-1].append(start)
        else:
            groups.append([start])
    for group in groups:
        if sum(starts[start] for start in group) >= LEAST_IN_LINE * size:
            middle = (group[0] + group[-1]) // 2
            yield middle, group[-1] - middle + band


def _best(found: list[tuple]) -> list[tuple]:
    """Of notices that overlap in a text, the one with the most matching words, then the tightest."""
    taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
    best = []
    for match in sorted(found, key=lambda match: (match[0], -match[1], -match[2], match[3:])):
        first, end = match[3:5]
        if all(end <= a or first >= b for a, b in taken[match[0]]):
            taken[match[0]].append((first, end))
            best.append(match)
    return best


def find_notices(docs: DataFrame, notices: Mapping[str, str] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per notice found in ``docs`` (doc_id, text).

    Returns doc_id, license, coverage (share of the notice's words that match, in order),
    and the span as first_word and end_word, counted from 0.
    """
    index = NoticeIndex(NOTICES if notices is None else notices)
    kind = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), BY_SYMBOL)
            hashes, ids = words.hashes(), batch.column("doc_id").to_pylist()
            runs = _runs(hashes)
            hits = np.flatnonzero(np.isin(runs, index.fingerprints))
            owners = np.searchsorted(words.starts, hits, side="right") - 1
            begins: dict[tuple[int, int], Counter[int]] = defaultdict(Counter)
            for hit, owner in zip(hits.tolist(), owners.tolist()):
                for notice, at in index.places[int(runs[hit])]:
                    begins[owner, notice][hit - at] += 1
            found = []
            for (owner, notice), starts in begins.items():
                low, high = int(words.starts[owner]), int(words.starts[owner + 1])
                size = len(index.words[notice])
                for start, band in _likely_places(starts, size):
                    left = max(low, start - band)
                    text = hashes[left : min(high, start + size + band)]
                    count, first, end = align(index.words[notice], text, start - left, band)
                    if count >= least * size and index.fits(notice, text[first:end].tolist()):
                        found.append((owner, count, first - end, left + first - low, left + end - low, notice))
            rows = [(ids[owner], index.names[notice], count / len(index.words[notice]), first, end) for owner, count, _, first, end, notice in _best(found)]
            columns = zip(*rows) if rows else [[]] * len(kind)
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, kind)], schema=kind)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, license string, coverage double, first_word bigint, end_word bigint")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and span."""
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))
