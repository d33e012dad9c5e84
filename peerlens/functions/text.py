"""Keyword predicates on titles.

Keywords match as literal substrings: '%' and '_' have no special meaning. The
case-insensitive form lower-cases both sides and does no width or kana folding,
so 'PAD' also matches 'iPad' but not a full-width 'ＰＡＤ'.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


# Shorter keyword lists are tested one keyword after the other.
INDEXED_FROM = 100


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def contains_any(col: Column | str, keywords: Iterable[str], ignore_case: bool = True) -> Column:
    """True where the text contains at least one keyword; False for an empty list.

    NULL text gives NULL, which a filter treats as false.
    """
    text = _col(col)
    words = list(dict.fromkeys(k.lower() if ignore_case else k for k in keywords if k))
    text = F.lower(text) if ignore_case else text
    if not words:
        return F.lit(False)
    if len(words) >= INDEXED_FROM:
        return _contains_indexed(text, words)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(k)) for k in words])


def _contains_indexed(text: Column, words: list[str]) -> Column:
    """The same test for long lists: each place of the text is held only against the keywords that can start there.

    Keywords are listed by a hash of their first two characters, or of their only one, in an
    array that is constant in the plan.
    """
    slots: list[list[str]] = [[] for _ in range(2 * len(words) + 1)]
    for word in words:
        slots[zlib.crc32(word[:2].encode()) % len(slots)].append(word)
    index = F.from_json(F.lit(json.dumps(slots)), "array<array<string>>")
    widths = sorted({min(2, len(word)) for word in words})

    def starts_here(place: Column) -> Column:
        rest = F.substr(text, place)
        listed = [index[F.crc32(F.encode(F.substr(text, place, F.lit(width)), "utf-8")) % len(slots)] for width in widths]
        return reduce(lambda a, b: a | b, [F.exists(found, lambda word: F.startswith(rest, word)) for found in listed])

    return F.exists(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), starts_here)


def contains_none(col: Column | str, keywords: Iterable[str]) -> Column:
    """True where the lower-cased text contains none of the keywords.

    An empty list keeps every row, NULL text included.
    """
    words = [k for k in keywords if k]
    if not words:
        return F.lit(True)
    return ~F.coalesce(contains_any(col, words, ignore_case=True), F.lit(False))
