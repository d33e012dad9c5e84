"""Keyword rules, thresholds and collection periods.

The rules come from a small configuration table with columns ``rule_id``, ``role``,
``segment`` and ``keyword``. Roles:

* ``game`` - the game name that starts every planned search
* ``topic`` - case-sensitive title keywords that keep a search hit
* ``attribute`` - per-segment style keywords (``segment`` names the segment)
* ``skill`` - skill keywords shared by the segments
* ``footage`` - keywords of footage videos
* ``exclude`` - title keywords that remove a competitor video
* ``genre`` - keywords of the optional genre subset
* ``period`` - ``segment`` is the period name, ``keyword`` the UTC date range
  ``YYYY-MM-DD/YYYY-MM-DD``, both ends inclusive

Keywords are trimmed of surrounding whitespace (full-width spaces included), and
blank keywords are ignored. The
table is configuration, so it is read once to the driver behind a size check and
turned into literal predicates that Catalyst folds into the scan's projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Segments compared with the own channel, and the segment of footage searches.
OWN_STRATEGY = "own_strategy"
MAINSTREAM = "mainstream"
FOOTAGE_SEARCH = "footage_search"
SELF_SEGMENT = "self"
COMPARED_SEGMENTS = (OWN_STRATEGY, MAINSTREAM)
ALL_SEGMENTS = (OWN_STRATEGY, MAINSTREAM, FOOTAGE_SEARCH)

# Video types by duration in seconds: shorts up to 60 (0 included), regular 61 to 600.
SHORTS = "shorts"
REGULAR = "regular"
SHORT_MAX_SECONDS = 60
DURATION_CAP_SECONDS = 600

# Channels of at most this many subscribers count as similar in size to the own one.
SIMILAR_SCALE_MAX_SUBSCRIBERS = 400

# Label of the totals line in the own channel's exports.
TOTALS_LABEL = "合計"

# All rules are held by the driver and in every plan that reads them, some 100 bytes each.
# A larger table is refused.
MAX_RULES = 1_000_000

ROLES = ("game", "topic", "attribute", "skill", "footage", "exclude", "genre", "period")


def _clean(keyword: str | None) -> str:
    """The keyword without surrounding whitespace, full-width spaces included."""
    return (keyword or "").strip()


def _unique(values: list[str]) -> tuple[str, ...]:
    seen: dict[str, None] = {}
    for v in values:
        if v and v not in seen:
            seen[v] = None
    return tuple(seen)


@dataclass(frozen=True)
class Period:
    """A named, inclusive range of publish dates."""

    name: str
    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class KeywordRules:
    """Keyword lists by role, in rule-id order, trimmed and without blanks."""

    game: tuple[str, ...] = ()
    topic: tuple[str, ...] = ()
    attributes: dict[str, tuple[str, ...]] = field(default_factory=dict)
    skill: tuple[str, ...] = ()
    footage: dict[str, tuple[str, ...]] = field(default_factory=dict)
    exclude: tuple[str, ...] = ()
    genre: tuple[str, ...] = ()
    periods: tuple[Period, ...] = ()

    def footage_keywords(self) -> tuple[str, ...]:
        return _unique([k for ks in self.footage.values() for k in ks])

    @staticmethod
    def from_rows(rows: list[tuple[int, str, str | None, str]]) -> KeywordRules:
        """Build from ``(rule_id, role, segment, keyword)`` tuples."""
        by_role: dict[str, list[str]] = {r: [] for r in ROLES}
        attributes: dict[str, list[str]] = {}
        footage: dict[str, list[str]] = {}
        periods: list[Period] = []
        for _, role, segment, keyword in sorted(rows, key=lambda r: (r[0] is None, r[0])):
            word = _clean(keyword)
            if not word or role not in by_role:
                continue
            if role == "attribute" and segment:
                attributes.setdefault(segment, []).append(word)
            elif role == "footage":
                footage.setdefault(segment or "", []).append(word)
            elif role == "period" and segment:
                start, _, end = word.partition("/")
                periods.append(
                    Period(segment, dt.date.fromisoformat(start.strip()), dt.date.fromisoformat(end.strip()))
                )
            else:
                by_role[role].append(word)
        return KeywordRules(
            game=_unique(by_role["game"]),
            topic=_unique(by_role["topic"]),
            attributes={s: _unique(ks) for s, ks in attributes.items()},
            skill=_unique(by_role["skill"]),
            footage={s: _unique(ks) for s, ks in footage.items()},
            exclude=_unique(by_role["exclude"]),
            genre=_unique(by_role["genre"]),
            periods=tuple(periods),
        )

    @staticmethod
    def from_table(rules: DataFrame, max_rules: int = MAX_RULES) -> KeywordRules:
        """Read a keyword_rules table, refusing one with more than ``max_rules`` rows."""
        rows = (
            rules.select("rule_id", "role", "segment", "keyword").limit(max_rules + 1).collect()
        )
        if len(rows) > max_rules:
            raise ValueError(f"keyword rules exceed {max_rules} rows; not a configuration table")
        return KeywordRules.from_rows([tuple(r) for r in rows])
