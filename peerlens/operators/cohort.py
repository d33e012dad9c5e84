"""Selecting comparable competitor videos.

All predicates are built from keyword literals, so the whole cohort is one filter
and one projection fused into the scan's codegen span: no join, no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.config import (
    COMPARED_SEGMENTS,
    DURATION_CAP_SECONDS,
    REGULAR,
    SHORT_MAX_SECONDS,
    SHORTS,
    KeywordRules,
    Period,
)
from peerlens.functions.text import contains_any, contains_none


def exclude_keywords(df: DataFrame, keywords: tuple[str, ...], col: str = "title") -> DataFrame:
    """Drop rows whose title contains any keyword, ignoring case. Empty list: no-op."""
    if not [k for k in keywords if k]:
        return df
    return df.where(contains_none(col, keywords))


def segment_rule(rules: KeywordRules, segments: tuple[str, ...] = COMPARED_SEGMENTS,
                 col: str = "title", segment_col: str = "strategy_segment") -> Column:
    """True where a row satisfies the rule of its own segment.

    A segment's rule is: any of its attribute keywords AND any skill keyword,
    ignoring case. Segments without attributes, and segments outside ``segments``,
    never pass.
    """
    terms = []
    skills = contains_any(col, rules.skill)
    for seg in segments:
        attrs = rules.attributes.get(seg, ())
        if not attrs:
            continue
        terms.append((F.col(segment_col) == F.lit(seg)) & contains_any(col, attrs) & skills)
    if not terms:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def ruled_segments(rules: KeywordRules, segments: tuple[str, ...] = COMPARED_SEGMENTS) -> list[str]:
    """The segments that have attribute keywords; only their rows can pass a rule."""
    return [s for s in segments if rules.attributes.get(s)]


def comparable_title(rules: KeywordRules) -> Column:
    """True where a line's title carries no exclusion keyword and satisfies its own segment's rule."""
    return contains_none("title", rules.exclude) & segment_rule(rules)


def match_segment_rules(df: DataFrame, rules: KeywordRules,
                        segments: tuple[str, ...] = COMPARED_SEGMENTS) -> DataFrame:
    """Keep rows that satisfy their own segment's attribute-and-skill rule.

    Rows are never relabeled, so a video may pass in one segment and fail in another.
    """
    ruled = ruled_segments(rules, segments)
    if not ruled:
        return df.where(F.lit(False))
    return df.where(F.col("strategy_segment").isin(*ruled) & segment_rule(rules, tuple(ruled)))


def video_type(duration: Column, short_max: int = SHORT_MAX_SECONDS) -> Column:
    """'shorts' up to ``short_max`` seconds (0 included), else 'regular'."""
    return F.when(duration <= F.lit(short_max), F.lit(SHORTS)).otherwise(F.lit(REGULAR))


def classify_video_type(df: DataFrame, col: str = "duration_seconds",
                        short_max: int = SHORT_MAX_SECONDS,
                        cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """Drop NULL durations and those above ``cap``; add ``video_type``."""
    d = F.col(col)
    return df.where(d.isNotNull() & (d <= F.lit(cap))).withColumn("video_type", video_type(d, short_max))


def competitor_cohort(clean: DataFrame, rules: KeywordRules,
                      short_max: int = SHORT_MAX_SECONDS,
                      cap: int = DURATION_CAP_SECONDS) -> DataFrame:
    """The comparable competitor videos behind the competitor marts.

    Exclusion keywords, then each segment's own rule, then the duration cap and
    the video type. Footage searches and other segments drop out.
    """
    kept = exclude_keywords(clean, rules.exclude)
    kept = match_segment_rules(kept, rules)
    return classify_video_type(kept, short_max=short_max, cap=cap)


def filter_genre(df: DataFrame, keywords: tuple[str, ...], col: str = "title") -> DataFrame:
    """Keep rows whose title contains a genre keyword, ignoring case."""
    return df.where(F.coalesce(contains_any(col, keywords), F.lit(False)))


def filter_topic(df: DataFrame, keywords: tuple[str, ...], col: str = "title") -> DataFrame:
    """Keep rows whose title contains a topic keyword exactly, case-sensitively.

    NULL titles drop out; an empty list keeps nothing.
    """
    return df.where(F.coalesce(contains_any(col, keywords, ignore_case=False), F.lit(False)))


def period_of(date: Column, periods: tuple[Period, ...]) -> Column:
    """The name of the first period whose inclusive range holds ``date``, else NULL."""
    out = None
    for p in periods:
        cond = date.between(F.lit(p.start), F.lit(p.end))
        out = F.when(cond, F.lit(p.name)) if out is None else out.when(cond, F.lit(p.name))
    return F.lit(None).cast("string") if out is None else out


def assign_period(df: DataFrame, periods: tuple[Period, ...], col: str = "published_at") -> DataFrame:
    """Tag rows with their collection period by date; rows in no period drop out.

    The periods are configuration, so the range lookup is a CASE expression in the
    projection rather than a join.
    """
    return df.withColumn("period", period_of(F.col(col), periods)).where(F.col("period").isNotNull())
