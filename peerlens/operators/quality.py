"""Data-quality checks: row counts, NULL audits, duplicate and invalid keys,
values that fail typing, and feed files appended twice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.durations import is_iso_duration
from peerlens.functions.typing import DATE_SHAPE, INTEGER_SHAPE, TIMESTAMP_SHAPE
from peerlens.schemas import FEED_COLUMNS


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, 0 for an empty one, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def null_audit(df: DataFrame, cols: Sequence[str] = ("date", "views", "watch_time_minutes")) -> DataFrame:
    """One row: the number of rows in which any of ``cols`` is NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count_if(any_null).alias("null_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("video_id", "strategy_segment"),
                   not_null: Sequence[str] = ("video_id",)) -> DataFrame:
    """Keys occurring on more than one row, with ``cnt``.

    Rows with a NULL in any ``not_null`` column are left out. The count is a
    partial aggregate, so a hot key costs one row per map task in the shuffle.
    """
    rows = df
    for c in not_null:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def key_text(keys: Sequence[str]) -> Column:
    """The key parts joined by '|' as text; dates print as YYYY-MM-DD, NULL as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_violations(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values that have a NULL part or occur more than once, per table.

    An empty result means every table may be written.
    """
    parts = []
    for name, (df, keys) in tables.items():
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
        bad = counted.where(has_null | (F.col("cnt") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), key_text(keys).alias("key_text"), "cnt"))
    return reduce(DataFrame.unionByName, parts)


def assert_valid_keys(name: str, df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if ``df`` has a NULL or repeated key; used before writing a table."""
    bad = key_violations({name: (df, keys)})
    sample = bad.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.key_text!r} x{r.cnt}" for r in sample)
        raise ValueError(f"{name}: NULL or repeated keys {tuple(keys)}: {shown}")


# Rules of the typed competitor columns: a value fails when it does not match.
_CAST_RULES = (
    ("published_at", "date"),
    ("collected_at", "timestamp"),
    ("channel_subscriber_count", "integer"),
    ("view_count", "integer"),
    ("like_count", "integer"),
    ("comment_count", "integer"),
    ("duration", "duration"),
)


def _valid(col: Column, kind: str) -> Column:
    if kind == "date":
        return col.rlike(DATE_SHAPE) & col.try_cast("date").isNotNull()
    if kind == "timestamp":
        return col.rlike(TIMESTAMP_SHAPE) & col.try_cast("timestamp_ntz").isNotNull()
    if kind == "integer":
        return col.rlike(INTEGER_SHAPE) & col.try_cast("bigint").isNotNull()
    return is_iso_duration(col)


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed feed column: non-empty values, and those that would fail typing.

    No trimming: a surrounding space fails. One pass computes every count.
    """
    aggs = []
    for name, kind in _CAST_RULES:
        c = F.col(name)
        present = c.isNotNull() & (c != F.lit(""))
        aggs.append(F.count_if(present).alias(f"{name}__n"))
        aggs.append(F.count_if(present & ~_valid(c, kind)).alias(f"{name}__f"))
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__n").alias("values_count"),
            F.col(f"{name}__f").alias("failures"),
        )
        for name, _ in _CAST_RULES
    ])
    return wide.select(F.inline(rows))


def _line_token(c: str) -> Column:
    """Text that differs for NULL and every value, so NULL equals only NULL; its length keeps neighbours apart."""
    return F.when(F.col(c).isNull(), F.lit("-")).otherwise(F.concat(F.length(c).cast("string"), F.lit("="), F.col(c)))


def duplicate_appends(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Files that repeat an earlier file line for line.

    Each line, with its ``line_no``, gets a SHA-256 digest. A file is known by its line count
    and the sums of its lines' digests, in eight parts of 32 bits. Two files that agree in all
    of them have the same lines, so no line is compared, or shuffled, again: only one short row
    per file leaves each map task, however many files repeat each other.
    """
    digest = F.sha2(F.concat(F.col("line_no").cast("string"), F.lit("|"), *[_line_token(c) for c in columns]), 256)
    sums = [f"_s{i}" for i in range(8)]
    parts = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(8)]
    lines = raw.where(F.col("source_file").isNotNull()).select("source_file", digest.alias("_digest"))
    prints = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(part).alias(name) for part, name in zip(parts, sums)]
    )
    firsts = prints.groupBy("lines", *sums).agg(F.min("source_file").alias("earlier_file"))
    return (
        prints.join(firsts, ["lines", *sums])
        .where(F.col("source_file") != F.col("earlier_file"))
        .select("source_file", "earlier_file", "lines")
    )
