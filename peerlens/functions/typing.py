"""Strict text-to-type conversion for raw feeds.

Raw tables hold text exactly as landed. Typing turns an empty field into NULL and
converts the rest; a value that does not have the expected shape either fails the
job (``on_error="fail"``) or becomes NULL (``on_error="null"``). Shapes are tested
with anchored patterns before ``try_cast``, so results depend neither on the
session's ANSI flag nor on Spark's lenient casts, which trim spaces and accept
partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored shapes. ``\z`` is used because Java's ``$`` also matches before a
# trailing newline.
INTEGER_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# English month abbreviation, day with or without a leading zero, four-digit year.
MONTH_DAY_YEAR_SHAPE = r"^[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}\z"
MONTH_DAY_YEAR_FORMAT = "MMM d, yyyy"

ON_ERROR_MODES = ("fail", "null")


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL or the empty string, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _typed(text: Column, typed: Column, valid: Column, what: str, on_error: str, dtype: str) -> Column:
    """``typed`` where ``text`` is ``valid``; NULL for NULL or empty text; else fail or NULL.

    The raw column is referenced directly, not through a nested blank-to-NULL
    expression, so Spark's subexpression elimination computes each cast once.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    ok = valid & typed.isNotNull()
    if on_error == "null":
        return F.when(ok, typed)
    missing = text.isNull() | (text == F.lit(""))
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)).cast(dtype)
    return F.when(missing, F.lit(None).cast(dtype)).when(ok, typed).otherwise(failure)


def to_long(col: Column | str, on_error: str = "fail", name: str = "integer") -> Column:
    """Optional '-' then ASCII digits, within the 64-bit range -> bigint."""
    text = _col(col)
    return _typed(
        text, text.try_cast("bigint"), text.rlike(INTEGER_SHAPE), name, on_error, "bigint"
    )


def to_decimal(col: Column | str, dtype: str = "decimal(18,6)", on_error: str = "fail",
               name: str = "decimal") -> Column:
    """Optional '-', digits and an optional fraction -> decimal."""
    text = _col(col)
    return _typed(text, text.try_cast(dtype), text.rlike(DECIMAL_SHAPE), name, on_error, dtype)


def to_iso_date(col: Column | str, on_error: str = "fail", name: str = "date") -> Column:
    """'YYYY-MM-DD' that is a real calendar date -> date."""
    text = _col(col)
    return _typed(text, text.try_cast("date"), text.rlike(DATE_SHAPE), name, on_error, "date")


def to_iso_timestamp(col: Column | str, on_error: str = "fail", name: str = "timestamp") -> Column:
    """'YYYY-MM-DDTHH:MM:SS' that is a real local time -> timestamp_ntz."""
    text = _col(col)
    return _typed(
        text,
        text.try_cast("timestamp_ntz"),
        text.rlike(TIMESTAMP_SHAPE),
        name,
        on_error,
        "timestamp_ntz",
    )


def to_month_day_year(col: Column | str, on_error: str = "fail", name: str = "date") -> Column:
    """'Sep 4, 2024' (day with or without a leading zero) -> date."""
    text = _col(col)
    parsed = F.try_to_date(text, MONTH_DAY_YEAR_FORMAT)
    return _typed(text, parsed, text.rlike(MONTH_DAY_YEAR_SHAPE), name, on_error, "date")


# Casts for text already known to be valid, by kind.
KINDS = ("integer", "decimal", "date", "timestamp", "month_day_year")


# Up to 18 digits always fits a 64-bit integer; only longer values need a cast to
# test the range.
SHORT_INTEGER_SHAPE = r"^-?[0-9]{1,18}\z"


def is_valid(col: Column | str, kind: str, dtype: str = "decimal(18,6)") -> Column:
    """True where the text is NULL, empty, or a valid value of ``kind``."""
    text = _col(col)
    missing = text.isNull() | (text == F.lit(""))
    if kind == "integer":
        long_ok = text.rlike(INTEGER_SHAPE) & text.try_cast("bigint").isNotNull()
        return missing | text.rlike(SHORT_INTEGER_SHAPE) | long_ok
    return missing | (_shape(text, kind) & _cast(text, kind, dtype).isNotNull())


def _shape(text: Column, kind: str) -> Column:
    patterns = {
        "integer": INTEGER_SHAPE,
        "decimal": DECIMAL_SHAPE,
        "date": DATE_SHAPE,
        "timestamp": TIMESTAMP_SHAPE,
        "month_day_year": MONTH_DAY_YEAR_SHAPE,
    }
    if kind not in patterns:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    return text.rlike(patterns[kind])


def _cast(text: Column, kind: str, dtype: str = "decimal(18,6)") -> Column:
    if kind == "integer":
        return text.try_cast("bigint")
    if kind == "decimal":
        return text.try_cast(dtype)
    if kind == "date":
        return text.try_cast("date")
    if kind == "timestamp":
        return text.try_cast("timestamp_ntz")
    if kind == "month_day_year":
        return F.try_to_date(text, MONTH_DAY_YEAR_FORMAT)
    raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")


def cast_checked(col: Column | str, kind: str, dtype: str = "decimal(18,6)") -> Column:
    """The typed value of text already known to be valid; empty is NULL."""
    text = _col(col)
    return F.when(text != F.lit(""), _cast(text, kind, dtype))


def cast_or_null(col: Column | str, kind: str, dtype: str = "decimal(18,6)") -> Column:
    """The typed value, or NULL for NULL, empty or malformed text."""
    text = _col(col)
    return F.when(_shape(text, kind), _cast(text, kind, dtype))


def require_all_valid(checks: list[tuple[str, Column, Column]]) -> Column:
    """A filter condition over several ``(name, text, valid)`` checks: true when all
    hold, else the job fails naming each malformed value. The message is built
    only for a failing row."""
    ok = checks[0][2]
    for _, _, valid in checks[1:]:
        ok = ok & valid
    bad = [F.when(~valid, F.concat(F.lit(f"{name}="), text)) for name, text, valid in checks]
    message = F.concat(F.lit("malformed values: "), F.concat_ws(", ", *bad))
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
