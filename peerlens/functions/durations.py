"""ISO 8601 durations as whole seconds.

A valid value is 'P', an optional number of weeks and of days, then optionally 'T'
with optional hours, minutes and seconds; at least one number must follow 'P' and
'T'. Years, months and fractions are not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlens.functions.typing import ON_ERROR_MODES

ISO_DURATION_PATTERN = (
    r"^P(?=\d|T\d)(?:(\d+)W)?(?:(\d+)D)?(?:T(?=\d)(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
)
# Unit letters and their seconds: week, day, hour, minute and second.
UNITS = "WDHMS"
UNIT_SECONDS = (604800, 86400, 3600, 60, 1)
# Numbers of fewer digits cannot exceed a 64-bit integer in any unit.
LONG_NUMBER = r"\d{13}"


def iso_duration_seconds(col: Column | str, on_error: str = "fail") -> Column:
    """Seconds of an ISO 8601 duration: 'PT10M1S' -> 601, 'P0D' -> 0, 'P1DT2H' -> 93600.

    NULL or empty text gives NULL. Other text fails the job, or is NULL with
    ``on_error="null"``.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    text = F.col(col) if isinstance(col, str) else col
    total = _unit_seconds(text)
    valid = is_iso_duration(text)
    if on_error == "null":
        return F.when(valid, total)
    failure = F.raise_error(F.concat(F.lit("malformed duration: "), text)).cast("bigint")
    missing = text.isNull() | (text == F.lit(""))
    return F.when(missing, F.lit(None).cast("bigint")).when(valid, total).otherwise(failure)


def is_iso_duration(col: Column | str) -> Column:
    """True where the text is a valid duration whose seconds fit a 64-bit integer."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(ISO_DURATION_PATTERN) & (~c.rlike(LONG_NUMBER) | _exact_seconds(c).isNotNull())


def _numbers(text: Column) -> list[Column]:
    """Each unit's digits, or NULL. A valid value has each unit letter at most once and
    'M' can only mean minutes, so a short pattern per unit finds its number."""
    return [F.nullif(F.regexp_extract(text, rf"(\d+){unit}", 1), F.lit("")) for unit in UNITS]


def _exact_seconds(text: Column) -> Column:
    """Seconds of a duration with numbers of any length; NULL beyond a 64-bit integer."""
    total = F.lit(0).cast("decimal(38,0)")
    for part, weight in zip(_numbers(text), UNIT_SECONDS):
        total = total + F.when(part.isNull(), F.lit(0).cast("decimal(30,0)")).otherwise(part.try_cast("decimal(30,0)")) * F.lit(weight)
    return total.try_cast("bigint")


def _unit_seconds(text: Column) -> Column:
    total = F.lit(0).cast("bigint")
    for part, weight in zip(_numbers(text), UNIT_SECONDS):
        total = total + F.coalesce(part.try_cast("bigint"), F.lit(0)) * F.lit(weight)
    return F.when(text.rlike(LONG_NUMBER), _exact_seconds(text)).otherwise(total)


def is_valid_duration(col: Column | str) -> Column:
    """True for NULL, empty or valid duration text."""
    text = F.col(col) if isinstance(col, str) else col
    return text.isNull() | (text == F.lit("")) | is_iso_duration(text)


def duration_seconds_checked(col: Column | str) -> Column:
    """Seconds of a duration already known to be valid."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text != F.lit(""), _unit_seconds(text))


def duration_seconds_or_null(col: Column | str) -> Column:
    """Seconds of a valid duration; NULL for NULL, empty or malformed text."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(ISO_DURATION_PATTERN), _unit_seconds(text))
