"""Exact decimal arithmetic for the marts.

Means and ratios are rounded half away from zero to a fixed number of places using
integer arithmetic on the aggregated sum and count, so the result is exact however
large the group grows. Dividing decimals directly would first round to six places
and could then round a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MART_DECIMAL = "decimal(18,2)"

# A sum of 64-bit counters needs more than 19 digits once a group is large.
_SUM_TYPE = "decimal(38,0)"


def _rounded_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """round(numerator / denominator, places), half away from zero, as a decimal.

    Both arguments are integral columns and the denominator is positive. Computes
    floor((2 * 10^places * |n| + d) / (2 * d)) with the sign of n restored, then
    shifts the decimal point. NULL when either side is NULL or d is not positive.
    """
    scale = 10**places
    n = numerator.cast(_SUM_TYPE)
    d = denominator.cast(_SUM_TYPE)
    magnitude = (F.abs(n) * F.lit(2 * scale) + d).cast(_SUM_TYPE)
    divisor = (d * F.lit(2)).cast(_SUM_TYPE)
    # floor(magnitude / divisor) without a rounded decimal quotient: subtract the
    # exact remainder first, so the division below is of an exact multiple.
    remainder = magnitude % divisor
    whole = ((magnitude - remainder) / divisor).cast(_SUM_TYPE)
    signed = F.when(n < 0, -whole).otherwise(whole)
    shifted = signed / F.lit(scale).cast("decimal(20,0)")
    return F.when(d > 0, shifted.cast(f"decimal(38,{places})"))


def exact_mean(col: Column | str, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero.

    NULL when the group has no non-NULL value. The result is ``decimal(18,2)`` for
    two places.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast("decimal(20,0)"))
    count = F.count(c)
    return _rounded_quotient(total, count, places).cast(f"decimal(18,{places})")


def mean_of_parts(total: Column, count: Column, places: int = 2) -> Column:
    """The exact rounded mean from a pre-aggregated sum and count of non-NULL values.

    Lets a mean be maintained incrementally: sums and counts add across batches,
    and the mean is taken once at the end.
    """
    return _rounded_quotient(total, count, places).cast(f"decimal(18,{places})")


def exact_ratio(numerator_units: Column, denominator_units: Column, places: int = 2) -> Column:
    """round(numerator / denominator, places) for two integral columns.

    NULL for a zero or NULL denominator.
    """
    return _rounded_quotient(numerator_units, denominator_units, places).cast(
        f"decimal(18,{places})"
    )


def scaled_units(dec: Column, places: int = 2) -> Column:
    """The unscaled integer of a decimal with ``places`` places (12.34 -> 1234)."""
    return (dec * F.lit(10**places)).cast(_SUM_TYPE)
