"""Exact medians of groups of any size.

Sorting a group needs all its values in one task. Here values are first counted, then
the counts are summed over narrow ranges of values. The range that holds the median is
known from these sums, and only its own values are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges for each doubling of a value: a group has at most 64 times as many on each side of 0.
RANGES_PER_DOUBLING = 1024


def _range_of(value: Column) -> Column:
    """A number that never falls as ``value`` rises, equal for values close to each other."""
    size = F.floor(F.log2(F.abs(value.cast("double")) + 1) * RANGES_PER_DOUBLING)
    return F.when(value < 0, -size).otherwise(size)


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` with ``row_count``, ``median`` (double) and ``largest`` of an integer column.

    An even count averages the two middle values. NULL values are left out, and so are
    groups without any other; NULL is a key like any other.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_range", _range_of(F.col("_value")))
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"), F.max("_value").alias("_largest"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = ranges.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_range").alias("_middle"),
        (upto - F.col("_n")).alias("_before"), upto.alias("_upto"),
        F.sum("_n").over(group).alias("_total"), F.max("_largest").over(group).alias("_largest"),
    )
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = ranges.where((F.col("_before") < high) & (low <= F.col("_upto")))

    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    near = counted.join(middle, reduce(lambda a, b: a & b, same, F.col("_range") == F.col("_middle")))
    inside = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("_last", F.col("_before") + F.sum("_n").over(inside))

    def at(rank: Column) -> Column:
        holds = (F.col("_last") - F.col("_n") < rank) & (rank <= F.col("_last"))
        return F.max(F.when(holds, F.col("_value"))).cast("double")

    return near.groupBy(*keys).agg(
        F.max("_total").alias("row_count"), ((at(low) + at(high)) / 2).alias("median"), F.max("_largest").alias("largest")
    )
