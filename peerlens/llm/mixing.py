"""Mixing sources to target token counts by entropy balancing.

Of all document rates that give a source its target, entropy balancing takes those closest
to using each document once (least relative entropy). They are exponential tilts by size,
``exp(dual of the source * size)``, held at the most copies allowed: a source that must grow
repeats its long documents first, and one that must shrink keeps its short ones. Newton steps
find each source's dual from its documents per length, so no document enters a loop, and
sources are solved side by side.

Rates become whole copies of documents. The copies of each length are rounded from long
documents to short ones, each length making up for what the ones before it missed, so even a
small source ends within about its shortest document of its target.

Everything is DataFrame operations. Defined results: a null text has no tokens and is
never taken; repeated rows count each; a null source is a source of its own and comes
last; targets need no rounding; an empty table gives an empty mix. Other columns of the
documents stay as they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm.components import stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: No document is used more often than this.
MOST_COPIES = 3
NEWTON_STEPS = 80
#: Lengths of a source whose copies are rounded in one go, to keep the lists that grow short.
LENGTHS_AT_ONCE = 200
#: About how many documents of one source and length are ranked together.
GROUP_DOCS = 2000


def token_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size) rows: all tokens shared by repeating weights.

    A target stops at ``most`` times its source's size; what is over goes to the other
    sources by weight. Sorted by how soon a source is full, the sources that stop come
    first, so running sums give the level of the rest without a loop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    full_first = Window.orderBy("fill", F.col("source").asc_nulls_last())
    earlier, later = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    room = F.col("source_size") * F.lit(float(most))
    ranked = sources.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    ranked = ranked.withColumn("fill", room / F.col("weight"))
    everything = Window.partitionBy(F.lit(1))
    place = F.row_number().over(full_first)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # The level is right for the first source that it does not fill.
    ranked = ranked.withColumn("level", level).withColumn("place", place)
    final = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("place", "level"))).over(everything)["level"]
    return ranked.withColumn("target", F.least(room, F.col("weight") * final)).select("source", "source_size", "target")


def document_rate(dual: Column, size: Column, most: float) -> Column:
    """How often a document of this size is used, before rounding."""
    return F.exp(F.least(dual * size, F.lit(math.log(most))))


def balancing_duals(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``dual`` to (source, source_size, target, lengths) rows; ``lengths`` lists (size, docs).

    The dual solves sum(docs * size * rate(size)) = target, which grows with it. A Newton step
    that leaves the range known to hold the solution is replaced by the middle of that range.
    """

    def step(state: Column, _: Column) -> Column:
        def add(sums: Column, length: Column) -> Column:
            rate = document_rate(state["dual"], length["size"], most)
            tokens = length["size"] * length["docs"] * rate
            return F.struct(
                (sums["taken"] + tokens).alias("taken"),
                (sums["slope"] + F.when(rate < most, tokens * length["size"]).otherwise(0.0)).alias("slope"),
            )

        def move(sums: Column) -> Column:
            over = sums["taken"] - F.col("target")
            low, high = F.when(over < 0, state["dual"]).otherwise(state["low"]), F.when(over < 0, state["high"]).otherwise(state["dual"])
            newton = state["dual"] - F.try_divide(over, sums["slope"])
            dual = F.when(newton.between(low, high), newton).otherwise((low + high) / 2)
            return F.struct(dual.alias("dual"), low.alias("low"), high.alias("high"))

        return F.aggregate("lengths", F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope")), add, move)

    shortest = F.array_min(F.transform("lengths", lambda length: F.when(length["size"] > 0, length["size"])))
    # At these ends even the shortest document is used less often than the target asks, or as often as allowed.
    low = F.least(F.lit(0.0), F.ln(F.try_divide("target", "source_size"))) / shortest
    high = F.lit(math.log(most)) / shortest
    start = F.struct(F.lit(0.0).alias("dual"), F.coalesce(low, F.lit(0.0)).alias("low"), F.coalesce(high, F.lit(0.0)).alias("high"))
    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    return sources.withColumn("dual", F.aggregate(steps, start, step, lambda state: state["dual"]))


def _planned(most: int) -> Column:
    """``lengths``, longest first, as (size, docs, copies); each length carries on what is still missing."""

    def take(state: Column, length: Column) -> Column:
        wanted = state["missing"] + length["size"] * length["docs"] * document_rate(F.col("dual"), length["size"], most)
        copies = F.least(F.greatest(F.round(F.try_divide(wanted, length["size"])), F.lit(0.0)), length["docs"] * F.lit(float(most)))
        copies = F.when(length["size"] > 0, copies).otherwise(0.0).cast("bigint")
        done = F.struct(length["size"].alias("size"), length["docs"].alias("docs"), copies.alias("copies"))
        return F.struct((wanted - copies * length["size"]).alias("missing"), F.concat(state["done"], F.array(done)).alias("done"))

    def take_some(state: Column, first: Column) -> Column:
        begin = F.struct(state["missing"].alias("missing"), F.array().cast(kind).alias("done"))
        some = F.slice("lengths", first, F.lit(LENGTHS_AT_ONCE))
        return F.aggregate(
            some, begin, take, lambda got: F.struct(got["missing"].alias("missing"), F.concat(state["done"], F.array(got["done"])).alias("done"))
        )

    kind = "array<struct<size:bigint,docs:bigint,copies:bigint>>"
    start = F.struct(F.lit(0.0).alias("missing"), F.array().cast(f"array<{kind}>").alias("done"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size("lengths"), F.lit(1)), F.lit(LENGTHS_AT_ONCE))
    return F.flatten(F.aggregate(firsts, start, take_some, lambda state: state["done"]))


def mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_COPIES, row: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source) as (doc_id, source, size, source_size, target, copies).

    ``row`` names a column of row numbers, which is then returned as well: it tells apart
    rows that share an id or have none.
    """
    keys = ["doc_id"] + [row] * (row is not None)
    # Written once, so that texts are read once and a lost executor repeats no count.
    sized = stored(docs.select(*keys, F.col("source").cast("string").alias("source"), token_count(F.col("text")).alias("size")), "mix-sizes")
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sources = lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("docs")).alias("source_size"),
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "docs")))).alias("lengths"),
    )
    targets = source_targets(sources.select("source", "source_size"), weights, most).select(F.col("source").alias("of_source"), "target")
    balanced = sources.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    # One row per source. Written, so that no later step solves for the dual again.
    plan = stored(balancing_duals(balanced, most), "mix-duals").select(F.col("source").alias("of_source"), "source_size", "target", "dual", "lengths")
    plan = plan.select("of_source", "source_size", "target", F.explode(_planned(most)).alias("length"))
    plan = plan.select("of_source", "source_size", "target", F.col("length.size").alias("of_size"), "length.docs", F.col("length.copies").alias("planned"))

    # A common length is split into groups by hash, so that no ranking grows with the input.
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
    rows = rows.withColumn("parts", F.ceil(F.col("docs") / GROUP_DOCS)).withColumn("part", F.pmod(F.xxhash64(F.coalesce(*keys)), F.col("parts")))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(*keys))
    # Several groups start at different fractions, so that their roundings cancel out.
    begin = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("source", "size", "part"), F.col("docs"))).otherwise(0)
    upto = lambda rank: F.floor((rank * F.col("planned") + begin) / F.col("docs"))
    return rows.withColumn("place", place).select(
        *keys, "source", "size", "source_size", "target", (upto(F.col("place")) - upto(F.col("place") - 1)).alias("copies")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens that a mix of all documents takes from each, with its source's size and target."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
