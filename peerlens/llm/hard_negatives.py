"""Hard negatives: for an anchor and each of its nearest rows of the same label, the nearest
rows of other labels whose scores lie within a window below the positive's.

Scores are exact integer inner products. Components are first rounded to integers. The
matrices are then taken modulo several small primes and multiplied in single precision,
where every sum stays below 2**24 and so is exact; the Chinese remainder theorem turns the
remainders back into signed scores. The number of primes follows from the longest vector.

Anchors are the query set. They are handled in blocks of bounded size that are sent to all
tasks, while the rows stay where they are: a task reads its share of the rows once for each
block and step, and passes on only its best few for each anchor.

Defined results: rows without a label or vector, or with a null or non-finite component,
take no part. Rows that share a vec_id count once, with the smallest label and vector. A
shorter vector counts as padded with zeros. Equal scores go to the smaller vec_id. With too
few rows, all are returned; a positive with none in its window gives no row, nor does one
with a negative score. Vectors so long that a score could reach 2**48 are refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm.components import stored
from peerlens.sources.storage import new_work_folder

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: The window of negative scores, in percent of the positive's.
LOWEST, HIGHEST = 30, 90
ANCHOR_EVERY = 100
RELABEL_EVERY = 7
LABELS = 10

#: Anchors sent to the tasks at a time, and the score matrix of one step: anchors by rows.
BLOCK_ANCHORS = 4096
TILE = (512, 4096)
#: Scores stay below this, so that no intermediate result leaves 64 bits.
LARGEST_SCORE = 1 << 48
#: Below every score.
NONE = -(1 << 62)

_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def moduli(width: int, most: int) -> list[int]:
    """Primes whose products of ``width`` centred remainders sum exactly in float32, enough for scores up to ``most``."""
    largest = 2 * int(np.sqrt((2**24 - 1) / max(1, width))) + 1
    found, product = [], 1
    for candidate in range(largest, 2, -1):
        if product > 2 * most:
            break
        if all(candidate % divisor for divisor in range(2, int(candidate**0.5) + 1)):
            found, product = [*found, candidate], product * candidate
    if product <= 2 * most:
        raise ValueError(f"too few primes for exact scores of {width} components")
    return found


def remainders(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, centred on zero."""
    return [((matrix + prime // 2) % prime - prime // 2).astype(np.float32) for prime in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all left and right rows, from their remainders."""
    total, modulus = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for one, other, prime in zip(left, right, primes):
        rest = (one @ other.T).astype(np.int32)
        total += (rest - total) % prime * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    total[total > modulus // 2] -= modulus
    return total


def within(scores: np.ndarray, lowest: np.ndarray, highest: np.ndarray, count: int) -> np.ndarray:
    """For each row and window the columns of its ``count`` largest scores in the window, or -1; later columns win ties."""
    order = np.argsort(scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, axis=1)
    found = np.full((*lowest.shape, count), -1)
    for window in range(lowest.shape[1]):
        places = (ranked <= highest[:, window, None]).sum(axis=1)[:, None] - 1 - np.arange(count)
        inside = (places >= 0) & (np.take_along_axis(ranked, np.maximum(places, 0), axis=1) >= lowest[:, window, None])
        found[:, window] = np.where(inside, np.take_along_axis(order, np.maximum(places, 0), axis=1), -1)
    return found


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = rows.column("vector")
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _best(batches: Iterator[pa.RecordBatch], anchors: pa.Table, windows: np.ndarray, primes: list[int], same: bool, count: int, tile: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for each anchor and window, among rows of the ``same`` label or of others."""
    ids, labels, asked = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), remainders(_matrix(anchors), primes)
    shape = (len(ids), windows.shape[1], count)
    scores, found = np.full(shape, NONE), np.zeros(shape, np.int64)
    for batch in batches:
        for begin in range(0, batch.num_rows, tile[1]):
            rows = batch.slice(begin, tile[1])
            order = np.argsort(-rows.column("vec_id").to_numpy())  # falling ids, for ties
            row_ids, row_labels = rows.column("vec_id").to_numpy()[order], rows.column("label").to_numpy()[order]
            given = remainders(_matrix(rows)[order], primes)
            for first in range(0, len(ids), tile[0]):
                part = slice(first, first + tile[0])
                matrix = products([matrix[part] for matrix in asked], given, primes)
                matrix[((labels[part, None] == row_labels) != same) | (ids[part, None] == row_ids)] = NONE
                new = within(matrix, windows[part, :, 0], windows[part, :, 1], count)
                values = np.where(new < 0, NONE, np.take_along_axis(matrix[:, None], np.maximum(new, 0), axis=2))
                values, names = np.concatenate([scores[part], values], axis=2), np.concatenate([found[part], row_ids[new]], axis=2)
                best = np.lexsort((names, -values), axis=2)[:, :, :count]
                scores[part], found[part] = np.take_along_axis(values, best, axis=2), np.take_along_axis(names, best, axis=2)
    at = np.nonzero(scores > NONE)
    yield pa.record_batch({
        "anchor_id": ids[at[0]], "positive_id": windows[at[0], at[1], 2], "positive_score": windows[at[0], at[1], 3], "vec_id": found[at], "score": scores[at],
    })


def _first(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _windows(anchors: pa.Table, positives: pa.Table) -> np.ndarray:
    """Lowest and highest negative score, id and score of each positive, by anchor; missing positives have an empty window."""
    windows = np.tile(np.array([1, 0, 0, 0], np.int64), (anchors.num_rows, POSITIVES, 1))
    ids = anchors["vec_id"].to_numpy()
    order = np.argsort(ids)
    row = order[np.searchsorted(ids, positives["anchor_id"].to_numpy(), sorter=order)]
    scores = positives["score"].to_numpy()
    bounds = -(-LOWEST * scores // 100), HIGHEST * scores // 100
    windows[row, positives["rank"].to_numpy() - 1] = np.column_stack([*bounds, positives["vec_id"].to_numpy(), scores])
    return windows


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score from vectors (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole, is_anchor.alias("anchor"))
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"), "integer-vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, most, asked = rows.agg(F.max(F.size("vector")), F.max(length), F.count_if("anchor")).first()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not asked:
        return spark.createDataFrame([], schema)
    if most >= LARGEST_SCORE:
        raise ValueError(f"a score may reach {most:.3g}, beyond {LARGEST_SCORE}")
    primes = moduli(width, int(most) + 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))))

    folder, blocks = new_work_folder(spark, "hard-negatives"), -(-asked // BLOCK_ANCHORS)
    for block in range(blocks):
        anchors = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
        every = np.tile(np.array([NONE + 1, -NONE, 0, 0], np.int64), (anchors.num_rows, 1, 1))
        search = lambda windows, same, count: rows.mapInArrow(partial(_best, anchors=anchors, windows=windows, primes=primes, same=same, count=count, tile=TILE), _FOUND)
        positives = _first(search(every, True, POSITIVES), POSITIVES).toArrow()
        negatives = _first(search(_windows(anchors, positives), False, NEGATIVES), NEGATIVES)
        negatives.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
    return spark.read.schema(schema).parquet(*[f"{folder}/block={block}" for block in range(blocks)])


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row moves to the next label first."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % ANCHOR_EVERY == 0)
