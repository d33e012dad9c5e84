"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Every vector gets one long bit string per tree, from the signs of random projections. A
tree is the sorted array of these strings. A query descends in all trees at once to its
longest matching prefixes and then ascends them together, one bit at a time, until enough
different candidates share its prefix in some tree. Only candidates are scored, on the
original vectors.

The vectors are split by id into shards of a few thousand, each with its own forest, and
queries are handled in blocks, so a task holds one shard and one block at any size, and
many equal or similar vectors spread over all shards. Vectors of different lengths are
handled by one added coordinate that makes inner product and angle agree.

Random directions in many dimensions have no close neighbours: their nearest ones are
barely nearer than the rest, and a high recall needs a large share of all vectors as
candidates. ``CANDIDATE_SHARE`` is set for that case.

Defined results: vectors that are null or all zero, or hold a null or non-finite
component, take no part, nor do those whose length differs from the query's. Rows that
share an id count once, with the smallest vector. Equal scores go to the smaller id. Fewer
candidates than asked for are all returned. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
TREES = 40
BITS = 24
#: A query ascends until its candidates, counted once per tree, are this share of the shard.
CANDIDATE_SHARE = 0.9
#: And at least this many.
LEAST_CANDIDATES = 600
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
QUERY_EVERY = 20

_FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of one shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors = vectors.astype(np.float32)
        scaled = vectors / longest
        added = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self.planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1] + 1, TREES * BITS))
        keys = self.hash(np.column_stack([scaled, added]))
        self.order = np.argsort(keys, axis=0, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=0)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Bit strings as integers, by vector and tree."""
        signs = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray):
        """For each query the positions of the vectors that share its prefix in some tree."""
        keys = self.hash(np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))]))
        wanted = max(LEAST_CANDIDATES, CANDIDATE_SHARE * len(self.vectors))
        low, high = np.zeros((2, len(queries), TREES), np.int64)
        open_ = np.arange(len(queries))
        for dropped in range(BITS + 1):
            prefix = keys[open_] >> dropped
            for tree in range(TREES):
                low[open_, tree] = np.searchsorted(self.keys[:, tree], prefix[:, tree] << dropped)
                high[open_, tree] = np.searchsorted(self.keys[:, tree], (prefix[:, tree] + 1) << dropped)
            open_ = open_[(high - low)[open_].sum(axis=1) < wanted]
            if not len(open_):
                break
        for row in range(len(queries)):
            near = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                near[self.order[low[row, tree]:high[row, tree], tree]] = True
            yield np.flatnonzero(near)


def _search(_: tuple, shard: pa.Table, asked: pa.Table, count: int) -> pa.Table:
    empty = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]).empty_table()
    if not shard.num_rows or not asked.num_rows:
        return empty
    matrix = lambda rows: rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    vectors, queries = matrix(shard), matrix(asked)
    ids, query_ids = shard["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    forest, found = Forest(vectors, shard["longest"][0].as_py()), [empty]
    for query, query_id, near in zip(queries, query_ids, forest.candidates(queries)):
        near = near[ids[near] != query_id]
        if len(near) > count:  # single precision first, with a margin far above its error
            rough = forest.vectors[near] @ query.astype(np.float32)
            margin = 1e-4 * np.linalg.norm(query) * shard["longest"][0].as_py()
            near = near[rough >= np.partition(rough, -count)[-count] - margin]
        # Summed row by row, so equal vectors get equal scores wherever they stand.
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:count]
        found.append(pa.table({"query_id": np.full(len(best), query_id), "vec_id": ids[near][best], "score": scores[best]}))
    return pa.concat_tables(found)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest ``vectors`` (vec_id, embedding) of each of ``queries``, nearest first.

    Returns query_id, rank (from 1), vec_id and score, the inner product.
    """
    plain = lambda rows: rows.where(usable(F.col("embedding"))).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("vector")
    ).withColumn("width", F.size("vector"))
    vectors, queries = plain(vectors), plain(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = vectors.agg(F.count("*"), F.max(length)).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-queries.count() // BLOCK_QUERIES))
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    stored = vectors.select("vec_id", "vector", "width", F.lit(longest).alias("longest"), part(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "vector", "width", part(blocks).alias("block"), every(shards).alias("shard"))
    keys = ("shard", "block", "width")
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda key, left, right: _search(key, left, right, count), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
