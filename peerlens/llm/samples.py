"""Bounded samples of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.words import release_memory

#: Default length up to which texts join training samples. Scoring has no such limit.
TRAINING_CHARS = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int = TRAINING_CHARS) -> pa.Table:
    """Up to ``per_label`` texts of each label as (text, label, lang), the same rows on every run.

    ``labels`` has doc_id and label. With ``per_label``, ``most_chars`` bounds what the driver
    holds: longer texts are left out of the sample. The rows with the smallest hashes are chosen on those
    two narrow columns, so the text of other documents never moves. Each label's count
    tells below which hash they lie; only rows below it are put in order, so a label that
    most documents share costs no more than a rare one.
    """
    known = labels.select("doc_id", "label").dropna()
    place = F.xxhash64("doc_id")
    limit = F.lit(None).cast("bigint")
    for label, rows in known.groupBy("label").count().collect():
        share = (1.2 * per_label + 200) / rows
        if share < 1:
            limit = F.when(F.col("label") == label, F.lit(int(share * 2**64) - 2**63)).otherwise(limit)
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    chosen = known.where(limit.isNull() | (place < limit)).withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= per_label).select("doc_id", "label")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts = texts.where(F.length("text").between(1, most_chars))
    # At most per_label ids for each label: small enough for every task.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label", "lang").toArrow()
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).drop_columns("doc_id")


def learn[Model](fit: Callable[[pa.Table], Model], docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int = TRAINING_CHARS) -> Model:
    """The model that ``fit`` learns from a sample; what learning took beside it is given back, as later jobs need the driver's memory."""
    model = fit(labelled_texts(docs, labels, per_label, most_chars))
    release_memory()
    return model


def fold(column: str, parts: int):
    """A stable fold number of each id, from the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(F.col(column).cast("string")), F.lit(parts))
