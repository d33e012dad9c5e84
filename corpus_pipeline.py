"""From raw documents to a training mix, stage by stage.

Each stage works on what the one before it kept, and its result is written before the
next one starts, so a failed run loses one stage at most. All but the last return rows of
the documents table unchanged; the last adds ``copy``, one row for each use of a document.

Labels and benchmark items come from the same input folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlens.llm import line_quality, mixing, phrase_index, similar_sets, toxicity
from peerlens.llm.components import stored


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number that no two rows share, and the name of its column.

    The number is a row's place: that of its file among all files, and its own in the file. It
    is the same whenever the files are read, so texts need not be written again to keep it.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read straight from Parquet files
        docs = stored(docs, "numbered-documents")
    name = "row_number"
    while name in docs.columns:
        name += "_"
    file = F.col("_metadata.file_path")
    # One short row per file. Once written, Spark knows its size and does not move texts to join it.
    files = docs.select(file.alias("_file")).distinct().withColumn("_place", F.row_number().over(Window.orderBy("_file")).cast("bigint"))
    placed = docs.withColumns({"_file": file, "_row": F.col("_metadata.row_index")}).join(stored(files, "document-files"), "_file")
    return placed.select(*docs.columns, (F.shiftleft("_place", 40) + F.col("_row")).alias(name)), name


def without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """The rows whose numbers are not in ``dropped``, which is written first so that a short list moves no text."""
    return rows.join(stored(dropped.select(row), "dropped-rows"), row, "left_anti").drop(row)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of mostly bad lines. A text without lines, null or empty, is judged by the model as it stands."""
    return line_quality.keep_good(docs, line_quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_toxic_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_civil(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest id, and one row of each id.

    Rows are grouped by their numbers, so those that repeat an id or have none are grouped as well.
    """
    rows, row = numbered(docs)
    groups = similar_sets.similar_groups(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    ids = stored(rows.select(row, "doc_id").join(groups, row), "grouped-rows")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")).select("first.*")
    kept = first.groupBy("doc_id", F.when(F.col("unnamed"), F.col(row))).agg(F.min(row).alias(row))
    return without(rows, ids.join(kept, row, "left_anti"), row)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Rows are judged one by one, whatever their ids."""
    rows, row = numbered(docs)
    hits = phrase_index.contamination(rows.select(F.col(row).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(rows, hits.where("n_hit > 0").select(F.col("doc_id").alias(row)), row)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of words."""
    rows, row = numbered(docs)
    copies = stored(mixing.mix(rows, row=row).where("copies > 0").select(row, "copies"), "mixed-rows")
    # The list is as long as the documents, so both sides are shuffled, small inputs included.
    used = rows.join(copies.withColumnRenamed("copies", f"{row}_copies").hint("merge"), row)
    return used.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(f"{row}_copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
