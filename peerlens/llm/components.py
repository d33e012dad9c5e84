"""Connected components of links, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.sources.storage import new_work_folder


def stored(table: DataFrame, label: str) -> DataFrame:
    """The table written to the shared work folder and read back: a short lineage that survives lost executors."""
    folder = new_work_folder(table.sparkSession, label)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Each round takes the smallest label among the neighbours and then the label of that
    label, so chains shorten by more than half. Labels only travel in aggregated rows.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        further = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        moved = stored(closer.join(further, "via").select("id", "old", F.least("via", "beyond").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component != old").isEmpty():
            return labels
