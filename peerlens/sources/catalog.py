"""Publishing query results as catalog tables of the raw, clean and mart layers.

A table is published in two steps. The result is first written once to a new,
uniquely named version folder; a query that fails leaves only that unreferenced
folder behind. The catalog entry is then pointed at the new folder. Checks such
as key validation run on the staged files between the two steps, so a refused
table is never published and its query is never computed twice.

Every table remembers the version before its present one, which can be restored.
No version is ever deleted here: ``forget_previous`` names the folder that a
storage job may remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PREVIOUS = "peerlens.previous_version"


@dataclass(frozen=True)
class Version:
    """A written version of a table, and the rows counted while it was written."""

    location: str
    rows: int


def _split(name: str) -> tuple[str, str]:
    layer, _, table = name.partition(".")
    if not layer or not table or "." in table:
        raise ValueError(f"table name must be 'layer.table', got {name!r}")
    return layer, table


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in _split(name))


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_root(spark: SparkSession, root: str | None = None) -> str:
    """Where table versions live: ``root``, else the session's warehouse folder."""
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stage_table(df: DataFrame, name: str, root: str | None = None) -> Version:
    """Write ``df`` to a new version folder of table ``name``."""
    layer, table = _split(name)
    location = f"{table_root(df.sparkSession, root)}/{layer}/{table}/v-{uuid.uuid4().hex}"
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
    return Version(location, written.get["rows"])


def _location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").where("col_name = 'Location'").collect()
    return rows[-1].data_type


def publish_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point catalog table ``name`` at ``location``, creating its layer if missing.

    With the same columns this is one catalog change. Other columns need a new table entry,
    which takes the name only when it is complete; the old entry gives up the name just
    before and gets it back if the change fails.
    """
    layer, _ = _split(name)
    table, new, old = _quoted(name), f"{name}__new", f"{name}__old"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(old):
        spark.sql(f"ALTER TABLE {_quoted(old)} RENAME TO {table}")  # an earlier change stopped between its two renames
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
        return spark.table(table)
    before = _location(spark, name)
    if spark.table(table).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(location)}")
        spark.catalog.refreshTable(name)
    else:
        for left_over in (new, old):
            spark.sql(f"DROP TABLE IF EXISTS {_quoted(left_over)}")  # the entry only; its files stay
        spark.catalog.createTable(new, path=location, source="parquet")
        spark.sql(f"ALTER TABLE {table} RENAME TO {_quoted(old)}")
        try:
            spark.sql(f"ALTER TABLE {_quoted(new)} RENAME TO {table}")
        except Exception:
            spark.sql(f"ALTER TABLE {_quoted(old)} RENAME TO {table}")
            raise
        spark.sql(f"DROP TABLE {_quoted(old)}")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_text(PREVIOUS)} = {_text(before)})")
    return spark.table(table)


def refresh_table(
    df: DataFrame,
    name: str,
    root: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace catalog table ``name`` (``layer.table``) by the rows of ``df``.

    The layer is created when missing; earlier content is replaced, never
    appended to. ``check`` is called on the staged rows and may raise to refuse
    the table, in which case the published table stays as it was. Returns the
    published table.
    """
    spark = df.sparkSession
    location = stage_table(df, name, root).location
    if check is not None:
        check(spark.read.parquet(location))
    return publish_table(spark, name, location)


def previous_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the version before the present one, if it is remembered."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").where(F.col("key") == PREVIOUS).collect()
    return rows[0]["value"] if rows else None


def restore_previous(spark: SparkSession, name: str) -> DataFrame:
    """Publish the version before the present one again; restoring twice returns to the present one."""
    location = previous_version(spark, name)
    if location is None:
        raise ValueError(f"{name} has no earlier version")
    return publish_table(spark, name, location)


def forget_previous(spark: SparkSession, name: str) -> str | None:
    """Give up the earlier version and return its folder, which no table uses any more."""
    location = previous_version(spark, name)
    spark.sql(f"ALTER TABLE {_quoted(name)} UNSET TBLPROPERTIES IF EXISTS ({_text(PREVIOUS)})")
    return location

