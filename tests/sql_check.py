"""Comparing a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    spark_rows = [tuple(normalize(v) for v in r) for r in df.collect()]
    res = con.execute(sql)
    sql_rows = [tuple(normalize(v) for v in r) for r in res.fetchall()]
    sql_cols = [c[0] for c in res.description]
    if list(df.columns) != sql_cols:
        return False, f"columns differ: {df.columns} vs {sql_cols}"
    if not ordered:
        spark_rows.sort(key=_sort_key)
        sql_rows.sort(key=_sort_key)
    if spark_rows != sql_rows:
        only_spark = [r for r in spark_rows if r not in sql_rows][:3]
        only_sql = [r for r in sql_rows if r not in spark_rows][:3]
        return False, f"{len(spark_rows)} vs {len(sql_rows)} rows; spark only {only_spark}; sql only {only_sql}"
    return True, f"{len(spark_rows)} rows"
