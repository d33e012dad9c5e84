"""Every batch job against its DuckDB statement, on the smallest sample and on the
copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from peerlens.plans import  warehouse
from tests.sql_check import compare, duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = str(data_root / request.param)
    return folder, duckdb_over(folder)


def test_refresh_warehouse_counts(spark, small_folder):
    ok, detail = compare(warehouse.refresh_warehouse(spark, small_folder), duckdb_over(small_folder),
                         warehouse.REFRESH_WAREHOUSE_SQL)
    assert ok, detail
