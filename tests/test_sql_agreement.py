"""Every job that plain SQL can state returns the same rows as a DuckDB run of that SQL."""

from __future__ import annotations

import duckdb
import pytest

from cloakspark import jobs, jobs_sql
from tests.rowsets import diff, duckdb_rows, spark_rows

TABLES = ["product_snapshots", "reconciled_orders", "browse_events", "file_listing", "people"]


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(jobs_sql.STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/{folder}"
    got = getattr(jobs, name)(spark, tables_dir)
    columns = got.columns
    con = _duck(tables_dir)
    expected_cols = con.sql(jobs_sql.STATEMENTS[name]).columns
    assert sorted(expected_cols) == sorted(columns)
    problem = diff(spark_rows(got, columns), duckdb_rows(con, jobs_sql.STATEMENTS[name], columns))
    assert problem is None, problem
