"""Every batch job with reference SQL returns the same rows as that SQL run by
DuckDB over the same stored tables (as a multiset, with the same columns)."""

from __future__ import annotations

import os

import duckdb
import pytest

from rollstats.plans import jobs
from rollstats.plans.reference_sql import REFERENCE_SQL
from tests.conftest import data_root, rows_of

TABLES = ("case_reports", "stat_exports", "feed_lines")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, scale):
    sf_dir = os.path.join(data_root(), scale)
    got = getattr(jobs, name)(spark, sf_dir)
    con = duck(sf_dir)
    expected = con.execute(REFERENCE_SQL[name])
    exp_cols = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert got.columns == exp_cols
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(exp_rows)
    assert rows_of(got_rows) == rows_of(exp_rows)
