"""Every job that has an independent DuckDB statement returns the same rows."""

from __future__ import annotations

import pytest

from orderlake import jobs, statements
from support import assert_same_rows, data_dir, duck_rows, duckdb_over, spark_rows

SCALES = ["sf0.01", "odd"]
JOBS_WITH_STATEMENTS = [n for n in statements.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def duck():
    return {scale: duckdb_over(data_dir(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_statement(spark, duck, name, scale):
    con = duck[scale]
    sql = statements.statement(name)
    expected = duck_rows(con, sql)
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert df.columns == [d[0] for d in con.execute(sql).description]
    assert_same_rows(spark_rows(df), expected, f"{name} at {scale}")
