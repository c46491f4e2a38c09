"""Every query with a reference SQL statement gives the same rows as DuckDB.

Runs on the small dirty copy of the tables (repeated rows, NULL metadata,
dangling references) and on the smallest scale.
"""

import os

import pytest

from compare_rows import diff, duckdb_rows, spark_rows
from mapdelta.operators import reference_sql
from mapdelta.plans import jobs

JOB = {"signposts": jobs.signposts_job}


def folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [f"{base}/sf0.001"]
    if os.path.isdir(f"{base}/odd"):
        out.append(f"{base}/odd")
    return out


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, folder, name):
    job = JOB.get(name) or getattr(jobs, name)
    got = spark_rows(job(spark, folder), 6)
    want = duckdb_rows(folder, reference_sql.statement(name), 6)
    assert got == want, diff(got, want)
