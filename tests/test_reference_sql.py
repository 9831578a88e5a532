"""Every job against its reference SQL on DuckDB, on real and odd data.

The SQL files state what each job returns, written separately from the
Spark code; results are compared as row sets with a float tolerance.
"""

from __future__ import annotations

import pytest

from prudentia.plans import runs
from prudentia.plans.oracle import oracle_queries
from tests.compare import compare, duckdb_rows

SQL = oracle_queries()
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(runs, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, SQL[name])
    problems = compare(rows, df.columns, expected, cols)
    assert not problems, "\n".join(problems)
