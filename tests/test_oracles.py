"""Every job that has a DuckDB statement of its result must match it at sf0.01."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.oracles import oracle_queries
from tests.compare import diff, duckdb_rows, normalise

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    """The same on a small copy of the tables with NULLs, repeated rows and repeated keys."""
    _check(spark, odd, name)


def _check(spark, folder, name):
    job = getattr(jobs, name)
    result = job(spark, folder)
    cols, expected = duckdb_rows(folder, ORACLES[name])
    assert result.columns == cols, f"{name}: columns {result.columns} != {cols}"
    got = [tuple(r) for r in result.collect()]
    assert normalise(got) == normalise(expected), f"{name}:\n{diff(got, expected)}"
