"""Compare every job expressible in SQL with its DuckDB reference query in four data scenarios."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shopwright.jobs import JOBS, duckdb_statements
from tests.support import (
    UNSCALABLE_OPERATORS,
    as_if_large,
    to_multiset,
    connect_duckdb,
    final_plan,
    patch_with_plan_check,
    collect_rows,
)

STATEMENTS = duckdb_statements()


@pytest.fixture(
    scope="module", params=["sample", "messy", "messy as if large", "empty"]
)
def outcome(request, spark):
    """Return the dataset directory and a future per job. Jobs run concurrently to save time."""
    source = request.getfixturevalue(request.param.split()[0])

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result_df = JOBS[name](spark, source)
        rows = collect_rows(result_df)
        assert not UNSCALABLE_OPERATORS.search(final_plan(result_df))
        return result_df.columns, rows

    with (
        as_if_large(spark) if "large" in request.param else nullcontext(),
        patch_with_plan_check("parquet"),
        patch_with_plan_check("saveAsTable"),
        ThreadPoolExecutor(6) as pool,
    ):
        return source, {name: pool.submit(run_job, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_output_matches_reference_sql(outcome, empty, name):
    source, futures = outcome
    columns, rows = futures[name].result()
    assert rows or source == empty, "two empty results would agree about nothing"
    expected = connect_duckdb(source).execute(STATEMENTS[name])
    assert columns == [column[0] for column in expected.description]
    if "\nORDER BY" in STATEMENTS[name].rpartition(")")[2]:
        assert rows == expected.fetchall()
    else:
        assert to_multiset(rows) == to_multiset(expected.fetchall())
