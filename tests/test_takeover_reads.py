"""Tests that takeover pipeline stages avoid redundant scans, using synthetic tables."""

from __future__ import annotations

from itertools import product
from unittest.mock import patch

import pytest

from shopwright.jobs import duckdb_statements
from shopwright.operators.dependencies import find_unique_sets
from shopwright.operators.stacking import single_columns
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.plans.migration import migrate
from shopwright.plans.takeover import full_cycle
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.feed import RECORD_TYPES
from tests.support import to_multiset, connect_duckdb, count_input_rows


def unique_columns(tables, with_nulls: bool = False) -> list[tuple[str, str]]:
    unique_sets = find_unique_sets(
        tables, single_columns(tables, with_nulls=with_nulls)
    )
    return [(column_set.table, column_set.name) for column_set in unique_sets]


def test_finds_unique_id_and_rejects_other_columns_in_single_scan(spark):
    lines_df = spark.range(8000, numPartitions=2).selectExpr(
        "id", "id div 2 AS n", "string(id % 3)"
    )
    actual = []
    assert (
        count_input_rows(
            spark, lambda: actual.extend(unique_columns({"lines": lines_df}))
        )
        == 8000
    )
    assert actual == [("lines", "id")]


def test_leading_id_uniqueness_handles_nulls_duplicates_extremes_and_empty_tables(
    spark,
):
    ids_by_table = {
        "extreme": [-(2**63), -64, -1, 0, 63, 64, 2**63 - 1],
        "repeated": [*range(200), 63],
        "nulls": [None, None, 0],
        "one_null": [None, 0],
        "empty": [],
    }
    tables = {
        name: inline_table(spark, [(n, str(n)) for n in ids], "id bigint, text string")
        for name, ids in ids_by_table.items()
    }
    expected = list(product(["extreme", "one_null", "empty"], ["id", "text"]))
    assert sorted(unique_columns(tables, with_nulls=True)) == sorted(expected)
    assert sorted(unique_columns(tables)) == sorted([*expected, ("nulls", "id")])


def test_full_cycle_does_not_recount_loaded_tables(spark, messy, target):
    with patch.object(
        migrate, "count_rows", wraps=migrate.count_rows
    ) as count_rows_spy:
        actual = to_multiset(full_cycle(spark, messy, target))
    assert actual == to_multiset(
        connect_duckdb(messy).sql(duckdb_statements()["full_cycle"]).fetchall()
    )
    assert set(count_rows_spy.call_args.args[0]) == set(EXPORTED_TABLES) - set(
        RECORD_TYPES
    )


def test_migration_validates_against_provided_row_counts(spark, empty):
    row_counts = dict.fromkeys(EXPORTED_TABLES, 0) | {"pedido": 1}
    with pytest.raises(ValidationFailed, match="0 of 1 rows of pedido"):
        migrate.migrate_model(spark, empty, row_counts=row_counts)
