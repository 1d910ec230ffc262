"""Tests for near-key discovery against a brute-force reference. The small tables are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, product
from random import Random
from unittest.mock import patch

import pytest

from shopwright.operators import near_keys
from shopwright.plans import discovery
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES
from tests.support import (
    as_if_large,
    to_multiset,
    connect_duckdb,
    patch_with_plan_check,
    collect_rows,
    limit_rows_per_task,
    collect_stage_metrics,
    read_stored_table,
)


def reference_near_keys(
    table_name: str, columns: list[str], rows: list[tuple]
) -> Iterator[tuple]:
    minimal_keys: list[set] = []
    for width in range(1, 5):
        for indices in combinations(range(len(columns)), width):
            if not rows or any(key <= set(indices) for key in minimal_keys):
                continue
            group_sizes = Counter(
                tuple(row[i] for i in indices) for row in rows
            ).values()
            if 20 * (surplus_rows := len(rows) - len(group_sizes)) <= len(rows):
                minimal_keys.append(set(indices))
                key_columns = ",".join(columns[i] for i in indices)
                duplicate_groups = sum(n > 1 for n in group_sizes)
                yield table_name, key_columns, width, len(
                    rows
                ), surplus_rows, duplicate_groups, max(group_sizes)


def test_discovers_three_and_four_column_keys_despite_duplicates(spark):
    rng = Random(5)
    cube_rows = [(*key, 0, None) for key in product([None, *range(5)], repeat=3)]
    wider_rows = [(*key, rng.choice("xy")) for key in product(range(4), repeat=4)]
    sparse_rows = [
        (*pair, 0, 0, "") for n in range(200) for pair in ((n, None), (None, n))
    ]
    tables = {
        "cube": cube_rows + cube_rows[:9],
        "wider": wider_rows + wider_rows[:1] * 9,
        "sparse": sparse_rows,
        "none": [],
    }
    schema = "a bigint, b int, c bigint, d int, e string"
    dfs = {name: inline_table(spark, rows, schema) for name, rows in tables.items()}
    expected = [
        key
        for name in tables
        for key in reference_near_keys(name, [*"abcde"], tables[name])
    ]
    assert [key[1] for key in expected] == ["a,b,c", "a,b,c,d", "a,b"]
    with (
        as_if_large(spark),
        patch.object(
            near_keys, "packed_counts", wraps=near_keys.packed_counts
        ) as packed_counts_spy,
    ):
        assert to_multiset(
            discovery.discover_near_keys(spark, dfs, tables=["*"])
        ) == to_multiset(expected)
    assert sum(
        len(column_sets) for (_, column_sets), _ in packed_counts_spy.call_args_list
    ) == len(expected)


def test_tolerance_is_inclusive_and_duplicate_keys_are_written(spark, target):
    rows = [(n or None, str(max(n, 2))) for n in range(19)] + [(None, "19")]
    tables = {"items": inline_table(spark, rows, "number bigint, label string")}
    near_keys_df = discovery.discover_near_keys(spark, tables, target, ["*"])
    assert collect_rows(near_keys_df) == [("items", "number", 1, 20, 1, 1, 2)]
    assert collect_rows(read_stored_table(spark, target, "repeats")) == [
        ("items", "number", [None], 2)
    ]

    exact_keys_df = discovery.discover_near_keys(
        spark, tables, target, ["*"], max_surplus_share=0
    )
    assert collect_rows(exact_keys_df) == [("items", "number,label", 2, 20, 0, 0, 1)]
    assert read_stored_table(spark, target, "repeats").isEmpty()


@pytest.mark.parametrize("kind", ["sample", "empty"])
def test_shop_near_keys_match_brute_force(spark, request, kind):
    source, expected = request.getfixturevalue(kind), []
    connection = connect_duckdb(source)
    for name in EXPORTED_TABLES:
        relation = connection.sql(f"FROM {name}")
        expected += reference_near_keys(name, relation.columns, relation.fetchall())
    with patch_with_plan_check("parquet"):
        assert to_multiset(discovery.discover_near_keys(spark, source)) == to_multiset(
            expected
        )
    assert kind == "empty" or any(
        width > 1 and surplus_rows for _, _, width, _, surplus_rows, *_ in expected
    )


def test_large_table_shuffles_hashes_instead_of_values(spark):
    text_expr = "sha2(string(greatest(id, 300)), 512)"
    df = spark.range(8000, numPartitions=2).selectExpr(
        f"IF(id < 7990, {text_expr}, NULL) AS text"
    )
    results = []
    with limit_rows_per_task(1000):
        stages = collect_stage_metrics(
            spark,
            lambda: results.extend(
                collect_rows(
                    discovery.discover_near_keys(spark, {"notes": df}, tables=["*"])
                )
            ),
        )
    assert results == [("notes", "text", 1, 8000, 309, 2, 301)]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 8000 * 40
