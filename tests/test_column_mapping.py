"""Tests for value-based column matching, against brute force and on a renamed, reordered export."""

from __future__ import annotations

import json
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.operators.matching import max_weight_matching
from shopwright.plans import exports
from shopwright.plans.exports.mapping import open_mapped
from shopwright.runtime import inline_table
from tests.support import V2_TABLES, to_multiset, collect_rows, read_stored_table

WEIGHTS = st.integers(1, 4).flatmap(
    lambda width: st.lists(
        st.tuples(*[st.integers(0, 3)] * width), min_size=1, max_size=4
    )
)


@settings(deadline=None, max_examples=400)
@given(WEIGHTS)
def test_matching_maximizes_weight_and_breaks_ties_by_position(weights):
    def score_assignment(assignment: tuple) -> int:
        pairs = [
            (row, column) for row, column in enumerate(assignment) if column is not None
        ]
        one_to_one = len({column for _, column in pairs}) == len(pairs)
        return sum(weights[row][column] for row, column in pairs) if one_to_one else -1

    candidates = (
        [*(column for column, w in enumerate(row) if w), None] for row in weights
    )
    assert tuple(max_weight_matching(weights)) == max(
        product(*candidates), key=score_assignment
    )


def test_mapping_prefers_global_optimum_over_greedy_match(spark, target):
    old = inline_table(
        spark, [(1, 3, "x"), (1, 2, "x"), (1, 2, None)], "a int, b int, c string"
    )
    new = inline_table(
        spark, [*[(1, 1, 1)] * 3, (2, None, None)], "p int, q int, r bigint"
    )
    source = {
        "wide": old.union(old),
        "twin": old,
        "old": old,
        "new_v2": new,
        "other_v2": inline_table(spark, [("X",)], "c string"),
    }
    result = exports.recover_column_mapping(
        spark, source, target, tables=["wide", "twin", "old"]
    )
    assert collect_rows(result) == [
        ("new_v2", "p", "old", "b", 1, 3),
        ("new_v2", "q", "old", "a", 3, 3),
        ("new_v2", "r", None, None, 0, 0),
        ("other_v2", "c", None, None, 0, 0),
    ]
    entry = json.loads((target / "mapping.json").read_text())["new_v2"]
    assert (entry["unpaired_source_columns"], entry["unpaired_later_columns"]) == (
        ["c"],
        ["r"],
    )


def test_renamed_and_reordered_export_is_read_with_original_names(
    spark, sample, target
):
    def read_obfuscated_table(name: str):
        df = read_stored_table(spark, sample, f"{name}_v2")
        return df.select(*df.columns[::-1]).toDF(
            *(f"f.{n}" for n in range(len(df.columns)))
        )

    v2_export = {
        f"t{i}": read_obfuscated_table(name) for i, name in enumerate(V2_TABLES)
    }
    exports.recover_column_mapping(spark, sample, target, v2_export)
    mapped = open_mapped(spark, v2_export, target / "mapping.json")
    for name in V2_TABLES:
        expected = read_stored_table(spark, sample, f"{name}_v2")
        assert mapped[name].columns == expected.columns and to_multiset(
            mapped[name]
        ) == to_multiset(expected)


def test_empty_tables_produce_no_matches(spark, empty):
    result = collect_rows(exports.recover_column_mapping(spark, empty))
    assert len(result) == 30 and {row[2:] for row in result} == {(None, None, 0, 0)}
