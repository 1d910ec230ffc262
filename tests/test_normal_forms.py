"""Tests for keys, functional dependencies and normal forms against a brute-force reference.

All data is synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import combinations, product
from random import Random

import pytest

from shopwright.operators.lattice import (
    FunctionalDependency,
    TableStructure,
    infer_table_structure,
)
from shopwright.operators.normal_forms import (
    closure,
    join_decomposition,
    is_lossless_join,
    derive_rules,
    synthesize_3nf,
)
from shopwright.plans import discovery
from shopwright.runtime import inline_table
from tests.support import (
    to_multiset,
    limit_rows_per_task,
    collect_stage_metrics,
    read_stored_table,
)

COLUMNS = tuple("abcdefg")


def subsets(columns: Sequence[str]) -> Iterator[tuple[str, ...]]:
    return (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )


def minimal_sets(column_sets: list[tuple]) -> list[tuple]:
    return [
        candidate
        for candidate in column_sets
        if not any(set(other) < set(candidate) for other in column_sets)
    ]


def project(rows, columns) -> list[tuple]:
    return [tuple(row[COLUMNS.index(column)] for column in columns) for row in rows]


def plain_structure(rows: list[tuple]) -> TableStructure:
    columns = COLUMNS[: len(rows[0])]
    distinct_count = len(set(rows))
    duplicate_counts = {
        subset: distinct_count - len(set(project(rows, subset)))
        for subset in subsets(columns)
    }
    dependencies = [
        FunctionalDependency(determinant, column, duplicate_counts[determinant])
        for column in columns
        for determinant in minimal_sets(
            [
                s
                for s in duplicate_counts
                if duplicate_counts[s] == duplicate_counts[*sorted({*s, column})]
            ]
        )
        if column not in determinant
        and duplicate_counts[determinant]
        and 20 * duplicate_counts[determinant] >= distinct_count
    ]
    return TableStructure(
        columns,
        minimal_sets([s for s in duplicate_counts if not duplicate_counts[s]]),
        dependencies,
    )


def make_rows_with_dependencies() -> list[tuple]:
    """Build rows with three- and four-column keys, a two-column determinant, a constant and nulls."""
    return [
        (a, b, c, d, 4 * a + b or None, (b * c) % 3 or None, 7)
        for a, b, c, d in product(range(5), range(4), range(3), range(6))
    ]


def make_df(spark, rows: list[tuple], num_columns: int = 7):
    return inline_table(
        spark, rows, ", ".join(f"{column} int" for column in COLUMNS[:num_columns])
    )


@pytest.mark.parametrize("probed_groups", [10_000, 40])
def test_keys_and_dependencies_match_brute_force(spark, monkeypatch, probed_groups):
    monkeypatch.setattr("shopwright.operators.lattice._PROBED_GROUPS", probed_groups)
    rows_with_violation = [*make_rows_with_dependencies(), (9, 1, 1, 0, 5, 2, 7)]
    for rows in (make_rows_with_dependencies() * 2, rows_with_violation):
        actual = infer_table_structure(make_df(spark, rows), 0.05)
        expected = plain_structure(rows)
        assert sorted(actual.keys) == sorted(expected.keys)
        assert sorted(actual.dependencies) == sorted(expected.dependencies)


@pytest.mark.parametrize("max_width", [1, 3, 4])
def test_discovers_composite_keys_up_to_max_width(spark, monkeypatch, max_width):
    monkeypatch.setattr("shopwright.operators.lattice._PROBED_GROUPS", 40)
    rows = make_rows_with_dependencies()
    non_null_rows = {
        s: [row for row in project(rows, s) if None not in row]
        for s in subsets(COLUMNS)
    }
    keys = minimal_sets(
        [
            s
            for s, values in non_null_rows.items()
            if len(values) == len(set(values)) > 0
        ]
    )
    assert {("a", "b", "c", "d"), ("c", "d", "e")} <= set(keys)
    result_df = discovery.discover_keys(
        spark, {"t": make_df(spark, rows)}, ["t"], max_width
    )
    assert to_multiset(result_df) == to_multiset(
        (
            "t",
            ",".join(key),
            len(key),
            len(non_null_rows[key]),
            len(non_null_rows[key]) == len(rows),
        )
        for key in keys
        if len(key) <= max_width
    )


def random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    cardinalities = [rng.randint(1, 5) for _ in range(6)]
    return [tuple(map(rng.randrange, cardinalities)) for _ in range(rng.randint(2, 9))]


def test_synthesis_produces_3nf_and_preserves_dependencies():
    for structure in map(plain_structure, map(random_rows, range(300))):
        rules, relations, projected_rules = (
            derive_rules(structure),
            synthesize_3nf(structure),
            [],
        )
        assert any(set(key) <= set(relations[0].columns) for key in structure.keys)
        for relation in relations:
            columns = set(relation.columns)
            assert not any(
                columns <= set(other.columns)
                for other in relations
                if other is not relation
            )
            closures = {
                subset: closure(subset, rules) & columns
                for subset in subsets(relation.columns)
            }
            assert relation.keys == sorted(
                minimal_sets([s for s in closures if closures[s] == columns])
            )
            for subset, subset_closure in closures.items():
                assert subset_closure == columns or subset_closure <= set(subset).union(
                    *relation.keys
                )
                projected_rules += [
                    (frozenset(subset), column) for column in subset_closure
                ]
        assert all(
            column in closure(determinant, projected_rules)
            for determinant, column in rules
        )


@pytest.mark.parametrize("seed", [3, 5])
def test_decomposition_is_lossless_unless_a_relation_is_corrupted(spark, seed):
    rows = [tuple(value or None for value in row) for row in random_rows(seed)]
    structure = plain_structure(rows)
    df = make_df(spark, rows * 2, 6)
    first_df, *other_dfs = (
        df.select(*relation.columns).distinct()
        for relation in synthesize_3nf(structure)
    )
    assert other_dfs and is_lossless_join(
        join_decomposition([first_df, *other_dfs], structure), df
    )
    corrupted_df = first_df.limit(1) if seed == 3 else first_df.union(first_df)
    assert not is_lossless_join(
        join_decomposition([corrupted_df, *other_dfs], structure), df
    )


def test_classifies_partial_transitive_and_allowed_dependencies(spark, target):
    order_items = [
        (o, p, (o + 1) * (p + 1) % 3, f"c{o % 2}") for o in range(5) for p in range(5)
    ]
    people = [(n, n % 4 or None, "north" if n % 4 < 2 else None) for n in range(12)]
    streets = [("X", "Elm", 1), ("X", "Oak", 1), ("X", "Ash", 2), ("Y", "Elm", 3)]
    tables = {
        "lines": inline_table(
            spark, order_items, "`order no.` int, product int, n int, buyer string"
        ),
        "people": inline_table(spark, people, "id int, zone int, region string"),
        "streets": inline_table(spark, streets, "city string, street string, zip int"),
        "single": inline_table(spark, [(1, 2)] * 2, "x int, y int"),
    }
    result_df = discovery.synthesize_third_normal_form(spark, tables, target, ["*"])
    assert to_multiset(result_df) == to_multiset(
        [
            ("lines", "order no.,product", None, 0, "key", 1),
            ("lines", "order no.", "buyer", 20, "partial", 1),
            ("people", "id", None, 0, "key", 2),
            ("people", "zone", "region", 8, "transitive", 2),
            ("streets", "city,street", None, 0, "key", 3),
            ("streets", "street,zip", None, 0, "key", 3),
            ("streets", "zip", "city", 1, "allowed", 3),
            ("single", "", None, 0, "key", 3),
        ]
    )
    verdict = json.loads((target / "verdict.json").read_text())
    assert (
        verdict["normal_form"] == 1 and not verdict["tables"]["streets"]["split_into"]
    )
    assert verdict["tables"]["people"]["split_into"] == {
        "people_1": {"columns": ["id", "zone"], "keys": [["id"]]},
        "people_2": {"columns": ["zone", "region"], "keys": [["zone"]]},
    }
    zones_df = read_stored_table(spark, target / "split/people", "people_2")
    assert to_multiset(zones_df) == to_multiset(
        [(None, "north"), (1, "north"), (2, None), (3, None)]
    )


@pytest.mark.parametrize(("size", "listed"), [(20, True), (21, False)])
def test_dependency_requires_five_percent_duplicate_determinant_values(
    spark, size, listed
):
    rows = [(n, max(n, 1), max(n, 1) % 2) for n in range(size)]
    dependencies = infer_table_structure(make_df(spark, rows, 3), 0.05).dependencies
    assert dependencies == [FunctionalDependency(("b",), "c", 1)] * listed


def test_nearly_unique_column_sets_are_verified_without_shuffling_values(
    spark, monkeypatch
):
    monkeypatch.setattr("shopwright.operators.lattice._PROBED_GROUPS", 100)
    # All duplicates in b share one value, so b looks nearly unique in a hash-range sample.
    column_exprs = (
        "sha2(string(id), 512)",
        "sha2(string(greatest(id, 400)), 512)",
        "id < 2000",
    )
    df = spark.range(8000, numPartitions=2).selectExpr(*column_exprs).toDF(*"abc")
    results = []
    with limit_rows_per_task(1000):
        stages = collect_stage_metrics(
            spark, lambda: results.append(infer_table_structure(df, 0.05))
        )
    assert results == [
        TableStructure(
            ("a", "b", "c"), [("a",)], [FunctionalDependency(("b",), "c", 400)]
        )
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 8000 * 100
