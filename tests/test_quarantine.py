"""Test quarantining of orphans and their dependent rows. All data but the sample is synthetic."""

from __future__ import annotations

import json
from contextlib import nullcontext
from random import Random
from unittest.mock import patch

import pytest

from shopwright.operators import closure
from shopwright.operators.closure import ConstraintClosure, all_references
from shopwright.plans.integrity import quarantine_orphans
from shopwright.runtime import inline_table
from shopwright.schema.documents import model_to_catalog
from shopwright.schema.spec import (
    Column,
    ForeignKey,
    KeyReference,
    Model,
    Table,
    positive,
)
from shopwright.sources.catalogs import read_catalog
from tests.support import (
    as_if_large,
    to_multiset,
    connect_duckdb,
    patch_with_plan_check,
    collect_rows,
    read_stored_table,
)

SITE = Column("site", "string")
PLACE = ("site", "shelf")
DEPOT_MODEL = Model(
    [
        Table("bins", (SITE, Column("shelf")), PLACE, checks=(positive("shelf"),)),
        Table(
            "picks",
            (Column("id"), SITE, Column("shelf")),
            ("id",),
            references=(KeyReference(PLACE, "bins", PLACE),),
        ),
        Table("scans", (Column("pick"),), foreign_keys=(ForeignKey("pick", "picks"),)),
    ]
)
DEPOT_ROWS = {
    "bins": [("north", 1), ("south", 0), (None, 2)],
    "picks": [(1, "north", 1), (2, "south", 0), (3, "south", 1), (4, None, 9)],
    "scans": [(1,), (2,), (2,), (4,), (5,), (None,)],
}


def make_dataframes(spark, model: Model, rows_by_table: dict) -> dict:
    return {
        name: inline_table(spark, rows_by_table.get(name, []), t.schema)
        for name, t in model.items()
    }


def reference_drop_orphans(
    model: Model, rows_by_table: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    """Drop orphan rows by brute force, one foreign key at a time, until none remain."""
    valid_rows = dict(rows_by_table)
    previous_rows = None
    while valid_rows != previous_rows:
        previous_rows = dict(valid_rows)
        for reference in all_references(model):
            child_indices, parent_indices = (
                [
                    model[side.table].column_names.index(column)
                    for column in side.columns
                ]
                for side in reference.sets
            )
            parent_keys = {
                tuple(row[i] for i in parent_indices)
                for row in valid_rows[reference.parent]
            }
            valid_rows[reference.child] = [
                row
                for row in valid_rows[reference.child]
                if None in (child_key := tuple(row[i] for i in child_indices))
                or child_key in parent_keys
            ]
    return valid_rows


@pytest.fixture
def catalog(tmp_path):
    (tmp_path / "depot.json").write_text(json.dumps(model_to_catalog(DEPOT_MODEL)))
    return tmp_path / "depot.json"


def test_quarantine_cascades_through_composite_and_single_column_keys(
    spark, catalog, target
):
    violations_df = quarantine_orphans(
        spark, make_dataframes(spark, DEPOT_MODEL, DEPOT_ROWS), target, catalog
    )
    assert sorted(collect_rows(violations_df)) == [
        ("bins", '{"site":"south","shelf":0}', "shelf", "check"),
        ("bins", '{"site":null,"shelf":2}', "site", "not_null"),
        ("picks", '{"id":2}', "site,shelf -> bins(site,shelf)", "parent_set_aside"),
        ("picks", '{"id":3}', "site,shelf -> bins(site,shelf)", "missing_parent"),
        ("scans", '{"pick":2}', "pick -> picks(id)", "parent_set_aside"),
        ("scans", '{"pick":2}', "pick -> picks(id)", "parent_set_aside"),
        ("scans", '{"pick":5}', "pick -> picks(id)", "missing_parent"),
    ]
    assert to_multiset(read_stored_table(spark, target, "scans")) == to_multiset(
        [(1,), (4,), (None,)]
    )
    expected_counts = [("bins", 3, 1, 2), ("picks", 4, 2, 2), ("scans", 6, 3, 3)]
    assert to_multiset(
        read_stored_table(spark, target, "audit/accounts")
    ) == to_multiset(expected_counts)

    assert quarantine_orphans(
        spark, make_dataframes(spark, DEPOT_MODEL, {}), target, catalog
    ).isEmpty()
    assert read_stored_table(spark, target, "scans").isEmpty()


def test_row_count_mismatch_fails_the_job(spark, catalog, target):
    original_method = ConstraintClosure.judged
    with (
        patch.object(
            ConstraintClosure,
            "judged",
            lambda self, name: original_method(self, name).limit(5),
        ),
        pytest.raises(RuntimeError, match="lost or doubled in scans"),
    ):
        quarantine_orphans(
            spark, make_dataframes(spark, DEPOT_MODEL, DEPOT_ROWS), target, catalog
        )


@pytest.mark.parametrize(("seed", "large"), [(1, False), (2, True)])
def test_cyclic_references_with_duplicate_keys_match_brute_force(spark, seed, large):
    columns = tuple(map(Column, ("row", "a.b", "kept", "value_0", "spread")))
    parent_columns = ("row", "a.b")
    child_columns = ("kept", "value_0")
    ref_to_x = KeyReference(child_columns, "x", parent_columns)
    ref_to_y = KeyReference(("spread",), "y", ("row",))
    references = {"x": (ref_to_x, ref_to_y), "y": (ref_to_x,)}
    model = Model(
        Table(name, columns, references=table_refs)
        for name, table_refs in references.items()
    )
    rng = Random(seed)

    def make_random_row() -> tuple:
        return tuple(
            rng.choice([None, *range(upper_bound)])
            for upper_bound in (20, 2, 20, 2, 21)
        )

    rows_by_table = {
        "x": [make_random_row() for _ in range(120)] + [make_random_row()] * 60,
        "y": [make_random_row() for _ in range(50)],
    }
    with as_if_large(spark) if large else nullcontext():
        constraint_closure = ConstraintClosure(
            make_dataframes(spark, model, rows_by_table), model
        )
        for name, valid_rows in reference_drop_orphans(model, rows_by_table).items():
            assert 0 < len(valid_rows) < len(rows_by_table[name])
            expected = [(*row, row in valid_rows) for row in rows_by_table[name]]
            assert to_multiset(
                constraint_closure.judged(name).select("row.*", "kept")
            ) == to_multiset(expected)


def test_long_orphan_chain_is_quarantined_in_few_passes_and_cycles_are_kept(spark):
    columns = (Column("id"), Column("up"))
    self_references = (ForeignKey("up", "nodes"),)
    model = Model([Table("nodes", columns, ("id",), foreign_keys=self_references)])
    chain_rows = [(n, n - 1) for n in range(1, 120)]
    cycle_rows = [(-1, -2), (-2, -3), (-3, -1), (-4, -4)]
    with patch.object(
        closure, "materialize", wraps=closure.materialize
    ) as materialize_spy:
        nodes_df = ConstraintClosure(
            make_dataframes(spark, model, {"nodes": chain_rows + cycle_rows}), model
        ).judged("nodes")
    assert to_multiset(nodes_df.filter("kept").select("row.*")) == to_multiset(
        cycle_rows
    )
    violation_counts = to_multiset(nodes_df.selectExpr("explode(faults.problem)"))
    assert violation_counts == {("missing_parent",): 1, ("parent_set_aside",): 118}
    assert materialize_spy.call_count <= 20


def test_sample_with_inferred_catalog_matches_brute_force(spark, sample, target):
    with patch_with_plan_check("parquet"):
        violations_df = quarantine_orphans(spark, sample, target)
    model = read_catalog(spark, target / "catalog.json")
    source_db = connect_duckdb(sample)
    rows_by_table = {name: source_db.table(name).fetchall() for name in model}
    target_db = connect_duckdb(str(target))
    quarantined_counts = to_multiset(
        violations_df.select("table_name", "row_key").distinct().select("table_name")
    )
    for name, valid_rows in reference_drop_orphans(model, rows_by_table).items():
        assert to_multiset(target_db.table(name).fetchall()) == to_multiset(valid_rows)
        assert quarantined_counts[name,] == len(rows_by_table[name]) - len(valid_rows)
    violation_counts = to_multiset(
        violations_df.select("table_name", "rule", "problem")
    )
    assert violation_counts[
        "item_pedido", "pedido_id -> pedido(id_pedido)", "parent_set_aside"
    ]
    assert any(
        rule.startswith("cliente_id,endereco_entrega_id")
        for _, rule, _ in violation_counts
    )
