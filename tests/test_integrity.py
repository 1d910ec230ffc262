from __future__ import annotations

import pytest

from shopwright.operators.rules import find_violated_rules
from shopwright.plans import integrity
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.runtime import inline_table
from shopwright.schema.legacy import LEGACY
from shopwright.sources.shop import open_with_inferred_schemas
from tests.support import to_multiset, collect_rows, read_stored_table


def test_validation_writes_result_and_raises_on_failure(spark, empty, messy, target):
    integrity.validate_model(spark, empty, target, must_pass=True)
    assert collect_rows(read_stored_table(spark, target, "verdict")) == [
        ("pass", 99, 0)
    ]
    with pytest.raises(ValidationFailed):
        integrity.validate_model(spark, messy, target, must_pass=True)
    assert collect_rows(read_stored_table(spark, target, "verdict"), "verdict") == [
        ("fail",)
    ]


@pytest.mark.parametrize(
    ("rows", "broken"),
    [
        ([(1, "a", None), (64, "b", 1), (-1, "c", 64)], []),
        ([(1, "a", None), (1, "b", 1)], [("primary_key", "cat_id", 1)]),
        ([(1, "a", 2), (3, "b", 2)], [("foreign_key", "cat_pai", 2)]),
        ([(1, None, 1)], [("not_null", "cat_nome", 1)]),
    ],
)
def test_fast_path_validation_detects_each_violation_type(spark, rows, broken):
    model = LEGACY.only("categoria")
    tables = {"categoria": inline_table(spark, rows, model["categoria"].schema)}
    assert collect_rows(find_violated_rules(tables, model).drop("table_name")) == broken


def test_validation_counts_duplicate_and_null_keys(spark, shop):
    source = shop(
        categoria=[{"cat_id": key, "cat_pai": 1} for key in (1, 1, 1, None, None)]
    )
    violations_df = integrity.validate_model(spark, source).filter("violations > 0")
    assert to_multiset(violations_df) == to_multiset(
        [
            ("categoria", "primary_key", "cat_id", 2),
            ("categoria", "not_null", "cat_id", 2),
        ]
    )


@pytest.mark.parametrize(
    ("delete", "parent", "child"),
    [
        (integrity.delete_customers_cascade, "tb_cliente", "endereco_cliente"),
        (integrity.delete_orders_cascade, "pedido", "item_pedido"),
    ],
)
def test_cascade_delete_removes_reported_rows_without_creating_orphans(
    spark, sample, target, delete, parent, child
):
    tables_before = open_with_inferred_schemas(spark, sample)
    deleted_rows = collect_rows(delete(spark, sample, target).filter("deleted"))
    tables_after = tables_before | {
        name: read_stored_table(spark, target, name) for name in (parent, child)
    }

    assert deleted_rows
    assert {
        row[0]
        for row in to_multiset(tables_before[parent])
        - to_multiset(tables_after[parent])
    } == {row[0] for row in deleted_rows}
    assert (
        (to_multiset(tables_before[child]) - to_multiset(tables_after[child])).total()
        == sum(row[2] for row in deleted_rows)
        > 0
    )
    assert to_multiset(
        integrity.check_foreign_keys(spark, tables_after).drop("row_count")
    ) <= to_multiset(
        integrity.check_foreign_keys(spark, tables_before).drop("row_count")
    )
    assert delete(spark, tables_after).filter("deleted").isEmpty()
