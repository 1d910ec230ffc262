"""Test jobs on two exports against hand-computed results. All data is synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest

from shopwright.plans import exports, migration
from shopwright.plans.exports.refresh import open_refreshed
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.plans.migration.triage import triage_rows
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.shop import SchemaMismatch
from tests.messy_shop import generate_messy_tables
from tests.support import (
    to_multiset,
    collect_rows,
    stopped_at,
    read_stored_table,
    table,
    write_shop,
)

CUSTOMER = "id_cliente nome email status"
ADDRESS = "id_endereco cliente_id principal"
ORDER = "id_pedido cliente_id dt_pedido"
LINE = "id_item pedido_id preco_unitario"
V1_EXPORT = {
    "tb_cliente": table(
        CUSTOMER, (1, "A", "a", None), (2, "B", "b", "X"), (3, "C", "c", "A")
    ),
    "endereco_cliente": table(ADDRESS, (1, 1, True), (2, 2, True), (3, 3, True)),
    "pedido": table(ORDER, (1, 1, "2025-01-01"), (2, 2, None), (3, 3, None)),
    "item_pedido": table(LINE, (1, 1, "1.00"), (2, 3, "2.00")),
}
V2_EXPORT = {
    "tb_cliente": table(
        CUSTOMER, (1, "A", "a", "A"), (2, "B ", "b", "I"), (4, "D", "a", "A")
    ),
    "endereco_cliente": V1_EXPORT["endereco_cliente"],
    "pedido": table(
        ORDER, (1, 1, "2025-01-01 00:00:00.000001"), (2, 2, None), (3, 3, None)
    ),
    "item_pedido": table(LINE, (1, 1, "2.01"), (2, 3, "2.00")),
}
V1_ONLY_TABLES = {
    "produto": table("id_produto", (1,)),
    "pagamento": table("id_pagamento pedido_id", (1, 1)),
    "cupom_desconto": table("id_cupom percentual", (7, "5")),
    "pedido_cupom": table("pedido_id cupom_id", (3, 7)),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    v2_tables = {f"{name}_v2": rows for name, rows in V2_EXPORT.items()}
    return write_shop(
        tmp_path_factory.mktemp("source"), **V1_EXPORT, **V1_ONLY_TABLES, **v2_tables
    )


def test_compare_exports_returns_writes_and_summarizes_row_diffs(
    spark, source, empty, target
):
    assert exports.compare_exports(spark, empty, target).isEmpty()
    assert sorted(collect_rows(exports.compare_exports(spark, source, target))) == [
        ("item_pedido", 1, "changed", "preco_unitario"),
        ("pedido", 1, "changed", "dt_pedido"),
        ("tb_cliente", 1, "changed", "status"),
        ("tb_cliente", 2, "changed", "nome,status"),
        ("tb_cliente", 3, "deleted", None),
        ("tb_cliente", 4, "inserted", None),
    ]
    item_diff_df = read_stored_table(spark, target / "differences", "item_pedido")
    assert collect_rows(item_diff_df, "old.preco_unitario", "new.preco_unitario") == [
        (1, Decimal("2.01"))
    ]
    assert {("tb_cliente", 1, 2, 1, 0), ("pedido", 0, 1, 0, 2)} < {
        *collect_rows(read_stored_table(spark, target, "summary"))
    }


def test_compares_undeclared_tables_and_raises_on_schema_mismatch(spark, target):
    v1_tables = {"notes": spark.range(3), "only_once": spark.range(1)}
    diff_df = exports.compare_exports(
        spark, v1_tables, later={"notes": spark.range(1, 4)}
    )
    assert sorted(collect_rows(diff_df, "row_id", "change")) == [
        (0, "deleted"),
        (3, "inserted"),
    ]
    with pytest.raises(SchemaMismatch, match="notes"):
        downcast_df = spark.range(3).selectExpr("int(id)")
        exports.compare_exports(spark, v1_tables, target, later={"notes": downcast_df})
    assert not target.exists()


def test_validates_later_export_against_inferred_constraints(spark, source, target):
    with pytest.raises(ValidationFailed):
        exports.validate_recovered_model(spark, source, target, must_pass=True)
    report = collect_rows(read_stored_table(spark, target, "violations"))
    assert sorted(row for row in report if row[-1]) == [
        ("endereco_cliente", "foreign_key", "cliente_id", "tb_cliente", None, None, 1),
        ("item_pedido", "range", "preco_unitario", None, 1, 2, 1),
        ("pedido", "foreign_key", "cliente_id", "tb_cliente", None, None, 1),
        ("tb_cliente", "unique", "email", None, None, None, 1),
        ("tb_cliente", "unique", "status", None, None, None, 1),
        ("tb_cliente", "width", "nome", None, None, 1, 1),
    ]
    constraint_types = {
        column: {kind for _, kind, column_names, *_ in report if column_names == column}
        for column in ("id_cliente", "status", "cpf")
    }
    assert constraint_types == {
        "id_cliente": {"primary_key", "unique", "not_null"},
        "status": {"unique", "width"},
        "cpf": set(),
    }

    catalog_path = target / "catalog.json"
    item_spec = json.loads(catalog_path.read_text())["tables"]["item_pedido"]
    item_spec["columns"][-1]["range"] = [0, 2.01]
    checks = [{"columns": ["id_item"], "condition": "{0} < 2"}]
    edited_specs = {"item_pedido": {"columns": item_spec["columns"], "checks": checks}}
    catalog_path.write_text(json.dumps({"tables": edited_specs}))
    report = exports.validate_recovered_model(
        spark, source, target, catalog=catalog_path
    )
    assert collect_rows(report.filter("violations > 0"), "kind", "violations") == [
        ("check", 1)
    ]


def test_empty_exports_yield_no_constraints_and_pass_validation(spark, empty):
    assert exports.validate_recovered_model(spark, empty, must_pass=True).isEmpty()


def test_incremental_refresh_matches_full_migration_of_later_export(
    spark, source, shop, tmp_path
):
    target = tmp_path / "refreshed"
    baseline_dir = tmp_path / "afresh"
    refresh = partial(
        exports.refresh_migrated_model, spark, source, target, namespace="kept"
    )
    with stopped_at("write", "refreshes/000000/pedido", after=True):
        refresh()
    assert sorted(collect_rows(open_refreshed(spark, target)["cliente"], "id")) == [
        (1,),
        (3,),
    ]

    assert sorted(collect_rows(refresh())) == [
        ("endereco_cliente", 2, None, "inserted", True),
        ("endereco_cliente", 3, None, "deleted", True),
        ("item_pedido", 1, None, "updated", False),
        ("item_pedido", 2, None, "deleted", True),
        ("pagamento", 1, None, "updated", True),
        ("pedido", 1, None, "updated", False),
        ("pedido", 2, None, "inserted", True),
        ("pedido", 3, None, "deleted", True),
        ("pedido_cupom", 3, 7, "deleted", True),
        ("tb_cliente", 2, None, "inserted", False),
        ("tb_cliente", 3, None, "deleted", False),
    ]
    assert refresh().isEmpty()
    assert refresh(
        later={"tb_cliente": read_stored_table(spark, source, "tb_cliente_v2")}
    ).isEmpty()

    migration.migrate_model(
        spark, shop(**V2_EXPORT, **V1_ONLY_TABLES), baseline_dir, namespace="afresh"
    )
    for name, df in open_refreshed(spark, target).items():
        assert (
            to_multiset(df)
            == to_multiset(spark.table(f"afresh.{name}"))
            == to_multiset(spark.table(f"kept.{name}"))
        )
    for name in ("rejected/tb_cliente", "rejected/pedido"):
        rejected_rows = (
            read_stored_table(spark, output_dir, name).collect()
            for output_dir in (target, baseline_dir)
        )
        assert sorted(next(rejected_rows)) == sorted(next(rejected_rows)) != []


def test_successive_partial_refreshes_match_full_migration(
    spark, messy, shop, tmp_path
):
    target = tmp_path / "refreshed"
    baseline_dir = tmp_path / "afresh"
    tables = generate_messy_tables(seed=7)
    exports.refresh_migrated_model(spark, messy, target)

    # Re-export every table except orders, using the first export with every ninth row dropped.
    v3_export = {
        name: [r for n, r in enumerate(tables[name], 1) if n % 9]
        for name in EXPORTED_TABLES
    }
    final_source = shop(**v3_export | {"pedido": tables["pedido_v2"]})
    partial_export = {
        name: read_stored_table(spark, final_source, name)
        for name in EXPORTED_TABLES
        if name != "pedido"
    }
    item_export = {"item_pedido": partial_export.pop("item_pedido")}
    exports.refresh_migrated_model(spark, messy, target, later=partial_export)
    with patch(
        "shopwright.plans.exports.refresh.triage_rows", wraps=triage_rows
    ) as triage_spy:
        exports.refresh_migrated_model(spark, messy, target, later=item_export)
    ((triage_inputs, table_spec, *_),) = (
        call.args for call in triage_spy.call_args_list
    )
    assert (
        table_spec.name == "item_pedido"
        and triage_inputs[table_spec.name].count() < len(v3_export[table_spec.name]) / 2
    )

    migration.migrate_model(spark, final_source, baseline_dir)
    for name, df in open_refreshed(spark, target).items():
        assert to_multiset(df) == to_multiset(
            spark.read.schema(df.schema).parquet(f"{baseline_dir}/{name}.parquet")
        )
    for name in (
        *(f"rejected/{name}" for name in v3_export),
        "deduplicated/avaliacao_produto",
    ):
        excluded_dfs = (
            read_stored_table(spark, output_dir, name)
            for output_dir in (target, baseline_dir)
        )
        assert sorted(map(str, collect_rows(next(excluded_dfs)))) == sorted(
            map(str, collect_rows(next(excluded_dfs)))
        )
