from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from shopwright.plans import integrity, migration, reports, storage
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.plans.migration import triage
from shopwright.plans.migration.naming import open_normalized
from shopwright.plans.migration.repairs import MIGRATION_TIME
from shopwright.schema.legacy import PRODUCTS
from shopwright.sources.shop import SchemaMismatch, open_with_inferred_schemas
from tests.support import (
    to_multiset,
    collect_rows,
    stopped_at,
    read_stored_table,
    table,
    write_shop,
    write_table,
)

ORDERED_AT = datetime(2024, 5, 6, 7, 8)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("source"),
        tb_cliente=table(
            "id_cliente status cpf",
            (1, None, None),
            (2, "X", "9"),
            (3, "B", "9"),
            (4, "I", None),
        ),
        endereco_cliente=table(
            "id_endereco cliente_id principal",
            (9, 1, None),
            (10, 1, True),
            (20, 2, True),
        ),
        categoria=table("cat_id cat_pai", (1, 1), (2, 99), (3, 2)),
        produto=table("id_produto categoria_id", (1, 1), (2, 3)),
        pedido=table(
            "id_pedido cliente_id status_id dt_pedido",
            (1, 1, 2, ORDERED_AT),
            (2, 2, 2, ORDERED_AT),
            (3, 4, 2, None),
        ),
        item_pedido=table(
            "id_item pedido_id produto_id", (1, 1, 1), (2, 1, 2), (3, 2, 1)
        ),
        pagamento=table("id_pagamento pedido_id", (1, 1)),
        avaliacao_produto=table(
            "id_avaliacao cliente_id dt_avaliacao",
            (1, 1, ORDERED_AT),
            (2, 1, None),
            (3, 4, None),
        ),
        cupom_desconto=table("id_cupom percentual", (1, "5")),
        pedido_cupom=table("pedido_id cupom_id", (1, 1), (1, 1)),
    )


@pytest.fixture(scope="module")
def migrated(spark, source, tmp_path_factory):
    """Return the output directory of a migration that was interrupted once and rerun."""
    output_dir = tmp_path_factory.mktemp("normalized")
    with stopped_at("write", "rejected/pedido"):
        migration.migrate_model(spark, source, output_dir, namespace="migrated")
    migration.migrate_model(spark, source, output_dir, namespace="migrated")
    return output_dir


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("status_cliente", "*", [(1, "Ativo"), (2, "Inativo"), (3, "Bloqueado")]),
        (
            "cliente",
            "id status_id data_cadastro",
            [(1, 1, MIGRATION_TIME), (4, 2, MIGRATION_TIME)],
        ),
        ("endereco", "id principal", [(9, False), (10, True)]),
        ("categoria", "id categoria_pai_id", [(1, 1)]),
        ("pedido", "*", [(1, 1, 10, 2, ORDERED_AT, 0, 0, None)]),
        ("pagamento", "*", [(1, 1, 1, 1, ORDERED_AT, None, False, 1)]),
        ("avaliacao", "id data_avaliacao", [(1, ORDERED_AT), (3, MIGRATION_TIME)]),
        ("fornecedor", "*", []),
    ],
)
def test_migrated_tables_contain_repaired_rows(
    spark, migrated, name, columns, expected
):
    assert (
        sorted(collect_rows(spark.table(f"migrated.{name}"), *columns.split()))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("rejected/tb_cliente", {2: ["status: foreign_key"], 3: ["cpf: unique"]}),
        (
            "rejected/categoria",
            {2: ["cat_pai: foreign_key"], 3: ["cat_pai: foreign_key"]},
        ),
        (
            "rejected/pedido",
            {
                2: ["cliente_id: foreign_key", "endereco_entrega_id: foreign_key"],
                3: ["endereco_entrega_id: not_null"],
            },
        ),
        (
            "rejected/item_pedido",
            {2: ["produto_id: foreign_key"], 3: ["pedido_id: foreign_key"]},
        ),
        ("deduplicated/avaliacao_produto", {2: []}),
        ("deduplicated/pedido_cupom", {1: []}),
    ],
)
def test_rejected_and_duplicate_rows_are_saved_with_reasons(
    spark, migrated, name, expected
):
    assert {
        row[0]: row.reasons
        for row in read_stored_table(spark, migrated, name).collect()
    } == expected


def test_migrated_tables_have_no_constraint_violations(spark, migrated):
    assert read_stored_table(spark, migrated, "violations").isEmpty()
    assert ("pedido_cupom", 2, 1, 1, 0) in collect_rows(
        read_stored_table(spark, migrated, "summary")
    )


def test_unique_violation_rejects_row_and_duplicate_primary_key_can_fail_job(
    spark, shop, target
):
    source = shop(
        tb_cliente=table(
            "id_cliente email", (1, "a@example.com"), (2, "a@example.com")
        ),
        produto=table("id_produto sku", (1, "S"), (2, "S"), (3, "T"), (3, "U")),
    )
    with pytest.raises(ValidationFailed, match="primary_key"):
        migration.migrate_model(spark, source, target, must_pass=True)
    assert collect_rows(read_stored_table(spark, target, "violations")) == [
        ("produto", "primary_key", "id", 1)
    ]
    for name, reason in (("tb_cliente", "email: unique"), ("produto", "sku: unique")):
        (rejected_row,) = read_stored_table(spark, target / "rejected", name).collect()
        assert (rejected_row[0], rejected_row.reasons) == (2, [reason])


def test_final_validation_catches_violation_missed_by_triage(spark, shop, monkeypatch):
    monkeypatch.setattr("shopwright.plans.migration.triage.row_rules", lambda table: [])
    with pytest.raises(ValidationFailed, match="preco_venda"):
        migration.migrate_model(
            spark, shop(produto=table("id_produto preco_venda", (1, "-1")))
        )


def test_missing_column_raises_schema_mismatch_instead_of_filling_nulls(
    spark, source, target
):
    tables = open_with_inferred_schemas(spark, source)
    tables["pedido"] = tables["pedido"].drop("valor_frete")
    with pytest.raises(SchemaMismatch, match="valor_frete"):
        migration.migrate_model(spark, tables, target)
    assert not target.exists()


def test_suppliers_and_warehouses_are_included_when_exported(spark, shop, target):
    source = shop(produto=table("id_produto fornecedor_id", (1, 7), (2, 8)))
    write_table(
        Path(source, "fornecedor.parquet"), "fornecedor", table("id_fornecedor", (7,))
    )
    write_table(
        Path(source, "deposito.parquet"), "deposito", table("id_deposito", (1,))
    )
    assert storage.create_legacy_store(spark, source, target).count() == 15
    orphans_df = integrity.check_foreign_keys(spark, target)
    assert collect_rows(orphans_df) == [("produto", "fornecedor_id", 8, 1)]
    assert sorted(
        collect_rows(migration.migrate_model(spark, target).filter("input_rows > 0"))
    ) == [
        ("deposito", 1, 1, 0, 0),
        ("fornecedor", 1, 1, 0, 0),
        ("produto", 2, 1, 0, 1),
    ]


def test_dry_run_matches_reports_before_and_after_migration(spark, source, migrated):
    comparison_df = migration.compare_reports_after_migration(spark, source)
    before_df = reports.publish_reports(spark, source)
    after_df = reports.publish_reports(spark, open_normalized(spark, migrated))
    assert to_multiset(before_df) != to_multiset(after_df)
    assert to_multiset(
        comparison_df.select("report", "legacy_rows", "legacy_total")
    ) == to_multiset(before_df)
    assert to_multiset(
        comparison_df.select("report", "migrated_rows", "migrated_total")
    ) == to_multiset(after_df)


def test_preview_counts_total_and_single_reason_rejections(spark, source):
    assert sorted(collect_rows(migration.preview_rejections(spark, source))) == [
        ("categoria", "cat_pai: foreign_key", 2, 2),
        ("endereco_cliente", "cliente_id: foreign_key", 1, 1),
        ("item_pedido", "pedido_id: foreign_key", 1, 1),
        ("item_pedido", "produto_id: foreign_key", 1, 1),
        ("pedido", "cliente_id: foreign_key", 1, 0),
        ("pedido", "endereco_entrega_id: foreign_key", 1, 0),
        ("pedido", "endereco_entrega_id: not_null", 1, 1),
        ("produto", "categoria_id: foreign_key", 1, 1),
        ("tb_cliente", "cpf: unique", 1, 1),
        ("tb_cliente", "status: foreign_key", 1, 1),
    ]


def test_create_normalized_schema_sets_types_and_comments_and_is_idempotent(
    spark, empty, target
):
    schema_rows = collect_rows(
        migration.create_normalized_schema(spark, empty, target, namespace="fresh")
    )
    assert len({row[0] for row in schema_rows}) == 16
    assert len(schema_rows) == 84
    assert sum(row[4] for row in schema_rows) == 65
    assert ("pagamento", "data_registro", 5, "timestamp_ntz", True) in schema_rows
    assert ("cliente", "status_id", 7, "bigint", True) in schema_rows
    assert ("cupom_desconto", "data_validade", 5, "date", False) in schema_rows

    assert all(
        spark.catalog.getTable(f"fresh.{t}").description
        for t in ("cliente", "pedido", "item_pedido", "estoque")
    )
    assert (
        spark.table("fresh.item_pedido")
        .schema["preco_unitario_snapshot"]
        .metadata["comment"]
    )
    table_properties = dict(spark.sql("SHOW TBLPROPERTIES fresh.endereco").collect())
    assert json.loads(table_properties["rules.foreign_keys"]) == [
        {"column": "cliente_id", "parent": "cliente", "cascade": True}
    ]

    spark.sql("INSERT INTO fresh.estoque (produto_id, deposito_id) VALUES (1, 2)")
    assert (
        collect_rows(
            migration.create_normalized_schema(spark, empty, target, namespace="fresh")
        )
        == schema_rows
    )
    assert collect_rows(spark.table("fresh.estoque")) == [(1, 2, 0, 0)]
    with pytest.raises(ValueError, match="already exists"):
        migration.create_normalized_schema(
            spark, empty, target.with_name("other"), namespace="fresh"
        )


def test_name_standardization_is_reversible(spark, messy):
    renamed_df = migration.standardize_names(spark, messy)
    assert to_multiset(renamed_df.toDF(*PRODUCTS.column_names)) == to_multiset(
        read_stored_table(spark, messy, "produto")
    )


def test_status_extraction_quarantines_unknown_codes(spark, source, target):
    migration.extract_customer_status(spark, source, target)
    customers_df = read_stored_table(spark, target, "customers")
    assert "status" not in customers_df.columns
    assert sorted(collect_rows(customers_df, "id_cliente", "status_id")) == [
        (1, 1),
        (3, 3),
        (4, 2),
    ]
    assert collect_rows(
        read_stored_table(spark, target, "set_aside"), "id_cliente", "status"
    ) == [(2, "X")]
    assert read_stored_table(spark, target, "status_cliente").count() == 3


@pytest.mark.parametrize("fault", [lambda df: df.limit(1), lambda df: df.union(df)])
def test_dropped_or_duplicated_rows_fail_migration(spark, source, monkeypatch, fault):
    original_triage_rows = triage.triage_rows

    def faulty_triage_rows(shop, table, *args):
        df = original_triage_rows(shop, table, *args)
        return fault(df) if table.name == "item_pedido" else df

    monkeypatch.setattr(triage, "triage_rows", faulty_triage_rows)
    with pytest.raises(ValidationFailed, match="of 3 rows of item_pedido"):
        migration.migrate_model(spark, source)
