"""Tests for the tables written by the batch load and merge jobs. All data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shopwright.plans import integrity, loading, storage
from shopwright.plans.loading.batches import LateFaultError
from shopwright.sources.feed import RECORD_TYPES
from tests.support import (
    ISSUED_AT,
    as_if_large,
    to_multiset,
    make_feed_record,
    collect_rows,
    stopped_at,
    read_stored_table,
    table,
    write_shop,
)

OLD, NEW = "old@example.com", "new@example.com"
ADDRESS_FIELDS = {"logradouro": "Rua A", "cidade": "Lima", "uf": "XA", "cep": "1"}
EXISTING_TABLES = {
    "tb_cliente": table("id_cliente email", (40, OLD)),
    "endereco_cliente": table("id_endereco cliente_id", (70, 40)),
    "produto": table("id_produto sku preco_venda", (5, "S", "9.90")),
    "cupom_desconto": table("id_cupom codigo", (3, "C")),
    "pedido": table(
        "id_pedido cliente_id status_id dt_pedido", (1, 40, 2, "2025-01-05")
    ),
    "item_pedido": table("id_item pedido_id produto_id", (2**40, 1, 5)),
    "pedido_cupom": table("pedido_id cupom_id", (1, 3)),
}
FEED = [
    make_feed_record(1, 1, "endereco_cliente", email=NEW, **ADDRESS_FIELDS),
    make_feed_record(2, 1, "tb_cliente", nome="N", email=NEW),
    make_feed_record(3, 1, "endereco_cliente", email=NEW, **ADDRESS_FIELDS),
    make_feed_record(4, 1, "pedido", 2, email=NEW, status="Pago", valor_frete=None),
    make_feed_record(5, 1, "item_pedido", 2, sku="S", quantidade="2"),
    make_feed_record(6, 1, "pagamento", 2, forma="Pix", valor="19.8"),
    make_feed_record(7, 1, "pedido_cupom", 2, codigo="C"),
    make_feed_record(8, 2, "item_pedido", 1, sku="S", quantidade="1"),
    make_feed_record(9, 2, "item_pedido", 1, sku="s", quantidade="0"),
    make_feed_record(
        10, 3, "item_pedido", 1, sku="S", quantidade="1", preco_unitario="1.5"
    ),
    make_feed_record(11, 3, "pedido_cupom", 1, codigo="C"),
    make_feed_record(12, 3, "endereco_cliente", email=OLD, **ADDRESS_FIELDS),
    make_feed_record(13, 3, "avaliacao_produto", email=OLD, sku="S", nota="4"),
    make_feed_record(14, 4, "avaliacao_produto", email=NEW, sku="S", nota="4"),
]
EXPECTED_REPORT = [
    (1, 7, 0, True, 7),
    (2, 2, 1, False, 0),
    (3, 4, 0, True, 3),
    (4, 1, 1, False, 0),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("source"),
        **EXISTING_TABLES,
        carga_bruta=FEED + FEED[:5],
    )


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    store = tmp_path_factory.mktemp("store")
    assert (
        sorted(collect_rows(loading.load_batches(spark, source, store)))
        == EXPECTED_REPORT
    )
    return store


def read_store_contents(spark, store) -> dict:
    return {
        name: to_multiset(read_stored_table(spark, store, name))
        for name in RECORD_TYPES
    }


@pytest.mark.parametrize(
    ("name", "columns", "added"),
    [
        (
            "tb_cliente",
            "id_cliente email dt_cadastro status",
            [(41, NEW, ISSUED_AT, "A")],
        ),
        (
            "endereco_cliente",
            "id_endereco cliente_id principal",
            [(71, 41, True), (72, 41, False), (73, 40, False)],
        ),
        ("pedido", "*", [(2, 41, None, 2, ISSUED_AT, None, 0, None)]),
        (
            "item_pedido",
            "*",
            [
                (2**40 + 1, 2, 5, 2, Decimal("9.90")),
                (2**40 + 2, 1, 5, 1, Decimal("1.50")),
            ],
        ),
        ("pagamento", "*", [(1, 2, 4, Decimal("19.80"), None, False, 1)]),
        ("pedido_cupom", "*", [(2, 3)]),
        ("avaliacao_produto", "*", [(1, 5, 40, 4, None, ISSUED_AT)]),
    ],
)
def test_loaded_rows_get_ids_defaults_and_prices(spark, loaded, name, columns, added):
    rows = sorted(
        collect_rows(read_stored_table(spark, loaded, name), *columns.split())
    )
    assert rows[len(EXISTING_TABLES.get(name, ())) :] == added
    assert (name, len(rows)) in collect_rows(
        read_stored_table(spark, loaded / "loads/000000", "row_counts")
    )


def test_rejected_batches_are_fully_quarantined_with_reasons(spark, loaded):
    quarantine_df = read_stored_table(spark, loaded / "loads/000000", "quarantine")
    assert sorted(collect_rows(quarantine_df, "id_registro", "reasons")) == [
        (8, []),
        (9, ["quantidade: check", "sku: unknown"]),
        (14, ["email: unknown"]),
    ]


def test_load_is_idempotent_and_leaves_no_orphans(spark, source, loaded):
    before = read_store_contents(spark, loaded)
    assert (
        sorted(collect_rows(loading.load_batches(spark, source, loaded)))
        == EXPECTED_REPORT
    )
    storage.create_legacy_store(spark, source, loaded)
    assert read_store_contents(spark, loaded) == before
    assert integrity.check_foreign_keys(spark, loaded).isEmpty()


def test_load_recovers_from_interruption_before_and_after_commit(
    spark, source, loaded, target
):
    with stopped_at("write", "batches"):
        loading.load_batches(spark, source, target)
    assert read_store_contents(spark, target) == read_store_contents(spark, source)
    with stopped_at("append", "pedido", after=True):
        loading.load_batches(spark, source, target)
    assert (
        sorted(collect_rows(loading.load_batches(spark, source, target)))
        == EXPECTED_REPORT
    )
    assert read_store_contents(spark, target) == read_store_contents(spark, loaded)


def test_incremental_load_matches_single_load(spark, shop, target):
    duplicate_customer = {"nome": "T", "email": "taken@example.com"}
    initial_records = [
        *FEED[:2],
        FEED[3],
        make_feed_record(20, 5, "item_pedido", 3, sku="S", quantidade="1"),
        make_feed_record(
            22, 6, "tb_cliente", dt_cadastro="never", **duplicate_customer
        ),
    ]
    late_records = [
        *FEED[2:5],
        make_feed_record(21, 5, "pedido", 3, email=OLD, status="Pago"),
        make_feed_record(23, 7, "tb_cliente", **duplicate_customer),
        make_feed_record(24, 9, "endereco_cliente", email=NEW, **ADDRESS_FIELDS),
    ]
    loading.load_batches(
        spark, shop(**EXISTING_TABLES, carga_bruta=initial_records), target
    )
    with as_if_large(spark):
        report = collect_rows(
            loading.load_batches(
                spark, shop(carga_bruta=initial_records + late_records), target
            )
        )
    assert sorted(report) == [
        (1, 5, 0, True, 5),
        (5, 2, 0, True, 2),
        (6, 1, 1, False, 0),
        (7, 1, 1, False, 0),
        (9, 1, 0, True, 1),
    ]
    addresses = collect_rows(
        read_stored_table(spark, target, "endereco_cliente"), "id_endereco", "principal"
    )
    assert sorted(addresses) == [(70, None), (71, True), (72, False), (73, False)]
    assert sorted(
        collect_rows(read_stored_table(spark, target, "item_pedido"), "pedido_id")
    ) == [(1,), (2,), (3,)]


def test_invalid_late_record_for_loaded_batch_raises_or_is_discarded(
    spark, shop, target
):
    loading.load_batches(spark, shop(**EXISTING_TABLES, carga_bruta=FEED[7:8]), target)
    before = read_store_contents(spark, target)
    updated_source = shop(carga_bruta=FEED[7:10])
    with pytest.raises(LateFaultError):
        loading.load_batches(spark, updated_source, target)
    assert read_store_contents(spark, target) == before
    assert collect_rows(
        read_stored_table(spark, target / "loads/000001", "late_faults"), "id_registro"
    ) == [(9,)]

    report_df = loading.load_batches(
        spark, updated_source, target, late_faults="discard"
    )
    assert sorted(collect_rows(report_df)) == [(2, 1, 0, True, 1), (3, 1, 0, True, 1)]
    assert to_multiset(
        loading.load_batches(spark, updated_source, target)
    ) == to_multiset(report_df)


def test_late_records_update_batch_status_without_removing_loaded_rows(
    spark, shop, target
):
    item_fields = {"sku": "S", "quantidade": "1"}
    records = [
        make_feed_record(1, 1, "item_pedido", 2, **item_fields),
        make_feed_record(5, 1, "pedido", 2, email=OLD, status="Pago"),
        make_feed_record(6, 2, "pedido", 3, email=OLD, status="Pago"),
        make_feed_record(10, 2, "item_pedido", 3, **item_fields),
        make_feed_record(15, 2, "item_pedido", 3, sku="?", quantidade="1"),
        make_feed_record(20, 3, "pedido_cupom", 3, codigo="C"),
        make_feed_record(21, 2, "pedido_cupom", 3, codigo="C"),
        make_feed_record(22, 4, "item_pedido", 3, **item_fields),
    ]
    source = shop(**EXISTING_TABLES, carga_bruta=records * 2)
    with stopped_at("write", "000001/batches"):
        loading.load_batches_twice(spark, source, target)
    after_first = read_store_contents(spark, target)
    report = sorted(collect_rows(loading.load_batches_twice(spark, source, target)))
    assert report == [
        (1, 2, 1, 0, "loaded", 0, 2),
        (2, 4, 2, 1, "partial", 2, 0),
        (3, 1, 1, 0, "loaded", 0, 0),
        (4, 1, 0, 1, "refused", 0, 0),
    ]
    quarantine_df = read_stored_table(spark, target / "loads/000001", "quarantine")
    assert sorted(collect_rows(quarantine_df, "id_registro", "reasons")) == [
        (10, []),
        (15, ["sku: unknown"]),
        (22, ["pedido_id: unknown"]),
    ]
    after_second = read_store_contents(spark, target)
    assert all(rows <= after_second[name] for name, rows in after_first.items())
    assert [after_second[name].total() for name in ("pedido", "item_pedido")] == [3, 2]
    assert (
        sorted(collect_rows(loading.load_batches_twice(spark, source, target)))
        == report
    )
    assert read_store_contents(spark, target) == after_second


@pytest.mark.parametrize(
    "merge",
    [
        loading.insert_coupon_uses_if_absent,
        loading.upsert_reviews,
        loading.refresh_monthly_revenue,
    ],
)
def test_merge_is_idempotent(spark, messy, target, merge):
    assert to_multiset(merge(spark, messy, target)) == to_multiset(
        merge(spark, messy, target)
    )


def test_later_reviews_are_upserted_into_stored_table(spark, shop, source, target):
    assert collect_rows(
        loading.upsert_reviews(spark, source, target), "rating", "action"
    ) == [(4, "inserted")]
    assert collect_rows(
        read_stored_table(spark, target, "set_aside"), "record_id", "reasons"
    ) == [(14, ["email: unknown"])]
    later_reviews = [
        make_feed_record(20, 9, "avaliacao_produto", email=OLD, sku="S", nota="2"),
        make_feed_record(
            21, 9, "avaliacao_produto", email=OLD, sku="S", nota="1", dt_avaliacao=None
        ),
    ]
    merged_df = loading.upsert_reviews(
        spark, shop(**EXISTING_TABLES, carga_bruta=later_reviews), target
    )
    assert collect_rows(merged_df, "rating", "action") == [(2, "updated")]


def test_refresh_writes_only_affected_months_and_resolves_orphaned_items(
    spark, shop, target
):
    order_items = table(
        "id_item pedido_id preco_unitario", (1, 1, "5.00"), (2, 2, "0.20")
    )
    source = shop(
        **EXISTING_TABLES | {"item_pedido": order_items}, carga_bruta=FEED[:5]
    )
    september = (date(2025, 9, 1), 1, 20, True)
    refreshed_df = loading.refresh_monthly_revenue(spark, source, target)
    assert sorted(collect_rows(refreshed_df)) == [
        (date(2025, 1, 1), 1, 5, False),
        september,
    ]
    assert collect_rows(
        read_stored_table(spark, target / "report/changes", "00000001")
    ) == [september]


def test_offsetting_order_items_leave_monthly_revenue_unchanged(spark, shop):
    source = shop(
        produto=EXISTING_TABLES["produto"],
        pedido=table(
            "id_pedido status_id dt_pedido", (1, 2, "2025-01-05"), (2, 2, "2025-01-20")
        ),
        item_pedido=table(
            "id_item pedido_id preco_unitario", (1, 1, "20"), (2, 2, "30")
        ),
        carga_bruta=[
            make_feed_record(
                order_id,
                1,
                "item_pedido",
                order_id,
                sku="S",
                quantidade="1",
                preco_unitario=price,
            )
            for order_id, price in ((1, "10"), (2, "-10"))
        ],
    )
    refreshed_df = loading.refresh_monthly_revenue(spark, source)
    assert collect_rows(refreshed_df) == [(date(2025, 1, 1), 2, 50, False)]
