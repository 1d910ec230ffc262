"""Hand-computed edge cases for checks, derivations, repairs and discovery, on synthetic data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shopwright.plans import discovery, integrity, loading, migration
from shopwright.plans.migration.repairs import MIGRATION_TIME
from shopwright.runtime import inline_table
from tests.support import ISSUED_AT, to_multiset, make_feed_record, collect_rows, table

EARLY = datetime(2024, 3, 10, 2, 30)
LATE = datetime(2024, 3, 10, 2, 30, 0, 1)


def test_range_checks_are_inclusive_and_allow_nulls(spark, shop):
    source = shop(
        estoque_produto=table(
            "produto_id deposito_id qtd_disponivel qtd_reservada", (1, 7, 0, -1)
        ),
        pagamento=table(
            "id_pagamento valor parcelas", (1, 0, 1), (2, "-0.01", 0), (3, 1, None)
        ),
        avaliacao_produto=table("id_avaliacao nota", (0, 0), (1, 1), (5, 5), (6, 6)),
        cupom_desconto=table(
            "id_cupom percentual", (1, "0"), (2, "100"), (3, "100.01"), (4, None)
        ),
    )
    assert sorted(
        collect_rows(integrity.check_value_ranges(spark, source).drop("table_name"))
    ) == [
        ("nota", 0, None, 0),
        ("nota", 6, None, 6),
        ("parcelas", 2, None, 0),
        ("percentual", 3, None, Decimal("100.01")),
        ("qtd_reservada", 1, 7, -1),
        ("valor", 2, None, Decimal("-0.01")),
    ]


def test_coupon_kind_check_does_not_treat_zero_as_missing(spark, shop):
    coupons = (
        (1, "a", "0", None),
        (2, "b", "0", "0"),
        (3, "c", None, None),
        (4, "d", None, "-1"),
    )
    source = shop(
        cupom_desconto=table("id_cupom codigo percentual valor_fixo", *coupons),
        pedido_cupom=table("pedido_id cupom_id", (8, 2), (9, 2), (9, 1)),
    )
    result = integrity.check_coupon_kind(spark, source)
    assert sorted(collect_rows(result)) == [(2, "b", "both", 2), (3, "c", "neither", 0)]


def test_defaults_apply_only_to_omitted_fields(spark, shop):
    records = [
        make_feed_record(1, 1, "pedido"),
        make_feed_record(
            2, 1, "pedido", 5, dt_pedido=None, valor_frete="-99999999.99", obs=""
        ),
        make_feed_record(3, 1, "pedido", 6, valor_frete="100000000"),
    ]
    assert sorted(
        collect_rows(loading.apply_defaults(spark, shop(carga_bruta=records * 2)))
    ) == [
        (1, None, ISSUED_AT, 0, 0, None, 3),
        (2, 5, None, Decimal("-99999999.99"), 0, "", 1),
    ]


def test_new_ids_continue_from_max_stored_id_even_if_negative(spark, shop):
    record_types = {9: "pagamento", 3: "pagamento", 4: "pedido", 5: "tb_cliente"}
    records = [
        make_feed_record(record_id, 1, kind) for record_id, kind in record_types.items()
    ]
    source = shop(
        pagamento=table("id_pagamento", (-9,), (-5,)), carga_bruta=records * 2
    )
    result = sorted(collect_rows(loading.assign_ids(spark, source)))
    assert result == [(3, "pagamento", -4), (5, "tb_cliente", 1), (9, "pagamento", -3)]


def test_natural_keys_resolve_only_by_exact_match_to_stored_rows(spark, shop):
    records = [
        make_feed_record(1, 1, "tb_cliente", email="new"),
        make_feed_record(2, 1, "pedido", email="new", status="Cancelado"),
        make_feed_record(3, 1, "avaliacao_produto", email="old", sku=None),
        make_feed_record(4, 1, "pagamento", forma="pix"),
    ]
    source = shop(tb_cliente=table("id_cliente email", (7, "old")), carga_bruta=records)
    assert sorted(collect_rows(loading.resolve_keys(spark, source))) == [
        (2, "email", "new", None, "unknown"),
        (2, "status", "Cancelado", 6, "resolved"),
        (3, "email", "old", 7, "resolved"),
        (3, "sku", None, None, "missing"),
        (4, "forma", "pix", None, "unknown"),
    ]


def test_order_line_falls_back_to_list_price_only_if_price_is_null(spark, shop):
    sku_prices = [("S", "0"), ("S", None), ("S", ""), ("?", "2.5"), ("?", None)]
    source = shop(
        produto=table("id_produto sku preco_venda", (7, "S", "-1")),
        carga_bruta=[
            make_feed_record(n, 1, "item_pedido", sku=sku, preco_unitario=price)
            for n, (sku, price) in enumerate(sku_prices)
        ],
    )
    assert sorted(
        collect_rows(loading.snapshot_prices(spark, source).drop("order_id"))
    ) == [
        (0, 7, 0, "given"),
        (1, 7, -1, "list"),
        (2, 7, None, "invalid"),
        (3, None, Decimal("2.5"), "given"),
        (4, None, None, "none"),
    ]


def test_lowest_address_id_is_primary_regardless_of_stored_flag(spark, shop):
    addresses = (1, 7, None), (2, 7, True), (3, 7, None), (4, 8, True)
    source = shop(
        endereco_cliente=table("id_endereco cliente_id principal", *addresses)
    )
    result = sorted(
        collect_rows(loading.flag_primary_address(spark, source).drop("customer_id"))
    )
    assert result == [
        (1, True, True),
        (2, False, True),
        (3, False, False),
        (4, True, False),
    ]


def test_dedupe_keeps_latest_review_and_breaks_ties_by_highest_id(spark, shop):
    reviews = (
        (1, 7, LATE),
        (2, 7, EARLY),
        (3, 7, None),
        (4, 8, None),
        (5, 8, None),
        (6, 9, None),
    )
    source = shop(
        avaliacao_produto=table("id_avaliacao cliente_id dt_avaliacao", *reviews)
    )
    result = collect_rows(
        migration.dedupe_reviews(spark, source), "review_id", "reviewed_at", "dropped"
    )
    assert sorted(result) == [(1, LATE, 2), (5, None, 1), (6, None, 0)]


def test_backfill_uses_lowest_primary_address_id_and_preserves_stored_values(
    spark, shop
):
    addresses = (1, 7, None), (2, 7, True), (3, 7, True), (4, 8, False)
    orders = (1, 7, None, None, None), (2, 7, 99, EARLY, "-1"), (3, 8, None, EARLY, "0")
    source = shop(
        endereco_cliente=table("id_endereco cliente_id principal", *addresses),
        pedido=table(
            "id_pedido cliente_id endereco_entrega_id dt_pedido valor_frete", *orders
        ),
    )
    assert sorted(collect_rows(migration.backfill_orders(spark, source))) == [
        (1, 2, "primary", MIGRATION_TIME, 0, 0, 4),
        (2, 99, "stored", EARLY, -1, 0, 1),
        (3, None, "none", EARLY, 0, 0, 1),
    ]


def test_recorded_at_coalesces_payment_order_and_migration_times(spark, shop):
    payments = (1, 1, EARLY), (2, 1, None), (3, 2, None), (4, 3, None)
    source = shop(
        pedido=table("id_pedido dt_pedido", (1, LATE), (2, None)),
        pagamento=table("id_pagamento pedido_id dt_pagamento", *payments),
    )
    result = migration.add_payment_recorded_at(spark, source).orderBy("payment_id")
    expected = [
        (EARLY, "payment"),
        (LATE, "order"),
        *[(MIGRATION_TIME, "migration")] * 2,
    ]
    assert collect_rows(result, "recorded_at", "time_source") == expected


def test_key_discovery_ignores_nulls_and_excludes_all_null_columns(spark):
    rows = [(1, "a", 5, None), (1, "A", None, None), (2, "a", None, None)]
    source = {"t": inline_table(spark, rows, "x int, y string, z int, unset int")}
    result = discovery.discover_keys(spark, source, ["t"])
    assert sorted(collect_rows(result)) == [
        ("t", "x,y", 2, 3, True),
        ("t", "z", 1, 1, False),
    ]


def test_foreign_key_requires_90_percent_of_distinct_values_to_match(spark):
    source = {
        "alpha": spark.range(9).toDF("id"),
        "zone": spark.range(-5, 9).toDF("id"),
        "parcel": spark.range(20).selectExpr(
            "id % 10 AS zone_id", "id % 11 AS other_id"
        ),
    }
    result = discovery.discover_foreign_keys(spark, source, ["*"]).filter(
        "child_table = 'parcel'"
    )
    assert sorted(collect_rows(result.drop("child_table"))) == [
        ("zone_id", "alpha", "id", 10, 9, False, 2),
        ("zone_id", "zone", "id", 10, 9, True, 1),
    ]


def test_cardinality_counts_self_references_and_excludes_orphans(spark, shop):
    source = shop(
        categoria=table("cat_id cat_pai", (1, 1), (2, 99), (3, 99), (4, None)),
        produto=table("id_produto categoria_id", (1, 2), (2, 2), (3, 4)),
    )
    result = discovery.relationship_cardinality(spark, source)
    assert to_multiset(
        result.filter("parent_table = 'categoria' OR child_table = 'estoque_produto'")
    ) == to_multiset(
        [
            ("categoria", "cat_pai", "categoria", 4, 1, 3, 1, 1, "1:1", False),
            ("produto", "categoria_id", "categoria", 4, 3, 2, 1, 2, "1:N", False),
            (
                "estoque_produto",
                "produto_id",
                "produto",
                3,
                0,
                3,
                None,
                None,
                "1:1",
                True,
            ),
        ]
    )


def test_dependency_violates_normal_form_only_if_determinant_is_not_unique(spark, shop):
    source = shop(
        endereco_cliente=table(
            "cep cidade uf", *[("1", "Lima", "XA")] * 2, ("1", "lima", "XA")
        ),
        pedido=table("endereco_entrega_id cliente_id", (None, 1), (None, 2), (5, 1)),
    )
    result = (
        discovery.check_dependencies(spark, source)
        .filter("group_count > 0")
        .drop("table_name")
    )
    assert sorted(collect_rows(result)) == [
        ("cep", "cidade", 1, 1, 1, False, False),
        ("cep", "uf", 1, 0, 0, True, True),
        ("cidade", "uf", 2, 0, 0, True, True),
        ("endereco_entrega_id", "cliente_id", 1, 0, 0, True, False),
    ]
