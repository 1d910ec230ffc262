"""Audit tests with hand-computed cases on both sides of each rule. All data is synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shopwright.plans import audits
from tests.support import collect_rows, table

ORDERED_AT = "2024-03-09 12:00"


def test_order_total_treats_missing_amounts_as_zero_and_can_be_negative(spark, shop):
    source = shop(
        pedido=table(
            "id_pedido valor_frete valor_desconto", (1, "5", None), (2, None, "3")
        ),
        item_pedido=table(
            "id_item pedido_id quantidade preco_unitario",
            *[(1, 1, 3, "10"), (2, 1, 3, "10"), (3, 1, 1, "-4"), (4, 99, 1, "7")],
        ),
    )
    assert sorted(collect_rows(audits.order_totals(spark, source))) == [
        (1, 3, 56, 5, 0, 61),
        (2, 0, 0, 0, 3, -3),
    ]


def test_payment_rules_flag_only_values_beyond_their_boundaries(spark, shop):
    # Each case: (order status, order time, [(amount, payment time, approved)], expected flags).
    cases = [
        (1, ORDERED_AT, [], []),
        (2, ORDERED_AT, [], ["missing_payment"]),
        (6, ORDERED_AT, [], ["missing_payment"]),
        (9, ORDERED_AT, [], []),
        (2, ORDERED_AT, [("10", ORDERED_AT, True)], []),
        (2, ORDERED_AT, [("10", "2024-03-11 12:00", True)], []),
        (2, ORDERED_AT, [("10", "2024-03-11 12:00:00.000001", True)], ["bad_date"]),
        (2, ORDERED_AT, [("10", "2024-03-09 11:59:59", True)], ["bad_date"]),
        (2, None, [("10", "2020-01-01", True)], []),
        (2, None, [("10", None, True)], ["bad_date"]),
        (2, ORDERED_AT, [("9.99", ORDERED_AT, True)], ["wrong_amount"]),
        (
            5,
            ORDERED_AT,
            [("14", ORDERED_AT, True), ("-4", ORDERED_AT, True), ("1", None, False)],
            [],
        ),
        (5, ORDERED_AT, [("10", ORDERED_AT, True)] * 2, ["wrong_amount"]),
        (3, ORDERED_AT, [("10", ORDERED_AT, None)], ["wrong_approval"]),
        (1, ORDERED_AT, [("10", ORDERED_AT, False)], []),
        (6, ORDERED_AT, [("10", ORDERED_AT, False)], []),
        (
            6,
            ORDERED_AT,
            [("1", None, True)],
            ["wrong_approval", "bad_date", "wrong_amount"],
        ),
    ]
    orders = [
        (n, status, ordered_at, "10")
        for n, (status, ordered_at, _, _) in enumerate(cases)
    ]
    payments = [(n, *payment) for n, case in enumerate(cases) for payment in case[2]]
    source = shop(
        pedido=table("id_pedido status_id dt_pedido valor_frete", *orders),
        pagamento=table(
            "pedido_id valor dt_pagamento aprovado", *payments, (99, "1", None, True)
        ),
    )
    rows = audits.reconcile_payments(spark, source).collect()
    flags = {
        row.order_id: [name for name in row.asDict() if row[name] is True]
        for row in rows
    }
    assert flags == {n: case[3] for n, case in enumerate(cases) if case[3]}


def test_coupon_is_valid_through_end_of_expiry_date(spark, shop):
    last_second = "2024-05-31 23:59:59"
    next_day = "2024-06-01"
    source = shop(
        cupom_desconto=table("id_cupom dt_validade", (1, "2024-05-31"), (2, None)),
        pedido=table(
            "id_pedido dt_pedido valor_desconto",
            *[
                (1, last_second, "0.01"),
                (2, next_day, "1"),
                (3, None, "1"),
                (4, next_day, "0"),
            ],
            *[(5, next_day, None), (6, next_day, "1")],
        ),
        pedido_cupom=table(
            "pedido_id cupom_id",
            (1, 1),
            (1, 99),
            (2, 1),
            (3, 1),
            (3, 2),
            (4, 2),
            (5, 2),
            (99, 1),
        ),
    )
    assert sorted(collect_rows(audits.audit_coupon_uses(spark, source))) == [
        (2, 1, 1, 1, False),
        (3, 2, 0, 1, False),
        (4, 1, 0, 0, True),
        (5, 1, 0, None, True),
    ]


def test_delivery_audit_accepts_any_address_owned_by_the_customer(spark, shop):
    source = shop(
        endereco_cliente=table(
            "id_endereco cliente_id principal", (1, 7, False), (2, 8, True)
        ),
        pedido=table(
            "id_pedido cliente_id endereco_entrega_id",
            *[(1, 7, 1), (2, 7, 2), (3, 7, 3), (4, 7, None)],
        ),
    )
    assert sorted(collect_rows(audits.audit_delivery_addresses(spark, source))) == [
        (2, 7, 2, "other_owner", 8),
        (3, 7, 3, "unknown_address", None),
        (4, 7, None, "no_address", None),
    ]


def test_review_requires_paid_purchase_at_or_before_review_time(spark, shop):
    too_early = "2024-03-09 11:59:59"
    source = shop(
        pedido=table(
            "id_pedido cliente_id status_id dt_pedido",
            *[
                (1, 1, 2, ORDERED_AT),
                (2, 2, 6, ORDERED_AT),
                (3, 3, 5, ORDERED_AT),
                (4, 3, 5, None),
            ],
        ),
        item_pedido=table("id_item pedido_id", (1, 1), (2, 1), (3, 2), (4, 3), (5, 4)),
        avaliacao_produto=table(
            "id_avaliacao cliente_id dt_avaliacao",
            *[
                (1, 1, ORDERED_AT),
                (2, 1, too_early),
                (3, 1, None),
                (4, 2, ORDERED_AT),
                (5, 3, too_early),
            ],
        ),
    )
    assert sorted(collect_rows(audits.reviews_without_purchase(spark, source))) == [
        (2, 1, 1, datetime.fromisoformat(ORDERED_AT), "before_purchase"),
        (4, 2, 1, None, "never_bought"),
    ]


def test_duplicate_accounts_match_transitively_but_not_on_empty_values(spark, shop):
    accounts = [
        (5, "a@example.com", None),
        (3, " A@Example.com ", "1.2-3"),
        (9, "b", "123"),
    ]
    accounts += [(1, "É", "-"), (2, "é", "."), (6, " ", None), (7, "", None)]
    source = shop(tb_cliente=table("id_cliente email cpf", *accounts))
    groups = audits.duplicate_customer_groups(spark, source)
    assert sorted(collect_rows(groups)) == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_audits_detect_discrepancies_of_one_cent_unit_or_second(spark, shop):
    source = shop(
        tb_cliente=table(
            "id_cliente status dt_cadastro", (1, "A", ORDERED_AT), (2, "a", None)
        ),
        produto=table(
            "id_produto nome_produto preco_venda", (1, "P", "10"), (2, "Q", "5")
        ),
        pedido=table(
            "id_pedido dt_pedido", (1, ORDERED_AT), (2, "2024-03-09 11:59:59")
        ),
        item_pedido=table(
            "id_item produto_id quantidade preco_unitario",
            *[(1, 1, 3, "9.99"), (2, 1, 1, "10.01"), (3, 2, 1, "5"), (4, 99, 1, "1")],
        ),
        estoque_produto=table(
            "produto_id deposito_id qtd_disponivel qtd_reservada",
            *[(1, 1, 4, 4), (1, 2, -1, 0), (1, 3, 50, 0), (99, 1, 0, 1)],
        ),
        pedido_cupom=table("pedido_id cupom_id", (1, 1), (1, 1), (2, 1), (2, 2)),
        avaliacao_produto=table("id_avaliacao cliente_id", (1, 1), (2, 1), (3, 2)),
    )
    assert collect_rows(audits.snapshot_drift(spark, source)) == [
        (1, 10, 2, 2, 1, Decimal("0.02"))
    ]
    assert collect_rows(audits.over_reserved_stock(spark, source)) == [
        (1, "P", 2, -1, 0, 1)
    ]
    assert sorted(collect_rows(audits.audit_findings(spark, source))) == [
        ("coded_status", 2, 1, 50),
        ("over_reserved", 4, 2, 50),
        ("price_snapshot", 3, 2, Decimal("66.67")),
        ("repeat_reviews", 2, 1, 50),
        ("several_coupons", 2, 1, 50),
        ("undated_payments", 0, 0, None),
    ]
    timeline = audits.audit_timeline(spark, source).filter("examined > 0")
    assert collect_rows(timeline) == [("order_before_signup", 2, 1, 50)]
