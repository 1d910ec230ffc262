"""Test the ten reports on a handcrafted shop dataset that covers their boundary values."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopwright.plans import analytics, reports
from shopwright.sources.shop import SchemaMismatch
from tests.support import (
    to_multiset,
    executed_plan,
    collect_rows,
    stopped_at,
    read_stored_table,
    table,
    write_shop,
    write_table,
)

EXPECTED = {
    "monthly_revenue": "2024-01-01, 2, 94.99, 47.50",
    "top_products": "1, P1, 2, 80.00; 2, P2, 2, 7.50; 3, P3, 1, 7.50; 4, P4, 1, 5.00",
    "cancellation_rate": "2024-01-01, 2, 0, 0.00; 2024-02-01, 2, 1, 50.00; 2024-08-01, 2, 1, 50.00",
    "category_revenue": "Root, 2, 87.50; Mid, 2, 7.50",
    "churn_risk": "1, N1, e1, 2024-01-10 09:00:00, 234; 5, N5, e5, 2024-02-29 15:29:00, 184",
    "abc_curve": (
        "1, P1, 80.00, 80.00, A; 2, P2, 7.50, 95.00, B; "
        "3, P3, 7.50, 95.00, B; 4, P4, 5.00, 100.00, C"
    ),
    "product_ratings": "1, P1, 3, 3.67, 1",
    "coupon_effectiveness": "C1, 3, 10.01, 5.01; C2, 2, 15.00, 7.50",
    "critical_stock": "3, P3, 1, 3, 8, -5; 2, P2, 1, 9, 0, 9",
    "payment_method_stats": "Pix, 3, 33.33, 359.66, 1.5; Boleto, 1, 100.00, 7.49, 1.0",
}


@pytest.fixture(scope="module")
def golden(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("golden"),
        tb_cliente=[
            {"id_cliente": n, "nome": f"N{n}", "email": f"e{n}", "status": status}
            for n, status in enumerate("AAIAA", start=1)
        ],
        categoria=table(
            "cat_id cat_nome cat_pai", (1, "Root", None), (2, "Mid", 1), (3, "Leaf", 2)
        ),
        produto=table(
            "id_produto nome_produto categoria_id",
            (1, "P1", 2),
            (2, "P2", 3),
            (3, "P3", 1),
            (4, "P4", None),
        ),
        pedido=table(
            "id_pedido cliente_id status_id dt_pedido valor_desconto",
            (1, 1, 5, "2024-01-10 09:00", "10.00"),
            (2, 3, 2, "2024-01-20 12:00", "0.01"),
            (3, 2, 1, "2024-02-29 15:30", None),
            (4, 4, 6, "2024-08-31 15:30", "5.00"),
            (5, 4, 4, "2024-08-01 00:00", "0.00"),
            (6, 5, 6, "2024-02-29 15:29", "0.00"),
        ),
        item_pedido=table(
            "id_item pedido_id produto_id quantidade preco_unitario",
            (1, 1, 1, 2, "40.00"),
            (2, 1, 2, 1, "7.49"),
            (3, 2, 3, 1, "7.50"),
            (4, 3, 4, 1, "5.00"),
            (5, 3, 2, 1, "0.01"),
            (6, 4, 1, 1, "999.00"),
        ),
        avaliacao_produto=table(
            "id_avaliacao produto_id cliente_id nota",
            *[(1, 1, 1, 5), (2, 1, 2, 4), (3, 1, 1, 2), (4, 2, 1, 5), (5, 2, 2, 5)],
        ),
        cupom_desconto=table("id_cupom codigo", (1, "C1"), (2, "C2"), (3, "C3")),
        pedido_cupom=table(
            "pedido_id cupom_id", (1, 1), (2, 1), (3, 1), (1, 2), (4, 2)
        ),
        estoque_produto=table(
            "produto_id deposito_id qtd_disponivel qtd_reservada",
            (1, 1, 12, 2),
            (2, 1, 9, 0),
            (3, 1, 3, 8),
        ),
        pagamento=table(
            "id_pagamento pedido_id forma_id valor aprovado parcelas",
            (1, 1, 4, "77.49", True, 1),
            (2, 2, 4, "7.49", None, None),
            (3, 4, 4, "994.00", False, 2),
            (4, 2, 3, "7.49", True, 1),
        ),
    )


def make_single_order_shop(shop, *line_items: tuple[int, str]) -> str:
    """Create a shop with one paid order and one product per (quantity, price) line item."""
    return shop(
        pedido=table("id_pedido status_id", (1, 2)),
        produto=[{"id_produto": n} for n in range(len(line_items))],
        item_pedido=[
            {
                "id_item": n,
                "pedido_id": 1,
                "produto_id": n,
                "quantidade": quantity,
                "preco_unitario": price,
            }
            for n, (quantity, price) in enumerate(line_items)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_values(spark, golden, name):
    rows = collect_rows(getattr(reports, name)(spark, golden))
    assert "; ".join(", ".join(map(str, row)) for row in rows) == EXPECTED[name]


def test_parameters_override_default_filters_and_thresholds(spark, golden):
    cancelled_df = reports.monthly_revenue(spark, golden, statuses=[6])
    assert collect_rows(cancelled_df, "gross_revenue") == [(999,)]
    assert collect_rows(reports.top_products(spark, golden, limit=2), "product_id") == [
        (1,),
        (2,),
    ]
    assert reports.critical_stock(spark, golden, threshold=11).count() == 3
    churn_risk_df = reports.churn_risk(
        spark, golden, months=1, as_of=datetime(2024, 3, 1)
    )
    assert collect_rows(churn_risk_df, "name") == [("N1",)]


def test_abc_curve_with_a_zero_or_negative_total(spark, shop):
    zero_total_df = reports.abc_curve(
        spark, make_single_order_shop(shop, (1, "5"), (1, "-5"))
    )
    assert collect_rows(zero_total_df, "cumulative_pct", "abc_class") == [
        (None, "C"),
        (None, "C"),
    ]
    negative_total_df = reports.abc_curve(
        spark, make_single_order_shop(shop, (1, "5"), (1, "-15"))
    )
    assert collect_rows(negative_total_df, "cumulative_pct", "abc_class") == [
        (-50, "A"),
        (100, "C"),
    ]


def test_revenue_stays_exact_when_cents_exceed_int64(spark, shop):
    (month,) = reports.monthly_revenue(
        spark, make_single_order_shop(shop, *[(2**31 - 1, "99999999.99")] * 3)
    ).collect()
    assert (
        month.gross_revenue * 100
        == month.avg_ticket * 100
        == 3 * (2**31 - 1) * 9_999_999_999
    )


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = executed_plan(reports.top_products(spark, sample))
    assert "TakeOrderedAndProject" in plan
    assert "In(status_id" in plan
    assert "descricao" not in plan
    assert "obs" not in plan
    assert "dt_pedido" not in plan


def test_rerun_overwrites_reports_and_leaves_no_stale_manifest(
    spark, golden, empty, target
):
    reports.publish_reports(spark, empty, target)
    with stopped_at("write", "critical_stock"):
        reports.publish_reports(spark, golden, target)
    assert read_stored_table(spark, target, "manifest").isEmpty()

    manifest_df = reports.publish_reports(spark, golden, target)
    assert dict(collect_rows(manifest_df, "report", "row_count")) == {
        name: expected_rows.count(";") + 1 for name, expected_rows in EXPECTED.items()
    }
    assert to_multiset(read_stored_table(spark, target, "abc_curve")) == to_multiset(
        reports.abc_curve(spark, golden)
    )


def test_as_of_excludes_later_orders(spark, shop):
    source = shop(
        tb_cliente=table("id_cliente status", (1, "A"), (2, "A")),
        pedido=table(
            "id_pedido cliente_id dt_pedido",
            *[
                (1, 1, "2024-01-01"),
                (2, 1, "2025-01-01"),
                (3, 2, "2024-09-01"),
                (4, 2, None),
            ],
        ),
    )
    as_of = datetime(2024, 9, 1)
    churn_risk_df = reports.churn_risk(spark, source, as_of=as_of)
    assert collect_rows(churn_risk_df, "customer_id", "days_inactive") == [(1, 244)]
    activity_df = analytics.customer_activity(spark, source, as_of=as_of)
    assert sorted(
        collect_rows(
            activity_df, "customer_id", "order_count", "idle_seconds", "at_risk"
        )
    ) == [
        (1, 1, 244 * 86_400, True),
        (2, 2, 0, False),
    ]


def test_missing_column_raises_instead_of_reporting_zero_revenue(spark, shop, target):
    source = shop(item_pedido=table("id_item", (1,)))
    line_items_path = f"{source}/item_pedido.parquet"
    pq.write_table(
        pq.read_table(line_items_path).drop_columns("preco_unitario"), line_items_path
    )
    with pytest.raises(SchemaMismatch, match="preco_unitario"):
        reports.publish_reports(spark, source, target)
    assert not (target / "manifest.parquet").exists()


def test_critical_stock_includes_warehouse_names_when_requested_and_available(
    spark, shop
):
    stock = table("produto_id deposito_id", (1, 1), (1, 2))
    source = shop(produto=table("id_produto", (1,)), estoque_produto=stock)

    def get_warehouse_names() -> list[tuple]:
        return collect_rows(
            reports.critical_stock(spark, source, name_warehouses=True), "warehouse"
        )

    assert get_warehouse_names() == [(None,), (None,)]
    write_table(
        Path(source, "deposito.parquet"),
        "deposito",
        table("id_deposito nome", (1, "Sul")),
    )
    assert get_warehouse_names() == [("Sul",), (None,)]
