"""Audits that measure the data quality impact of known issues in the legacy model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import percent, total
from shopwright.functions.sql import all_set, is_in, literal, aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.schema.codes import CUSTOMER_STATUS_IDS
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop

_PRICE_MISMATCH = "preco_unitario != preco_venda"


def audit_findings(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Measure six known issues in the legacy model and write the summary.

    The checks cover line prices that differ from the list price, orders with multiple coupons,
    repeat reviews, unknown customer status codes, payments with a null date and reserved stock
    that exceeds available stock.
    """
    shop = open_shop(spark, source)
    is_known_status = is_in("status", CUSTOMER_STATUS_IDS)
    coupons_per_order = (
        shop["pedido_cupom"]
        .groupBy("pedido_id")
        .agg(*aliased_columns(several="min(cupom_id) < max(cupom_id)"))
    )
    reviews_per_pair = shop["avaliacao_produto"].groupBy(*facts.REVIEW_PAIR).count()
    findings = [
        _aggregate_finding(
            "price_snapshot", _price_points(shop), _PRICE_MISMATCH, weight="lines"
        ),
        _aggregate_finding("several_coupons", coupons_per_order, "several"),
        _aggregate_finding("repeat_reviews", reviews_per_pair, "count > 1"),
        _aggregate_finding(
            "coded_status", shop["tb_cliente"], f"({is_known_status}) IS NOT TRUE"
        ),
        _aggregate_finding(
            "undated_payments", shop["pagamento"], "dt_pagamento IS NULL"
        ),
        _aggregate_finding(
            "over_reserved", shop["estoque_produto"], f"{facts.NET_STOCK} < 0"
        ),
    ]
    output_folder = prepare_output_folder(spark, target, "audit", source)
    return output_folder.write_summary("findings", _summarize_findings(findings))


def audit_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders, sales and reviews dated before the customer signup or product listing.

    Key constraints cannot prevent this, and the counts indicate how reliable the signup and listing
    dates are. A row is checked only if its parent exists and both dates are non-null.
    """
    shop = open_shop(spark, source)
    order_lines = shop["item_pedido"]
    orders = shop["pedido"].selectExpr(
        "id_pedido AS pedido_id", "cliente_id", "dt_pedido AS happened_at"
    )
    sales = lookup(
        order_lines,
        orders.drop("cliente_id"),
        "pedido_id",
        "inner",
        spread_by="id_item",
    )
    reviews = shop["avaliacao_produto"].withColumnRenamed("dt_avaliacao", "happened_at")
    signups = shop["tb_cliente"].selectExpr("id_cliente AS cliente_id", "dt_cadastro")
    listings = facts.products(shop, "dt_cadastro")
    events_by_check = {
        "order_before_signup": lookup(
            orders, signups, "cliente_id", spread_by="pedido_id"
        ),
        "sale_before_listing": lookup(
            sales, listings, "produto_id", spread_by="id_item", keys_from=order_lines
        ),
        "review_before_signup": lookup(
            reviews, signups, "cliente_id", spread_by="id_avaliacao"
        ),
        "review_before_listing": lookup(
            reviews, listings, "produto_id", spread_by="id_avaliacao"
        ),
    }
    has_both_dates = all_set(["happened_at", "dt_cadastro"])
    return _summarize_findings(
        [
            _aggregate_finding(
                name, df.filter(has_both_dates), "happened_at < dt_cadastro"
            )
            for name, df in events_by_check.items()
        ]
    )


def snapshot_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with order lines whose stored price differs from the current list price.

    ``revenue_gap`` is the amount by which a report using list prices would overstate revenue.
    """
    return (
        _price_points(open_shop(spark, source))
        .groupBy(*aliased_columns(product_id="produto_id", list_price="preco_venda"))
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                drifted_lines=f"sum(IF({_PRICE_MISMATCH}, lines, 0))",
                cheaper_lines="sum(IF(preco_unitario < preco_venda, lines, 0))",
                revenue_gap=total("sum(units * (preco_venda - preco_unitario))"),
            )
        )
        .filter("drifted_lines > 0")
    )


def over_reserved_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock rows where reserved units exceed available units, with the shortfall."""
    over_reserved = facts.stock_below(open_shop(spark, source), 0)
    return over_reserved.selectExpr("* EXCEPT (net_stock)", "-net_stock AS shortfall")


def _price_points(shop: Shop) -> DataFrame:
    """Aggregate ``lines`` and ``units`` by known product and unit price, and join the list price."""
    order_lines = shop["item_pedido"]
    price_points = order_lines.groupBy("produto_id", "preco_unitario").agg(
        *aliased_columns(lines="count(*)", units="sum(quantidade)")
    )
    list_prices = facts.products(shop, "preco_venda")
    return lookup(
        price_points,
        list_prices,
        "produto_id",
        "inner",
        spread_by="preco_unitario",
        keys_from=order_lines,
    )


def _aggregate_finding(
    name: str, df: DataFrame, condition: str, weight: str = "1L"
) -> DataFrame:
    return df.selectExpr(
        f"{literal(name)} AS finding",
        f"coalesce(sum({weight}), 0) AS examined",
        f"coalesce(sum(IF({condition}, {weight}, 0)), 0) AS affected",
    )


def _summarize_findings(findings: list[DataFrame]) -> DataFrame:
    return union_all(findings).selectExpr(
        "*", f"{percent('affected', 'examined')} AS affected_pct"
    )
