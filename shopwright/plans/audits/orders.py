"""Consistency checks between orders and their payments, coupons and delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import to_date, add_hours
from shopwright.functions.money import total
from shopwright.functions.sql import is_in, aliased_columns
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.schema.codes import AWAITING_PAYMENT, CANCELLED, ORDER_STATUSES, PAID
from shopwright.sources.shop import Shop, Source, open_shop


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order's amount due (items plus freight minus discount), treating nulls as zero."""
    return _with_amount_due(open_shop(spark, source)).selectExpr(
        "pedido_id AS order_id",
        "line_count",
        "items_total",
        "freight",
        "discount",
        "amount_due",
    )


def reconcile_payments(
    spark: SparkSession, source: Source, max_hours: int = facts.PAYMENT_DEADLINE_HOURS
) -> DataFrame:
    """Return orders that fail payment reconciliation, with one flag column per rule.

    An order must have a payment unless it is awaiting one. A cancelled order must have no approved
    payment, and a paid order must not have only declined payments. Approved payments must be dated
    within ``max_hours`` after the order and sum exactly to the amount due.
    """
    shop = open_shop(spark, source)
    payments = (
        shop["pagamento"]
        .groupBy("pedido_id")
        .agg(
            *aliased_columns(
                approvals="count_if(aprovado)",
                undated="count_if(aprovado AND dt_pagamento IS NULL)",
                approved="sum(IF(aprovado, valor, NULL))",
                first_at="min(IF(aprovado, dt_pagamento, NULL))",
                last_at="max(IF(aprovado, dt_pagamento, NULL))",
            )
        )
    )
    deadline = add_hours("dt_pedido", max_hours)
    flags = {
        "missing_payment": f"status_id != {AWAITING_PAYMENT} AND approvals IS NULL",
        "wrong_approval": f"""status_id = {CANCELLED} AND approvals > 0
                              OR {is_in('status_id', PAID)} AND approvals = 0""",
        "bad_date": f"undated > 0 OR first_at < dt_pedido OR last_at > {deadline}",
        "wrong_amount": "approved != amount_due",
    }
    return (
        _with_amount_due(shop)
        .filter(is_in("status_id", ORDER_STATUSES))
        .join(payments, "pedido_id", "left")
        .selectExpr(
            "pedido_id AS order_id",
            "amount_due",
            f"{total('approved')} AS approved_amount",
            *(f"({condition}) IS TRUE AS {flag}" for flag, condition in flags.items()),
        )
        .filter(" OR ".join(flags))
    )


def audit_coupon_uses(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with multiple coupons, an expired coupon, or a coupon but no discount.

    The expiry date is inclusive. Redemptions that reference an unknown coupon or order are ignored.
    """
    shop = open_shop(spark, source)
    redemptions = shop["pedido_cupom"]
    coupons = shop["cupom_desconto"].selectExpr("id_cupom AS cupom_id", "dt_validade")
    orders = shop["pedido"].selectExpr(
        "id_pedido AS pedido_id", "dt_pedido", "valor_desconto"
    )
    matched_redemptions = lookup(
        redemptions, coupons, "cupom_id", "inner", spread_by="pedido_id"
    )
    return (
        lookup(
            matched_redemptions,
            orders,
            "pedido_id",
            "inner",
            spread_by="cupom_id",
            keys_from=redemptions,
        )
        .groupBy(*aliased_columns(order_id="pedido_id"))
        .agg(
            *aliased_columns(
                coupon_count="count(*)",
                expired_count=f"count_if(dt_validade < {to_date('dt_pedido')})",
                discount="max(valor_desconto)",
            )
        )
        .selectExpr("*", "(discount > 0) IS NOT TRUE AS no_discount")
        .filter("coupon_count > 1 OR expired_count > 0 OR no_discount")
    )


def audit_delivery_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose delivery address is null, unknown or owned by another customer.

    A foreign key ensures that the address exists, but not that it belongs to the buyer.
    """
    shop = open_shop(spark, source)
    orders = shop["pedido"].selectExpr(
        "id_pedido AS order_id",
        "cliente_id AS customer_id",
        "endereco_entrega_id AS address_id",
    )
    address_owners = shop["endereco_cliente"].selectExpr(
        "id_endereco AS address_id", "cliente_id AS owner_id"
    )
    return (
        lookup(orders, address_owners, "address_id", spread_by="order_id")
        .filter("owner_id IS DISTINCT FROM customer_id")
        .selectExpr(
            *orders.columns,
            """CASE WHEN address_id IS NULL THEN 'no_address'
                    WHEN owner_id IS NULL THEN 'unknown_address'
                    ELSE 'other_owner' END AS problem""",
            "owner_id",
        )
    )


def _with_amount_due(shop: Shop) -> DataFrame:
    return (
        facts.orders_with_revenue(shop)
        .selectExpr(
            "pedido_id",
            "status_id",
            "dt_pedido",
            "coalesce(line_count, 0) AS line_count",
            f"{total('revenue')} AS items_total",
            "coalesce(valor_frete, 0.00) AS freight",
            "coalesce(valor_desconto, 0.00) AS discount",
        )
        .selectExpr("*", "items_total + freight - discount AS amount_due")
    )
