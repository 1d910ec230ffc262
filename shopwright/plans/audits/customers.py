"""Audits for duplicate customer accounts and unverified reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import aliased_columns
from shopwright.functions.text import normalize_email, extract_digits
from shopwright.operators.components import group_by_shared_tokens
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.schema.codes import PAID
from shopwright.sources.shop import Source, open_shop


def reviews_without_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews whose author had no paid order for the product at the time of the review.

    If a paid order exists, the review is not flagged when its date or any such order's date is null.
    """
    shop = open_shop(spark, source)
    paid_orders = facts.orders_with_status(shop, PAID).select(
        "pedido_id", "cliente_id", "dt_pedido"
    )
    purchases = (
        lookup(
            shop["item_pedido"], paid_orders, "pedido_id", "inner", spread_by="id_item"
        )
        .groupBy(*facts.REVIEW_PAIR)
        .agg(
            *aliased_columns(
                first_bought_at="min(dt_pedido)",
                all_dated="bool_and(dt_pedido IS NOT NULL)",
            )
        )
    )
    reviews = shop["avaliacao_produto"].select(*facts.REVIEW_PAIR, *facts.REVIEW_KEY)
    return (
        lookup(reviews, purchases, facts.REVIEW_PAIR, spread_by="id_avaliacao")
        .filter("all_dated IS NULL OR all_dated AND dt_avaliacao < first_bought_at")
        .selectExpr(
            "id_avaliacao AS review_id",
            "cliente_id AS customer_id",
            "produto_id AS product_id",
            "first_bought_at",
            "IF(all_dated IS NULL, 'never_bought', 'before_purchase') AS problem",
        )
    )


def duplicate_customer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate customer accounts that the unique constraints do not catch.

    Accounts match on email address (ignoring case and padding) or tax ID (ignoring punctuation).
    Matching is transitive, so a group can span several email addresses and tax IDs.
    """
    token_exprs = f"concat('email:', {normalize_email('email')}), concat('cpf:', {extract_digits('cpf')})"
    customer_tokens = (
        open_shop(spark, source)["tb_cliente"]
        .selectExpr("id_cliente AS node", f"stack(2, {token_exprs}) AS token")
        .filter("token IS NOT NULL")
    )
    return group_by_shared_tokens(customer_tokens).withColumnRenamed(
        "node", "customer_id"
    )
