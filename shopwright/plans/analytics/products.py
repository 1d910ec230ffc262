"""Product rating, margin, restocking and market basket analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import mean, percent, ratio, total
from shopwright.functions.sql import aliased_columns
from shopwright.operators.baskets import frequent_pairs
from shopwright.plans import facts
from shopwright.plans.reports import abc_curve
from shopwright.runtime import materialize
from shopwright.schema.codes import PAID
from shopwright.sources.shop import Source, open_shop

_STAR_COUNT_EXPRS = {
    f"stars_{rating}": f"count_if(nota = {rating})" for rating in range(1, 6)
}


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewed product's star counts and mean rating with and without repeat reviews.

    ``avg_rating`` includes all reviews; ``avg_latest_rating`` includes only each customer's latest.
    """
    shop = open_shop(spark, source)
    latest_rating_expr = f"max(struct({', '.join(facts.REVIEW_KEY)}, nota)).nota"
    return (
        shop["avaliacao_produto"]
        .groupBy(*facts.REVIEW_PAIR)
        .agg(
            *aliased_columns(
                reviews="count(*)",
                points="sum(nota)",
                latest=latest_rating_expr,
                **_STAR_COUNT_EXPRS,
            )
        )
        .groupBy(*aliased_columns(product_id="produto_id"))
        .agg(
            *aliased_columns(
                review_count="sum(reviews)",
                **{column: f"sum({column})" for column in _STAR_COUNT_EXPRS},
                avg_rating=ratio("sum(points)", "sum(reviews)", precision=12),
                reviewer_count="count(*)",
                avg_latest_rating=mean("latest", precision=12),
            )
        )
        .join(facts.products(shop).toDF("product_id"), "product_id")
    )


def supplier_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue, cost and gross margin of paid sales per supplier.

    Cost uses the current cost price, since no cost history is stored. Products without a supplier
    are grouped into one row.
    """
    shop = open_shop(spark, source)
    # Count each order once per supplier, on its first product, reusing the join's partitioning.
    row_number_expr = (
        "row_number() OVER (PARTITION BY pedido_id, supplier_id ORDER BY produto_id)"
    )
    return (
        facts.sold_lines(
            shop, "fornecedor_id AS supplier_id", "preco_custo", statuses=PAID
        )
        .groupBy("pedido_id", "supplier_id", "produto_id")
        .agg(
            *aliased_columns(
                revenue=f"sum({facts.LINE_REVENUE})",
                cost="sum(quantidade * preco_custo)",
            )
        )
        .selectExpr("*", f"{row_number_expr} AS place")
        .groupBy("supplier_id")
        .agg(
            *aliased_columns(
                product_count="count(DISTINCT produto_id)",
                order_count="count_if(place = 1)",
                revenue=total("sum(revenue)"),
                cost=total("sum(cost)"),
            )
        )
        .selectExpr("*", "revenue - cost AS margin")
        .selectExpr("*", f"{percent('margin', 'revenue', precision=38)} AS margin_pct")
    )


def restock_priorities(
    spark: SparkSession, source: Source, threshold: int = facts.CRITICAL_STOCK
) -> DataFrame:
    """Return class A products with critically low stock in any warehouse, or no stock records."""
    shop = open_shop(spark, source)
    stock_df = (
        shop["estoque_produto"]
        .groupBy(*aliased_columns(product_id="produto_id"))
        .agg(
            *aliased_columns(
                warehouse_count="count(*)",
                critical_warehouses=f"count_if({facts.NET_STOCK} < {threshold:d})",
                net_stock=f"sum({facts.NET_STOCK})",
            )
        )
    )
    return (
        abc_curve(spark, shop)
        .filter("abc_class = 'A'")
        .select("product_id", "revenue")
        .join(stock_df, "product_id", "left")
        .fillna(0, stock_df.columns[1:])
        .filter("critical_warehouses > 0 OR warehouse_count = 0")
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` non-cancelled orders, with their lift.

    A lift above 1 means that the products co-occur more often than expected by chance. Basket size
    is not capped.
    """
    order_lines_df = facts.sold_lines(open_shop(spark, source))
    basket_items_df = order_lines_df.selectExpr(
        "pedido_id AS basket", "produto_id AS item"
    ).distinct()
    basket_items_df = materialize(basket_items_df, "baskets")
    return (
        frequent_pairs(basket_items_df, min_orders)
        .withColumn(
            "baskets", basket_items_df.selectExpr("count(DISTINCT basket)").scalar()
        )
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "together AS pair_orders",
            "support_a AS orders_a",
            "support_b AS orders_b",
            "double(together) * baskets / (double(support_a) * support_b) AS lift",
        )
    )
