"""Reports on revenue.

Monthly revenue counts paid orders only, while the product and category reports count every order
that wasn't cancelled. Their totals are therefore not expected to reconcile.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from shopwright.functions.money import percent, ratio, total
from shopwright.functions.sql import aliased_columns
from shopwright.operators.ordering import with_running_total
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.runtime import materialize
from shopwright.schema.codes import PAID
from shopwright.sources.shop import Source, open_shop

TOP_PRODUCTS = 10
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def monthly_revenue(
    spark: SparkSession, source: Source, statuses: Iterable[int] = PAID
) -> DataFrame:
    """Compute the paid order count, gross revenue and average ticket per month.

    Orders with no lines are excluded. Undated orders form a final row with a null month.
    """
    return build_monthly_report(
        facts.revenue_by_month(open_shop(spark, source), statuses)
    )


def top_products(
    spark: SparkSession, source: Source, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue with their units sold, breaking ties by ascending id."""
    return highest_revenue(facts.product_sales(open_shop(spark, source)), limit)


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by revenue, rolling each subcategory up to its parent's name.

    Categories with the same name are merged. An order counts once in each of its lines' categories.
    """
    shop = open_shop(spark, source)
    lines = facts.with_reporting_category(
        facts.sold_lines(shop, "categoria_id"), shop, "inner", "id_item"
    )
    agg_exprs = aliased_columns(
        order_count="count(DISTINCT pedido_id)",
        revenue=total(f"sum({facts.LINE_REVENUE})"),
    )
    return rank_categories(lines.groupBy("category").agg(*agg_exprs))


def abc_curve(
    spark: SparkSession,
    source: Source,
    class_a_pct: int = CLASS_A_PCT,
    class_b_pct: int = CLASS_B_PCT,
) -> DataFrame:
    """Classify every sold product as A, B or C by cumulative revenue share.

    The cumulative share includes all products with equal or higher revenue, so tied products
    share a class. Class bounds are inclusive and use the unrounded share. If total revenue is
    zero, the share is undefined and every product is class C.
    """
    sales = materialize(facts.product_sales(open_shop(spark, source)), "product-sales")
    return pareto_classes(sales, class_a_pct, class_b_pct)


def with_average_ticket(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.selectExpr(
        "*", f"{ratio('gross_revenue', 'order_count')} AS avg_ticket"
    )


def build_monthly_report(monthly_totals: DataFrame) -> DataFrame:
    return with_average_ticket(monthly_totals).orderBy(asc_nulls_last("month"))


def rank_categories(category_totals: DataFrame) -> DataFrame:
    return category_totals.select("category", "order_count", "revenue").orderBy(
        desc("revenue"), "category"
    )


def highest_revenue(sales: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    return sales.orderBy(desc("revenue"), "product_id").limit(limit)


def pareto_classes(
    sales: DataFrame, class_a_pct: int = CLASS_A_PCT, class_b_pct: int = CLASS_B_PCT
) -> DataFrame:
    """Compute the ABC classification of products. ``sales`` is scanned several times."""
    revenue_levels = sales.groupBy("revenue").agg(
        *aliased_columns(level_revenue="sum(revenue)")
    )
    revenue_levels = with_running_total(
        revenue_levels, "level_revenue", desc("revenue"), "cumulative"
    )

    def share_at_most_expr(pct: int) -> str:
        return f"overall != 0 AND (100 * cumulative - {pct:d} * overall) * IF(overall < 0, -1, 1) <= 0"

    classified_levels = revenue_levels.withColumn(
        "overall", sales.selectExpr("sum(revenue)").scalar()
    ).selectExpr(
        "revenue",
        f"{percent('cumulative', 'overall', precision=38)} AS cumulative_pct",
        f"""CASE WHEN {share_at_most_expr(class_a_pct)} THEN 'A'
                 WHEN {share_at_most_expr(class_b_pct)} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )
    return (
        lookup(sales, classified_levels, "revenue", "inner", spread_by="product_id")
        .select("product_id", "product_name", "revenue", "cumulative_pct", "abc_class")
        .orderBy(desc("revenue"), "product_id")
    )
