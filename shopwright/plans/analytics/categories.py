"""Category hierarchy and sales-by-category analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import total
from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.hierarchy import ROOTED, resolve_hierarchy
from shopwright.operators.partitioning import choose_partition_count
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.runtime import materialize, run_concurrently
from shopwright.sources.shop import Source, open_shop


def category_best_sellers(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each category's top products by units sold, along with their revenue rank.

    Ties are broken by lowest product ID. To avoid fully sorting a category, each task emits only
    its local top products by units, and revenue rank is computed by counting the products that
    rank at or above each top product.
    """
    shop = open_shop(spark, source)
    sales_df = facts.product_sales(shop, "categoria_id")
    sales_df = materialize(
        facts.with_reporting_category(sales_df, shop, "inner", "product_id"),
        "product-sales",
    )
    units_rank_expr = (
        "row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_id)"
    )
    top_products_df = sales_df.selectExpr(
        "*", f"{units_rank_expr} AS units_rank"
    ).filter(f"units_rank <= {limit:d}")

    revenue_sort_key = "struct(-revenue AS behind, product_id)"
    top_sort_keys_df = top_products_df.groupBy("category").agg(
        *aliased_columns(marks=f"collect_list({revenue_sort_key})")
    )
    revenue_ranks_df = (
        lookup(sales_df, top_sort_keys_df, "category", "inner", spread_by="product_id")
        .selectExpr(f"inline(filter(marks, mark -> {revenue_sort_key} <= mark))")
        .groupBy("product_id")
        .agg(*aliased_columns(revenue_rank="count(*)"))
    )
    return top_products_df.join(revenue_ranks_df, "product_id").selectExpr(
        "category",
        "product_id",
        "product_name",
        "units_sold",
        "revenue",
        "bigint(units_rank) AS units_rank",
        "revenue_rank",
    )


def category_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the root, depth and path of every category, for hierarchies of any depth.

    The state is ``dangling`` if a category's ancestry leads to a missing parent, and ``cycle`` if
    it leads into a cycle. In both cases the root is null.
    """
    hierarchy_df = resolve_hierarchy(
        open_shop(spark, source)["categoria"], "cat_id", "cat_pai", label="cat_nome"
    )
    is_rooted = f"state = '{ROOTED}'"
    return hierarchy_df.selectExpr(
        "node AS category_id",
        "state",
        f"IF({is_rooted}, element_at(line, -1), NULL) AS root_id",
        f"IF({is_rooted}, size(line) - 1, NULL) AS depth",
        f"IF({is_rooted}, array_join(reverse(labels), ' > '), NULL) AS path",
    )


def category_subtree_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue and distinct order counts over each category and all of its descendants.

    Each descendant is counted once, even in a cycle. Cancelled orders are excluded.
    """
    shop = open_shop(spark, source)
    order_revenue_df = (
        facts.sold_lines(shop, "categoria_id AS node")
        .filter("node IS NOT NULL")
        .groupBy("node", "pedido_id")
        .agg(*aliased_columns(revenue=f"sum({facts.LINE_REVENUE})"))
    )
    order_revenue_df, hierarchy_df = run_concurrently(
        spark,
        lambda: materialize(order_revenue_df, "category-orders"),
        lambda: resolve_hierarchy(shop["categoria"], "cat_id", "cat_pai").select(
            "node", "line"
        ),
    )

    # Unlike distinct order counts, revenue is additive, so pre-aggregate it before the rollup.
    category_revenue_df = order_revenue_df.groupBy("node").agg(
        *aliased_columns(revenue="sum(revenue)")
    )
    subtree_nodes_df = hierarchy_df.join(
        category_revenue_df, "node", "left"
    ).selectExpr("explode(line) AS category_id", "node", "revenue")
    with_ancestors_df = lookup(
        order_revenue_df, hierarchy_df, "node", "inner", spread_by="pedido_id"
    )
    orders_df = with_ancestors_df.selectExpr(
        "explode(line) AS category_id", "pedido_id"
    )
    if partitions := choose_partition_count(spark, orders_df.count(), narrow=True):
        orders_df = orders_df.repartition(partitions, *orders_df.columns)
    return (
        union_all([subtree_nodes_df, orders_df.distinct()])
        .groupBy("category_id")
        .agg(
            *aliased_columns(
                subtree_size="count(node)",
                own_revenue=total("sum(IF(node = category_id, revenue, NULL))"),
                subtree_revenue=total("sum(revenue)"),
                subtree_orders="count(pedido_id)",
            )
        )
    )
