"""Business definitions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shopwright.functions.dates import month_start, subtract_months
from shopwright.functions.money import total
from shopwright.functions.sql import is_in, matching_labels, literal, aliased_columns
from shopwright.operators.ordering import latest_per_key
from shopwright.operators.partitioning import choose_partition_count
from shopwright.operators.skew import is_broadcastable, lookup
from shopwright.schema.codes import ACTIVE, NOT_CANCELLED, PAID
from shopwright.sources.shop import Shop

# Revenue uses the price stored on the order line, and excludes freight and discounts.
LINE_REVENUE = "quantidade * preco_unitario"
NET_STOCK = "(bigint(qtd_disponivel) - qtd_reservada)"
CRITICAL_STOCK = 10
CHURN_MONTHS = 6
PAYMENT_DEADLINE_HOURS = 48
LOW_RATING = 2
MIN_REVIEWS = 3

REVIEW_PAIR = ("cliente_id", "produto_id")
REVIEW_KEY = ("dt_avaliacao", "id_avaliacao")


def orders(shop: Shop) -> DataFrame:
    """Return the orders, with their id renamed to the join key ``pedido_id``."""
    return shop["pedido"].withColumnRenamed("id_pedido", "pedido_id")


def orders_with_status(shop: Shop, statuses: Iterable[int]) -> DataFrame:
    return orders(shop).filter(is_in("status_id", statuses))


def products(shop: Shop, *columns: str) -> DataFrame:
    """Select the given product expressions, along with the join key ``produto_id``."""
    return shop["produto"].selectExpr("id_produto AS produto_id", *columns)


def order_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` per ``pedido_id``, for a one-to-one join to orders."""
    aggregates = aliased_columns(line_count="count(*)", revenue=f"sum({LINE_REVENUE})")
    return lines.groupBy("pedido_id").agg(*aggregates)


def orders_with_revenue(shop: Shop) -> DataFrame:
    """Return all orders with ``line_count`` and ``revenue``, both null if an order has no lines."""
    return orders(shop).join(order_revenue(shop["item_pedido"]), "pedido_id", "left")


def order_months(shop: Shop, statuses: Iterable[int] = PAID) -> DataFrame:
    """Return the ``month`` of each ``pedido_id`` in the given statuses; null for undated orders."""
    return orders_with_status(shop, statuses).selectExpr(
        "pedido_id", f"{month_start('dt_pedido')} AS month"
    )


def revenue_by_month(shop: Shop, statuses: Iterable[int] = PAID) -> DataFrame:
    """Aggregate ``order_count`` and ``gross_revenue`` per ``month`` for orders that have lines."""
    return (
        order_revenue(shop["item_pedido"])
        .join(order_months(shop, statuses), "pedido_id")
        .groupBy("month")
        .agg(
            *aliased_columns(
                order_count="count(*)", gross_revenue=total("sum(revenue)")
            )
        )
    )


def sold_lines(
    shop: Shop, *product_columns: str, statuses: Iterable[int] = NOT_CANCELLED
) -> DataFrame:
    """Return the lines of orders in the given statuses.

    If ``product_columns`` are given, add them and drop lines with no matching product. Orders
    are joined last, so that counting distinct orders afterwards needs no further shuffle.
    """
    lines = shop["item_pedido"]
    eligible_orders = orders_with_status(shop, statuses).select("pedido_id")
    if not product_columns:
        return lookup(lines, eligible_orders, "pedido_id", "inner", spread_by="id_item")
    return _join_lines_to_orders(
        lines, products(shop, *product_columns), "inner", eligible_orders
    )


def product_sales(shop: Shop, *product_columns: str) -> DataFrame:
    """Aggregate ``units_sold`` and ``revenue`` per existing product, excluding cancelled orders.

    Lines are aggregated before the product join, so best sellers don't skew it.
    """
    aggregates = aliased_columns(
        units_sold="sum(quantidade)", revenue=total(f"sum({LINE_REVENUE})")
    )
    return named_sales(
        sold_lines(shop).groupBy("produto_id").agg(*aggregates), shop, *product_columns
    )


def named_sales(sales: DataFrame, shop: Shop, *product_columns: str) -> DataFrame:
    """Add product names to the units and revenue per ``produto_id``, dropping unknown products."""
    return sales.join(
        products(shop, "nome_produto", *product_columns), "produto_id"
    ).selectExpr(
        "produto_id AS product_id",
        "nome_produto AS product_name",
        "units_sold",
        "revenue",
        *product_columns,
    )


def sales_summary(shop: Shop) -> DataFrame:
    """Aggregate ``order_count``, ``units_sold`` and ``revenue`` at three grains in a single pass.

    ``grain`` names each row's grouping column. ``month`` covers paid orders; ``category`` and
    ``produto_id`` cover all non-cancelled orders. Orders are joined last and, unlike grouping sets,
    explode preserves their partitioning, so counting them needs no extra shuffle.
    """
    lines = shop["item_pedido"]
    product_details = products(shop, "categoria_id")
    eligible_orders = orders_with_status(shop, NOT_CANCELLED).selectExpr(
        "pedido_id",
        f"{month_start('dt_pedido')} AS month",
        f"{is_in('status_id', PAID)} AS paid",
    )
    enriched_lines = _join_lines_to_orders(
        lines, product_details, "left", eligible_orders
    )
    grains = {"month": "paid", "category": "category IS NOT NULL", "produto_id": "true"}
    group_keys = aliased_columns(
        **{grain: f"IF(grain = '{grain}', {grain}, NULL)" for grain in grains}
    )
    aggregates = aliased_columns(
        order_count="count(*)", units_sold="sum(units)", revenue=total("sum(revenue)")
    )
    return (
        with_reporting_category(enriched_lines, shop, "left", "id_item")
        .selectExpr("*", f"explode({matching_labels(grains)}) AS grain")
        .groupBy("pedido_id", "grain", *group_keys)
        .agg(*aliased_columns(units="sum(quantidade)", revenue=f"sum({LINE_REVENUE})"))
        .groupBy("grain", *grains)
        .agg(*aggregates)
    )


def with_reporting_category(
    df: DataFrame, shop: Shop, how: str, spread_by: str
) -> DataFrame:
    """Replace ``categoria_id`` with its reporting ``category``.

    This is the direct parent's name, or the category's own name if no parent exists.
    Set ``how`` to inner to drop rows with no matching category, or left to keep them.
    """
    categories = shop["categoria"].selectExpr(
        "cat_id AS categoria_id", "cat_nome AS own_name", "cat_pai"
    )
    parents = shop["categoria"].selectExpr(
        "cat_id AS cat_pai", "cat_nome AS parent_name"
    )
    categorized_df = lookup(df, categories, "categoria_id", how, spread_by=spread_by)
    passthrough_columns = [column for column in df.columns if column != "categoria_id"]
    return lookup(categorized_df, parents, "cat_pai", spread_by=spread_by).selectExpr(
        *passthrough_columns, "coalesce(parent_name, own_name) AS category"
    )


def stock_below(shop: Shop, threshold: int) -> DataFrame:
    """Return the stock rows of existing products whose net stock is below the threshold."""
    low_stock = shop["estoque_produto"].filter(f"{NET_STOCK} < {threshold:d}")
    product_names = products(shop, "nome_produto")
    return lookup(
        low_stock, product_names, "produto_id", "inner", spread_by="deposito_id"
    ).selectExpr(
        "produto_id AS product_id",
        "nome_produto AS product_name",
        "deposito_id AS warehouse_id",
        "qtd_disponivel AS available",
        "qtd_reservada AS reserved",
        f"{NET_STOCK} AS net_stock",
    )


def latest_reviews(reviews: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest review for each customer and product.

    Undated reviews rank last, and ties go to the highest id.
    """
    return latest_per_key(reviews, REVIEW_PAIR, REVIEW_KEY, count_as)


def reference_time(shop: Shop, as_of: datetime | None = None) -> Column:
    """Return the reference time for measuring inactivity: ``as_of``, or the latest order time."""
    if as_of is not None:
        return expr(literal(as_of))
    return shop["pedido"].selectExpr("max(dt_pedido)").scalar()


def placed_as_of_expr(as_of: datetime | None) -> str:
    """Build a SQL predicate that excludes orders placed after ``as_of``, keeping undated ones."""
    return (
        "true"
        if as_of is None
        else f"dt_pedido IS NULL OR dt_pedido <= {literal(as_of)}"
    )


def at_risk(months: int) -> str:
    """Build a SQL predicate for active customers at risk of churn.

    It matches when ``last_order_at`` is more than ``months`` months before the ``today`` column.
    """
    return f"status = {literal(ACTIVE)} AND last_order_at < {subtract_months('today', months)}"


def _join_lines_to_orders(
    lines: DataFrame, product_details: DataFrame, how: str, eligible_orders: DataFrame
) -> DataFrame:
    """Join lines to their product details and orders, limiting the number of lines per task.

    Counting orders within this join's output partitions uses memory for nearly every line in a task.
    """
    num_partitions = choose_partition_count(lines.sparkSession, lines.count())
    product_partitions = None if is_broadcastable(product_details) else num_partitions
    enriched_lines = lookup(
        lines,
        product_details,
        "produto_id",
        how,
        spread_by="id_item",
        partitions=product_partitions,
    )
    return lookup(
        enriched_lines,
        eligible_orders,
        "pedido_id",
        "inner",
        spread_by="id_item",
        keys_from=lines,
        partitions=num_partitions,
    )
