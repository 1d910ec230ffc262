"""Partitioned, bucketed and sorted Parquet layouts that take the place of database indexes."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shopwright.functions.dates import month_start
from shopwright.functions.money import total
from shopwright.functions.sql import is_in, literal, aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.skew import hot_keys, lookup
from shopwright.plans import facts
from shopwright.runtime import map_concurrently, get_shuffle_partitions
from shopwright.schema.legacy import ORDER_LINES, ORDERS, PAYMENTS, REVIEWS, STOCK
from shopwright.schema.spec import Table
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.namespace import create_namespace
from shopwright.sources.shop import Source, open_shop

_ORDER_KEYS = {ORDERS: "id_pedido", ORDER_LINES: "pedido_id", PAYMENTS: "pedido_id"}
# Per-product metrics for each table: (row count alias, sum alias, expression to sum).
_PRODUCT_METRICS = {
    ORDER_LINES: ("line_count", "units", "quantidade"),
    REVIEWS: ("review_count", "rating_sum", "nota"),
    STOCK: ("warehouse_count", "net_stock", facts.NET_STOCK),
}
_MIN_BUCKETS = 8
_MAX_BUCKETS = 100_000
_LINES_PER_BUCKET = 20_000_000


def write_orders_by_month(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    only_month: date | None = None,
) -> DataFrame:
    """Write orders partitioned by month and sorted by customer, and return partition statistics.

    A filter on one month reads only its partition, and a filter on one customer skips most other
    data. Undated orders go to the null partition. With ``only_month``, only that month's partition
    is overwritten.
    """
    output = prepare_output_folder(spark, target, "orders-by-month", source)
    orders = open_shop(spark, source)[ORDERS.name].selectExpr(
        "*", f"{month_start('dt_pedido')} AS month"
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        # Include the order id so a skewed customer within one month can be split across tasks.
        sort_keys = ("month", "cliente_id", "id_pedido")
        return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    if only_month is None:
        output.table(ORDERS.name).fill(
            repartition_and_sort(orders), partition_by=["month"]
        )
    else:
        first_day = only_month.replace(day=1)
        month_orders = repartition_and_sort(
            orders.filter(f"month = {literal(first_day)}")
        ).drop("month")
        (output.table(ORDERS.name) / f"month={first_day}").fill(month_orders)

    return (
        output.read(ORDERS.name, orders.schema)
        .groupBy("month")
        .agg(
            *aliased_columns(
                order_count="count(*)",
                customer_count="count(DISTINCT cliente_id)",
                first_order_at="min(dt_pedido)",
                last_order_at="max(dt_pedido)",
                freight_total=total("sum(valor_frete)"),
            )
        )
    )


def write_facts_by_order(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders, lines and payments co-bucketed by order id, and return row counts per order.

    When read through the catalog, the three tables join without a shuffle, and a lookup of one
    order reads one bucket. By default the bucket count scales with the number of lines. A plain
    join runs one task per bucket; :func:`join_to_orders` also splits skewed orders across tasks.
    """
    if buckets is not None and not 1 <= buckets <= _MAX_BUCKETS:
        raise ValueError(f"Spark allows 1 to {_MAX_BUCKETS} buckets, not {buckets}")
    shop = open_shop(spark, source)
    output = prepare_output_folder(spark, target, "facts-by-order", source)
    namespace = create_namespace(output, "facts", namespace)
    if buckets is None:
        required_buckets = ceil(shop[ORDER_LINES.name].count() / _LINES_PER_BUCKET)
        buckets = min(max(required_buckets, _MIN_BUCKETS), _MAX_BUCKETS)

    def write_bucketed(table: Table) -> DataFrame:
        bucket_key = _ORDER_KEYS[table]
        # Rebalancing by bucket gives one file per bucket, and splits a bucket that is oversized.
        bucketed_df = shop[table.name].withColumn(
            "bucket", expr(f"pmod(hash({bucket_key}), {buckets})")
        )
        writer = bucketed_df.hint("rebalance", "bucket").drop("bucket").write
        writer.bucketBy(buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            f"{quote(namespace)}.{table.name}",
            "parquet",
            "overwrite",
            path=output.table(table.name).uri,
        )
        written_df = output.read(table.name, table.schema)
        return written_df.selectExpr(
            f"{bucket_key} AS order_id", f"true AS {table.name}"
        )

    return (
        union_all(map_concurrently(spark, _ORDER_KEYS, write_bucketed).values())
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                has_order="count(pedido) > 0",
                line_count="count(item_pedido)",
                payment_count="count(pagamento)",
            )
        )
    )


def join_to_orders(
    spark: SparkSession, namespace: str, table_name: str, how: str = "inner"
) -> DataFrame:
    """Join the lines or payments written by :func:`write_facts_by_order` to their orders.

    No rows are shuffled. Most use a bucketed join. Rows with hot keys are instead read file by
    file and broadcast-joined to their orders; the number of hot keys is less than twice the number
    of shuffle partitions. ``how`` is ``inner``, or ``left`` to keep rows with no matching order.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"rows cannot meet their orders in a {how} join")
    df, orders = (
        spark.table(f"{quote(namespace)}.{quote(t)}") for t in (table_name, ORDERS.name)
    )
    join_condition = expr("pedido_id = id_pedido")
    files = df.inputFiles()
    hot_keys_df = (
        hot_keys(spark.read.schema(df.schema).parquet(*files), ["pedido_id"])
        if files
        else None
    )
    if hot_keys_df is None:
        return df.join(orders, join_condition, how)
    hot_ids = [row.pedido_id for row in hot_keys_df.collect()]
    bucket_joined = df.filter(f"NOT {is_in('pedido_id', hot_ids)}").join(
        orders, join_condition, how
    )
    hot_orders = broadcast(orders.filter(is_in("id_pedido", hot_ids)))
    broadcast_joined = df.filter(is_in("pedido_id", hot_ids)).join(
        hot_orders, join_condition, how
    )
    return bucket_joined.unionByName(broadcast_joined)


def write_facts_by_product(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write lines, reviews and stock sorted by product id, and return totals per product.

    Each file holds a range of products, so a product lookup skips other files using min/max
    statistics. Range partitioning also includes the primary key, so a skewed product is split
    across as many files as it needs.
    """
    shop = open_shop(spark, source)
    output = prepare_output_folder(spark, target, "facts-by-product", source)

    def write_sorted(table: Table) -> DataFrame:
        sort_keys = list(dict.fromkeys(("produto_id", *table.primary_key)))
        partitioned_df = shop[table.name].repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        )
        written_df = output.write(
            table.name, partitioned_df.sortWithinPartitions(*sort_keys)
        )
        _, sum_alias, value_expr = _PRODUCT_METRICS[table]
        return written_df.selectExpr(
            "produto_id AS product_id", f"bigint({value_expr}) AS {sum_alias}"
        )

    agg_exprs = {}
    for count_alias, sum_alias, _ in _PRODUCT_METRICS.values():
        agg_exprs[count_alias] = f"count({sum_alias})"
        agg_exprs[sum_alias] = f"coalesce(sum({sum_alias}), 0)"
    product_facts = union_all(
        map_concurrently(spark, _PRODUCT_METRICS, write_sorted).values()
    )
    return product_facts.groupBy("product_id").agg(*aliased_columns(**agg_exprs))


def sales_fact_table(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write order lines denormalized with their order, delivery state, product and category.

    The table is partitioned by month. Lines with no matching order are excluded. A missing
    address, product or category leaves its columns null and never drops the line.
    """
    shop = open_shop(spark, source)
    lines = shop[ORDER_LINES.name]
    states = shop["endereco_cliente"].selectExpr(
        "id_endereco AS endereco_entrega_id", "uf"
    )
    orders = lookup(
        facts.orders(shop), states, "endereco_entrega_id", spread_by="pedido_id"
    )
    products = facts.products(shop, "nome_produto", "categoria_id")
    products = facts.with_reporting_category(products, shop, "left", "produto_id")

    lines_with_orders = lookup(lines, orders, "pedido_id", "inner", spread_by="id_item")
    sales = lookup(
        lines_with_orders, products, "produto_id", spread_by="id_item", keys_from=lines
    ).selectExpr(
        "id_item AS item_id",
        "pedido_id AS order_id",
        f"{month_start('dt_pedido')} AS month",
        "cliente_id AS customer_id",
        "status_id",
        "uf AS state",
        "produto_id AS product_id",
        "nome_produto AS product_name",
        "category",
        "quantidade AS units",
        f"{total(facts.LINE_REVENUE)} AS revenue",
    )
    output = prepare_output_folder(spark, target, "sales-facts", source)
    return output.write(
        "sales", sales.hint("rebalance", "month"), partition_by=["month"]
    )
