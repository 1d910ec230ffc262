"""Incrementally update a stored revenue report from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import month_start
from shopwright.functions.money import TOTAL_TYPE, total
from shopwright.functions.sql import is_in, aliased_columns, recode
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.plans.loading.labels import with_list_price
from shopwright.runtime import materialize, run_concurrently
from shopwright.schema.codes import ORDER_STATUSES, PAID
from shopwright.schema.legacy import ORDER_LINES, ORDERS
from shopwright.schema.spec import Table
from shopwright.sources import feed
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop
from shopwright.sources.upsert_table import UpsertTable

_MONTHLY_REVENUE_SCHEMA = (
    f"month date, order_count bigint, gross_revenue {TOTAL_TYPE}, changed boolean"
)


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Update a stored monthly revenue report with the feed's orders and order lines.

    The baseline report is computed from the stored rows on the first run only. After that, only
    orders affected by the feed are aggregated, and only their months are upserted. The feed is
    assumed to contain all records since the export, so each refresh replaces the previous one.
    """
    shop = open_shop(spark, source)
    out = prepare_output_folder(spark, target, "monthly-revenue", source)
    report = UpsertTable(out / "report", _MONTHLY_REVENUE_SCHEMA, ("month",))

    def initialize_report() -> None:
        if report.last_step() < 0:
            report.upsert(
                0, facts.revenue_by_month(shop).selectExpr("*", "false AS changed")
            )

    _, order_deltas = run_concurrently(
        spark, initialize_report, lambda: materialize(_order_deltas(shop), "order-news")
    )
    revenue_deltas = _revenue_deltas(shop, order_deltas).selectExpr(
        "*", "true AS is_gain"
    )
    merged = (
        union_all([report.read(0), revenue_deltas])
        .groupBy("month")
        .agg(
            *aliased_columns(
                order_count="sum(order_count)",
                gross_revenue="sum(gross_revenue)",
                changed="""sum(order_count) FILTER (WHERE is_gain) != 0
                       OR sum(gross_revenue) FILTER (WHERE is_gain) != 0""",
            )
        )
    )
    report.upsert(1, merged.filter("changed"))
    return report.read(1)


def _valid_records(shop: Shop, table: Table) -> DataFrame:
    errors = feed.error_messages_expr([table.name])
    return feed.get_readable_records(shop["carga_bruta"], table.name).filter(
        f"size({errors}) = 0"
    )


def _order_deltas(shop: Shop) -> DataFrame:
    """Return the first order record (``offered``) and ``new_revenue`` per feed ``pedido_id``."""
    status = recode(
        feed.field_expr("status"),
        {label: code for code, label in ORDER_STATUSES.items()},
    )
    month = month_start(feed.typed_value_expr(ORDERS["dt_pedido"]))
    orders = (
        _valid_records(shop, ORDERS)
        .filter(f"{status} IS NOT NULL")
        .selectExpr(
            "pedido_id",
            f"struct(id_registro, {status} AS status_id, {month} AS month) AS offer",
        )
    )
    lines = _valid_records(shop, ORDER_LINES).selectExpr(
        "id_registro",
        "pedido_id",
        f"{feed.field_expr('sku')} AS sku",
        f"{feed.typed_value_expr(ORDER_LINES['quantidade'])} AS units",
        f"{feed.typed_value_expr(ORDER_LINES['preco_unitario'])} AS price",
    )
    sales = (
        with_list_price(lines.distinct(), shop)
        .filter("produto_id IS NOT NULL")
        .selectExpr("pedido_id", "units * coalesce(price, list_price) AS revenue")
    )
    aggregations = aliased_columns(offered="min(offer)", new_revenue="sum(revenue)")
    return union_all([orders, sales]).groupBy("pedido_id").agg(*aggregations)


def _revenue_deltas(shop: Shop, order_deltas: DataFrame) -> DataFrame:
    """Return each affected paid order's delta for its month. New orders include stored lines."""
    affected_ids = order_deltas.select("pedido_id")
    lines = lookup(
        shop[ORDER_LINES.name], affected_ids, "pedido_id", "semi", spread_by="id_item"
    )
    orders = facts.orders(shop).join(affected_ids, "pedido_id", "semi")
    return (
        order_deltas.join(orders, "pedido_id", "left")
        .join(facts.order_revenue(lines), "pedido_id", "left")
        .selectExpr("*", "status_id IS NULL AS is_new")
        .filter(is_in("coalesce(status_id, offered.status_id)", PAID))
        .filter("revenue IS NOT NULL OR new_revenue IS NOT NULL")
        .selectExpr(
            f"IF(is_new, offered.month, {month_start('dt_pedido')}) AS month",
            "bigint(is_new OR revenue IS NULL) AS order_count",
            f"{total('new_revenue')} + {total('IF(is_new, revenue, 0)')} AS gross_revenue",
        )
    )
