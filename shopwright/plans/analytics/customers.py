"""Customer purchase frequency, recency and retention analytics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import (
    month_start,
    months_between,
    seconds_since_day_start,
)
from shopwright.functions.money import percent, total
from shopwright.functions.sql import is_in, aliased_columns
from shopwright.operators.sketches import distinct_sketch, group_by_salted_keys
from shopwright.plans import facts
from shopwright.schema.codes import PAID
from shopwright.sources.shop import Source, open_shop


def customer_activity(
    spark: SparkSession,
    source: Source,
    months: int = facts.CHURN_MONTHS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return recency, frequency, spend, idle time and a churn risk flag for every customer.

    Orders of any status count as activity, but only paid ones count as spend. Idle time is measured
    from the start of the day of the last order. If ``as_of`` is set, later orders are excluded.
    """
    shop = open_shop(spark, source)
    order_stats_df = (
        facts.orders_with_revenue(shop)
        .filter(facts.placed_as_of_expr(as_of))
        .groupBy(*aliased_columns(id_cliente="cliente_id"))
        .agg(
            *aliased_columns(
                orders="count(*)",
                paid=f"sum(IF({is_in('status_id', PAID)}, revenue, NULL))",
                last_order_at="max(dt_pedido)",
            )
        )
    )
    return (
        shop["tb_cliente"]
        .join(order_stats_df, "id_cliente", "left")
        .withColumn("today", facts.reference_time(shop, as_of))
        .selectExpr(
            "id_cliente AS customer_id",
            "coalesce(orders, 0) AS order_count",
            f"{total('paid')} AS paid_revenue",
            "last_order_at",
            f"{seconds_since_day_start('last_order_at', 'today')} AS idle_seconds",
            f"coalesce({facts.at_risk(months)}, false) AS at_risk",
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for each first-purchase cohort, based on paid orders.

    Both windows run over rows deduplicated by month, so window partition size is bounded by the
    number of months, regardless of orders per customer or customers per cohort.
    """
    return (
        facts.orders_with_status(open_shop(spark, source), PAID)
        .filter("dt_pedido IS NOT NULL")
        .selectExpr("cliente_id", f"{month_start('dt_pedido')} AS month")
        .distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY cliente_id) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .agg(*aliased_columns(active_customers="count(*)"))
        .selectExpr(
            "cohort_month",
            f"{months_between('cohort_month', 'month')} AS months_since",
            "active_customers",
            "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size",
        )
        .selectExpr(
            "*", f"{percent('active_customers', 'cohort_size')} AS retention_pct"
        )
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per month and over a trailing six-month window.

    Orders are scanned once to build an HLL sketch per month. The rolling count merges six of them.
    """
    dated_orders_df = open_shop(spark, source)["pedido"].filter("dt_pedido IS NOT NULL")
    monthly_sketches_df = (
        group_by_salted_keys(
            dated_orders_df, *aliased_columns(placed=month_start("dt_pedido"))
        )
        .agg(*aliased_columns(orders="count(*)", buyers=distinct_sketch("cliente_id")))
        .groupBy("placed")
        .agg(*aliased_columns(orders="sum(orders)", buyers="hll_union_agg(buyers)"))
    )
    return (
        monthly_sketches_df.selectExpr(
            "*", f"explode(sequence(0, {facts.CHURN_MONTHS - 1})) AS age"
        )
        .groupBy(*aliased_columns(month="add_months(placed, age)"))
        .agg(
            *aliased_columns(
                order_count="sum(orders) FILTER (WHERE age = 0)",
                month_customers="max(hll_sketch_estimate(buyers)) FILTER (WHERE age = 0)",
                six_month_customers="hll_sketch_estimate(hll_union_agg(buyers))",
            )
        )
        .filter("order_count IS NOT NULL")
    )
