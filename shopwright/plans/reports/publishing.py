"""Publish all ten reports and a manifest from a single snapshot of the tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import TOTAL_TYPE, total
from shopwright.functions.sql import literal
from shopwright.operators.frames import union_all
from shopwright.operators.skew import is_broadcastable
from shopwright.plans import facts
from shopwright.plans.reports import customers, operations, revenue
from shopwright.runtime import (
    inline_table,
    materialize,
    map_concurrently,
    run_concurrently,
)
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop

# The column summed for each report's control total, which lets consumers verify completeness.
CONTROL_COLUMNS = {
    "monthly_revenue": "gross_revenue",
    "top_products": "revenue",
    "cancellation_rate": "cancelled_count",
    "category_revenue": "revenue",
    "churn_risk": "days_inactive",
    "abc_curve": "revenue",
    "product_ratings": "review_count",
    "coupon_effectiveness": "use_count",
    "critical_stock": "net_stock",
    "payment_method_stats": "txn_count",
}

_TABLE_REPORTS = {
    "cancellation_rate": operations.cancellation_rate,
    "churn_risk": customers.churn_risk,
    "product_ratings": customers.product_ratings,
    "coupon_effectiveness": operations.coupon_effectiveness,
    "critical_stock": operations.critical_stock,
    "payment_method_stats": operations.payment_method_stats,
}
_PRODUCT_SALES_REPORTS = {
    "top_products": revenue.highest_revenue,
    "abc_curve": revenue.pareto_classes,
}

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = f"report string, row_count bigint, control_total {TOTAL_TYPE}"


def publish_reports(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write the ten business reports as tables, then a manifest of row counts and control totals.

    The manifest acts as a commit marker: it is computed from the written tables and written last,
    and a rerun truncates it before overwriting any report.
    """
    output = prepare_output_folder(spark, target, "reports", source)
    if output.has(_MANIFEST):
        output.write(_MANIFEST, inline_table(spark, [], _MANIFEST_SCHEMA))
    written_reports = build_reports(spark, open_shop(spark, source), output.write)
    return output.write_summary(_MANIFEST, compute_control_totals(written_reports))


def build_reports(
    spark: SparkSession, shop: Shop, sink: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Run the reports concurrently, passing each to ``sink``. Product sales are computed once."""

    def run_reports(
        builders: Mapping[str, Callable], *args: object
    ) -> dict[str, DataFrame]:
        return map_concurrently(
            spark, builders, lambda name: sink(name, builders[name](*args))
        )

    def run_revenue_reports() -> dict[str, DataFrame]:
        monthly_totals, category_totals, sales = _aggregate_revenue(spark, shop)
        by_month, by_category, by_product = run_concurrently(
            spark,
            lambda: sink(
                "monthly_revenue", revenue.build_monthly_report(monthly_totals)
            ),
            lambda: sink("category_revenue", revenue.rank_categories(category_totals)),
            lambda: run_reports(
                _PRODUCT_SALES_REPORTS, materialize(sales, "product-sales")
            ),
        )
        return {
            "monthly_revenue": by_month,
            "category_revenue": by_category,
            **by_product,
        }

    revenue_reports, table_reports = run_concurrently(
        spark, run_revenue_reports, lambda: run_reports(_TABLE_REPORTS, spark, shop)
    )
    return revenue_reports | table_reports


def compute_control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Return one row per ``report`` with its ``row_count`` and ``control_total``."""
    return union_all(
        reports[name].selectExpr(
            f"{literal(name)} AS report",
            "count(*) AS row_count",
            f"{total(f'sum({column})')} AS control_total",
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def _aggregate_revenue(
    spark: SparkSession, shop: Shop
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Aggregate revenue by month, category and product.

    Order lines are shuffle-joined to orders at most once. If orders can be broadcast, the join
    needs no shuffle and three separate column-pruned scans are cheaper.
    """
    if is_broadcastable(shop["pedido"]):
        category_totals = revenue.category_revenue(spark, shop)
        return facts.revenue_by_month(shop), category_totals, facts.product_sales(shop)
    summary = materialize(facts.sales_summary(shop), "sales-summary", ["grain"])
    monthly_totals, category_totals, product_totals = (
        summary.filter(f"grain = '{grain}'")
        for grain in ("month", "category", "produto_id")
    )
    monthly_totals = monthly_totals.selectExpr(
        "month", "order_count", "revenue AS gross_revenue"
    )
    return monthly_totals, category_totals, facts.named_sales(product_totals, shop)
