"""Dry runs that show what the migration would reject and change, before cutover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import total
from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.frames import union_all
from shopwright.plans import facts
from shopwright.plans.migration.repairs import MIGRATION_TIME
from shopwright.plans.migration.triage import REJECTED, WRITTEN, triage_model
from shopwright.plans.reports.publishing import compute_control_totals, build_reports
from shopwright.runtime import materialize, run_concurrently
from shopwright.schema.normalized import STRICT
from shopwright.schema.spec import Table
from shopwright.sources.shop import Shop, Source, open_shop

_IS_WRITTEN = f"outcome = {literal(WRITTEN)}"


def preview_rejections(
    spark: SparkSession, source: Source, now: datetime = MIGRATION_TIME
) -> DataFrame:
    """Count the rows that the migration would reject, by table and reason.

    Unlike a validation, this counts after repairs and includes rejections cascaded from a parent.
    ``sole_cause_rows`` counts rows with no other reason, which would migrate once it is fixed.
    """
    outcomes = []

    def record_outcomes(table: Table, triaged: DataFrame) -> DataFrame:
        results = materialize(
            triaged.select(*table.primary_key, "reasons", "outcome"), table.name
        )
        outcomes.append(
            results.selectExpr(
                f"{literal(table.name)} AS table_name", "reasons", "outcome"
            )
        )
        return results.filter(_IS_WRITTEN)

    triage_model(spark, open_shop(spark, source), STRICT, now, record_outcomes)
    return (
        union_all(outcomes)
        .filter(f"outcome = {literal(REJECTED)}")
        .selectExpr("table_name", "reasons", "explode(reasons) AS reason")
        .groupBy("table_name", "reason")
        .agg(
            *aliased_columns(
                rejected_rows="count(*)", sole_cause_rows="count_if(size(reasons) = 1)"
            )
        )
    )


def compare_revenue_after_migration(
    spark: SparkSession, source: Source, now: datetime = MIGRATION_TIME
) -> DataFrame:
    """Compare monthly paid orders and revenue between the legacy and migrated models.

    Rejected orders and lines count on the legacy side only, and undated orders move from the null
    month to the month of the migration. Migrated parent tables are pruned to their ids and the
    columns that the report needs.
    """
    shop = open_shop(spark, source)

    def select_accepted(table: Table, triaged: DataFrame) -> DataFrame:
        accepted = triaged.filter(_IS_WRITTEN)
        if table.name == "item_pedido":
            return accepted
        report_columns = ("status_id", "dt_pedido") if table.name == "pedido" else ()
        return materialize(accepted.select(table.id, *report_columns), table.name)

    migrated = triage_model(
        spark, shop, STRICT.upstream_of("item_pedido"), now, select_accepted
    )
    before = facts.revenue_by_month(shop).selectExpr("*", "false AS after")
    after = facts.revenue_by_month(migrated).selectExpr("*", "true AS after")
    return (
        before.union(after)
        .groupBy("month")
        .agg(
            *aliased_columns(
                legacy_orders="sum(IF(after, 0, order_count))",
                legacy_revenue=total("sum(IF(after, 0, gross_revenue))"),
                migrated_orders="sum(IF(after, order_count, 0))",
                migrated_revenue=total("sum(IF(after, gross_revenue, 0))"),
            )
        )
        .selectExpr("*", "migrated_revenue - legacy_revenue AS revenue_change")
    )


def compare_reports_after_migration(
    spark: SparkSession, source: Source, now: datetime = MIGRATION_TIME
) -> DataFrame:
    """Compare row counts and control totals of all ten reports before and after migration."""
    shop = open_shop(spark, source)

    def select_accepted(table: Table, triaged: DataFrame) -> DataFrame:
        without_free_text = [
            c.name for c in table.columns if c.type != "string" or c.width
        ]
        return materialize(
            triaged.filter(_IS_WRITTEN).select(*without_free_text), table.name
        )

    def compute_totals(tables: Shop, side: str) -> DataFrame:
        reports = build_reports(
            spark, tables, lambda name, report: materialize(report, name)
        )
        return compute_control_totals(reports).toDF(
            "report", f"{side}_rows", f"{side}_total"
        )

    before, after = run_concurrently(
        spark,
        lambda: compute_totals(shop, "legacy"),
        lambda: compute_totals(
            triage_model(spark, shop, STRICT, now, select_accepted), "migrated"
        ),
    )
    return before.join(after, "report").selectExpr(
        "*", "migrated_total - legacy_total AS total_change"
    )
