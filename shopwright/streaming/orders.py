"""Incrementally update revenue and cancellation reports as orders and order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import to_date, month_start
from shopwright.functions.money import TOTAL_TYPE, percent
from shopwright.functions.sql import is_in, aliased_columns
from shopwright.operators.frames import union_all
from shopwright.plans import facts
from shopwright.plans.reports.revenue import with_average_ticket
from shopwright.runtime import cached
from shopwright.schema.codes import CANCELLED, ORDER_STATUSES, PAID
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import open_stream
from shopwright.sources.upsert_table import UpsertTable
from shopwright.streaming.runner import run_stream

_ORDER_STATE_SCHEMA = (
    f"pedido_id bigint, stored struct<month: date, paid: boolean>, revenue {TOTAL_TYPE}"
)
_REPORT_SCHEMA = f"month date, order_count bigint, gross_revenue {TOTAL_TYPE}, avg_ticket {TOTAL_TYPE}"
_WINDOWS_SCHEMA = "window_start date, order_count bigint, cancelled_count bigint, cancellation_pct decimal(5,2)"


def stream_monthly_revenue(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly revenue report as order lines arrive, and return it.

    A state table holds each order's month, status and running revenue, and each micro-batch applies
    its state deltas to the report. An order is therefore counted once even if its lines span
    batches, and a line that precedes its order is counted as soon as the order arrives. Each order
    file is read once, when it appears; an order repeated in a later file is treated as an update.
    """
    output_folder = prepare_output_folder(spark, target, "revenue-stream", source)
    state_table = UpsertTable(
        output_folder / "orders", _ORDER_STATE_SCHEMA, ("pedido_id",)
    )
    report_table = UpsertTable(output_folder / "report", _REPORT_SCHEMA, ("month",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy("pedido_id").agg(
            *aliased_columns(stored="max(stored)", revenue="sum(revenue)")
        )
        with cached(state_table.read(batch_id - 1, keys=updates_df)) as old_state_df:
            aliased_state_df = old_state_df.toDF("pedido_id", "was", "had")
            new_state_df = updates_df.join(
                aliased_state_df, "pedido_id", "left"
            ).selectExpr(
                "pedido_id",
                "coalesce(stored, was) AS stored",
                "coalesce(revenue + had, revenue, had) AS revenue",
            )
            delta_dfs = [
                _compute_monthly_deltas(state_table.upsert(batch_id, new_state_df), +1),
                _compute_monthly_deltas(old_state_df, -1),
            ]
            monthly_df = (
                union_all([report_table.read(batch_id - 1), *delta_dfs])
                .groupBy("month")
                .agg(
                    *aliased_columns(
                        order_count="sum(order_count)",
                        gross_revenue="sum(gross_revenue)",
                        touched="count(pedido_id) > 0",
                    )
                )
            )
            report_table.upsert(
                batch_id, with_average_ticket(monthly_df.filter("touched"))
            )

    order_state_expr = f"struct({month_start('dt_pedido')} AS month, {is_in('status_id', PAID)} AS paid)"
    event_streams = [
        open_stream(spark, source, "pedido").select(
            *aliased_columns(pedido_id="id_pedido", stored=order_state_expr)
        ),
        open_stream(spark, source, "item_pedido", files_per_trigger).selectExpr(
            "pedido_id", f"{facts.LINE_REVENUE} AS revenue"
        ),
    ]
    run_stream(union_all(event_streams), output_folder, process_batch, every)
    return report_table.read().filter("order_count > 0")


def stream_cancellation_windows(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    files_per_trigger: int | None = None,
    every: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Incrementally update and return the cancellation rate over sliding windows of ``days`` days.

    A window starts at every midnight. Spark stores two counters per window, so state grows only
    with the date range and needs no watermark.
    """
    output_folder = prepare_output_folder(spark, target, "cancellation-stream", source)
    windows_table = UpsertTable(
        output_folder / "windows", _WINDOWS_SCHEMA, ("window_start",)
    )
    window_stream = (
        open_stream(spark, source, "pedido", files_per_trigger)
        .filter(f"dt_pedido IS NOT NULL AND {is_in('status_id', ORDER_STATUSES)}")
        .selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS days_in")
        .groupBy(
            *aliased_columns(window_start=f"date_sub({to_date('dt_pedido')}, days_in)")
        )
        .agg(
            *aliased_columns(
                order_count="count(*)",
                cancelled_count=f"count_if(status_id = {CANCELLED})",
            )
        )
        .selectExpr(
            "*", f"{percent('cancelled_count', 'order_count')} AS cancellation_pct"
        )
    )
    run_stream(
        window_stream,
        output_folder,
        lambda batch_df, batch_id: windows_table.upsert(batch_id, batch_df),
        every,
    )
    return windows_table.read()


def _compute_monthly_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas to the monthly count and revenue for each paid order that has lines."""
    return orders_df.filter("stored.paid AND revenue IS NOT NULL").selectExpr(
        "pedido_id",
        "stored.month",
        f"{sign}L AS order_count",
        f"IF({sign} > 0, revenue, -revenue) AS gross_revenue",
    )
