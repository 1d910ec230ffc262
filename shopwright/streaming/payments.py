"""Match a stream of orders with a stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shopwright.functions.dates import add_hours
from shopwright.functions.money import TOTAL_TYPE, total
from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.runtime import cached
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import open_stream
from shopwright.sources.upsert_table import UpsertTable
from shopwright.streaming.runner import run_stream

_MATCHES_SCHEMA = f"""order_id bigint, ordered_at timestamp_ntz, matched_payments bigint,
               matched_amount {TOTAL_TYPE}, first_paid_at timestamp_ntz"""
EARLY_PAYMENTS_SCHEMA = """order_id bigint, payment_id bigint, paid_at timestamp_ntz,
                    amount decimal(10,2), waiting boolean"""


def stream_payment_matching(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    files_per_trigger: int | None = None,
    every: str | None = None,
    max_hours: int = facts.PAYMENT_DEADLINE_HOURS,
) -> DataFrame:
    """Match orders to approved payments within ``max_hours``; return orders that have a timestamp.

    Either side may arrive first. An order is stored as soon as it arrives, with running totals of
    its matched payments. Only payments that arrive before their order are buffered, in the
    ``early`` table, and they are read again only when that order arrives.
    """
    output_folder = prepare_output_folder(spark, target, "payment-stream", source)
    matches_table = UpsertTable(
        output_folder / "matches", _MATCHES_SCHEMA, ("order_id",)
    )
    early_payments_table = UpsertTable(
        output_folder / "early", EARLY_PAYMENTS_SCHEMA, ("order_id", "payment_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_payments_df = batch_df.filter("payment_id IS NOT NULL").drop("ordered_at")
        new_orders_df = batch_df.filter("payment_id IS NULL").select(
            "order_id", "ordered_at"
        )
        existing_orders_df = matches_table.read(
            batch_id - 1, keys=new_payments_df.select("order_id").distinct()
        )
        payments_df = union_all(
            [
                new_payments_df,
                early_payments_table.read(batch_id - 1, keys=new_orders_df).filter(
                    "waiting"
                ),
            ]
        )
        with cached(union_all([existing_orders_df, new_orders_df])) as orders_df:
            order_times_df = orders_df.selectExpr(
                "order_id", "ordered_at", "true AS has_order"
            )
            with cached(
                lookup(payments_df, order_times_df, "order_id", spread_by="payment_id")
            ) as joined_df:
                matches_table.upsert(
                    batch_id, _add_matched_payments(orders_df, joined_df, max_hours)
                )
                buffer_updates_df = joined_df.filter("waiting OR has_order IS NULL")
                early_payments_table.upsert(
                    batch_id,
                    buffer_updates_df.withColumn("waiting", expr("has_order IS NULL")),
                )

    order_stream = open_stream(spark, source, "pedido", files_per_trigger)
    payment_stream = open_stream(spark, source, "pagamento", files_per_trigger)
    event_streams = [
        order_stream.selectExpr("id_pedido AS order_id", "dt_pedido AS ordered_at"),
        payment_stream.filter("aprovado AND dt_pagamento IS NOT NULL").selectExpr(
            "pedido_id AS order_id",
            "id_pagamento AS payment_id",
            "dt_pagamento AS paid_at",
            "valor AS amount",
        ),
    ]
    run_stream(union_all(event_streams), output_folder, process_batch, every)
    return matches_table.read().filter("ordered_at IS NOT NULL").drop("ordered_at")


def _add_matched_payments(
    orders_df: DataFrame, payments_df: DataFrame, max_hours: int
) -> DataFrame:
    """Add new payments made within ``max_hours`` after each order to its running totals."""
    on_time_df = payments_df.filter(
        f"paid_at BETWEEN ordered_at AND {add_hours('ordered_at', max_hours)}"
    )
    deltas_df = on_time_df.selectExpr(
        "order_id",
        "1L AS matched_payments",
        "amount AS matched_amount",
        "paid_at AS first_paid_at",
    )
    return (
        union_all([orders_df, deltas_df])
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                ordered_at="max(ordered_at)",
                matched_payments="coalesce(sum(matched_payments), 0)",
                matched_amount=total("sum(matched_amount)"),
                first_paid_at="min(first_paid_at)",
            )
        )
    )
