"""Cascading deletes that follow the normalized model and preserve referential integrity.

The source is not modified. The ``verdicts`` and the remaining rows of the tables are written to
the target.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import is_in
from shopwright.operators.cascade import CascadeDelete
from shopwright.runtime import map_concurrently
from shopwright.schema.codes import AWAITING_PAYMENT, BLOCKED, CANCELLED, INACTIVE
from shopwright.schema.normalized import STRICT
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_shop


def delete_customers_cascade(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    statuses: Iterable[str] = (INACTIVE, BLOCKED),
) -> DataFrame:
    """Delete inactive and blocked customers and their addresses, and report each outcome.

    A customer is retained if they have orders or reviews, or if any order ships to their address.
    """
    outcomes = _run_delete(
        spark, source, target, "tb_cliente", is_in("status", statuses)
    )
    return outcomes.selectExpr(
        "root_id AS customer_id",
        "deleted",
        "IF(deleted, endereco_cliente__cliente_id, 0) AS addresses_deleted",
        "pedido__cliente_id AS blocking_orders",
        "avaliacao_produto__cliente_id AS blocking_reviews",
        "pedido__endereco_entrega_id AS blocking_deliveries",
    )


def delete_orders_cascade(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    statuses: Iterable[int] = (AWAITING_PAYMENT, CANCELLED),
) -> DataFrame:
    """Delete unpaid and cancelled orders and their lines, and report each outcome.

    An order is retained if it has a payment, even a declined one, or a coupon redemption.
    """
    outcomes = _run_delete(
        spark, source, target, "pedido", is_in("status_id", statuses)
    )
    return outcomes.selectExpr(
        "root_id AS order_id",
        "deleted",
        "IF(deleted, item_pedido__pedido_id, 0) AS lines_deleted",
        "pagamento__pedido_id AS blocking_payments",
        "pedido_cupom__pedido_id AS blocking_coupons",
    )


def _run_delete(
    spark: SparkSession,
    source: Source,
    target: Location | None,
    table: str,
    condition: str,
) -> DataFrame:
    out = prepare_output_folder(spark, target, f"{table}-deletion", source)
    deletion = CascadeDelete(open_shop(spark, source), STRICT, table, condition)
    outcomes = out.write("verdicts", deletion.verdicts())
    remaining = deletion.remaining(outcomes)
    map_concurrently(spark, remaining, lambda name: out.write(name, remaining[name]))
    return outcomes
