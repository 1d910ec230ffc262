"""Repairs that conform legacy rows to the normalized model, each as a standalone job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shopwright.functions.sql import literal, aliased_columns, recode
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.runtime import inline_table, run_concurrently
from shopwright.schema.codes import ACTIVE, CUSTOMER_STATUS_IDS, CUSTOMER_STATUSES
from shopwright.schema.legacy import LEGACY, ORDERS
from shopwright.schema.normalized import NORMALIZED, column_names
from shopwright.schema.spec import Table
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Shop, Source, open_shop

# Replaces the current time in column defaults, so that migrations are deterministic.
MIGRATION_TIME = datetime(2025, 11, 1)

STATUS_ID = (
    f"bigint({recode(f'coalesce(status, {literal(ACTIVE)})', CUSTOMER_STATUS_IDS)})"
)


def standardize_names(
    spark: SparkSession, source: Source, table: str = "produto"
) -> DataFrame:
    """Rename a legacy table's columns to their normalized names, leaving values unchanged."""
    names = column_names(LEGACY[table])
    return open_shop(spark, source)[table].select(*names).toDF(*names.values())


def extract_customer_status(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Replace the one-letter status with a lookup table and id, and return each customer's status.

    A null status defaults to active. Customers with an unknown letter get no id and are written
    separately to ``set_aside``.
    """
    customers = open_shop(spark, source)["tb_cliente"].selectExpr(
        "*", f"{STATUS_ID} AS status_id"
    )
    statuses = NORMALIZED["status_cliente"]
    lookup_rows = inline_table(spark, statuses.rows, statuses.schema)
    out = prepare_output_folder(spark, target, "customer-status", source)
    run_concurrently(
        spark,
        lambda: out.write_summary(statuses.name, lookup_rows),
        lambda: out.write(
            "customers", customers.filter("status_id IS NOT NULL").drop("status")
        ),
        lambda: out.write(
            "set_aside", customers.filter("status_id IS NULL").drop("status_id")
        ),
    )
    return customers.selectExpr(
        "id_cliente AS customer_id",
        "status AS legacy_status",
        "status_id",
        f"{recode('status_id', CUSTOMER_STATUSES)} AS status_label",
    )


def dedupe_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest review per customer and product, with the number of duplicates dropped.

    Null dates rank as the oldest, and ties are broken by the highest id.
    """
    reviews = open_shop(spark, source)["avaliacao_produto"]
    return facts.latest_reviews(reviews, count_as="reviews").selectExpr(
        "cliente_id AS customer_id",
        "produto_id AS product_id",
        "id_avaliacao AS review_id",
        "nota AS rating",
        "comentario AS comment",
        "dt_avaliacao AS reviewed_at",
        "reviews - 1 AS dropped",
    )


def backfill_orders(
    spark: SparkSession, source: Source, now: datetime = MIGRATION_TIME
) -> DataFrame:
    """Backfill the order columns that become required, and count the values filled per order.

    Null timestamps and amounts get their defaults, and a missing address falls back to the
    customer's primary address, if any. Existing values are preserved, even if invalid.
    """
    null_count = " + ".join(
        f"int({c.name} IS NULL)" for c in ORDERS.columns if c.default
    )
    orders = with_delivery_address(open_shop(spark, source)).selectExpr(
        "*", f"{null_count} + int(address_source = 'primary') AS filled_count"
    )
    return with_defaults(orders, ORDERS, now).selectExpr(
        "id_pedido AS order_id",
        "endereco_entrega_id AS address_id",
        "address_source",
        "dt_pedido AS ordered_at",
        "valor_frete AS freight",
        "valor_desconto AS discount",
        "filled_count",
    )


def add_payment_recorded_at(
    spark: SparkSession, source: Source, now: datetime = MIGRATION_TIME
) -> DataFrame:
    """Set each payment's creation time to the first non-null payment, order or migration time."""
    return with_recorded_at(open_shop(spark, source), now).selectExpr(
        "id_pagamento AS payment_id",
        "pedido_id AS order_id",
        "dt_pagamento AS paid_at",
        "data_registro AS recorded_at",
        "time_source",
    )


def with_defaults(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Fill nulls with the table's column defaults."""
    filled = {
        column.name: expr(f"coalesce({column.name}, {column.default_at(literal(now))})")
        for column in table.columns
        if column.default
    }
    return rows.withColumns(filled)


def with_delivery_address(shop: Shop) -> DataFrame:
    """Backfill order addresses and add ``address_source``, joining only orders with no address."""
    orders = shop["pedido"]
    primary = shop["endereco_cliente"].filter("principal").groupBy("cliente_id")
    primary = primary.agg(*aliased_columns(endereco_entrega_id="min(id_endereco)"))
    missing_address = orders.filter("endereco_entrega_id IS NULL").drop(
        "endereco_entrega_id"
    )
    filled = lookup(
        missing_address, primary, "cliente_id", spread_by="id_pedido"
    ).selectExpr(
        "*", "IF(endereco_entrega_id IS NULL, 'none', 'primary') AS address_source"
    )
    with_address = orders.filter("endereco_entrega_id IS NOT NULL").selectExpr(
        "*", "'stored' AS address_source"
    )
    return with_address.unionByName(filled)


def with_recorded_at(shop: Shop, now: datetime) -> DataFrame:
    """Add ``data_registro`` and its ``time_source`` to all payments, joining only undated ones."""
    payments = shop["pagamento"]
    order_dates = shop["pedido"].selectExpr("id_pedido AS pedido_id", "dt_pedido")
    undated = lookup(
        payments.filter("dt_pagamento IS NULL"),
        order_dates,
        "pedido_id",
        spread_by="id_pagamento",
    )
    return union_all([payments.filter("dt_pagamento IS NOT NULL"), undated]).selectExpr(
        *payments.columns,
        f"coalesce(dt_pagamento, dt_pedido, {literal(now)}) AS data_registro",
        """CASE WHEN dt_pagamento IS NOT NULL THEN 'payment'
                WHEN dt_pedido IS NOT NULL THEN 'order'
                ELSE 'migration' END AS time_source""",
    )
