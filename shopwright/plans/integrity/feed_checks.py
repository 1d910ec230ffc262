"""Pre-load constraint checks for the raw feed. Duplicate records are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal, aliased_columns, unpivot
from shopwright.operators.frames import union_all
from shopwright.plans.loading.labels import incoming_coupon_uses
from shopwright.schema.legacy import CUSTOMERS
from shopwright.sources import feed
from shopwright.sources.shop import Source, open_shop

_RECORD_COLUMNS = ("id_registro AS record_id", "tabela AS table_name")


def check_required(spark: SparkSession, source: Source) -> DataFrame:
    """Find required fields that are absent or explicitly null in readable raw records."""
    records = feed.get_readable_records(open_shop(spark, source)["carga_bruta"])
    errors = records.selectExpr(
        *_RECORD_COLUMNS, f"inline({feed.validation_errors_expr(feed.lacking)})"
    )
    return errors.drop("value").distinct()


def check_types(spark: SparkSession, source: Source) -> DataFrame:
    """Find unreadable raw records and values that violate their type, width or precision."""
    records = feed.parse_feed(open_shop(spark, source)["carga_bruta"])
    return records.selectExpr(
        *_RECORD_COLUMNS, f"inline({feed.validation_errors_expr(feed.unfitting)})"
    ).distinct()


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find order and coupon use keys that would be incomplete or duplicated after loading the feed.

    Only these two tables take their primary keys from the records; the loader generates the rest.
    """
    shop = open_shop(spark, source)
    order_tag = "'pedido' AS table_name"
    coupon_use_tag = "'pedido_cupom' AS table_name"
    stored_keys = [
        shop["pedido"].selectExpr(order_tag, "id_pedido AS pedido_id"),
        shop["pedido_cupom"].selectExpr(coupon_use_tag, "pedido_id", "cupom_id"),
    ]
    new_orders = feed.get_readable_records(shop["carga_bruta"], "pedido")
    incoming_keys = [
        new_orders.selectExpr(order_tag, "pedido_id", "id_registro").distinct(),
        incoming_coupon_uses(shop).selectExpr(coupon_use_tag, "*"),
    ]
    is_incomplete = (
        "pedido_id IS NULL OR table_name = 'pedido_cupom' AND cupom_id IS NULL"
    )
    return (
        _count_key_occurrences(
            [*stored_keys, *incoming_keys], "table_name", "pedido_id", "cupom_id"
        )
        .filter(f"{is_incomplete} OR stored_rows + feed_rows > 1")
        .selectExpr(
            "table_name",
            "pedido_id AS order_id",
            "cupom_id AS coupon_id",
            f"IF({is_incomplete}, 'incomplete', 'repeated') AS problem",
            "stored_rows",
            "feed_rows",
        )
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find e-mail addresses and tax ids that would be duplicated after appending raw customers.

    Values are compared exactly, and nulls never conflict.
    """
    shop = open_shop(spark, source)
    unique_columns = [name for (name,) in CUSTOMERS.unique]
    key_columns = ("column_name", "value")
    stored = shop["tb_cliente"].selectExpr(
        unpivot(((literal(c), c) for c in unique_columns), key_columns)
    )
    incoming = feed.get_readable_records(shop["carga_bruta"], "tb_cliente").selectExpr(
        unpivot(
            ((literal(c), feed.field_expr(c)) for c in unique_columns), key_columns
        ),
        "id_registro",
    )
    value_counts = _count_key_occurrences([stored, incoming.distinct()], *key_columns)
    return value_counts.filter("value IS NOT NULL AND stored_rows + feed_rows > 1")


def _count_key_occurrences(dfs: list[DataFrame], *key_columns: str) -> DataFrame:
    """Count stored rows and feed records per key. Only feed records have an ``id_registro``."""
    count_exprs = aliased_columns(
        stored_rows="count_if(id_registro IS NULL)", feed_rows="count(id_registro)"
    )
    return union_all(dfs).groupBy(*key_columns).agg(*count_exprs)
