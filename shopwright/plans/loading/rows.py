"""Build table rows from the records that passed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.skew import lookup
from shopwright.plans import facts
from shopwright.plans.loading.derivations import first_addresses
from shopwright.schema.legacy import ORDER_COUPONS
from shopwright.sources.feed import RECORD_TYPES
from shopwright.sources.shop import Shop


def build_new_rows(table: str, accepted: DataFrame, stored: Shop) -> DataFrame:
    """Build the rows that a load inserts into a table, each with its ``lote_id``.

    ``accepted`` holds the parsed records with their validation result, ``new_id`` and
    ``destination``.
    """
    record_type = RECORD_TYPES[table]
    rows = accepted.filter(f"destination = {literal(table)}")
    if "email" in record_type.labels:
        rows = _with_new_customer_ids(rows, accepted)

    match table:
        case "pedido":
            rows = rows.selectExpr(
                "*", "pedido_id AS id_pedido", "NULL AS endereco_entrega_id"
            )
        case "pedido_cupom":
            rows = _new_coupon_uses(rows, stored)
        case "endereco_cliente":
            rows = _with_primary_flag(
                rows.withColumnRenamed("new_id", "id_endereco"), stored
            )
        case "item_pedido":
            rows = _with_default_price(
                rows.withColumnRenamed("new_id", "id_item"), stored
            )
        case _:
            rows = rows.withColumnRenamed("new_id", record_type.table.id)
    return rows.selectExpr(
        *(column.typed for column in record_type.table.columns), "lote_id"
    )


def _with_new_customer_ids(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Fill in the new customer id for records whose customer is created in the same batch."""
    new_customers = accepted.filter("destination = 'tb_cliente'").selectExpr(
        "created_by", "new_id AS created_id"
    )
    joined = lookup(rows, new_customers, "created_by", spread_by="id_registro")
    return joined.withColumn("cliente_id", expr("coalesce(cliente_id, created_id)"))


def _with_primary_flag(addresses: DataFrame, stored: Shop) -> DataFrame:
    """Flag an address as primary if its customer has no earlier address."""
    with_address = stored["endereco_cliente"].select("cliente_id").distinct()
    primary = (
        first_addresses(addresses)
        .join(with_address, "cliente_id", "anti")
        .drop("cliente_id")
    )
    return addresses.join(primary, "id_endereco", "left").selectExpr(
        "*", "is_first IS TRUE AS principal"
    )


def _with_default_price(lines: DataFrame, stored: Shop) -> DataFrame:
    """Fill null unit prices with the product's list price."""
    prices = facts.products(stored, "preco_venda")
    priced = lookup(lines, prices, "produto_id", spread_by="id_registro")
    return priced.withColumn(
        "preco_unitario", expr("coalesce(preco_unitario, preco_venda)")
    )


def _new_coupon_uses(coupon_uses: DataFrame, stored: Shop) -> DataFrame:
    """Deduplicate coupon uses, keeping the first record's batch, and drop those already stored."""
    key = list(ORDER_COUPONS.primary_key)
    deduped = coupon_uses.groupBy(*key).agg(
        *aliased_columns(lote_id="min_by(lote_id, id_registro)")
    )
    return deduped.join(stored[ORDER_COUPONS.name], key, "anti")
