"""Individual steps that derive the values a database sets on insert.

Duplicate records are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.parsing import validation_error
from shopwright.functions.sql import literal, aliased_columns, recode
from shopwright.operators.frames import union_all
from shopwright.operators.ordering import with_row_numbers
from shopwright.operators.skew import lookup
from shopwright.plans.loading.labels import stored_labels, with_list_price
from shopwright.schema.legacy import (
    ADDRESSES,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
)
from shopwright.sources import feed
from shopwright.sources.shop import Shop, Source, open_shop

# Tables whose surrogate keys the loader generates. Orders and coupon uses get theirs from the feed.
GENERATED_ID_TABLES = (CUSTOMERS, ADDRESSES, ORDER_LINES, PAYMENTS, REVIEWS)


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Convert raw order records to typed rows, filling omitted fields with their defaults.

    Explicit nulls stay null. Records with a timestamp or amount invalid for its type are dropped.
    """
    default_columns = [column for column in ORDERS.columns if column.default]
    omitted_count_expr = " + ".join(
        f"int(NOT {feed.has_field(column.name)})" for column in default_columns
    )
    return (
        feed.get_readable_records(open_shop(spark, source)["carga_bruta"], ORDERS.name)
        .filter(
            " AND ".join(
                f"{validation_error(feed.field_expr(c.name), c)} IS NULL"
                for c in default_columns
            )
        )
        .selectExpr(
            "id_registro AS record_id",
            "pedido_id AS order_id",
            f"{feed.typed_value_expr(ORDERS['dt_pedido'])} AS ordered_at",
            f"{feed.typed_value_expr(ORDERS['valor_frete'])} AS freight",
            f"{feed.typed_value_expr(ORDERS['valor_desconto'])} AS discount",
            f"{feed.typed_value_expr(ORDERS['obs'])} AS note",
            f"{omitted_count_expr} AS defaults_applied",
        )
        .distinct()
    )


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the surrogate key that each readable record would get in its table.

    Ids are consecutive in record id order, starting just above the table's maximum stored id.
    """
    shop = open_shop(spark, source)
    records = feed.get_readable_records(
        shop["carga_bruta"], *(table.name for table in GENERATED_ID_TABLES)
    )
    assigned_ids = with_new_ids(
        records.select("id_registro", "tabela").distinct(), shop
    )
    return assigned_ids.toDF("record_id", "table_name", "new_id")


def resolve_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each label in the readable records to its stored id.

    ``outcome`` is "resolved", "missing" if the record has no label, or "unknown" if no row matches.
    """
    shop = open_shop(spark, source)
    labels_expr = feed.array_by_record_type(
        lambda record_type: (
            f"struct({literal(name)}, {feed.field_expr(name)})"
            for name in record_type.labels
        ),
        "array<struct<field: string, label: string>>",
    )
    references = feed.get_readable_records(shop["carga_bruta"]).selectExpr(
        "id_registro", f"inline({labels_expr})"
    )
    fields = sorted(
        {
            name
            for record_type in feed.RECORD_TYPES.values()
            for name in record_type.labels
        }
    )
    ids_by_label = (
        stored_labels(shop, fields)
        .groupBy("field", "label")
        .agg(*aliased_columns(resolved_id="min(stored_id)"))
    )
    return lookup(
        references.distinct(), ids_by_label, ["field", "label"], spread_by="id_registro"
    ).selectExpr(
        "id_registro AS record_id",
        "field",
        "label",
        "resolved_id",
        """CASE WHEN label IS NULL THEN 'missing'
                WHEN resolved_id IS NULL THEN 'unknown'
                ELSE 'resolved' END AS outcome""",
    )


def snapshot_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit price to store for each raw order line, along with its source.

    An explicit price is kept, or marked invalid if it is not a valid amount. A line without one
    takes the product's current list price, so that later price changes don't affect the sale.
    """
    shop = open_shop(spark, source)
    order_lines = feed.get_readable_records(
        shop["carga_bruta"], ORDER_LINES.name
    ).selectExpr(
        "id_registro",
        "pedido_id",
        f"{feed.field_expr('sku')} AS sku",
        f"{feed.field_expr('preco_unitario')} IS NOT NULL AS priced",
        f"{feed.typed_value_expr(ORDER_LINES['preco_unitario'])} AS given_price",
    )
    return with_list_price(order_lines.distinct(), shop).selectExpr(
        "id_registro AS record_id",
        "pedido_id AS order_id",
        "produto_id AS product_id",
        "IF(priced, given_price, list_price) AS unit_price",
        """CASE WHEN given_price IS NOT NULL THEN 'given'
                WHEN priced THEN 'invalid'
                WHEN produto_id IS NOT NULL THEN 'list'
                ELSE 'none' END AS price_source""",
    )


def flag_primary_address(spark: SparkSession, source: Source) -> DataFrame:
    """Mark each customer's first address, by id, as primary, and show which stored flags change."""
    addresses = open_shop(spark, source)["endereco_cliente"]
    primary_addresses = first_addresses(addresses).drop("cliente_id")
    return addresses.join(primary_addresses, "id_endereco", "left").selectExpr(
        "id_endereco AS address_id",
        "cliente_id AS customer_id",
        "is_first IS TRUE AS is_primary",
        "(is_first IS TRUE) != (principal IS TRUE) AS changed",
    )


def first_addresses(addresses: DataFrame) -> DataFrame:
    """Return each customer's lowest ``id_endereco``, marked ``is_first``, for a one-to-one join."""
    min_ids = addresses.groupBy("cliente_id").agg(
        *aliased_columns(id_endereco="min(id_endereco)")
    )
    return min_ids.selectExpr("*", "true AS is_first")


def with_new_ids(records: DataFrame, shop: Shop) -> DataFrame:
    """Add ``new_id`` to distinct records: their table's maximum stored id plus their row number."""
    stored_ids = union_all(
        shop[table.name].selectExpr(
            f"{literal(table.name)} AS tabela", f"{table.id} AS id"
        )
        for table in GENERATED_ID_TABLES
    )
    max_ids = {table.name: 0 for table in GENERATED_ID_TABLES}
    max_ids.update(stored_ids.groupBy("tabela").max("id").collect())
    numbered = with_row_numbers(records, "id_registro", "place", within=["tabela"])
    return numbered.selectExpr(
        *records.columns, f"{recode('tabela', max_ids)} + place AS new_id"
    )
