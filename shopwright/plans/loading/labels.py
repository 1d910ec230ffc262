"""Look up the stored rows that raw records reference by label (natural key).

Labels are matched exactly. A duplicate stored label resolves to the row with the lowest id, so
lookup joins never fan out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.schema.legacy import LEGACY
from shopwright.sources import feed
from shopwright.sources.shop import Shop

# Maps each identifying field of a record to its lookup table and column.
LABEL_COLUMNS = {
    "email": ("tb_cliente", "email"),
    "cpf": ("tb_cliente", "cpf"),
    "sku": ("produto", "sku"),
    "codigo": ("cupom_desconto", "codigo"),
    "status": ("status_pedido", "descricao"),
    "forma": ("forma_pagamento", "descricao"),
    "pedido_id": ("pedido", "id_pedido"),
}


def stored_labels(shop: Shop, fields: Iterable[str]) -> DataFrame:
    """Build a lookup table of ``field``, non-null ``label`` and ``stored_id`` for ``fields``."""

    def select_labels(field: str) -> DataFrame:
        table, column = LABEL_COLUMNS[field]
        return shop[table].selectExpr(
            f"{literal(field)} AS field",
            f"string({column}) AS label",
            f"{LEGACY[table].id} AS stored_id",
        )

    return union_all(map(select_labels, fields)).filter("label IS NOT NULL")


def with_stored_id(
    records: DataFrame, shop: Shop, field: str, id_column: str
) -> DataFrame:
    """Add ``id_column`` with the stored id that ``field`` resolves to, or null if unmatched."""
    ids_by_label = (
        stored_labels(shop, [field])
        .groupBy("label")
        .min("stored_id")
        .toDF(field, id_column)
    )
    return lookup(records, ids_by_label, field, spread_by="id_registro")


def with_list_price(records: DataFrame, shop: Shop) -> DataFrame:
    """Add ``produto_id`` and ``list_price`` by looking up each record's ``sku``."""
    agg_exprs = aliased_columns(
        produto_id="min(id_produto)", list_price="min_by(preco_venda, id_produto)"
    )
    products_by_sku = shop["produto"].groupBy("sku").agg(*agg_exprs)
    return lookup(records, products_by_sku, "sku", spread_by="id_registro")


def incoming_coupon_uses(shop: Shop) -> DataFrame:
    """Return ``id_registro``, ``pedido_id`` and ``cupom_id`` of the feed's readable coupon uses."""
    coupon_uses = feed.get_readable_records(shop["carga_bruta"], "pedido_cupom")
    coupon_uses = coupon_uses.selectExpr(
        "id_registro", "pedido_id", f"{feed.field_expr('codigo')} AS codigo"
    )
    return with_stored_id(coupon_uses.distinct(), shop, "codigo", "cupom_id").drop(
        "codigo"
    )
