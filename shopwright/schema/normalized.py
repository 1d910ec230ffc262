"""The normalized model, defined as a set of changes to the legacy model.

``STRICT`` applies the new constraints under the legacy names, so legacy rows can be validated
as is. ``NORMALIZED`` is the same model with standardized names.
"""

from __future__ import annotations

from dataclasses import replace

from shopwright.schema.codes import CUSTOMER_STATUS_IDS, CUSTOMER_STATUSES
from shopwright.schema.legacy import LEGACY, TIMESTAMP, build_lookup_table
from shopwright.schema.spec import (
    NOW,
    Column,
    ForeignKey,
    Model,
    Table,
    between,
    exactly_one,
    not_negative,
    positive,
)

_NEW_CHECKS = {
    "produto": (not_negative("preco_custo"), not_negative("preco_venda")),
    "estoque_produto": (not_negative("qtd_disponivel"), not_negative("qtd_reservada")),
    "pedido": (not_negative("valor_frete"), not_negative("valor_desconto")),
    "item_pedido": (not_negative("preco_unitario"),),
    "pagamento": (not_negative("valor"), positive("parcelas")),
    "cupom_desconto": (
        between("percentual", 0, 100),
        not_negative("valor_fixo"),
        exactly_one("percentual", "valor_fixo"),
    ),
}
_NEW_UNIQUE = {
    "avaliacao_produto": (("produto_id", "cliente_id"),),
    "status_pedido": (("descricao",),),
    "forma_pagamento": (("descricao",),),
}
_NEW_FOREIGN_KEYS = {"tb_cliente": (ForeignKey("status", "status_cliente"),)}
_NEWLY_REQUIRED = {("pedido", "endereco_entrega_id")}
_CASCADES = {("endereco_cliente", "cliente_id"), ("item_pedido", "pedido_id")}

TABLE_NAMES = {
    "tb_cliente": "cliente",
    "endereco_cliente": "endereco",
    "estoque_produto": "estoque",
    "avaliacao_produto": "avaliacao",
}
_IRREGULAR_COLUMN_NAMES = {
    "cat_nome": "nome",
    "cat_pai": "categoria_pai_id",
    "nome_produto": "nome",
    "obs": "observacao",
    "preco_unitario": "preco_unitario_snapshot",
    "status": "status_id",
}

_TABLE_COMMENTS = {
    "cliente": "One row per customer account.",
    "pedido": "One row per order, with its delivery address, freight and discount.",
    "item_pedido": "The lines of each order; they are deleted together with it.",
    "estoque": "Units available and reserved, per product and warehouse.",
    "avaliacao": "Product reviews; a customer has at most one per product.",
}
_SNAPSHOT_COMMENT = (
    "Unit price when the order was placed; later list prices never change it."
)


def table_name(legacy_name: str) -> str:
    """Return the normalized name of a legacy table."""
    return TABLE_NAMES.get(legacy_name, legacy_name)


def column_names(table: Table) -> dict[str, str]:
    """Map each legacy column name to its normalized name, preserving column order."""

    def standardize_name(name: str) -> str:
        if table.primary_key == (name,):
            return "id"
        if name.startswith("dt_"):
            return "data_" + name.removeprefix("dt_")
        return _IRREGULAR_COLUMN_NAMES.get(name, name)

    return {name: standardize_name(name) for name in table.column_names}


def _add_constraints(table: Table) -> Table:
    """Add the new constraints and make every column with a default non-nullable."""
    columns = tuple(
        (
            replace(column, required=True)
            if column.default or (table.name, column.name) in _NEWLY_REQUIRED
            else column
        )
        for column in table.columns
    )
    foreign_keys = tuple(
        replace(key, cascade=(table.name, key.column) in _CASCADES)
        for key in table.foreign_keys
    )
    return replace(
        table,
        columns=columns,
        unique=table.unique + _NEW_UNIQUE.get(table.name, ()),
        foreign_keys=foreign_keys + _NEW_FOREIGN_KEYS.get(table.name, ()),
        checks=table.checks + _NEW_CHECKS.get(table.name, ()),
    )


def _normalize_column(table: str, column: Column) -> tuple[Column, ...]:
    """Return the normalized columns that replace a renamed legacy column."""
    match table, column.name:
        case "cliente", "status_id":
            return (Column("status_id", required=True),)
        case "pagamento", "valor":
            return (
                column,
                Column("data_registro", TIMESTAMP, required=True, default=NOW),
            )
        case "item_pedido", "preco_unitario_snapshot":
            return (replace(column, comment=_SNAPSHOT_COMMENT),)
    return (column,)


def _normalize_table(table: Table) -> Table:
    renamed = table.renamed(TABLE_NAMES, column_names(table))
    columns = tuple(
        new for old in renamed.columns for new in _normalize_column(renamed.name, old)
    )
    return replace(renamed, columns=columns, comment=_TABLE_COMMENTS.get(renamed.name))


_CONSTRAINED_TABLES = [_add_constraints(table) for table in LEGACY.values()]
_LEGACY_STATUS_LOOKUP = Table(
    "status_cliente",
    (Column("status", "string", 1),),
    primary_key=("status",),
    rows=tuple((code,) for code in CUSTOMER_STATUS_IDS),
)
_STATUS_LOOKUP = replace(
    build_lookup_table("status_cliente", "id", CUSTOMER_STATUSES),
    unique=(("descricao",),),
)

STRICT = Model((_LEGACY_STATUS_LOOKUP, *_CONSTRAINED_TABLES))
NORMALIZED = Model((_STATUS_LOOKUP, *map(_normalize_table, _CONSTRAINED_TABLES)))
