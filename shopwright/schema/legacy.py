"""The legacy model: the shop's tables with their original names and constraints."""

from __future__ import annotations

from collections.abc import Mapping

from shopwright.schema.codes import ORDER_STATUSES, PAYMENT_METHODS
from shopwright.schema.spec import (
    NOW,
    Column,
    ForeignKey,
    Model,
    Table,
    between,
    positive,
)

MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp_ntz"


def build_lookup_table(name: str, key: str, labels: Mapping[int, str]) -> Table:
    """Build a static lookup table that maps ids to labels."""
    columns = (Column(key), Column("descricao", "string", 50, required=True))
    return Table(name, columns, primary_key=(key,), rows=tuple(labels.items()))


CUSTOMERS = Table(
    "tb_cliente",
    (
        Column("id_cliente"),
        Column("nome", "string", 150, required=True),
        Column("email", "string", 150, required=True),
        Column("cpf", "string", 14),
        Column("telefone", "string", 20),
        Column("dt_cadastro", TIMESTAMP, default=NOW),
        Column("status", "string", 1, default="'A'"),
    ),
    primary_key=("id_cliente",),
    unique=(("email",), ("cpf",)),
)

ADDRESSES = Table(
    "endereco_cliente",
    (
        Column("id_endereco"),
        Column("cliente_id", required=True),
        Column("logradouro", "string", 200, required=True),
        Column("numero", "string", 10),
        Column("complemento", "string", 100),
        Column("bairro", "string", 100),
        Column("cidade", "string", 100, required=True),
        Column("uf", "string", 2, required=True),
        Column("cep", "string", 9, required=True),
        Column("principal", "boolean", default="false"),
    ),
    primary_key=("id_endereco",),
    foreign_keys=(ForeignKey("cliente_id", "tb_cliente"),),
)

CATEGORIES = Table(
    "categoria",
    (
        Column("cat_id"),
        Column("cat_nome", "string", 100, required=True),
        Column("cat_pai"),
    ),
    primary_key=("cat_id",),
    foreign_keys=(ForeignKey("cat_pai", "categoria"),),
)

SUPPLIERS = Table(
    "fornecedor",
    (
        Column("id_fornecedor"),
        Column("razao_social", "string", 200, required=True),
        Column("cnpj", "string", 18, required=True),
        Column("email_contato", "string", 150),
        Column("telefone", "string", 20),
    ),
    primary_key=("id_fornecedor",),
    unique=(("cnpj",),),
)

PRODUCTS = Table(
    "produto",
    (
        Column("id_produto"),
        Column("sku", "string", 50, required=True),
        Column("nome_produto", "string", 200, required=True),
        Column("descricao", "string"),
        Column("categoria_id"),
        Column("fornecedor_id"),
        Column("preco_custo", MONEY, required=True),
        Column("preco_venda", MONEY, required=True),
        Column("ativo", "boolean", default="true"),
        Column("dt_cadastro", TIMESTAMP, default=NOW),
    ),
    primary_key=("id_produto",),
    unique=(("sku",),),
    foreign_keys=(
        ForeignKey("categoria_id", "categoria"),
        ForeignKey("fornecedor_id", "fornecedor"),
    ),
)

WAREHOUSES = Table(
    "deposito",
    (
        Column("id_deposito"),
        Column("nome", "string", 100, required=True),
        Column("cidade", "string", 100),
        Column("uf", "string", 2),
    ),
    primary_key=("id_deposito",),
)

STOCK = Table(
    "estoque_produto",
    (
        Column("produto_id"),
        Column("deposito_id"),
        Column("qtd_disponivel", "int", required=True, default="0"),
        Column("qtd_reservada", "int", required=True, default="0"),
    ),
    primary_key=("produto_id", "deposito_id"),
    foreign_keys=(
        ForeignKey("produto_id", "produto"),
        ForeignKey("deposito_id", "deposito"),
    ),
)

ORDERS = Table(
    "pedido",
    (
        Column("id_pedido"),
        Column("cliente_id", required=True),
        Column("endereco_entrega_id"),
        Column("status_id", required=True),
        Column("dt_pedido", TIMESTAMP, default=NOW),
        Column("valor_frete", MONEY, default="0"),
        Column("valor_desconto", MONEY, default="0"),
        Column("obs", "string"),
    ),
    primary_key=("id_pedido",),
    foreign_keys=(
        ForeignKey("cliente_id", "tb_cliente"),
        ForeignKey("endereco_entrega_id", "endereco_cliente"),
        ForeignKey("status_id", "status_pedido"),
    ),
)

ORDER_LINES = Table(
    "item_pedido",
    (
        Column("id_item"),
        Column("pedido_id", required=True),
        Column("produto_id", required=True),
        Column("quantidade", "int", required=True),
        Column("preco_unitario", MONEY, required=True),
    ),
    primary_key=("id_item",),
    foreign_keys=(
        ForeignKey("pedido_id", "pedido"),
        ForeignKey("produto_id", "produto"),
    ),
    checks=(positive("quantidade"),),
)

PAYMENTS = Table(
    "pagamento",
    (
        Column("id_pagamento"),
        Column("pedido_id", required=True),
        Column("forma_id", required=True),
        Column("valor", MONEY, required=True),
        Column("dt_pagamento", TIMESTAMP),
        Column("aprovado", "boolean", default="false"),
        Column("parcelas", "int", default="1"),
    ),
    primary_key=("id_pagamento",),
    foreign_keys=(
        ForeignKey("pedido_id", "pedido"),
        ForeignKey("forma_id", "forma_pagamento"),
    ),
)

REVIEWS = Table(
    "avaliacao_produto",
    (
        Column("id_avaliacao"),
        Column("produto_id", required=True),
        Column("cliente_id", required=True),
        Column("nota", "smallint", required=True),
        Column("comentario", "string"),
        Column("dt_avaliacao", TIMESTAMP, default=NOW),
    ),
    primary_key=("id_avaliacao",),
    foreign_keys=(
        ForeignKey("produto_id", "produto"),
        ForeignKey("cliente_id", "tb_cliente"),
    ),
    checks=(between("nota", 1, 5),),
)

COUPONS = Table(
    "cupom_desconto",
    (
        Column("id_cupom"),
        Column("codigo", "string", 30, required=True),
        Column("percentual", "decimal(5,2)"),
        Column("valor_fixo", MONEY),
        Column("dt_validade", "date"),
        Column("ativo", "boolean", default="true"),
    ),
    primary_key=("id_cupom",),
    unique=(("codigo",),),
)

ORDER_COUPONS = Table(
    "pedido_cupom",
    (Column("pedido_id"), Column("cupom_id")),
    primary_key=("pedido_id", "cupom_id"),
    foreign_keys=(
        ForeignKey("pedido_id", "pedido"),
        ForeignKey("cupom_id", "cupom_desconto"),
    ),
)

LEGACY = Model(
    (
        CUSTOMERS,
        ADDRESSES,
        CATEGORIES,
        SUPPLIERS,
        PRODUCTS,
        WAREHOUSES,
        STOCK,
        ORDERS,
        ORDER_LINES,
        PAYMENTS,
        REVIEWS,
        COUPONS,
        ORDER_COUPONS,
        build_lookup_table("status_pedido", "id_status", ORDER_STATUSES),
        build_lookup_table("forma_pagamento", "id_forma", PAYMENT_METHODS),
    )
)

# An export may reference suppliers and warehouses by id only. All other data tables are required.
OPTIONAL_TABLES = (SUPPLIERS.name, WAREHOUSES.name)
EXPORTED_TABLES = tuple(
    table.name for table in LEGACY.without(*OPTIONAL_TABLES).data_tables
)

# Unvalidated records to ingest. Delivery is at-least-once, so duplicates are possible.
RAW_FEED = Table(
    "carga_bruta",
    (
        Column("id_registro", required=True),
        Column("lote_id", required=True),
        Column("emitido_em", TIMESTAMP, required=True),
        Column("tabela", "string", required=True),
        Column("pedido_id"),
        Column("dados", "string"),
    ),
)
