"""Test raw feed validation against hand-computed results. The invalid records are synthetic."""

from __future__ import annotations

from shopwright.plans import integrity
from tests.support import to_multiset, make_feed_record, table

TRUNCATED_RECORD = make_feed_record(90, 1, "tb_cliente") | {
    "dados": '{"email": "a", "nome'
}
UNKNOWN_TABLE_RECORD = make_feed_record(91, 1, "devolucao", email="a")


def make_dirty_feed(*records: dict) -> list[dict]:
    """Duplicate every record and append two unparseable records."""
    return [*records, *records, TRUNCATED_RECORD, UNKNOWN_TABLE_RECORD]


def test_required_check_flags_absent_and_null_fields_but_allows_empty_strings(
    spark, shop
):
    records = make_dirty_feed(
        make_feed_record(1, 1, "tb_cliente", nome="", email=None),
        make_feed_record(2, 1, "tb_cliente", Nome="N", email=" "),
        make_feed_record(3, 1, "item_pedido", None, sku="S", quantidade="many"),
        make_feed_record(4, 1, "pedido_cupom", 1, codigo="C"),
    )
    assert to_multiset(
        integrity.check_required(spark, shop(carga_bruta=records))
    ) == to_multiset(
        [
            (1, "tb_cliente", "email", "explicit_null"),
            (2, "tb_cliente", "nome", "absent"),
            (3, "item_pedido", "pedido_id", "explicit_null"),
        ]
    )


def test_type_check_accepts_boundary_values_and_flags_invalid_values(spark, shop):
    valid_cases = [
        ("endereco_cliente", "uf", "📦📦"),
        ("pagamento", "valor", "-99999999.99"),
        ("pagamento", "parcelas", "-2147483648"),
        ("pagamento", "dt_pagamento", "2024-02-29 23:59:59"),
        ("item_pedido", "quantidade", "0"),
        ("item_pedido", "sku", "S" * 500),
        ("avaliacao_produto", "nota", "32767"),
    ]
    invalid_cases = [
        ("endereco_cliente", "uf", "XA ", "too_long"),
        ("pagamento", "valor", "100000000", "out_of_range"),
        ("pagamento", "valor", "1,50", "malformed"),
        ("pagamento", "valor", "", "malformed"),
        ("pagamento", "parcelas", "1.0", "malformed"),
        ("pagamento", "aprovado", "TRUE", "malformed"),
        ("pagamento", "dt_pagamento", "2025-02-29 00:00:00", "malformed"),
        ("avaliacao_produto", "nota", "32768", "out_of_range"),
    ]
    cases = enumerate(invalid_cases + valid_cases)
    records = make_dirty_feed(
        *(
            make_feed_record(n, 1, table_name, **{field: value})
            for n, (table_name, field, value, *_) in cases
        )
    )
    assert to_multiset(
        integrity.check_types(spark, shop(carga_bruta=records))
    ) == to_multiset(
        [
            *((n, *case) for n, case in enumerate(invalid_cases)),
            (90, "tb_cliente", "dados", None, "unreadable"),
            (91, "devolucao", "dados", None, "unreadable"),
        ]
    )


def test_primary_key_check_flags_incomplete_and_duplicate_keys_across_table_and_feed(
    spark, shop
):
    source = shop(
        pedido=table("id_pedido", (1,), (2,)),
        cupom_desconto=table("id_cupom codigo", (7, "C")),
        pedido_cupom=table("pedido_id cupom_id", (1, 7)),
        carga_bruta=make_dirty_feed(
            *(
                make_feed_record(n, 1, "pedido", order_id)
                for n, order_id in enumerate((1, 3, 4, 4, None))
            ),
            make_feed_record(10, 1, "pedido_cupom", 1, codigo="C"),
            make_feed_record(11, 1, "pedido_cupom", 2, codigo="C"),
            make_feed_record(12, 1, "pedido_cupom", 2, codigo="c"),
        ),
    )
    assert to_multiset(integrity.check_primary_keys(spark, source)) == to_multiset(
        [
            ("pedido", 1, None, "repeated", 1, 1),
            ("pedido", 4, None, "repeated", 0, 2),
            ("pedido", None, None, "incomplete", 0, 1),
            ("pedido_cupom", 1, 7, "repeated", 1, 1),
            ("pedido_cupom", 2, None, "incomplete", 0, 1),
        ]
    )


def test_unique_check_flags_only_exact_duplicates_and_ignores_nulls(spark, shop):
    source = shop(
        tb_cliente=table("id_cliente email cpf", (1, "a", "1-2"), (2, "b", None)),
        carga_bruta=make_dirty_feed(
            make_feed_record(1, 1, "tb_cliente", email="a", cpf="12"),
            make_feed_record(2, 1, "tb_cliente", email="B", cpf=""),
            make_feed_record(3, 1, "tb_cliente", email="b ", cpf=""),
            make_feed_record(4, 1, "tb_cliente", cpf=None),
            make_feed_record(5, 1, "pedido", 1, email="b"),
        ),
    )
    conflicts_df = integrity.check_unique(spark, source)
    assert to_multiset(conflicts_df) == to_multiset(
        [("email", "a", 1, 1), ("cpf", "", 0, 2)]
    )
