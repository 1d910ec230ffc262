"""Test account merges and table normalization against hand-computed results on synthetic data."""

from __future__ import annotations

from shopwright.plans import migration
from shopwright.sources.shop import open_with_inferred_schemas
from tests.support import to_multiset, collect_rows, read_stored_table, table

MERGED_TABLES = ("tb_cliente", "endereco_cliente", "pedido", "avaliacao_produto")


def test_merge_reassigns_child_rows_to_survivor_and_deduplicates_its_reviews(
    spark, shop, tmp_path
):
    source = shop(
        tb_cliente=table(
            "id_cliente email cpf",
            (1, "a", None),
            (2, " A", "1-2"),
            (3, "c", "12"),
            (4, "d", None),
        ),
        endereco_cliente=table("id_endereco cliente_id", (1, 3), (2, 4), (3, 99)),
        pedido=table("id_pedido cliente_id", (1, 1), (2, 2)),
        avaliacao_produto=table(
            "id_avaliacao cliente_id dt_avaliacao",
            *[
                (1, 2, "2025-01-01"),
                (2, 3, "2025-01-01"),
                (3, 1, None),
                (4, 4, None),
                (5, 4, None),
            ],
        ),
    )
    first_target = tmp_path / "once"
    second_target = tmp_path / "twice"
    assert collect_rows(
        migration.merge_duplicate_customers(spark, source, first_target)
    ) == [(1, 2, 1, 2, 1, 2)]

    def read_id_pairs(name: str, customer_column: str = "cliente_id") -> list[tuple]:
        return sorted(
            (row[0], row[customer_column])
            for row in read_stored_table(spark, first_target, name).collect()
        )

    assert read_id_pairs("removed_accounts", "survivor_id") == [(2, 1), (3, 1)]
    assert read_id_pairs("endereco_cliente") == [(1, 1), (2, 4), (3, 99)]
    assert read_id_pairs("avaliacao_produto") == [(2, 1), (4, 4), (5, 4)]
    assert read_id_pairs("dropped_reviews") == [(1, 1), (3, 1)]

    assert migration.merge_duplicate_customers(
        spark, first_target, second_target
    ).isEmpty()
    for name, df in open_with_inferred_schemas(
        spark, second_target, MERGED_TABLES
    ).items():
        assert df.columns == read_stored_table(spark, source, name).columns
        assert to_multiset(df) == to_multiset(
            read_stored_table(spark, first_target, name)
        )


def test_postcode_maps_to_most_frequent_location_with_lowest_id_tiebreak(
    spark, shop, target
):
    locations = [
        (5, "1", "Lima"),
        (6, "1", "Lima"),
        (1, "1", "lima"),
        (3, "2", "Ur"),
        (4, "2", "Ai"),
    ]
    addresses = table(
        "id_endereco cep cidade uf", *((*location, "XA") for location in locations)
    )
    source = shop(endereco_cliente=addresses)
    result_df = migration.normalize_addresses(spark, source, target)
    assert sorted(collect_rows(result_df.filter("is_exception"))) == [
        (1, "1", "Lima", "XA", True, "lima", "XA"),
        (4, "2", "Ur", "XA", True, "Ai", "XA"),
    ]
    assert to_multiset(read_stored_table(spark, target, "lookup")) == to_multiset(
        [("1", "Lima", "XA"), ("2", "Ur", "XA")]
    )
    assert "cidade" not in read_stored_table(spark, target, "endereco_cliente").columns


def test_normalizes_arbitrary_functional_dependency_with_nulls(spark, shop):
    rows = [(1, 7, None), (2, 7, None), (3, 7, 4), (4, None, None)]
    source = shop(produto=table("id_produto categoria_id fornecedor_id", *rows))
    result_df = migration.normalize_addresses(
        spark,
        source,
        table="produto",
        determinant="categoria_id",
        dependents=["fornecedor_id"],
    )
    assert sorted(
        collect_rows(result_df, "id_produto", "is_exception", "own_fornecedor_id")
    ) == [
        (1, False, None),
        (2, False, None),
        (3, True, 4),
        (4, True, None),
    ]
