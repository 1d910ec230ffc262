"""Test discovery of composite and string foreign keys. All tables and records are synthetic."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product
from random import Random

from shopwright.plans import discovery
from shopwright.runtime import inline_table
from tests.support import (
    to_multiset,
    make_feed_record,
    collect_rows,
    read_stored_table,
    table,
)


def reference_inclusion_dependencies(
    tables: dict[str, list], column_names: str, column_types: list[str]
) -> Iterator[tuple]:
    def get_non_null_values(
        table_name: str, column_indices: tuple[int, ...]
    ) -> list[tuple]:
        values = [tuple(row[i] for i in column_indices) for row in tables[table_name]]
        return [value for value in values if None not in value]

    def count_rows_and_orphans(
        child: str, parent: str, column_pairs: tuple
    ) -> tuple[int, int]:
        child_indices, parent_indices = zip(*column_pairs)
        parent_keys = set(get_non_null_values(parent, parent_indices))
        return len(get_non_null_values(child, child_indices)), sum(
            value not in parent_keys
            for value in get_non_null_values(child, child_indices)
        )

    def inclusion_holds(child: str, parent: str, column_pairs: tuple) -> bool:
        checked_count, orphan_count = count_rows_and_orphans(
            child, parent, column_pairs
        )
        subsets = (
            combinations(column_pairs, len(column_pairs) - 1)
            if column_pairs[1:]
            else ()
        )
        return 5 * orphan_count <= checked_count > 0 and all(
            inclusion_holds(child, parent, subset) for subset in subsets
        )

    indices = range(len(column_names))
    for (child, parent), arity in product(
        permutations(tables, 2), range(1, len(column_names) + 1)
    ):
        for child_indices, parent_indices in product(
            combinations(indices, arity), permutations(indices, arity)
        ):
            child_types, column_pairs = [column_types[i] for i in child_indices], tuple(
                zip(child_indices, parent_indices)
            )
            is_unique_key = len(
                keys := get_non_null_values(parent, parent_indices)
            ) == len(set(keys))
            is_comparable = (
                ["bigint"] != child_types == [column_types[i] for i in parent_indices]
            )
            if (
                is_comparable
                and is_unique_key
                and inclusion_holds(child, parent, column_pairs)
            ):
                column_lists = [
                    ",".join(column_names[i] for i in side)
                    for side in (child_indices, parent_indices)
                ]
                yield child, column_lists[0], parent, column_lists[
                    1
                ], *count_rows_and_orphans(child, parent, column_pairs)


def test_inclusion_dependencies_of_any_arity_match_brute_force(spark):
    rng = Random(1)
    parents = [
        (a, b, f"t{n % 50}", c)
        for n, (a, b, c) in enumerate(product(range(4), repeat=3))
    ]
    children = [(c, a, text, b) for a, b, text, c in rng.choices(parents, k=60)]
    children = [
        tuple(None if rng.random() < 0.1 else value for value in row)
        for row in children
    ]
    tables = {
        "parents": parents,
        "children": [*children, *[(9, 0, "t0", 1)] * 7],
        "texts": [(n, None, f"t{n}", 2**40) for n in range(45)],
        "nothing": [],
    }
    column_types = ["bigint", "bigint", "string", "bigint"]
    schema = ", ".join(map(" ".join, zip("wxyz", column_types)))
    dfs = {name: inline_table(spark, rows, schema) for name, rows in tables.items()}
    expected = list(reference_inclusion_dependencies(tables, "wxyz", column_types))
    assert ("children", "w,x,y,z", "parents", "z,w,y,x") in [
        row[:4] for row in expected
    ]
    assert to_multiset(
        discovery.discover_inclusions(spark, dfs, tables=["*"])
    ) == to_multiset(expected)


def test_discovers_composite_and_string_foreign_keys_and_reports_orphans(
    spark, shop, target
):
    orders = [(1, 11), (1, 11), (1, 11), (2, 12), (2, 11), (2, None)]
    skus = ["A", "A", "B", "B", "a", None]
    source = shop(
        endereco_cliente=table("id_endereco cliente_id", (11, 1), (12, 2), (13, 2)),
        pedido=table(
            "id_pedido cliente_id endereco_entrega_id status_id",
            *((100 + n, *order, 6) for n, order in enumerate(orders)),
        ),
        produto=table("id_produto sku", (21, "A"), (22, "B")),
        cupom_desconto=table("id_cupom codigo", (31, "C")),
        carga_bruta=[
            *[
                make_feed_record(n, 1, "item_pedido", sku=sku)
                for n, sku in enumerate(skus)
            ]
            * 2,
            *(
                make_feed_record(n, 1, "pedido_cupom", codigo=code)
                for n, code in enumerate("CCCD", 10)
            ),
        ],
    )
    assert sorted(
        collect_rows(discovery.discover_inclusions(spark, source, target))
    ) == [
        ("carga_bruta.item_pedido", "sku", "produto", "sku", 5, 1),
        (
            "pedido",
            "cliente_id,endereco_entrega_id",
            "endereco_cliente",
            "cliente_id,id_endereco",
        )
        + (5, 1),
    ]
    orphans = collect_rows(
        read_stored_table(spark, target, "orphans"),
        "parent_table",
        "value",
        "row_count",
    )
    assert sorted(orphans) == [
        ("endereco_cliente", ["2", "11"], 1),
        ("produto", ["a"], 1),
    ]


def test_empty_shop_has_no_inclusion_dependencies(spark, empty, target):
    assert discovery.discover_inclusions(spark, empty, target).isEmpty()
    assert read_stored_table(spark, target, "orphans").isEmpty()
