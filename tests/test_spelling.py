"""Test fuzzy matching against a reference Levenshtein distance. Labels and emails are synthetic."""

from __future__ import annotations

from random import Random

from shopwright.operators.spelling import find_nearest_texts
from shopwright.plans import loading
from shopwright.runtime import inline_table
from tests.support import (
    as_if_large,
    to_multiset,
    patch_with_plan_check,
    make_feed_record,
    table,
)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_finds_all_nearest_matches_without_cross_join(spark):
    rng = Random(4)
    texts = ["".join(rng.choices("aab é📦", k=rng.randint(0, 9))) for _ in range(520)]
    rows = [(rng.choice("xy"), text) for text in texts]
    queries, candidates = rows[:400], rows[400:]
    expected = []
    for field, text in set(queries):
        distances = {
            candidate: reference_edit_distance(text, candidate)
            for candidate_field, candidate in candidates
            if candidate_field == field
        }
        min_distance = min(distances.values())
        expected += [
            (field, text, candidate, d)
            for candidate, d in distances.items()
            if d == min_distance <= 3
        ]
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    inputs = [*queries, ("x", None)], [*candidates, ("x", None)]
    dfs = (
        inline_table(spark, input_rows, "field string, text string")
        for input_rows in inputs
    )
    with as_if_large(spark), patch_with_plan_check("parquet"):
        assert to_multiset(find_nearest_texts(*dfs, max_distance=3)) == to_multiset(
            expected
        )


def test_unknown_labels_map_to_nearest_match_with_lowest_id_tiebreak(spark, shop):
    def make_order_record(
        record_id: int, email: str, status: str | None = "Pago"
    ) -> dict:
        return make_feed_record(record_id, 1, "pedido", email=email, status=status)

    emails = [(9, "ana@example.com"), (4, "Ana@example.com"), (2, "ava@example.com")]
    records = [
        make_order_record(1, "ANA@example.com", "Em Separacao"),
        make_order_record(2, "aa@example.com", "EM SEPARAÇÃO"),
        make_order_record(3, "aa@example.com", None),
        make_order_record(4, "anna@example.com", ""),
        make_feed_record(5, 2, "tb_cliente", email="anna@example.com"),
        make_feed_record(
            6, 2, "avaliacao_produto", email="ana@example.com", sku="x" * 100_000
        ),
        make_feed_record(7, 2, "item_pedido", sku="S-21 "),
        make_feed_record(8, 2, "item_pedido", sku="S-12   "),
        make_feed_record(9, 2, "pagamento", forma="P"),
        make_feed_record(10, 2, "unknown_table", sku="S-13"),
    ]
    source = shop(
        tb_cliente=table("id_cliente email", *emails),
        produto=table("id_produto sku", (7, "S-12")),
        carga_bruta=records * 2,
    )
    assert to_multiset(loading.suggest_label_corrections(spark, source)) == to_multiset(
        [
            ("email", "ANA@example.com", 1, 0, 2, 4, "Ana@example.com"),
            ("email", "aa@example.com", 2, 1, 3, 2, "ava@example.com"),
            ("status", "Em Separacao", 1, 2, 1, 3, "Em Separação"),
            ("status", "EM SEPARAÇÃO", 1, 2, 1, 3, "Em Separação"),
            ("status", "", 1, None, 0, None, None),
            ("sku", "x" * 100_000, 1, None, 0, None, None),
            ("sku", "S-21 ", 1, 2, 1, 7, "S-12"),
            ("sku", "S-12   ", 1, None, 0, None, None),
            ("forma", "P", 1, 2, 1, 4, "Pix"),
        ]
    )


def test_empty_feed_yields_no_corrections(spark, empty):
    assert loading.suggest_label_corrections(spark, empty).isEmpty()
