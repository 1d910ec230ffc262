"""Tests for conditional rule and text format discovery on synthetic data with known patterns."""

from __future__ import annotations

from itertools import product

import pytest

from shopwright.operators.formats import format_mask_expr
from shopwright.plans import discovery
from shopwright.runtime import inline_table
from tests.support import to_multiset, connect_duckdb, collect_rows, read_stored_table


def collect_column_rules(spark, rows, schema: str) -> dict[tuple, tuple]:
    source = {"t": inline_table(spark, rows, schema)}
    rules = discovery.discover_conditional_rules(spark, source, ["t"])
    return {row[1:3]: row[3:] for row in collect_rows(rules)}


@pytest.mark.parametrize(("undated", "listed"), [(5, True), (6, False)])
def test_conditional_rule_tolerates_up_to_five_percent_violations(
    spark, undated, listed
):
    rows = [(True, None if n < undated else n) for n in range(100)]
    rows += [
        (approved, None if n % 2 else n)
        for n in range(50)
        for approved in (False, None)
    ]
    rules = collect_column_rules(spark, rows, "approved boolean, paid_at int")
    assert rules == (
        {("approved = true", "paid_at is not null"): (100, 5)} if listed else {}
    )


def test_rule_premise_has_only_as_many_conditions_as_needed(spark):
    combinations = product(("it's", "b "), (-1, 2), (0.5, None))
    rows = [
        (a, b, c, (a == "b ") ^ (b == 2) ^ (c is None)) for a, b, c in combinations
    ] * 20
    rules = collect_column_rules(
        spark, rows, "a string, b smallint, `c.d` double, odd boolean"
    )
    assert rules["a = it's and b = -1 and c.d is null", "odd = true"] == (20, 0)
    assert len(rules) == 4 * 8 and all(
        premise.count(" and ") == 2 for premise, _ in rules
    )
    assert not collect_column_rules(
        spark, rows[8:], "a string, b smallint, c double, odd boolean"
    )


def test_masks_replace_only_letters_and_ascii_digits(spark):
    masks = {
        "": "",
        "(11) 90-1": "(99) 99-9",
        "ação 漢字": "A A",
        "x1y_٣📦\n": "A9A_٣📦\n",
    }
    df = inline_table(spark, zip(masks), "text string")
    assert dict(collect_rows(df.selectExpr("text", format_mask_expr("text")))) == masks


def test_format_discovery_selects_fewest_masks_meeting_coverage_threshold(
    spark, target
):
    codes = ["12-3"] * 36 + ["ab", "", "ab", "", None]
    rows = [
        (n, code, "-" * (n % 8), "-" * (n % 9), None) for n, code in enumerate(codes)
    ]
    df = inline_table(
        spark, rows, "id int, key string, eight string, nine string, unset string"
    )
    result = discovery.discover_text_formats(spark, {"t": df}, target, ["t"]).drop(
        "table_name"
    )
    assert to_multiset(result) == to_multiset(
        [
            ("key", "99-9", "format", 36),
            ("key", "", "format", 2),
            ("key", "A", "deviating", 2),
            *(("eight", "-" * n, "format", 5 + (n == 0)) for n in range(8)),
            ("nine", None, "free", 41),
        ]
    )
    deviations = collect_rows(
        read_stored_table(spark, target, "deviations"), "key.id", "value", "mask"
    )
    assert sorted(deviations) == [("36", "ab", "A"), ("38", "ab", "A")]


def test_discovers_tax_id_and_postcode_formats(spark, sample, target):
    result = discovery.discover_text_formats(spark, sample, target)
    deviations = read_stored_table(spark, target, "deviations")
    for table, column, mask in [
        ("tb_cliente", "cpf", "999.999.999-99"),
        ("endereco_cliente", "cep", "99999-999"),
    ]:
        column_filter = f"column_name = '{column}'"
        formats = [
            mask
            for (mask,) in collect_rows(
                result.filter(f"{column_filter} AND kind = 'format'"), "mask"
            )
        ]
        assert mask in formats
        deviations_sql = f"SELECT {column} FROM {table} WHERE translate({column}, '012345678', ?) NOT IN ?"
        expected = (
            connect_duckdb(sample)
            .execute(deviations_sql, ["9" * 9, formats])
            .fetchall()
        )
        assert to_multiset(
            deviations.filter(column_filter).select("value")
        ) == to_multiset(expected)
