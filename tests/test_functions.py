from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shopwright.functions import dates
from shopwright.functions.money import ratio
from shopwright.functions.parsing import (
    parse_json_object,
    parse_json_values,
    validation_error,
    typed,
)
from shopwright.functions.sql import is_in, matching_labels, literal, quote
from shopwright.functions.text import normalize_email, extract_digits, distinct_words
from shopwright.runtime import inline_table
from shopwright.schema.spec import Column


def evaluate(spark, *expressions: str) -> list:
    return list(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -(2**63),
        0.1,
        Decimal("-1.50"),
        "it's \\ 📦\n",
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value)) == [value]


def test_special_character_identifiers_and_empty_lists_produce_valid_sql(spark):
    assert spark.range(1).toDF("a.`b c").selectExpr(quote("a.`b c")).first()[0] == 0
    assert evaluate(spark, is_in("1", [])) == [False]
    assert evaluate(spark, matching_labels({"a": "true", "b": "1 = NULL"})) == [["a"]]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**28), 10**28), st.integers(-(10**20), 10**20)),
        min_size=50,
    )
)
@example(
    [(10_000, 2_000_100), (1, 200), (-1, 200), (1, -200), (9499, 200), (5, 0), (0, 7)]
)
def test_ratio_is_the_exact_quotient_rounded_once(spark, cents):
    def compute_expected_ratio(numerator: int, denominator: int) -> Fraction | None:
        if not denominator:
            return None
        exact = Fraction(100 * numerator, denominator)
        return Fraction(int(exact + Fraction(1 if exact > 0 else -1, 2)), 100)

    amounts = [
        (f"{numerator}E-2", f"{denominator}E-2") for numerator, denominator in cents
    ]
    actual_rows = (
        inline_table(spark, amounts, "a string, b string")
        .selectExpr(ratio("a", "b"))
        .collect()
    )
    assert [row[0] for row in actual_rows] == [
        compute_expected_ratio(*pair) for pair in cents
    ]


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    month_end = literal(datetime(2024, 8, 31, 15, 30))
    dst_gap_time = literal(datetime(2024, 3, 10, 2, 30, 0, 9))
    assert evaluate(
        spark,
        dates.subtract_months(month_end, 6),
        dates.add_hours(dates.subtract_days(dst_gap_time, 1), 48),
        dates.seconds_since_day_start(
            dates.subtract_days(dst_gap_time, 1), dst_gap_time
        ),
    ) == [
        datetime(2024, 2, 29, 15, 30),
        datetime(2024, 3, 11, 2, 30, 0, 9),
        86_400 + 9_000,
    ]


# The invalid strings are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "text", "outcome"),
    [
        ("int", "-0007", -7),
        ("int", "0" * 50 + "1", 1),
        ("int", "-2147483648", -(2**31)),
        ("int", "2147483648", "out_of_range"),
        ("int", "1.0", "malformed"),
        ("int", "1\n", "malformed"),
        ("int", "", "malformed"),
        ("smallint", "32768", "out_of_range"),
        ("decimal(10,2)", "-99999999.99", Decimal("-99999999.99")),
        ("decimal(10,2)", "0" * 50 + "1.5", Decimal("1.50")),
        ("decimal(10,2)", "9" * 60, "out_of_range"),
        ("decimal(10,2)", "1.005", "malformed"),
        ("decimal(10,2)", "1.", "malformed"),
        ("timestamp_ntz", "2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        ("timestamp_ntz", "2023-02-29 00:00:00", "malformed"),
        ("timestamp_ntz", "2024-02-29 23:59:60", "malformed"),
        ("timestamp_ntz", "2024-02-29 23:59:59.5", "malformed"),
        ("timestamp_ntz", "0000-01-01 00:00:00", "malformed"),
        ("boolean", "false", False),
        ("boolean", "yes", "malformed"),
        ("boolean", None, None),
    ],
)
def test_parsing_returns_typed_value_or_validation_error(spark, kind, text, outcome):
    text_expr = f"string({literal(text)})"
    column = Column("c", kind)
    expected = [None, outcome] if isinstance(outcome, str) else [outcome, None]
    assert (
        evaluate(spark, typed(text_expr, column), validation_error(text_expr, column))
        == expected
    )


# The malformed JSON is synthetic test data.
@pytest.mark.parametrize(
    ("text", "fields"),
    [
        (' {"a": "\\u00e7", "b": null}\n', {"a": "ç", "b": None}),
        ("{}", {}),
        (
            '{"a": 12345678.90, "b": 1e2, "c": -0, "d": true}',
            {"a": "12345678.90", "b": "1e2", "c": "-0", "d": "true"},
        ),
        (
            '{"a": "x\\": 1.50", "b": [1,2], "c": "[3]", "d": 2}',
            {"a": 'x": 1.50', "b": "[1,2]", "c": "[3]", "d": "2"},
        ),
        (
            '{"a": "' + 'x\\"' * 30_000 + '", "b": 1.50}',
            {"a": 'x"' * 30_000, "b": "1.50"},
        ),
        *(
            (text, None)
            for text in (
                None,
                "",
                "null",
                "[]",
                "[{}]",
                "{'a': 'b'}",
                '{"a": NaN}',
                "{1: 2}",
            )
        ),
        *(
            (text, None)
            for text in (
                '{"a": "b",}',
                '{"a": "b"',
                "{} x",
                "{}{}",
                "{},{}",
                '{},{"seal":"0"}]',
            )
        ),
    ],
    ids=lambda value: str(value)[:30],
)
def test_json_parsing_requires_a_single_complete_object(spark, text, fields):
    parsed_df = inline_table(spark, [(text,)], "text string").selectExpr(
        "text", f"{parse_json_values('text')} AS v"
    )
    assert parsed_df.selectExpr(parse_json_object("text", "v")).first()[0] == fields


def test_text_cleaning(spark):
    assert evaluate(
        spark,
        normalize_email(literal(" ÁB@Example.com\t ")),
        normalize_email("'  '"),
        extract_digits("'1.2-3٣'"),
        distinct_words(
            literal("AÇÃO, ac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o: 2kg")
        ),
    ) == ["Áb@example.com\t", None, "123", ["acao", "2kg"]]
