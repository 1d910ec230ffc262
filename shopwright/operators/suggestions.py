"""Infer constraints for undocumented tables, tolerating a few violations as likely data errors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwright.functions.money import percent
from shopwright.functions.sql import is_in, literal, quote, unpivot
from shopwright.operators.dependencies import duplicate_lower_bound, count_duplicates
from shopwright.operators.domains import Domain, Domains
from shopwright.operators.frames import union_all
from shopwright.operators.profiling import CODE_TYPES, Frequencies, collect_frequencies
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    get_spark_session,
    single_columns,
)
from shopwright.runtime import inline_table
from shopwright.schema.spec import INTEGER_TYPES, exactly_one, not_negative, positive

_ID_TYPE = "bigint"
_QUANTITY_TYPES = (*INTEGER_TYPES, "decimal", "float", "double")
_ORDERED_TYPES = (*_QUANTITY_TYPES, "date", "timestamp")
_COLUMNS = ("table_name", "kind", "column_names", "rule", "checked_rows", "violations")

_Counts = Mapping[str, Mapping[str, Frequencies]]


class _Candidate(NamedTuple):
    kind: str
    columns: tuple[str, ...]
    rule: str


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds that a rule must meet to be suggested; see ``suggest_constraints``."""

    min_support: float
    min_unique_support: float
    max_codes: int
    stray_ratio: float


class Suggestions(NamedTuple):
    """The suggested ``rules`` and the ``lookups`` their foreign keys reference, keyed by name."""

    rules: DataFrame
    lookups: dict[str, DataFrame]


def suggest_rules(tables: Tables, thresholds: SuggestionThresholds) -> Suggestions:
    """Suggest not-null, range, code list, cross-column and uniqueness rules with enough support.

    Candidates are generated from column frequencies, then evaluated exactly against all rows.
    ``rule`` is a SQL predicate, or a UNIQUE or FOREIGN KEY clause. If several rules of the same
    kind on the same columns meet the support threshold, only the strictest is suggested.
    """
    min_support = thresholds.min_support
    min_unique_support = thresholds.min_unique_support
    frequencies = collect_frequencies(tables)
    categorical_columns = _find_categorical_columns(tables, frequencies, min_support)
    domains = Domains(tables, categorical_columns, min_support, thresholds.stray_ratio)
    inline_domains = [
        domain for domain in domains.found if domain.size <= thresholds.max_codes
    ]
    lookup_domains = [
        domain
        for domain in domains.found
        if domain not in inline_domains and not domain.numeric
    ]
    codes: dict[str, dict[str, list[str]]] = {table: {} for table in tables}
    for table, column, value in domains.codes(inline_domains).collect():
        codes[table].setdefault(column, []).append(value)
    evaluated_df = union_all(
        _evaluate_candidates(
            name, df, list(_candidates(df, frequencies[name], codes[name], min_support))
        )
        for name, df in tables.items()
    )
    strictness_window = "PARTITION BY table_name, kind, column_names ORDER BY place"
    row_rules_df = (
        _filter_by_support(evaluated_df, min_support)
        .selectExpr("*", f"row_number() OVER ({strictness_window}) AS choice")
        .filter("choice = 1")
        .select(*_COLUMNS)
    )
    unique_rules_df = _filter_by_support(
        _unique_rules(tables, frequencies, min_unique_support), min_unique_support
    )
    support_expr = percent("checked_rows - violations", "checked_rows")
    rules_df = union_all(
        [row_rules_df, unique_rules_df, _lookup_rules(tables, lookup_domains)]
    )
    lookups = {
        _lookup_name(d): domains.codes([d]).selectExpr("value AS code")
        for d in lookup_domains
    }
    return Suggestions(
        rules_df.selectExpr("*", f"{support_expr} AS support_pct"), lookups
    )


def _filter_by_support(rules_df: DataFrame, min_support: float) -> DataFrame:
    return rules_df.filter(
        f"checked_rows > 0 AND checked_rows - violations >= {min_support} * checked_rows"
    )


def _find_categorical_columns(
    tables: Tables, frequencies: _Counts, min_support: float
) -> list[ColumnSet]:
    """Return the string and integer columns where enough non-null rows have a repeated value."""
    return [
        column
        for column in single_columns(tables, CODE_TYPES, with_nulls=False)
        if (stats := frequencies[column.table][column.name]).surplus
        and stats.filled - stats.singletons >= min_support * stats.filled
    ]


def _lookup_name(domain: Domain) -> str:
    return f"{domain.column.table}_{domain.column.name}"


def _lookup_rules(tables: Tables, domains: list[Domain]) -> DataFrame:
    """Build foreign key rules to lookup tables for domains with too many codes to list inline."""

    def build_rule(domain: Domain) -> tuple:
        table = domain.column.table
        name = domain.column.name
        clause = f"FOREIGN KEY ({quote(name)}) REFERENCES {quote(_lookup_name(domain))} (code)"
        return table, "lookup", name, clause, domain.checked_rows, domain.stray_rows

    schema = """table_name string, kind string, column_names string, rule string,
                checked_rows bigint, violations bigint"""
    return inline_table(get_spark_session(tables), map(build_rule, domains), schema)


def _candidates(
    df: DataFrame,
    frequencies: Mapping[str, Frequencies],
    codes: Mapping[str, list[str]],
    min_support: float,
) -> Iterator[_Candidate]:
    """Yield the candidate rules to evaluate for a table, strictest first."""
    types = dict(df.dtypes)
    for name, data_type in types.items():
        yield _Candidate("not_null", (name,), f"{quote(name)} IS NOT NULL")
        if name in codes:
            values = codes[name] if data_type == "string" else map(int, codes[name])
            yield _domain(name, sorted(values))
        if data_type.startswith(_QUANTITY_TYPES):
            yield _Candidate("range", (name,), positive(name).predicate)
            yield _Candidate("range", (name,), not_negative(name).predicate)

    optional_columns = {
        name
        for name, stats in frequencies.items()
        if 0 < stats.filled < min_support * stats.row_count
    }
    for pair in combinations(types, 2):
        first, second = map(quote, pair)
        is_comparable = types[pair[0]] == types[pair[1]] and types[pair[0]].startswith(
            _ORDERED_TYPES
        )
        if is_comparable and not any("id" in name.split("_") for name in pair):
            yield _Candidate("order", pair, f"{first} <= {second}")
            yield _Candidate("order", pair, f"{first} >= {second}")
        if optional_columns.issuperset(pair):
            yield _Candidate("exactly_one", pair, exactly_one(*pair).predicate)
            yield _Candidate(
                "set_together", pair, f"({first} IS NULL) = ({second} IS NULL)"
            )


def _domain(name: str, values: list) -> _Candidate:
    if isinstance(values[0], int) and values[-1] - values[0] + 1 == len(values):
        return _Candidate(
            "range", (name,), f"{quote(name)} BETWEEN {values[0]} AND {values[-1]}"
        )
    return _Candidate("code_list", (name,), is_in(quote(name), values))


def _evaluate_candidates(
    table: str, df: DataFrame, candidates: list[_Candidate]
) -> DataFrame:
    """Evaluate a table's candidate rules in one scan, ignoring rows where a predicate is null."""
    count_exprs, rows = [], []
    for i, (kind, columns, rule) in enumerate(candidates):
        count_exprs += [
            f"count({rule}) AS checked_{i}",
            f"count_if(NOT ({rule})) AS broken_{i}",
        ]
        labels = map(literal, (table, kind, ",".join(columns), rule))
        rows.append((*labels, f"checked_{i}", f"broken_{i}", literal(i)))
    return df.selectExpr(*count_exprs).selectExpr(unpivot(rows, (*_COLUMNS, "place")))


def _unique_rules(
    tables: Tables, frequencies: _Counts, min_support: float
) -> DataFrame:
    """Evaluate uniqueness rules for single ID and string columns, and for pairs of ID columns.

    A pair is considered only if neither column is nearly unique on its own.
    """
    single_key_rows, composite_keys = [], []
    for table, df in tables.items():
        stats = frequencies[table]
        single_key_rows += [
            (table, name, stats[name].filled, stats[name].surplus)
            for name, data_type in df.dtypes
            if data_type in (_ID_TYPE, "string")
        ]
        id_columns = [
            name
            for name, data_type in df.dtypes
            if data_type == _ID_TYPE
            and stats[name].distinct_count < min_support * stats[name].filled
        ]
        composite_keys += [
            ColumnSet.filled(table, first, second)
            for first, second in combinations(id_columns, 2)
            if duplicate_lower_bound(stats[first], stats[second])
            <= (1 - min_support) * stats[first].row_count
        ]
    spark = get_spark_session(tables)
    duplicate_counts_df = count_duplicates(tables, composite_keys)
    clauses = [
        (key.table, key.name, f"UNIQUE ({', '.join(map(quote, key.columns))})")
        for key in (*single_columns(tables), *composite_keys)
    ]
    clauses = inline_table(
        spark, clauses, "table_name string, column_names string, rule string"
    )
    return (
        duplicate_counts_df.union(
            inline_table(spark, single_key_rows, duplicate_counts_df.schema)
        )
        .join(broadcast(clauses), ["table_name", "column_names"])
        .selectExpr(
            "table_name",
            "'unique' AS kind",
            "column_names",
            "rule",
            "counted_rows AS checked_rows",
            "surplus_rows AS violations",
        )
    )
