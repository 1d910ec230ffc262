"""Helpers for safely embedding identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TO_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def quote(name: str) -> str:
    """Quote an identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` literals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"{value!r}D"
        case Decimal():
            return f"{value:f}BD"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select``, aliasing each expression to its keyword."""
    return [expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"


def all_set(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return " AND ".join(f"{quote(column)} IS NOT NULL" for column in columns) or "true"


def recode(expression: str, mapping: Mapping[object, object]) -> str:
    """Build a ``CASE`` expression from a small static mapping. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expression} {branches} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true."""
    entries = ", ".join(
        f"IF({cond}, {literal(label)}, NULL)" for label, cond in conditions.items()
    )
    any_true = " OR ".join(f"({cond})" for cond in conditions.values()) or "false"
    return f"CAST(IF({any_true}, array_compact(array({entries})), array()) AS array<string>)"


def to_json_object(struct: str, fields: Iterable[str]) -> str:
    """Serialize the given struct fields to JSON, preserving nulls and microsecond precision."""
    fields_sql = ", ".join(
        f"{literal(field)}, {struct}.{quote(field)}" for field in fields
    )
    return f"to_json(named_struct({fields_sql}), {_TO_JSON_OPTIONS})"


def unpivot(rows: Iterable[Iterable[str]], columns: Iterable[str]) -> str:
    """Build a ``stack`` call that expands each input row into the given rows of expressions."""
    row_exprs = [", ".join(row) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({', '.join(map(quote, columns))})"
