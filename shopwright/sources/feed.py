"""Parse and validate the raw feed, where each record stores its fields in a JSON payload.

A record is *readable* if its ``tabela`` is a known record type and its ``dados`` is exactly one
JSON object. A value is *missing* if it is absent or null. Whitespace and case are preserved in
names and values. Rows with the same ``id_registro`` are duplicates; callers deduplicate after
selecting their columns to minimize shuffle size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopwright.functions.parsing import (
    parse_json_object,
    parse_json_values,
    validation_error,
    typed,
)
from shopwright.functions.sql import is_in, literal
from shopwright.schema import legacy
from shopwright.schema.spec import Column, Table

UNREADABLE_ERROR = "dados: unreadable"

_ERRORS_TYPE = "array<struct<field: string, value: string, problem: string>>"
_UNREADABLE_ERRORS_EXPR = (
    "array(named_struct('field', 'dados', 'value', NULL, 'problem', 'unreadable'))"
)

FieldCheck = tuple[str, str, str]


@dataclass(frozen=True)
class RecordType:
    """The payload schema of feed records for one target table.

    ``values`` map to columns of the same name, and ``labels`` are natural keys used to look up
    other rows. If ``has_order`` is set, the feed's ``pedido_id`` is required. The loader can
    compute the ``derivable`` values itself.
    """

    table: Table
    values: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    has_order: bool = False
    derivable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[Column]:
        return [self.table[name] for name in self.values]

    @property
    def required(self) -> list[str]:
        value_fields = (
            c.name for c in self.columns if c.required and c.name not in self.derivable
        )
        return [*self.labels, *value_fields]


RECORD_TYPES = {
    kind.table.name: kind
    for kind in (
        RecordType(
            legacy.CUSTOMERS,
            ("nome", "email", "cpf", "telefone", "dt_cadastro", "status"),
        ),
        RecordType(
            legacy.ADDRESSES,
            ("logradouro", "numero", "complemento", "bairro", "cidade", "uf", "cep"),
            labels=("email",),
        ),
        RecordType(
            legacy.ORDERS,
            ("dt_pedido", "valor_frete", "valor_desconto", "obs"),
            labels=("email", "status"),
            has_order=True,
        ),
        RecordType(
            legacy.ORDER_LINES,
            ("quantidade", "preco_unitario"),
            labels=("sku",),
            has_order=True,
            derivable=("preco_unitario",),
        ),
        RecordType(
            legacy.PAYMENTS,
            ("valor", "dt_pagamento", "aprovado", "parcelas"),
            labels=("forma",),
            has_order=True,
        ),
        RecordType(legacy.ORDER_COUPONS, labels=("codigo",), has_order=True),
        RecordType(
            legacy.REVIEWS,
            ("nota", "comentario", "dt_avaliacao"),
            labels=("email", "sku"),
        ),
    )
}


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Parse the JSON payload into a ``fields`` map column, which is null for unreadable records."""
    # Each explode yields one row. It prevents Catalyst from inlining the JSON parse into every
    # filter and expression that uses the result.
    payload_expr = f"IF({is_in('tabela', RECORD_TYPES)}, dados, NULL)"
    return (
        feed_df.selectExpr(
            "*", f"explode(array({parse_json_values(payload_expr)})) AS _values"
        )
        .selectExpr(
            "*", f"explode(array({parse_json_object('dados', '_values')})) AS fields"
        )
        .drop("_values")
    )


def get_readable_records(feed_df: DataFrame, *tables: str) -> DataFrame:
    """Return readable records with parsed ``fields`` for the given tables (all by default)."""
    return parse_feed(feed_df.filter(is_in("tabela", tables or RECORD_TYPES))).filter(
        "fields IS NOT NULL"
    )


def field_expr(name: str) -> str:
    """Return SQL for a field's raw string value, which is null if the value is missing."""
    return f"try_element_at(fields, {literal(name)})"


def has_field(name: str) -> str:
    """Return a SQL predicate that is true if the field is present, even as an explicit null."""
    return f"map_contains_key(fields, {literal(name)})"


def typed_value_expr(column: Column) -> str:
    """Return SQL for the typed value. Only absent fields use the default, as of ``emitido_em``."""
    value_expr = typed(field_expr(column.name), column)
    if column.default is None:
        return value_expr
    return (
        f"IF({has_field(column.name)}, {value_expr}, {column.default_at('emitido_em')})"
    )


def field_columns() -> dict[str, str]:
    """Map each field of any record type to SQL for its typed value (raw string for ``labels``).

    The expression is null for record types that don't define the field.
    """
    cases = defaultdict(dict)
    for table, kind in RECORD_TYPES.items():
        for label in kind.labels:
            cases[label][table] = field_expr(label)
        for column in kind.columns:
            cases[column.name][table] = typed_value_expr(column)
    return {name: _case_by_table(expressions) for name, expressions in cases.items()}


def lacking(kind: RecordType) -> Iterator[FieldCheck]:
    """Yield checks for required values that are absent or explicitly null."""
    for name in kind.required:
        reason_expr = f"IF({has_field(name)}, 'explicit_null', 'absent')"
        yield name, "NULL", f"IF({field_expr(name)} IS NULL, {reason_expr}, NULL)"
    if kind.has_order:
        yield "pedido_id", "NULL", "IF(pedido_id IS NULL, 'explicit_null', NULL)"


def unfitting(kind: RecordType) -> Iterator[FieldCheck]:
    """Yield checks for values that violate their column's type, width or precision."""
    for column in kind.columns:
        yield column.name, field_expr(column.name), validation_error(
            field_expr(column.name), column
        )


def failing_checks(kind: RecordType) -> Iterator[FieldCheck]:
    """Yield checks for correctly typed values that violate a legacy CHECK constraint."""
    for check in kind.table.checks:
        predicate = check.template.format(
            *(typed_value_expr(kind.table[name]) for name in check.columns)
        )
        yield ",".join(check.columns), field_expr(
            check.columns[0]
        ), f"IF(NOT ({predicate}), 'check', NULL)"


def validation_errors_expr(
    *validators: Callable[[RecordType], Iterable[FieldCheck]],
    tables: Iterable[str] = RECORD_TYPES,
) -> str:
    """Return SQL for an array of a parsed record's errors (``field``, ``value``, ``problem``).

    Each validator yields one check per field: its name, its raw value expression, and an error
    expression that is null if the value is valid. Unreadable records get only the ``unreadable``
    error.
    """

    def build_check_exprs(kind: RecordType) -> Iterator[str]:
        for validator in validators:
            for name, value_expr, error_expr in validator(kind):
                yield f"struct({literal(name)}, string({value_expr}), string({error_expr}))"

    checks_expr = array_by_record_type(build_check_exprs, _ERRORS_TYPE, tables)
    return f"filter(IF(fields IS NULL, {_UNREADABLE_ERRORS_EXPR}, {checks_expr}), flaw -> flaw.problem IS NOT NULL)"


def error_messages_expr(tables: Iterable[str] = RECORD_TYPES) -> str:
    """Return SQL for an array of all record-level error messages, such as ``valor: malformed``."""
    errors_expr = validation_errors_expr(
        lacking, unfitting, failing_checks, tables=tables
    )
    return f"transform({errors_expr}, flaw -> concat(flaw.field, ': ', flaw.problem))"


def array_by_record_type(
    build_elements: Callable[[RecordType], Iterable[str]],
    array_type: str,
    tables: Iterable[str] = RECORD_TYPES,
) -> str:
    """Return a SQL array expression whose elements depend on the record's ``tabela``."""
    elements = {
        table: ", ".join(build_elements(RECORD_TYPES[table])) for table in tables
    }
    return _case_by_table(
        {table: f"CAST(array({e}) AS {array_type})" for table, e in elements.items()}
    )


def _case_by_table(expressions: Mapping[str, str]) -> str:
    branches = (
        f"WHEN {literal(table)} THEN {value}" for table, value in expressions.items()
    )
    return f"CASE tabela {' '.join(branches)} END"
