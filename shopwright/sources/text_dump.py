r"""Read and write CSV dumps with a header in every file and RFC 4180 quoting.

In a *plain* dump, strings are not escaped and an unquoted empty field is null. Values may span
lines, so each file is read by one task. The dumps written here are *escaped*: null is ``\N`` and a
row is always one line, so files are splittable across tasks.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame

from shopwright.functions.parsing import typed
from shopwright.functions.sql import literal, quote
from shopwright.schema.spec import Column, Table
from shopwright.sources.folder import Folder

_NULL = "\\N"
_ESCAPED_MARKER = "_ESCAPED"

# Escape sequence for each special character. No sequence contains a second backslash, so they can
# be unescaped sequentially, in reverse order.
_ESCAPES = {
    "\\": "\\s",
    "\n": "\\n",
    "\r": "\\r",
    "\0": "\\0",
    "\N{BYTE ORDER MARK}": "\\m",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dump(df: DataFrame, table: Table, folder: Folder) -> None:
    """Write the table's rows as an escaped CSV dump."""
    encoded_df = df.selectExpr(
        *(f"{_encode_expr(c)} AS {quote(c.name)}" for c in table.columns)
    )
    encoded_df.write.options(**_CSV_OPTIONS).csv(folder.path, mode="overwrite")
    folder.write_text(_ESCAPED_MARKER)


def read_dump(table: Table, folder: Folder, escaped: bool = False) -> DataFrame:
    """Read a dump with the table's declared schema.

    The dump is treated as plain unless ``escaped`` is set or :func:`write_dump` marked it as
    escaped. A mismatched header, wrong field count, malformed quoting, unknown escape sequence or
    value that is invalid for its type fails the job that reads the rows.
    """
    escaped = escaped or (folder / _ESCAPED_MARKER).exists()
    # Spark only distinguishes quoted from unquoted empty fields if nullValue is a distinct sentinel.
    plain_options = {} if escaped else {"multiLine": True, "nullValue": uuid4().hex}
    string_schema = ", ".join(f"{quote(name)} string" for name in table.column_names)
    raw_df = folder.spark.read.options(**_CSV_OPTIONS, **plain_options).csv(
        folder.path,
        schema=string_schema,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    text_exprs = {
        c: _unescape_expr(c) if escaped else quote(c.name) for c in table.columns
    }
    return raw_df.selectExpr(*map(_parse_expr, text_exprs.values(), text_exprs)).toDF(
        *table.column_names
    )


def _replace_all_expr(text: str, replacements: list[tuple[str, str]]) -> str:
    return reduce(
        lambda acc, pair: f"replace({acc}, {literal(pair[0])}, {literal(pair[1])})",
        replacements,
        text,
    )


def _encode_expr(column: Column) -> str:
    value = quote(column.name)
    text = (
        _replace_all_expr(value, list(_ESCAPES.items()))
        if column.type == "string"
        else f"string({value})"
    )
    return f"coalesce({text}, {literal(_NULL)})"


def _unescape_expr(column: Column) -> str:
    # Spark reads an empty field as null, but in an escaped dump it is an empty string.
    text = f"coalesce({quote(column.name)}, '')"
    value = _replace_all_expr(
        text, [(escape, char) for char, escape in reversed(_ESCAPES.items())]
    )
    unknown_escape_pattern = (
        rf"\\(?![{''.join(escape[1] for escape in _ESCAPES.values())}])"
    )
    return f"""CASE WHEN {text} = {literal(_NULL)} THEN NULL
                    WHEN NOT contains({text}, '\\\\') THEN {text}
                    WHEN {text} RLIKE {literal(unknown_escape_pattern)} THEN {_raise_error_expr(text, column)}
                    ELSE {value} END"""


def _parse_expr(text: str, column: Column) -> str:
    if column.type == "string":
        return text
    value = typed(text, column, microseconds=True)
    return f"IF({text} IS NULL, NULL, coalesce({value}, {_raise_error_expr(text, column)}))"


def _raise_error_expr(text: str, column: Column) -> str:
    error_prefix = literal(f"malformed {column.type} in column {column.name}: ")
    return f"raise_error(concat({error_prefix}, {text}))"
