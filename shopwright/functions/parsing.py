"""Strict parsing of untrusted text into typed values.

Spark's casts are too lenient for ingestion: they trim, round and infer formats. Text is therefore
validated against the single format allowed for its type before it is cast.
"""

from __future__ import annotations

from shopwright.functions.sql import literal
from shopwright.schema.spec import Column

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMERIC_FIELD_PATTERN = r'"\s*:\s*[-0-9]'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-0-9"]++)*+)([-0-9][-+.0-9eE]*+)'


def _is_well_formed(text: str, column: Column, microseconds: bool = False) -> str:
    if column.is_number:
        pattern = _INTEGER_PATTERN + (
            rf"(\.[0-9]{{1,{column.scale}}})?" if column.scale else ""
        )
    elif column.type == "timestamp_ntz":
        pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}" + (
            r"(\.[0-9]{1,6})?" if microseconds else ""
        )
    else:
        pattern = {"date": _DATE_PATTERN, "boolean": "(true|false)"}[column.type]
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"{text} RLIKE {anchored_pattern}"


def typed(text: str, column: Column, microseconds: bool = False) -> str:
    """Cast text to the column's type, returning null if it is invalid.

    Fractional seconds are accepted only if ``microseconds`` is set. String length is not checked.
    """
    if column.type == "string":
        return text
    well_formed = _is_well_formed(text, column, microseconds)
    return f"IF({well_formed}, try_cast({text} AS {column.type}), NULL)"


def validation_error(text: str, column: Column) -> str:
    """Return the error code (too_long, out_of_range or malformed), or null if the text is valid."""
    if column.type == "string":
        too_long = f"char_length({text}) > {column.width}" if column.width else "false"
        return f"IF({too_long}, 'too_long', NULL)"
    cast_error = "out_of_range" if column.is_number else "malformed"
    return f"""CASE WHEN {text} IS NULL THEN NULL
                    WHEN NOT {_is_well_formed(text, column)} THEN 'malformed'
                    WHEN try_cast({text} AS {column.type}) IS NULL THEN '{cast_error}' END"""


def parse_json_values(text: str) -> str:
    """Parse text for :func:`parse_json_object` as a JSON array ending in a hash-based sentinel.

    Spark stops parsing after the first JSON value and ignores trailing content. The sentinel, a
    hash of the text, is reached only if the value is followed by nothing but whitespace.
    """
    wrapped = f"""concat('[', {text}, ',{{"seal":"', xxhash64({text}), '"}}]')"""
    return f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"


def parse_json_object(text: str, values: str) -> str:
    """Parse text into a map of fields, returning null unless it is exactly one JSON object.

    ``values`` is the result of :func:`parse_json_values`. Spark would convert unquoted numbers via
    a double, so they are quoted and reparsed to preserve their original representation.
    """
    fields = f"get({values}, 0)"
    is_object = (
        f"size({values}) = 2 AND get({values}, 1)['seal'] = string(xxhash64({text}))"
    )
    quoted = f"""regexp_replace({text}, {literal(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""
    verbatim_fields = f"""transform_values(
        from_json({quoted}, 'map<string,string>'),
        (name, value) -> IF(left(value, 1) IN ('[', '{{'), {fields}[name], value))"""
    has_number = f"{text} RLIKE {literal(_NUMERIC_FIELD_PATTERN)}"
    return f"IF({is_object}, IF({has_number}, {verbatim_fields}, {fields}), NULL)"
