"""Detect renamed or reordered tables and columns in a later export."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import quote
from shopwright.operators.matching import TableMatch, match_tables
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.exports import V2_SUFFIX
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.shop import (
    Shop,
    Source,
    list_tables,
    open_with_inferred_schemas,
)

_PAIRS_SCHEMA = """later_table string, later_column string, source_table string, source_column string,
            shared_rows bigint, rival_rows bigint"""


def recover_column_mapping(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    later: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Map each column of a later export to its source table and column by value overlap.

    ``shared_rows`` counts the rows matched one-to-one with the source column, and ``rival_rows`` is
    the highest such count for any other column of any table. Review manually if the two are close.

    The mapping is also written to ``mapping.json``, with the unmatched columns on both sides.
    Edit it as needed, and apply it to the later export with :func:`open_mapped`.
    """
    later_source, suffix = (source, V2_SUFFIX) if later is None else (later, "")
    if not (
        names := [
            name for name in list_tables(spark, later_source) if name.endswith(suffix)
        ]
    ):
        raise FileNotFoundError("the later export has no table")
    source_dfs = open_with_inferred_schemas(spark, source, tables)
    matches = match_tables(
        open_with_inferred_schemas(spark, later_source, names), source_dfs
    )

    out = prepare_output_folder(spark, target, "column-mapping", source)
    document = {
        name: _build_mapping_entry(match, source_dfs) for name, match in matches.items()
    }
    out.write_text("mapping.json", json.dumps(document, indent=2, ensure_ascii=False))
    pairs = [
        (
            name,
            column,
            None if source_column is None else match.source,
            source_column,
            *overlaps,
        )
        for name, match in matches.items()
        for column, source_column, *overlaps in match.columns
    ]
    return inline_table(spark, pairs, _PAIRS_SCHEMA)


def open_mapped(spark: SparkSession, later: Source, mapping: Location) -> Shop:
    """Read a later export using the table names, column names and column order of the source.

    The result can be passed to any job as ``later``. Unmatched tables and columns are dropped.
    """
    document = json.loads(Folder(spark, os.fspath(mapping)).read_text())
    entries = {name: entry for name, entry in document.items() if entry["source_table"]}
    if len({entry["source_table"] for entry in entries.values()}) < len(entries):
        raise ValueError(f"{mapping} has several tables continue the same one")
    dfs = open_with_inferred_schemas(spark, later, entries)
    return {
        entry["source_table"]: dfs[name].selectExpr(
            *(
                f"{quote(new)} AS {quote(old)}"
                for old, new in entry["continued_by"].items()
            )
        )
        for name, entry in entries.items()
    }


def _build_mapping_entry(match: TableMatch, source_dfs: Shop) -> dict:
    old_columns = source_dfs[match.source].columns if match.source else []
    old_to_new = {pair.source: pair.column for pair in match.columns}
    return {
        "source_table": match.source,
        "score": round(float(match.score), 4),
        "continued_by": {
            old: old_to_new[old] for old in old_columns if old in old_to_new
        },
        "unpaired_source_columns": [
            old for old in old_columns if old not in old_to_new
        ],
        "unpaired_later_columns": [
            pair.column for pair in match.columns if pair.source is None
        ],
    }
