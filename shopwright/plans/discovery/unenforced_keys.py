"""Discover unique constraints that were intended but never enforced by the database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import aliased_columns
from shopwright.operators.near_keys import near_keys, repeated_values
from shopwright.runtime import inline_table
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source, open_matching_tables

_KEYS_SCHEMA = "table_name string, column_names string, width int, row_count bigint, surplus_rows bigint"


def discover_near_keys(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
    max_width: int = 4,
    max_surplus_share: float = 0.05,
) -> DataFrame:
    """Find minimal column sets that are nearly unique, and write their duplicates to ``repeats``.

    ``surplus_rows`` is the number of rows to remove to make a set unique, and may be up to
    ``max_surplus_share`` of the table. ``repeated_values`` counts the duplicate groups, and
    ``largest_group`` distinguishes rows entered twice from a placeholder shared by many rows. Nulls
    compare equal, and identical rows are counted separately. Exact and coincidental keys are also
    listed, and an empty table has no keys. A rerun overwrites ``repeats``.
    """
    dfs = open_matching_tables(spark, source, tables)
    out = prepare_output_folder(spark, target, "near-keys", source)
    candidate_keys = list(near_keys(dfs, max_width, max_surplus_share))
    non_unique_keys = [key for key in candidate_keys if key.surplus_rows]
    duplicates = out.write("repeats", repeated_values(dfs, non_unique_keys))

    rows = [
        (key.table, key.name, len(key.columns), *counts)
        for key, *counts, _ in candidate_keys
    ]
    keys = inline_table(spark, rows, _KEYS_SCHEMA)
    aggregates = aliased_columns(
        repeated_values="count(*)", largest_group="max(row_count)"
    )
    report = keys.join(
        duplicates.groupBy(*keys.columns[:2]).agg(*aggregates), keys.columns[:2], "left"
    )
    return out.write_summary(
        "keys", report.fillna({"repeated_values": 0, "largest_group": 1})
    )
