"""Approximate statistics that scan every row but shuffle only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr

from shopwright.functions.sql import aliased_columns
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    lookup_by_set_id,
    get_spark_session,
    describe_column_sets,
    stack_column_sets,
)
from shopwright.runtime import inline_table

# 2^15 registers give a standard error of about 0.6%.
_HLL_BITS = 15
_MERGE_BUCKETS = 64
_MIN_HASH = -(2**63)


def distinct_sketch(value_expr: str) -> str:
    """Return a SQL aggregate that builds a mergeable HyperLogLog sketch of a bigint expression."""
    return f"hll_sketch_agg({value_expr}, {_HLL_BITS})"


def group_by_salted_keys(df: DataFrame, *keys: Column | str) -> GroupedData:
    """Group by ``keys`` plus a salt, so each key's per-partition sketches first merge in parallel."""
    return df.groupBy(*keys, expr(f"spark_partition_id() % {_MERGE_BUCKETS} AS lane"))


def estimate_distinct_counts(
    tables: Tables, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Return the exact ``row_count`` and a ``distinct_estimate`` for each non-empty ``set_id``."""
    stacked_df = stack_column_sets(tables, column_sets)
    hashes_df = stacked_df.selectExpr(
        "set_id", f"xxhash64({', '.join(stacked_df.columns)}) AS hash"
    )
    return (
        group_by_salted_keys(hashes_df, "set_id")
        .agg(*aliased_columns(rows="count(*)", sketch=distinct_sketch("hash")))
        .groupBy("set_id")
        .agg(
            *aliased_columns(
                row_count="sum(rows)",
                distinct_estimate="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(rows))",
            )
        )
    )


def find_heavy_hitters(
    tables: Tables, columns: Sequence[ColumnSet], share: float, tolerance: float
) -> DataFrame:
    """Return the heavy hitters of each integer column, with estimated row counts.

    Every value with at least ``share`` of the rows is included, and none with less than
    ``share - tolerance``. The sketch is sized to keep its error below half the tolerance.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("expected 0 < tolerance < share <= 1")
    max_items_tracked = ceil(8 / tolerance)
    threshold = share - tolerance / 2
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {ceil(2 / threshold)})"
    return (
        group_by_salted_keys(stack_column_sets(tables, columns), "set_id")
        .agg(
            *aliased_columns(
                rows="count(*)",
                sketch=f"approx_top_k_accumulate(integer_0, {max_items_tracked})",
            )
        )
        .groupBy("set_id")
        .agg(*aliased_columns(table_rows="sum(rows)", leaders=top_k_expr))
        .selectExpr(
            "set_id", "table_rows", "inline(leaders) AS (value, estimated_rows)"
        )
        .filter(f"value IS NOT NULL AND estimated_rows >= {threshold} * table_rows")
        .join(broadcast(describe_column_sets(tables, columns)), "set_id")
        .select("table_name", "column_name", "value", "table_rows", "estimated_rows")
    )


def sample_distinct_values(
    tables: Tables, columns: Sequence[ColumnSet], sample_size: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct values per integer column, or all if it has fewer.

    Values are selected by hash, so duplicates don't bias the sample. A first pass estimates each
    column's cardinality, which lets the second filter out nearly all rows before the shuffle.
    """
    hash_thresholds = [_MIN_HASH] * len(columns)
    for row in estimate_distinct_counts(tables, columns).collect():
        hash_range_size = min(
            2**64 - 1, 2**64 * 2 * sample_size // row.distinct_estimate
        )
        hash_thresholds[row.set_id] += hash_range_size
    return (
        stack_column_sets(tables, columns)
        .selectExpr("set_id", "integer_0 AS value", "xxhash64(integer_0) AS hash")
        .filter(
            f"hash <= {lookup_by_set_id([f'{threshold}L' for threshold in hash_thresholds])}"
        )
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY set_id ORDER BY hash, value) AS place"
        )
        .filter(f"place <= {sample_size:d}")
        .selectExpr(
            "set_id", "value", "count(*) OVER (PARTITION BY set_id) AS sample_size"
        )
    )


def estimate_coverage(
    tables: Tables,
    columns: Sequence[ColumnSet],
    keys: Sequence[ColumnSet],
    sample_size: int,
) -> DataFrame:
    """Estimate the fraction of each column's distinct values contained in each unique key.

    Only the columns are sampled; every key is fully scanned and joined to the broadcast samples.
    The standard error, at most ``0.5 / sqrt(sample_size)``, is thus independent of key cardinality.
    """
    sample_df = sample_distinct_values(tables, columns, sample_size)
    match_counts_df = (
        stack_column_sets(tables, keys)
        .selectExpr("set_id AS key_id", "integer_0 AS value")
        .join(broadcast(sample_df.select("set_id", "value")), "value")
        .groupBy("set_id", "key_id")
        .agg(*aliased_columns(found="count(*)"))
    )
    pairs_df = inline_table(
        get_spark_session(tables),
        [
            (set_id, key_id, column.table, column.name, key.table)
            for (set_id, column), (key_id, key) in product(
                enumerate(columns), enumerate(keys)
            )
        ],
        "set_id int, key_id int, child_table string, child_column string, parent_table string",
    )
    return (
        pairs_df.join(broadcast(match_counts_df), ["set_id", "key_id"], "left")
        .join(
            broadcast(sample_df.select("set_id", "sample_size").distinct()),
            "set_id",
            "left",
        )
        .selectExpr(
            "child_table",
            "child_column",
            "parent_table",
            "coalesce(found, 0) / sample_size AS coverage_estimate",
        )
    )
