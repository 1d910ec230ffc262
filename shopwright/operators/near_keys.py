"""Discover approximate keys: column sets that are unique except for a few duplicate rows.

Unenforced constraints are never satisfied exactly, so an exact search misses the keys that a
corrected model should add. This search tolerates some duplicates. Adding a column never increases
the duplicate count, so the search runs level by level and extends only the sets that exceed the
threshold, as in Huhtala et al., "TANE" (1999).

Each candidate's distinct count is bounded from above in three increasingly expensive steps: the
product of its subsets' bounds (no scan), a HyperLogLog sketch (no values shuffled), and an exact
count for candidates that pass both. For large tables, the exact count compares values only for rows
with duplicate hashes. All reported counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import batched, combinations
from math import ceil, floor, inf
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopwright.functions.sql import literal, aliased_columns, quote
from shopwright.operators.frames import count_rows, union_all
from shopwright.operators.partitioning import choose_partition_count
from shopwright.operators.repeats import find_duplicate_candidates, with_hashes
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    packed_counts,
    get_spark_session,
    single_columns,
)
from shopwright.runtime import inline_table, materialize, map_concurrently
from shopwright.schema.spec import INTEGER_TYPES

_DUPLICATES_SCHEMA = "table_name string, column_names string, value array<string>"
_SKETCH_BITS = 14
_SKETCHES_PER_SCAN = 96
# Treat 18 standard errors above the sketch estimate as a safe upper bound on the true count.
_ESTIMATE_UPPER_BOUND_FACTOR = 1.15


class NearKey(NamedTuple):
    """An approximate key, where ``surplus_rows`` is the row count minus the distinct key count.

    ``suspects`` contains every row with a duplicated key value, and possibly other rows.
    """

    columns: ColumnSet
    row_count: int
    surplus_rows: int
    suspects: DataFrame


def near_keys(
    tables: Tables, max_width: int, max_surplus_share: float
) -> Iterator[NearKey]:
    """Yield minimal approximate keys of up to ``max_width`` columns.

    ``max_surplus_share`` is the maximum fraction of duplicate rows. Nulls compare equal, and
    identical rows are not deduplicated. Empty tables have no keys. Tables are searched
    concurrently.
    """
    if not 0 <= max_surplus_share < 1:
        raise ValueError("max_surplus_share must be at least 0 and below 1")
    row_counts = count_rows(tables)
    tolerance = Fraction(str(max_surplus_share))

    def search_table(name: str) -> list[NearKey]:
        size = row_counts[name]
        return list(
            _search_near_keys(
                {name: tables[name]}, size, floor(tolerance * size), max_width
            )
        )

    for keys in map_concurrently(
        get_spark_session(tables), filter(row_counts.get, tables), search_table
    ).values():
        yield from keys


def repeated_values(tables: Tables, keys: Sequence[NearKey]) -> DataFrame:
    """Return each duplicated ``value`` per key, as an array of strings, with its ``row_count``."""
    empty_df = inline_table(get_spark_session(tables), [], _DUPLICATES_SCHEMA)

    def select_key_values(key: NearKey) -> DataFrame:
        casts = ", ".join(f"string({quote(column)})" for column in key.columns.columns)
        names = literal(key.columns.table), literal(key.columns.name)
        return key.suspects.selectExpr(*names, f"array({casts})").toDF(
            *empty_df.columns
        )

    grouped = union_all([empty_df, *map(select_key_values, keys)]).groupBy(
        *empty_df.columns
    )
    return grouped.agg(*aliased_columns(row_count="count(*)")).filter("row_count > 1")


def _search_near_keys(
    table: Tables, size: int, max_duplicates: int, max_width: int
) -> Iterator[NearKey]:
    (rows,), upper_bounds = table.values(), {}

    def may_be_key(columns: ColumnSet) -> bool:
        return upper_bounds[columns] >= size - max_duplicates

    candidates = single_columns(table)
    for _ in range(max_width):
        upper_bounds |= {
            columns: _product_bound(columns, upper_bounds) for columns in candidates
        }
        for batch in batched(list(filter(may_be_key, candidates)), _SKETCHES_PER_SCAN):
            upper_bounds |= _estimate_distinct_bounds(rows, batch)
        counted = _count_exact_duplicates(
            rows, size, list(filter(may_be_key, candidates))
        )
        upper_bounds |= {key.columns: size - key.surplus_rows for key in counted}
        yield from (key for key in counted if may_be_key(key.columns))
        candidates = list(
            _extend_candidates(
                [columns for columns in candidates if not may_be_key(columns)], table
            )
        )


def _product_bound(
    columns: ColumnSet, upper_bounds: Mapping[ColumnSet, float]
) -> float:
    if len(columns.columns) == 1:
        return inf
    return min(
        upper_bounds[ColumnSet(columns.table, (column,))]
        * upper_bounds[
            ColumnSet(columns.table, tuple(c for c in columns.columns if c != column))
        ]
        for column in columns.columns
    )


def _estimate_distinct_bounds(
    rows: DataFrame, candidates: Sequence[ColumnSet]
) -> dict[ColumnSet, int]:
    # Use one column per sketch. Grouping by sketch would make Spark sort a copy of every row for
    # each sketch.
    extended_df, hashes = with_hashes(rows, [key.columns for key in candidates])
    hashed_df = extended_df.selectExpr(
        *(f"{expr} AS set_{i}" for i, expr in enumerate(hashes))
    )
    sketches = (f"hll_sketch_agg({name}, {_SKETCH_BITS})" for name in hashed_df.columns)
    (estimates,) = hashed_df.selectExpr(
        *(f"hll_sketch_estimate({sketch})" for sketch in sketches)
    ).collect()
    return {
        key: ceil(count * _ESTIMATE_UPPER_BOUND_FACTOR)
        for key, count in zip(candidates, estimates)
    }


def _count_exact_duplicates(
    rows: DataFrame, size: int, candidates: Sequence[ColumnSet]
) -> list[NearKey]:
    if not candidates:
        return []
    dfs = {"all": rows}
    sources = {key: ColumnSet("all", key.columns) for key in candidates}
    # Skip hashing single integer columns: their packed values are smaller than the hashes.
    integer_keys = {
        (column,) for column, dtype in rows.dtypes if dtype in INTEGER_TYPES
    }
    wide_keys = [key for key in candidates if key.columns not in integer_keys]
    if choose_partition_count(rows.sparkSession, size * len(wide_keys), narrow=True):
        key_columns = dict.fromkeys(
            quote(column) for key in wide_keys for column in key.columns
        )
        candidates_df = find_duplicate_candidates(
            rows.select(*key_columns), [key.columns for key in wide_keys], size
        )
        dfs["suspects"] = materialize(candidates_df, "possible-repeats")
        for i, key in enumerate(wide_keys):
            sources[key] = ColumnSet("suspects", key.columns, f"_set = {i}")
    grouped = packed_counts(dfs, list(sources.values())).groupBy("set_id")
    duplicate_counts = dict(
        grouped.agg(*aliased_columns(surplus="sum(rows - distinct_values)")).collect()
    )
    return [
        NearKey(
            key,
            size,
            duplicate_counts.get(set_id, 0),
            dfs[source.table].filter(source.where),
        )
        for set_id, (key, source) in enumerate(sources.items())
    ]


def _extend_candidates(
    non_keys: Sequence[ColumnSet], tables: Tables
) -> Iterator[ColumnSet]:
    """Yield sets with one more column, in table order, whose direct subsets are all non-keys."""
    non_key_set = set(non_keys)
    for base in non_keys:
        column_order = tables[base.table].columns
        for column in column_order[column_order.index(base.columns[-1]) + 1 :]:
            extended = (*base.columns, column)
            subsets = combinations(extended, len(base.columns))
            if all(ColumnSet(base.table, subset) in non_key_set for subset in subsets):
                yield ColumnSet(base.table, extended)
