"""Multi-column clustering and data skipping on one table copy, in place of per-column indexes."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shopwright.functions.sql import literal, aliased_columns, quote
from shopwright.operators.clustering import cluster_by_hilbert_curve
from shopwright.operators.frames import union_all
from shopwright.operators.ordering import with_row_numbers, with_running_total
from shopwright.operators.skew import lookup
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    describe_column_sets,
    stack_column_sets,
)
from shopwright.runtime import (
    cached,
    inline_table,
    materialize,
    map_concurrently,
    get_shuffle_partitions,
)
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.shop import Source, open_with_inferred_schemas

INDEXED_COLUMNS = (
    "pedido.cliente_id",
    "pedido.dt_pedido",
    "pedido.status_id",
    "item_pedido.pedido_id",
    "item_pedido.produto_id",
    "produto.categoria_id",
    "endereco_cliente.cliente_id",
)

# Data skipping works at file level, so even a small table gets this many files per dimension.
_FILES_PER_DIMENSION = 5
_MIN_FILES = 12
_MIN_ROWS_PER_FILE = 250


class Between(NamedTuple):
    """An inclusive range from ``low`` to ``high``. None leaves that side unbounded."""

    low: object = None
    high: object = None


def write_indexed_tables(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    access_paths: Sequence[str] = INDEXED_COLUMNS,
    rows_per_file: int = 2_000_000,
) -> DataFrame:
    """Write one clustered copy of each table, so lookups on any indexed column can skip files.

    ``access_paths`` are ``table.column`` names, and timestamps are indexed by date. Rows are
    clustered along a Hilbert curve over a table's indexed columns, and integer ones also get Bloom
    filters. Per-file min/max statistics are stored under ``file_ranges`` for :func:`look_up`,
    :func:`search` and :func:`lookup_by_values`.

    Returns statistics for each access path as written. ``read_share`` is the fraction of rows in
    files whose range contains a value, averaged over the distinct values. Parquet's own filters
    may skip more data within those files. A rerun overwrites the tables.
    """
    indexed_columns = defaultdict(list)
    for table, _, column in (
        path.partition(".") for path in dict.fromkeys(access_paths)
    ):
        indexed_columns[table].append(column)
    tables = open_with_inferred_schemas(spark, source, indexed_columns)
    output = prepare_output_folder(spark, target, "indexed-tables", source)

    def write_clustered(name: str) -> DataFrame:
        return _write_table(
            output, name, tables[name], indexed_columns[name], rows_per_file
        )

    def write_file_ranges(name: str) -> DataFrame:
        bound_exprs = (
            struct(*(agg_fn(quote(c)).alias(c) for c in indexed_columns[name])).alias(
                bound
            )
            for bound, agg_fn in (("low", F.min), ("high", F.max))
        )
        ranges_df = (
            lookup_keys[name]
            .groupBy(*aliased_columns(file="_file"))
            .agg(*aliased_columns(rows="count(*)"), *bound_exprs)
        )
        return output.write(_file_ranges_path(name), ranges_df)

    lookup_keys = map_concurrently(spark, tables, write_clustered)
    file_ranges = map_concurrently(spark, tables, write_file_ranges)
    return output.write_summary(
        "access_paths",
        _compute_pruning_stats(lookup_keys, file_ranges, indexed_columns),
    )


def look_up(
    spark: SparkSession, location: Location, table: str, column: str, value: object
) -> DataFrame:
    """Return the rows of an indexed table where ``column`` equals ``value``.

    Timestamps are matched by date. Only files whose min/max range contains the value are read.
    """
    return search(spark, location, table, {column: value})


def search(
    spark: SparkSession,
    location: Location,
    table: str,
    conditions: Mapping[str, object],
) -> DataFrame:
    """Return the rows of an indexed table that satisfy all of the per-column ``conditions``.

    A condition is a value, a :class:`Between`, or a list of these combined with OR. Timestamps
    are matched by date, and nulls never match. Each file covers a narrow range of every indexed
    column, so each additional condition on one prunes more files. Conditions on other columns
    only filter rows.
    """
    folder = Folder(spark, os.fspath(location))
    file_ranges = folder.read(_file_ranges_path(table))
    for column in conditions.keys() & set(file_ranges.select("low.*").columns):
        bound_exprs = f"low.{quote(column)}", f"high.{quote(column)}"
        file_ranges = file_ranges.filter(
            _range_overlap_predicate(conditions[column], *bound_exprs)
        )
    df = _read_files(folder, table, file_ranges)
    for column, condition in conditions.items():
        key_expr = _lookup_key_expr(df, column)
        df = df.filter(_range_overlap_predicate(condition, key_expr, key_expr))
    return df


def lookup_by_values(
    spark: SparkSession, location: Location, table: str, column: str, values: DataFrame
) -> DataFrame:
    """Semi-join an indexed table on ``column`` with the single-column DataFrame ``values``.

    This is the equivalent of a database index join, such as fetching the lines for a set of
    orders. The values may be numerous and are never collected to the driver. They are sorted
    together with each file's min/max bounds, and a file is read only if the running count of
    values increases between its bounds.
    """
    folder = Folder(spark, os.fspath(location))
    lookup_keys = materialize(
        values.toDF("_value").filter("_value IS NOT NULL").distinct(), "wanted"
    )
    bound_exprs = (
        f"{side}, {bound}.{quote(column)}" for side, bound in ((-1, "low"), (1, "high"))
    )
    file_bounds = folder.read(_file_ranges_path(table)).selectExpr(
        "file", f"stack(2, {', '.join(bound_exprs)}) AS (side, _value)"
    )
    bounds_and_keys = union_all(
        [
            file_bounds.filter("_value IS NOT NULL"),
            lookup_keys.selectExpr("*", "0 AS side"),
        ]
    )
    running_counts = with_running_total(
        bounds_and_keys, "int(side = 0)", struct("_value", "side"), "passed"
    )
    file_key_counts = (
        running_counts.filter("side != 0")
        .groupBy("file")
        .agg(*aliased_columns(inside="sum(side * passed)"))
    )
    df = _read_files(folder, table, file_key_counts.filter("inside > 0"))
    keyed_df = df.select(
        "*", *aliased_columns(_value=_lookup_key_expr(df, column), _row="xxhash64(*)")
    )
    return lookup(keyed_df, lookup_keys, "_value", "semi", spread_by="_row").drop(
        "_value", "_row"
    )


def _range_overlap_predicate(condition: object, low: str, high: str) -> str:
    """Build a SQL predicate testing whether the range ``[low, high]`` overlaps the condition."""
    match condition:
        case Between(start, end):
            lower_check = "IS NOT NULL" if start is None else f">= {literal(start)}"
            upper_check = "IS NOT NULL" if end is None else f"<= {literal(end)}"
            return f"{high} {lower_check} AND {low} {upper_check}"
        case list():
            return (
                " OR ".join(
                    f"({_range_overlap_predicate(item, low, high)})"
                    for item in condition
                )
                or "false"
            )
    # Bloom filters only apply to equality predicates.
    value_expr = literal(condition)
    return (
        f"{low} = {value_expr}"
        if low == high
        else f"{value_expr} BETWEEN {low} AND {high}"
    )


def _read_files(folder: Folder, table: str, files: DataFrame) -> DataFrame:
    paths = [
        (folder.table(table) / name).path for (name,) in files.select("file").collect()
    ]
    if not paths:
        return inline_table(folder.spark, [], folder.read(table).schema)
    return folder.spark.read.parquet(*paths)


def _write_table(
    output: Folder, name: str, df: DataFrame, columns: list[str], max_rows_per_file: int
) -> DataFrame:
    """Write the clustered table and return each written row's ``_file`` and lookup keys."""
    row_count, dtypes = df.count(), dict(df.dtypes)
    target_num_files = max(_FILES_PER_DIMENSION ** len(columns), _MIN_FILES)
    rows_per_file = min(
        max(ceil(row_count / target_num_files), _MIN_ROWS_PER_FILE), max_rows_per_file
    )
    num_files = max(ceil(row_count / rows_per_file), 1)
    options = {"maxRecordsPerFile": rows_per_file}
    for column in (column for column in columns if dtypes[column] in ("int", "bigint")):
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_file

    key_exprs = {column: _lookup_key_expr(df, column) for column in columns}
    num_tasks = min(num_files, get_shuffle_partitions(output.spark))
    output.table(name).fill(
        cluster_by_hilbert_curve(
            df, list(key_exprs.values()), row_count, num_files, num_tasks
        ),
        **options,
    )
    return output.read(name, df.schema).select(
        *aliased_columns(_file="_metadata.file_name", **key_exprs)
    )


def _compute_pruning_stats(
    lookup_keys: Tables, file_ranges: Tables, indexed_columns: Mapping[str, list[str]]
) -> DataFrame:
    """Compute file pruning statistics for each access path.

    A file counts as read once for each distinct value ranked between its min and max, inclusive.
    """
    access_paths = [
        ColumnSet(table, (column,))
        for table in indexed_columns
        for column in indexed_columns[table]
    ]
    stacked_keys = stack_column_sets(lookup_keys, access_paths)
    value_columns = stacked_keys.columns[1:]

    def stack_file_bounds(bound: str) -> DataFrame:
        bounds = {
            name: file_ranges[name].selectExpr(f"{bound}.*", "rows AS _rows")
            for name in file_ranges
        }
        weighted_paths = [
            ColumnSet(path.table, (*path.columns, "_rows")) for path in access_paths
        ]
        return stack_column_sets(bounds, weighted_paths).withColumnRenamed(
            "integer_1", bound
        )

    keys_and_bounds = union_all(
        [
            stacked_keys.selectExpr("*", "1L AS rows"),
            stack_file_bounds("low"),
            stack_file_bounds("high"),
        ]
    )
    sum_exprs = aliased_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in ("rows", "low", "high")}
    )
    with cached(
        keys_and_bounds.groupBy("set_id", *value_columns).agg(*sum_exprs)
    ) as value_counts:
        ranked_values = with_row_numbers(
            value_counts, struct(*value_columns), "rank", within=["set_id"]
        )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    agg_exprs = aliased_columns(
        row_count="sum(rows)",
        null_rows=f"sum(IF({is_null}, rows, 0))",
        value_count=f"count_if(NOT ({is_null}))",
        largest_lookup=f"max(IF({is_null}, 0, rows))",
        rows_read=f"sum(IF({is_null}, 0, (high - low) * CAST(rank AS decimal(19, 0)) + high))",
    )
    return (
        describe_column_sets(lookup_keys, access_paths)
        .join(ranked_values.groupBy("set_id").agg(*agg_exprs), "set_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (set_id, data_type, rows_read)",
            "try_divide(double(rows_read), double(row_count) * value_count) AS read_share",
        )
    )


def _lookup_key_expr(df: DataFrame, column: str) -> str:
    is_timestamp = dict(df.dtypes)[column] == "timestamp_ntz"
    return f"CAST({quote(column)} AS date)" if is_timestamp else quote(column)


def _file_ranges_path(table: str) -> str:
    return f"file_ranges/{table}"
