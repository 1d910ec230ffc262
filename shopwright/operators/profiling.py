"""Exact per-column statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from shopwright.functions.sql import is_in, literal, aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.sketches import estimate_distinct_counts
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    packed_counts,
    describe_column_sets,
    single_columns,
    value_counts,
)
from shopwright.schema.spec import INTEGER_TYPES, Column

CODE_TYPES = (*INTEGER_TYPES, "string")

_OTHER_SLOTS = {"decimal_0": "decimal", "time_0": "timestamp_ntz", "text_0": "string"}


@dataclass(frozen=True)
class Frequencies:
    """Value frequency statistics for a column. All fields except ``row_count`` exclude nulls."""

    row_count: int = 0
    filled: int = 0
    distinct_count: int = 0
    top_count: int = 0
    singletons: int = 0

    @property
    def nulls(self) -> int:
        return self.row_count - self.filled

    @property
    def surplus(self) -> int:
        """The number of duplicate rows, excluding the first occurrence of each value."""
        return self.filled - self.distinct_count


def profile(tables: Tables) -> DataFrame:
    """Compute row, null and distinct counts, min/max values and max string length per column."""
    columns = single_columns(tables)
    is_null = _all_slots_null_expr("block")
    agg_exprs = aliased_columns(
        row_count="sum(rows)",
        null_count=f"sum(IF({is_null}, rows, 0))",
        distinct_count=f"sum(IF({is_null}, 0, distinct_values))",
        min_number="coalesce(min(low), min(decimal_0))",
        max_number="coalesce(max(high), max(decimal_0))",
        min_time="min(time_0)",
        max_time="max(time_0)",
        min_text="min(text_0)",
        max_text="max(text_0)",
        max_length="max(char_length(text_0))",
    )
    stats_df = (
        _with_all_slots(packed_counts(tables, columns))
        .groupBy("set_id")
        .agg(*agg_exprs)
    )
    is_numeric = f"{is_in('data_type', INTEGER_TYPES)} OR data_type LIKE 'decimal%'"
    return (
        describe_column_sets(tables, columns)
        .join(stats_df, "set_id", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumns(
            {
                name: expr(f"IF({is_numeric}, try_cast({name} AS decimal(38,2)), NULL)")
                for name in ("min_number", "max_number")
            }
        )
        .withColumns(
            {
                name: expr(f"IF(data_type = 'string', {name}, NULL)")
                for name in ("min_text", "max_text", "max_length")
            }
        )
        .drop("set_id")
    )


def collect_column_stats(tables: Tables) -> dict[tuple[str, str], Row]:
    """Collect non-null and null counts, max string length and numeric bounds by (table, column).

    Requires a single scan and shuffles only one row per task.
    """

    def build_stats_expr(table: str, column: str, data_type: str) -> str:
        quoted_column = quote(column)
        string_expr = quoted_column if data_type == "string" else "NULL"
        numeric_expr = (
            quoted_column if Column(column, data_type).is_number else "int(NULL)"
        )
        return f"""struct({literal(table)} AS table_name, {literal(column)} AS column_name,
            count({quoted_column}) AS filled, count_if({quoted_column} IS NULL) AS nulls,
            max(char_length({string_expr})) AS width,
            array(string(min({numeric_expr})), string(max({numeric_expr}))) AS bounds)"""

    stats_df = union_all(
        df.selectExpr(
            f"inline(array({', '.join(build_stats_expr(table, *c) for c in df.dtypes)}))"
        )
        for table, df in tables.items()
    )
    return {(row.table_name, row.column_name): row for row in stats_df.collect()}


def collect_frequencies(tables: Tables) -> dict[str, dict[str, Frequencies]]:
    """Return exact frequencies by table and column, collecting one row per column to the driver."""
    columns = single_columns(tables)
    non_null_rows = f"IF({_all_slots_null_expr('integer_0')}, 0, rows)"
    agg_exprs = aliased_columns(
        row_count="sum(rows)",
        filled=f"sum({non_null_rows})",
        distinct_count=f"count_if({non_null_rows} > 0)",
        top_count=f"max({non_null_rows})",
        singletons=f"count_if({non_null_rows} = 1)",
    )
    stats_df = (
        _with_all_slots(value_counts(tables, columns)).groupBy("set_id").agg(*agg_exprs)
    )
    frequencies_by_set = {
        set_id: Frequencies(*counts) for set_id, *counts in stats_df.collect()
    }
    frequencies: dict[str, dict[str, Frequencies]] = {table: {} for table in tables}
    for set_id, column in enumerate(columns):
        frequencies[column.table][column.name] = frequencies_by_set.get(
            set_id, Frequencies()
        )
    return frequencies


def find_low_cardinality_values(tables: Tables, max_values: int) -> DataFrame:
    """Return value counts for string and integer columns with 1 to ``max_values`` distinct values.

    The output includes nulls. A sketch first filters out high-cardinality columns, so only the rest
    are counted exactly. It cannot greatly overestimate a small cardinality, so no column is missed.
    """
    candidates = single_columns(tables, CODE_TYPES, with_nulls=False)
    low_cardinality_columns = [
        ColumnSet(candidates[row.set_id].table, candidates[row.set_id].columns)
        for row in estimate_distinct_counts(tables, candidates).collect()
        if row.distinct_estimate <= 2 * max_values + 2
    ]
    return (
        count_column_values(tables, low_cardinality_columns)
        .selectExpr(
            "*",
            "count(value) OVER (PARTITION BY table_name, column_name) AS domain_size",
        )
        .filter(f"domain_size <= {max_values:d}")
        .drop("domain_size")
    )


def count_column_values(tables: Tables, columns: list[ColumnSet]) -> DataFrame:
    """Return the ``row_count`` per ``value``, cast to string, of each string or integer column."""
    return (
        _with_all_slots(value_counts(tables, columns))
        .join(broadcast(describe_column_sets(tables, columns)), "set_id")
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(text_0, string(integer_0)) AS value",
            "rows AS row_count",
        )
    )


def _with_all_slots(counts_df: DataFrame) -> DataFrame:
    """Add a null column for each type family missing from the stacked columns."""
    missing_slots = {
        slot: f"CAST(NULL AS {data_type})"
        for slot, data_type in _OTHER_SLOTS.items()
        if slot not in counts_df.columns
    }
    return counts_df.select("*", *aliased_columns(**missing_slots))


def _all_slots_null_expr(integer_slot: str) -> str:
    return " AND ".join(f"{slot} IS NULL" for slot in (integer_slot, *_OTHER_SLOTS))
