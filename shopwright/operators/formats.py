"""Infer the formats of string columns by reducing each value to a format mask."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shopwright.functions.sql import is_in, literal, aliased_columns, quote, unpivot
from shopwright.operators.frames import union_all
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    get_spark_session,
    single_columns,
    stack_column_sets,
)
from shopwright.runtime import inline_table, materialize

_COLUMN_SCHEMA = "table_name string, column_name string"
_BUCKETS = 1024


@dataclass(frozen=True)
class TextFormats:
    """The inferred ``masks`` of each formatted column, and a ``report`` covering all columns."""

    masks: dict[ColumnSet, list[str]]
    report: DataFrame


def format_mask_expr(text_expr: str) -> str:
    """Build SQL that replaces each digit with 9 and each run of letters and their marks with A."""
    letters_masked = f"regexp_replace({text_expr}, {literal(r'[\p{L}\p{M}]+')}, 'A')"
    return f"regexp_replace({letters_masked}, '[0-8]', '9')"


def infer_text_formats(
    tables: Tables, min_coverage: float, max_formats: int
) -> TextFormats:
    """Infer each column's formats: the fewest top masks that cover ``min_coverage`` of its values.

    A column that needs more than ``max_formats`` masks is free text. Frequency ties are broken by
    ascending mask. The report has a count per mask for formatted columns, and a single total for
    each free-text column.

    Masks are first counted in a fixed number of hash buckets. The top buckets cover at least as
    many rows as the top masks, so most free-text columns are pruned without shuffling their masks.
    """
    spark = get_spark_session(tables)
    columns = single_columns(tables, ["string"], with_nulls=False)
    coverage = Fraction(str(min_coverage))
    bucket = aliased_columns(bucket=f"pmod(xxhash64(mask), {_BUCKETS})")
    bucket_counts = _compute_masks(tables, columns).groupBy("set_id", *bucket).count()
    top_counts_expr = (
        f"slice(sort_array(collect_list(count), false), 1, {max_formats:d})"
    )
    bounds = (
        bucket_counts.groupBy("set_id")
        .agg(*aliased_columns(size="sum(count)", fullest=top_counts_expr))
        .collect()
    )
    row_counts = {columns[row.set_id]: row.size for row in bounds}
    candidates = [
        columns[row.set_id] for row in bounds if sum(row.fullest) >= coverage * row.size
    ]

    mask_counts = (
        _compute_masks(tables, candidates)
        .groupBy("set_id", "mask")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    mask_counts = materialize(mask_counts, "masks")
    formats = {}
    for set_id, top_masks in _most_common_masks(mask_counts, max_formats).items():
        required_rows = coverage * row_counts[candidates[set_id]]
        cutoff_index = sum(
            covered < required_rows for covered in accumulate(top_masks.values())
        )
        if cutoff_index < len(top_masks):
            formats[candidates[set_id]] = list(top_masks)[: cutoff_index + 1]

    format_lookup = [
        (candidates.index(c), c.table, c.name, masks) for c, masks in formats.items()
    ]
    format_lookup = inline_table(
        spark, format_lookup, f"set_id int, {_COLUMN_SCHEMA}, formats array<string>"
    )
    kind_expr = "IF(array_contains(formats, mask), 'format', 'deviating') AS kind"
    formatted_df = mask_counts.join(broadcast(format_lookup), "set_id")
    formatted_df = formatted_df.selectExpr(
        "table_name", "column_name", "mask", kind_expr, "row_count"
    )
    free_text = [
        (c.table, c.name, "free", row_count)
        for c, row_count in row_counts.items()
        if c not in formats
    ]
    free_text = inline_table(
        spark, free_text, f"{_COLUMN_SCHEMA}, kind string, row_count bigint"
    )
    return TextFormats(formats, union_all([formatted_df, free_text]))


def find_format_violations(
    tables: Tables,
    formats: Mapping[ColumnSet, list[str]],
    key_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return each ``value`` whose ``mask`` matches none of its column's formats.

    ``key`` identifies the source row as a map from key column name to value.
    """
    schema = f"{_COLUMN_SCHEMA}, key map<string, string>, value string, mask string"
    violation_dfs = [inline_table(get_spark_session(tables), [], schema)]
    exprs_by_table = defaultdict(list)
    for column, masks in formats.items():
        value_expr = f"IF({is_in(format_mask_expr(quote(column.name)), masks)}, NULL, {quote(column.name)})"
        exprs_by_table[column.table].append(
            (literal(column.table), literal(column.name), value_expr)
        )
    for table, row_exprs in exprs_by_table.items():
        key_entries = ", ".join(
            f"{literal(name)}, string({quote(name)})" for name in key_columns[table]
        )
        unpivot_expr = unpivot(row_exprs, ["table_name", "column_name", "value"])
        invalid_df = (
            tables[table]
            .selectExpr(unpivot_expr, f"map({key_entries}) AS key")
            .dropna()
        )
        violation_dfs.append(
            invalid_df.withColumn("mask", expr(format_mask_expr("value")))
        )
    return union_all(violation_dfs)


def _compute_masks(tables: Tables, columns: list[ColumnSet]) -> DataFrame:
    if not columns:
        return inline_table(get_spark_session(tables), [], "set_id int, mask string")
    return stack_column_sets(tables, columns).selectExpr(
        "set_id", f"{format_mask_expr('text_0')} AS mask"
    )


def _most_common_masks(mask_counts: DataFrame, limit: int) -> dict[int, dict[str, int]]:
    rank_expr = (
        "row_number() OVER (PARTITION BY set_id ORDER BY row_count DESC, mask) AS place"
    )
    ranked_df = mask_counts.selectExpr(rank_expr, "*").filter(f"place <= {limit:d}")
    top_masks: dict[int, dict[str, int]] = defaultdict(dict)
    for _, set_id, mask, row_count in sorted(ranked_df.collect()):
        top_masks[set_id][mask] = row_count
    return top_masks
