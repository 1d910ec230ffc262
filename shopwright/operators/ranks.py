"""Rank values against sampled range boundaries using an expression that needs no shuffle.

Unlike Spark's built-in range partitioning, the same boundaries can be reused across DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

_SAMPLES_PER_RANGE = 20


def sample_range_boundaries(
    df: DataFrame, row_count: int, num_ranges: int
) -> list[Row]:
    """Return distinct, ascending boundary rows that split ``df`` into ranges of similar size.

    The sample size depends only on ``num_ranges``. Rows containing nulls are never boundaries.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    sample = sorted(df.sample(fraction, seed=0).dropna().collect())
    boundary_indices = (
        len(sample) * i // num_ranges for i in range(1, num_ranges if sample else 0)
    )
    return list(dict.fromkeys(sample[index] for index in boundary_indices))


def with_rank(
    df: DataFrame, value_expr: str, boundaries: Sequence[str], output_column: str
) -> DataFrame:
    """Add a column counting the ``boundaries`` at or below ``value_expr``, or 0 if it is null.

    Boundaries must be ascending SQL literals. The binary search is unrolled to stay within codegen.
    """
    df = df.withColumn(output_column, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ", ".join(boundaries[(1 << level) - 1 :: 2 << level])
        at_or_above_pivot = (
            f"({value_expr} >= get(array({pivots}), {output_column})) IS TRUE"
        )
        df = df.withColumn(
            output_column, expr(f"2 * {output_column} + int({at_or_above_pivot})")
        )
    return df
