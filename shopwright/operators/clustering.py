"""Cluster rows along a Hilbert curve to preserve data locality across multiple columns.

Each column is first mapped to its rank to normalize type, range and skew. The curve is continuous,
so each segment has a small bounding box, and a file holding one segment has tight min/max
statistics for every clustering column. Based on Hamilton, "Compact Hilbert Indices" (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from shopwright.functions.sql import literal, quote
from shopwright.operators.ranks import sample_range_boundaries, with_rank

MAX_COLUMNS = 5

_MAX_BITS = 11


def cluster_by_hilbert_curve(
    df: DataFrame,
    exprs: Sequence[str],
    row_count: int,
    num_blocks: int,
    num_partitions: int,
) -> DataFrame:
    """Range-partition and sort ``df`` along a Hilbert curve over the SQL expressions ``exprs``.

    The curve has enough resolution to split the rows into ``num_blocks`` blocks. Ties on all
    expressions are broken by row hash, so that a hot key can span multiple partitions.
    """
    if not 1 <= len(exprs) <= MAX_COLUMNS:
        raise ValueError(
            f"one layout can serve 1 to {MAX_COLUMNS} columns, not {len(exprs)}"
        )
    columns = list(map(quote, df.columns))
    sort_keys = [*map(F.expr, exprs), xxhash64(*columns)]
    indexed_df = df
    if len(exprs) > 1:
        bits = min(num_blocks.bit_length() + 1, _MAX_BITS)
        axes = []
        for i, expr in enumerate(exprs):
            boundaries = sample_range_boundaries(
                df.selectExpr(f"{expr} AS value"), row_count, 1 << bits
            )
            indexed_df = with_rank(
                indexed_df,
                expr,
                [literal(row.value) for row in boundaries],
                f"_rank{i}",
            )
            axes.append(f"shiftleft(_rank{i}, {bits}) div {len(boundaries) + 1}")
        indexed_df = with_hilbert_index(indexed_df, axes, bits, "_place")
        sort_keys = ["_place", *sort_keys]
    return (
        indexed_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*columns)
    )


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of the coordinates ``axes``, each of which has ``bits`` bits.

    A state transition table maps the curve's orientation and the next bit of every axis to the next
    index digit and orientation. The accumulator is encoded as ``index * num_states + orientation``.
    """
    num_corners = 1 << len(axes)
    num_states = len(axes) * num_corners
    transitions = f"array({', '.join(map(str, _steps(len(axes))))})"
    df = df.withColumn(output_col, lit(0).cast("long"))
    for bit in reversed(range(bits)):
        corner = " + ".join(
            f"getbit({axis}, {bit}) * {1 << i}" for i, axis in enumerate(axes)
        )
        transition = f"{transitions}[int({output_col} % {num_states}) * {num_corners} + {corner}]"
        df = df.withColumn(
            output_col,
            F.expr(
                f"({output_col} div {num_states}) * {num_states * num_corners} + {transition}"
            ),
        )
    return df.withColumn(output_col, F.expr(f"{output_col} div {num_states}"))


def _steps(num_dims: int) -> list[int]:
    """Build the state transition table, indexed by orientation and corner.

    Each value is ``digit * num_states + orientation`` for that corner's subcube. An orientation
    consists of the corner where the curve enters a cube and the axis along which it exits.
    """
    num_corners = 1 << num_dims
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shifted = corner << shift % num_dims
        return (shifted | shifted >> num_dims) % num_corners

    transitions = []
    for entry, axis, corner in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        odd_digit = (digit - 1) | 1 if digit else 0
        next_entry = entry ^ rotate_left(gray_codes[odd_digit & ~1], axis + 1)
        next_axis = (axis + (odd_digit ^ odd_digit + 1).bit_length()) % num_dims
        transitions.append((digit * num_corners + next_entry) * num_dims + next_axis)
    return transitions
