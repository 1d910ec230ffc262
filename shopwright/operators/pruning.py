"""Cheap pre-join filters that drop most rows with no matching join key.

They allow false positives, so the join itself is still required.
"""

from __future__ import annotations

from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.skew import is_broadcastable, lookup

_MAX_BLOCKS = 16_384
_MAX_RANGES = 2048
# More ranges in one predicate would exceed the JVM method size limit in generated code.
_RANGES_PER_CONDITION = 128
_MIN_GAP = 32
_BLOOM_WORDS = 1 << 21


def build_range_predicates(keys_df: DataFrame, column: str) -> list[str]:
    """Build disjoint range predicates on an integer column that cover every value in ``keys_df``.

    The ranges let Parquet skip pages. They are bounded in number and split at the widest gaps.
    """
    quoted_column = quote(column)
    min_max_exprs = aliased_columns(
        low=f"min({quoted_column})", high=f"max({quoted_column})"
    )
    for shift in range(0, 64, 8):
        blocks_df = keys_df.groupBy(
            shiftright(col(quoted_column).cast("long"), shift)
        ).agg(*min_max_exprs)
        if len(blocks := blocks_df.limit(_MAX_BLOCKS + 1).collect()) <= _MAX_BLOCKS:
            break
    ranges = sorted(
        (block.low, block.high) for block in blocks if block.low is not None
    )
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    indices_by_gap = sorted(
        (i for i in gaps if gaps[i] >= _MIN_GAP), key=gaps.get, reverse=True
    )
    split_indices = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(ranges)})
    predicates = [
        f"{quoted_column} BETWEEN {ranges[start][0]}L AND {ranges[end - 1][1]}L"
        for start, end in pairwise(split_indices)
    ]
    predicates += [f"{quoted_column} IS NULL"] * (len(ranges) < len(blocks))
    return [
        " OR ".join(batch) for batch in batched(predicates, _RANGES_PER_CONDITION)
    ] or ["false"]


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a Bloom filter of ``keys_df``. Key column names and types must match.

    Each key sets three bits in one word. The word count is capped, which bounds the broadcast size.
    """
    hash_expr = f"xxhash64({', '.join(map(quote, keys_df.columns))})"
    word_index = expr(f"{hash_expr} & {_BLOOM_WORDS - 1}")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        *aliased_columns(_bits=f"bit_or({bit_mask})")
    )
    joined_df = df.withColumn("_word", word_index).join(broadcast(bloom_df), "_word")
    return joined_df.filter(f"({bit_mask}) & ~_bits = 0").drop("_word", "_bits")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, spread_by: str) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, shuffling few, if any, unmatched rows."""
    candidates_df = (
        df
        if is_broadcastable(keys_df) or is_broadcastable(df)
        else apply_bloom_filter(df, keys_df)
    )
    matched_df = lookup(
        candidates_df,
        keys_df,
        keys_df.columns,
        "semi",
        spread_by=spread_by,
        keys_from=df,
    )
    return matched_df.select(*map(quote, df.columns))
