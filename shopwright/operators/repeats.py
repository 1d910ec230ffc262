"""Find rare duplicates without shuffling the values of every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.partitioning import summarize_by
from shopwright.operators.pruning import apply_bloom_filter
from shopwright.runtime import materialize

_HASHED_AS_STORED = (NumericType, StringType, BooleanType, DateType, TimestampNTZType)


def with_hashes(
    df: DataFrame, column_sets: Sequence[Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with per-column hashes added, and a combined hash expression per column set.

    Equal values have equal hashes, and null position matters: (1, null) differs from (null, 1).
    """
    distinct_columns = dict.fromkeys(
        column for columns in column_sets for column in columns
    )
    aliases = {column: f"_hash_{i}" for i, column in enumerate(distinct_columns)}
    hash_exprs = {
        aliases[column]: f"xxhash64({_hashable_expr(df.schema[column])})"
        for column in distinct_columns
    }
    return df.select("*", *aliased_columns(**hash_exprs)), [
        f"xxhash64({', '.join([str(set_id), *map(aliases.get, columns)])})"
        for set_id, columns in enumerate(column_sets)
    ]


def find_duplicate_candidates(
    df: DataFrame, column_sets: Sequence[Sequence[str]], row_count: int
) -> DataFrame:
    """Return each row once per column set, indexed by ``_set``, on which it may be a duplicate.

    Only values with a unique hash are dropped, so there are no false negatives. False positives are
    possible, so callers must still compare the values. Only hashes are shuffled.
    """

    def explode_hashes(input_df: DataFrame) -> DataFrame:
        hashed_df, hash_exprs = with_hashes(input_df, column_sets)
        explode_expr = f"posexplode(array({', '.join(hash_exprs)})) AS (_set, _hash)"
        return hashed_df.selectExpr(*map(quote, df.columns), explode_expr)

    duplicate_hashes_df = summarize_by(
        explode_hashes(df).select("_hash"),
        ["_hash"],
        lambda hashes_df: hashes_df.groupBy("_hash")
        .count()
        .filter("count > 1")
        .select("_hash"),
        row_count * len(column_sets),
        lambda fraction: explode_hashes(df.sample(fraction, seed=0)),
    )
    return apply_bloom_filter(
        explode_hashes(df), materialize(duplicate_hashes_df, "repeated-hashes")
    ).drop("_hash")


def _hashable_expr(field: StructField) -> str:
    quoted_column = quote(field.name)
    return (
        quoted_column
        if isinstance(field.dataType, _HASHED_AS_STORED)
        else f"string({quoted_column})"
    )
