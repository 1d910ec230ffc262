"""Integer ID bitmaps, 64 IDs per mask, for checking foreign keys without shuffling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.skew import is_broadcastable, lookup
from shopwright.runtime import materialize


def block_index_expr(id_expr: str) -> str:
    return f"shiftright({id_expr}, 6)"


def bit_mask_expr(id_expr: str) -> str:
    return f"shiftleft(1L, int({id_expr} & 63))"


def build_id_bitmap(df: DataFrame, column: str) -> DataFrame:
    """Pack the column into one ``mask`` per ``block``, compressing sequential IDs up to 64x."""
    quoted_column = quote(column)
    blocks = df.filter(f"{quoted_column} IS NOT NULL").groupBy(
        *aliased_columns(block=block_index_expr(quoted_column))
    )
    return blocks.agg(*aliased_columns(mask=f"bit_or({bit_mask_expr(quoted_column)})"))


def flag_missing_ids(
    df: DataFrame,
    column: str,
    bitmap_df: DataFrame,
    flag_column: str,
    *,
    spread_by: str,
    keys_from: DataFrame,
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` has a non-null ID missing from ``bitmap_df``.

    A bitmap too large to broadcast is first reduced to the blocks that are missing a referenced ID,
    reading only ``column`` from ``keys_from``. ``df`` is shuffled only if that is still too large.
    """
    quoted_column, default_mask = quote(column), "0L"
    if not is_broadcastable(bitmap_df):
        referenced_df = build_id_bitmap(keys_from, column).toDF("block", "wanted")
        comparison_df = referenced_df.join(bitmap_df, "block", "left").fillna(0)
        bitmap_df = materialize(
            comparison_df.filter("wanted & ~mask != 0").drop("wanted"), "lacking-ids"
        )
        default_mask = "-1L"

    def with_block(source_df: DataFrame) -> DataFrame:
        return source_df.withColumn("_block", expr(block_index_expr(quoted_column)))

    masks_df = bitmap_df.toDF("_block", "_mask")
    keys_df = with_block(keys_from)
    joined_df = lookup(
        with_block(df), masks_df, "_block", spread_by=spread_by, keys_from=keys_df
    )
    is_missing = f"({bit_mask_expr(quoted_column)} & coalesce(_mask, {default_mask}) = 0) IS TRUE"
    return joined_df.withColumn(flag_column, expr(is_missing)).drop("_block", "_mask")
