"""Order-dependent operators that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shopwright.functions.sql import aliased_columns, quote
from shopwright.runtime import inline_table, materialize


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation reduces each key to one row per task before the shuffle.
    If set, ``count_as`` names an extra column holding the key's input row count.
    """
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    struct_fields = ", ".join(map(quote, (*order_by, *other_columns)))
    output_exprs = [quote(c) if c in key else f"_latest.{quote(c)}" for c in df.columns]
    count_exprs = [f"_rows AS {quote(count_as)}"] if count_as else []
    grouped = df.groupBy(*map(quote, key))
    return grouped.agg(
        *aliased_columns(_latest=f"max(struct({struct_fields}))", _rows="count(*)")
    ).selectExpr(*output_exprs, *count_exprs)


def with_running_total(
    df: DataFrame,
    value_expr: str,
    order_by: Column | str,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value_expr`` through the current row, including ties.

    Rows are range-partitioned by ``order_by``. Each partition is summed by its own task and offset
    by the totals of preceding partitions. Only those totals, about one per shuffle partition, are
    collected to the driver.

    Tied rows share a partition, so pre-aggregate heavy ties to avoid skew. The sum restarts for
    each value of the ``within`` columns, which must be non-null and come from a small fixed set.
    """
    partitioned_df = df.repartitionByRange(*within, order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    group_keys = [*within, "_range"]
    totals_df = partitioned_df.groupBy(*group_keys).agg(
        *aliased_columns(_before=f"coalesce(sum({value_expr}), 0)")
    )
    window = Window.partitionBy(*group_keys).orderBy(order_by)
    return (
        partitioned_df.withColumn("_inside", expr(f"sum({value_expr})").over(window))
        .join(broadcast(_compute_range_offsets(totals_df, within)), group_keys)
        .selectExpr(
            *map(quote, df.columns), f"_before + coalesce(_inside, 0) AS {quote(name)}"
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Column | str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties.

    Equivalent to :func:`with_running_total` over a constant 1, but needs only one shuffle: the task
    that sorts a partition also numbers its rows as it writes them.
    """
    sorted_df = df.repartitionByRange(*within, order_by).sortWithinPartitions(
        *within, order_by
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(position_columns), "ranges")
    group_keys = [*within, "_range"]
    totals_df = partitioned_df.groupBy(*group_keys).agg(
        *aliased_columns(_first="min(_place)", _before="count(*)")
    )
    return partitioned_df.join(
        broadcast(_compute_range_offsets(totals_df, within)), group_keys
    ).selectExpr(
        *map(quote, df.columns), f"_before + _place - _first + 1 AS {quote(name)}"
    )


def _compute_range_offsets(totals_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Replace each range's total (the last column) with the sum of earlier totals in its group."""
    running_totals: dict[tuple, object] = defaultdict(int)
    offsets = []
    for *fields, total in sorted(totals_df.collect()):
        group_key = tuple(fields[: len(within)])
        offsets.append((*fields, running_totals[group_key]))
        running_totals[group_key] += total
    return inline_table(totals_df.sparkSession, offsets, totals_df.schema)
