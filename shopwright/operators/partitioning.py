"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes, and keys compress well, so one task can receive many millions
of rows. When grouping keys are nearly unique, the task's hash tables grow to gigabytes and map-side
aggregation saves nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import is_in, aliased_columns, quote

_ROWS_PER_TASK = 500_000
# Above this partition count, Spark sorts a task's entire shuffle output in memory instead of
# streaming it, so let partitions grow by a bounded factor before adding more.
_STREAMED_PARTITIONS = 200
_MAX_PARTITION_MULTIPLIER = 4
_SAMPLES_PER_TASK = 500
_MIN_SAMPLED_ROWS = 10


def choose_partition_count(
    spark: SparkSession, row_count: int, narrow: bool = False
) -> int | None:
    """Return a partition count that bounds the rows per task, or None if one task is enough.

    Set ``narrow`` for rows that contain little more than their keys; it doubles the rows per task.
    """
    target_partitions = ceil(row_count / (_ROWS_PER_TASK * (2 if narrow else 1)))
    if target_partitions <= 1:
        return None
    min_partitions = max(
        ceil(target_partitions / _MAX_PARTITION_MULTIPLIER),
        spark.sparkContext.defaultParallelism,
    )
    return max(min(target_partitions, _STREAMED_PARTITIONS), min_partitions)


def sample_fraction() -> float:
    """Return the fraction of a large input that :func:`summarize_by` needs to detect hot keys."""
    return min(_SAMPLES_PER_TASK / (2 * _ROWS_PER_TASK), 1.0)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan contains a hash-partitioned shuffle."""
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def summarize_by(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    row_count: int,
    sample: Callable[[float], DataFrame],
) -> DataFrame:
    """Run ``summarize``, which must process each key independently, with bounded partition sizes.

    The input, roughly ``row_count`` narrow rows, is shuffled once no matter how often ``summarize``
    regroups within a key. Hot keys skip the repartition and are pre-aggregated map-side. They are
    detected with ``sample(fraction)``, which affects only partition balance, never the result.
    """
    num_partitions = choose_partition_count(df.sparkSession, row_count, narrow=True)
    if num_partitions is None:
        return summarize(df)
    quoted_keys = list(map(quote, keys))
    hash_expr = f"xxhash64({', '.join(quoted_keys)})"
    sample_df = sample(min(_SAMPLES_PER_TASK * num_partitions / row_count, 1.0))
    counts_df = sample_df.groupBy(*aliased_columns(hashed=hash_expr)).count()
    hot_key_hashes = [
        row.hashed
        for row in counts_df.filter(f"count >= {_MIN_SAMPLED_ROWS}").collect()
    ]
    is_hot_key = is_in(hash_expr, hot_key_hashes)
    non_skewed_df = summarize(
        df.filter(f"NOT {is_hot_key}").repartition(num_partitions, *quoted_keys)
    )
    return (
        non_skewed_df.union(summarize(df.filter(is_hot_key)))
        if hot_key_hashes
        else non_skewed_df
    )
