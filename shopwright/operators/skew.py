"""A skew-resistant many-to-one join for data where a few keys account for most of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which rules out the common case of joining to an aggregate. This module detects and salts hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shopwright.functions.sql import quote
from shopwright.runtime import inline_table, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SLICES_PER_PARTITION = 4

_hot_key_cache: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has few rows per key; the result equals ``rows.join``.

    If either side is estimated to fit within the broadcast threshold, this is a plain join.
    Otherwise rows with a hot key are salted with a hash of the ``spread_by`` column, and only the
    table rows for those keys are replicated, once per salt value. The hash is deterministic, so
    retried tasks send every row to the same partition.

    ``keys_from`` is a cheaper DataFrame with the same key distribution. Use it when ``rows`` is
    too expensive to compute just for hot key detection.

    If ``partitions`` is set, the rows are repartitioned by join key into that many partitions, even
    if the table is small. It also determines the number of salt values per hot key and the task
    size of any downstream aggregation on that key.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    key_source_df = rows if keys_from is None else keys_from
    skip_salting = partitions is None and (
        is_broadcastable(table) or is_broadcastable(key_source_df)
    )
    hot_keys_df = (
        None if skip_salting else _cached_hot_keys(key_source_df, keys, partitions)
    )

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if partitions is not None:
            left = left.repartition(partitions, *map(quote, join_keys))
            if not is_broadcastable(right):
                right = right.repartition(partitions, *map(quote, join_keys))
        return left.join(right, join_keys, how)

    if hot_keys_df is None:
        return join(rows, table, keys)
    salted_df = _add_salt(
        rows, hot_keys_df, keys, f"pmod(xxhash64({quote(spread_by)}), _slices)"
    )
    replicated_df = _add_salt(
        table, hot_keys_df, keys, "explode(sequence(0L, _slices - 1))"
    )
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the size of the source files, or a huge value if unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame | None:
    """Return the keys, including null, that would fill over half a shuffle partition, or None.

    ``_slices`` is the number of salt values needed to balance each key. There are always fewer hot
    keys than twice ``partitions``, which defaults to the session's shuffle partition count. Keys
    are detected on a sample, which can affect partition balance but never a join result.
    """
    spark = rows.sparkSession
    counts_df = rows.select(*map(quote, keys)).sample(_SAMPLE_FRACTION, seed=0)
    counts_df = counts_df.groupBy(*map(quote, keys)).agg(expr("count(*) AS _sampled"))
    total_slices = _SLICES_PER_PARTITION * (partitions or get_shuffle_partitions(spark))
    hot_keys_df = (
        counts_df.filter(f"_sampled >= {_MIN_SAMPLED_ROWS}")
        .withColumn("_total", counts_df.selectExpr("sum(_sampled)").scalar())
        .selectExpr(
            *map(quote, keys), f"ceil(_sampled / _total * {total_slices}) AS _slices"
        )
        .filter(f"_slices > {_SLICES_PER_PARTITION} / 2")
    )
    hot_key_rows = hot_keys_df.collect()
    return (
        inline_table(spark, hot_key_rows, hot_keys_df.schema) if hot_key_rows else None
    )


def _cached_hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame | None:
    """Memoize :func:`hot_keys`. A job opens each table once, so its joins share the result."""
    lock, cache = _hot_key_cache.setdefault(rows, (Lock(), {}))
    partitions = max(partitions or 0, get_shuffle_partitions(rows.sparkSession))
    with lock:
        if (*keys, partitions) not in cache:
            cache[*keys, partitions] = hot_keys(rows, keys, partitions=partitions)
        return cache[*keys, partitions]


def _add_salt(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str], salt_expr: str
) -> DataFrame:
    aliases = [f"_hot_{i}" for i in range(len(keys))]
    join_condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in zip(keys, aliases)
    )
    columns = [quote(column) for column in df.columns]
    return (
        df.join(
            broadcast(hot_keys_df.toDF(*aliases, "_slices")),
            expr(join_condition),
            "left",
        )
        .selectExpr(*columns, "coalesce(_slices, 1) AS _slices")
        .selectExpr(*columns, f"{salt_expr} AS _salt")
    )
