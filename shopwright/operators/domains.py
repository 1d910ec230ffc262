"""Infer a column's domain of valid values, separating them from outliers by frequency."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.profiling import count_column_values
from shopwright.operators.stacking import ColumnSet, Tables
from shopwright.runtime import materialize

_PLAIN_NUMBER = r"\A(0|-?[1-9][0-9]*)\z"


class Domain(NamedTuple):
    """A column's inferred domain: the ``size`` values that occur in at least ``min_rows`` rows.

    ``numeric`` is true if most rows contain a plain integer.
    """

    column: ColumnSet
    size: int
    min_rows: int
    checked_rows: int
    stray_rows: int
    numeric: bool


class Domains:
    """The inferred domains of string or integer columns, available in ``found``.

    A domain is cut off at the steepest frequency drop, by a factor of at least ``outlier_ratio``,
    at which it still covers ``min_support`` of the rows. Only the number of values per frequency is
    collected to the driver, and ``n`` rows have at most ``sqrt(2 n)`` distinct frequencies.
    """

    def __init__(
        self,
        tables: Tables,
        columns: list[ColumnSet],
        min_support: float,
        outlier_ratio: float,
    ) -> None:
        self._min_support = min_support
        self._stray_ratio = outlier_ratio
        self._values = materialize(count_column_values(tables, columns), "values")
        is_number = f"value RLIKE {literal(_PLAIN_NUMBER)}"
        agg_exprs = aliased_columns(values="count(*)", numbers=f"count_if({is_number})")
        histogram_df = self._values.groupBy(
            "row_count", "table_name", "column_name"
        ).agg(*agg_exprs)
        buckets = defaultdict(list)
        for bucket in sorted(histogram_df.collect(), reverse=True):
            buckets[bucket.table_name, bucket.column_name].append(bucket)
        self.found = [
            self._domain(column, buckets[column.table, column.name])
            for column in columns
        ]

    def codes(self, domains: Sequence[Domain]) -> DataFrame:
        """Return ``table_name``, ``column_name`` and string ``value`` for each domain value."""
        predicates = (
            f"table_name = {literal(domain.column.table)} AND row_count >= {domain.min_rows}"
            f" AND column_name = {literal(domain.column.name)}"
            for domain in domains
        )
        return self._values.filter(" OR ".join(predicates) or "false").drop("row_count")

    def _domain(self, column: ColumnSet, buckets: list[Row]) -> Domain:
        cumulative_rows = list(
            accumulate(bucket.row_count * bucket.values for bucket in buckets)
        )
        cutoffs = [
            (current.row_count / following.row_count, cutoff)
            for cutoff, (current, following) in enumerate(zip(buckets, buckets[1:]), 1)
            if cumulative_rows[cutoff - 1] >= self._min_support * cumulative_rows[-1]
            and current.row_count >= self._stray_ratio * following.row_count
        ]
        valid_buckets = buckets[: max(cutoffs)[1]] if cutoffs else buckets
        size = sum(bucket.values for bucket in valid_buckets)
        outlier_rows = cumulative_rows[-1] - cumulative_rows[len(valid_buckets) - 1]
        is_numeric = (
            2 * sum(bucket.row_count * bucket.numbers for bucket in buckets)
            > cumulative_rows[-1]
        )
        return Domain(
            column,
            size,
            valid_buckets[-1].row_count,
            cumulative_rows[-1],
            outlier_rows,
            is_numeric,
        )
