"""A small, reusable sample for planning multiple passes over a set of tables.

Each pass needs row counts and hot values, which would otherwise cost two extra scans. These affect
only partitioning, never results, so estimates are sufficient.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cached_property
from math import ceil, sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopwright.functions.sql import quote
from shopwright.operators.frames import count_rows, union_all
from shopwright.operators.partitioning import sample_fraction
from shopwright.runtime import materialize


class SampledTables(dict[str, DataFrame]):
    """Tables keyed by name. Columns of the given ``data_types`` are sampled lazily in one scan."""

    def __init__(
        self, tables: Mapping[str, DataFrame], data_types: Collection[str]
    ) -> None:
        super().__init__(tables)
        self._types = data_types
        self._share = sample_fraction()

    def sample(self, name: str, fraction: float) -> DataFrame:
        """Sample ``fraction`` of the table's rows, capped at the size of the stored sample."""
        return self._samples[name].sample(min(fraction / self._share, 1.0), seed=0)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Estimated row counts per table, padded by two standard errors to keep tasks small."""
        return {
            name: ceil(
                (sample_count + 2 * sqrt(sample_count * (1 - self._share)))
                / self._share
            )
            for name, sample_count in count_rows(self._samples).items()
        }

    @cached_property
    def _samples(self) -> dict[str, DataFrame]:
        """Per-table samples, materialized as one dataset with columns named by type and position."""
        aliases_by_table = {
            name: {
                column: f"{data_type}_{position}"
                for position, (column, data_type) in enumerate(df.dtypes)
                if data_type in self._types
            }
            for name, df in self.items()
        }
        samples_df = union_all(
            self[name]
            .select(*map(quote, aliases))
            .toDF(*aliases.values())
            .sample(self._share, seed=table_number)
            .withColumn("table_number", lit(table_number))
            for table_number, (name, aliases) in enumerate(aliases_by_table.items())
        )
        materialized_df = materialize(
            samples_df.hint("rebalance", "table_number"), "samples", ["table_number"]
        )
        return {
            name: materialized_df.filter(f"table_number = {table_number}")
            .select(*aliases.values())
            .toDF(*aliases)
            for table_number, (name, aliases) in enumerate(aliases_by_table.items())
        }
