"""Merge-on-read upserts for Parquet, which has no native MERGE."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.ordering import latest_per_key
from shopwright.operators.pruning import build_range_predicates
from shopwright.runtime import inline_table
from shopwright.sources.folder import Folder

# Parquet skips data at page level, so small pages make point lookups cheap.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 100}


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per ``key``, versioned in steps numbered from 0.

    Each step writes only its changes, sorted by key, to a separate folder, and is committed once
    that write completes. A failed step therefore leaves the table unchanged, and retrying the last
    step is idempotent. After step 0, every ``fan_in`` folders at the same level are compacted into
    one, so both write amplification and the number of folders per read are logarithmic.
    """

    folder: Folder
    schema: str
    key: tuple[str, ...]
    fan_in: int = 8

    def last_step(self) -> int:
        """Return the last committed step, or -1 if there is none."""
        folder_names = (self.folder / "changes").names()
        steps = sorted(
            (int(name.partition(".")[0]) for name in folder_names), reverse=True
        )
        return next(
            (step for step in steps if self.folder.has(_changes_path(step))), -1
        )

    def upsert(self, step: int, df: DataFrame) -> DataFrame:
        """Upsert the rows, which must have unique keys, and return them as written."""
        written_df = self._write(_changes_path(step), df.to(self._empty().schema))
        if (span := self._span(step)) > 1 and not self.folder.has(_merged_path(step)):
            self._write(
                _merged_path(step), self._combined(self._changed(step - span, step))
            )
        return written_df

    def read(self, step: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Read the snapshot as of ``step`` (default: latest), optionally filtered to ``keys``.

        ``keys`` must contain the first key column, which must be an integer; the other key columns
        are optional. Only the Parquet pages around those keys are read.
        """
        step = self.last_step() if step is None else step
        if step < 0:
            return self._empty()
        range_predicates = (
            [] if keys is None else build_range_predicates(keys, self.key[0])
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return self._matching(
                union_all(map(df.where, range_predicates)), keys, "semi"
            )

        base_df = filter_by_keys(self.folder.read(_changes_path(0), self.schema))
        return (
            self._applied(base_df, filter_by_keys(self._changed(0, step)))
            if step
            else base_df
        )

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = self._combined(changes_df)
        return self._matching(base_df, latest_df, "anti").unionByName(latest_df)

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        key_columns = list(map(quote, self.key))
        sorted_df = df.repartitionByRange(*key_columns).sortWithinPartitions(
            *key_columns
        )
        return self.folder.write(name, sorted_df, **_SMALL_PAGE_OPTIONS)

    def _span(self, step: int) -> int:
        """Return the number of steps covered by the compaction at ``step``."""
        span = 1
        while step and step % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _changed(self, since_step: int, step: int) -> DataFrame:
        """Read the changes in ``(since_step, step]`` from as few folders as possible."""
        change_dfs = []
        while step > since_step:
            span = self._span(step)
            is_compacted = span > 1 and self.folder.has(_merged_path(step))
            df = self.folder.read(
                _merged_path(step) if is_compacted else _changes_path(step), self.schema
            )
            change_dfs.append(df.selectExpr("*", f"{step} AS _step"))
            step -= span if is_compacted else 1
        return union_all(change_dfs)

    def _combined(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(changes_df, self.key, ["_step"]).drop("_step")

    def _matching(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns present in ``keys``."""
        join_keys = [column for column in self.key if column in keys.columns]
        aliases = {
            quote(column): f"_key_{index}" for index, column in enumerate(join_keys)
        }
        aliased_keys_df = keys.selectExpr(
            *(f"{column} AS {alias}" for column, alias in aliases.items())
        )
        join_condition = " AND ".join(
            f"{column} <=> {alias}" for column, alias in aliases.items()
        )
        return df.join(aliased_keys_df, expr(join_condition), how)

    def _empty(self) -> DataFrame:
        return inline_table(self.folder.spark, [], self.schema)


class RunningTotalsTable(UpsertTable):
    """Running totals per key. Each step's rows are added to the totals instead of replacing them."""

    def add(self, step: int, deltas_df: DataFrame) -> None:
        """Add any number of delta rows per key, without reading the current totals."""
        self.upsert(step, self._combined(deltas_df))

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._combined(union_all([base_df, changes_df]))

    def _combined(self, changes_df: DataFrame) -> DataFrame:
        value_columns = changes_df.drop("_step", *self.key).columns
        sums = aliased_columns(
            **{column: f"sum({quote(column)})" for column in value_columns}
        )
        return changes_df.groupBy(*map(quote, self.key)).agg(*sums)


def _changes_path(step: int) -> str:
    return f"changes/{step:08d}"


def _merged_path(step: int) -> str:
    return f"merged/{step:08d}"
