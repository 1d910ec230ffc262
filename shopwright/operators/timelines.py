"""Skew-resistant lag, lead and as-of joins over each key's history.

A window partitioned by key would send all rows of a hot key to one task. Instead, histories are
split into ranges of roughly equal size, windows run within each range, and only the few rows near
range boundaries are shuffled by key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, last, lead, lit, struct

from shopwright.functions.sql import is_in, literal, quote
from shopwright.operators.frames import union_all
from shopwright.operators.ordering import latest_per_key
from shopwright.operators.ranks import sample_range_boundaries, with_rank
from shopwright.runtime import inline_table, get_shuffle_partitions

_RANGES_PER_PARTITION = 2


class Timelines:
    """Range-partitioned event histories per ``key``, ordered by ``time`` and then ``tiebreak``.

    The three columns must be non-null and jointly unique. Range boundaries are sampled from the
    events and only affect partition balance, so they are valid for any derived DataFrame.
    """

    def __init__(self, events: DataFrame, key: str, time: str, tiebreak: str) -> None:
        self._key = key
        self._time = time
        self._tiebreak = tiebreak
        sort_keys_df = events.select(*map(quote, (key, time, tiebreak))).toDF(
            "key", "time", "tiebreak"
        )
        num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(events.sparkSession)
        self._cuts = sample_range_boundaries(
            sort_keys_df, sort_keys_df.count(), num_ranges
        )
        self._place = sort_keys_df.schema
        self._last_ranges = {
            boundary.key: range_id for range_id, boundary in enumerate(self._cuts, 1)
        }

    def with_neighbours(
        self, rows: DataFrame, column: str, **offsets: int
    ) -> DataFrame:
        """Add a lead or lag of ``column`` within each key's history for every named offset.

        Positive offsets lead and negative offsets lag. Offsets outside the history yield null.
        """
        max_offset = max(map(abs, offsets.values()))
        range_window = self._window("_range")

        def add_offset_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            lead_exprs = {
                name: lead(quote(column), offset) for name, offset in offsets.items()
            }
            return df.withColumns(
                {name: expr.over(window) for name, expr in lead_exprs.items()}
            )

        def is_near_boundary(distance: int) -> Column:
            neighbours = [
                lead("_range", offset).over(range_window)
                for offset in (-distance, distance)
            ]
            return F.expr(self._is_cut) & (
                neighbours[0].isNull() | neighbours[1].isNull()
            )

        boundary_flags = {
            "_unsure": is_near_boundary(max_offset),
            "_needed": is_near_boundary(2 * max_offset),
        }
        per_range_df = add_offset_columns(self._ranged(rows), range_window).withColumns(
            boundary_flags
        )
        boundary_df = add_offset_columns(
            per_range_df.filter(f"{self._is_cut} AND _needed"), self._window()
        )
        result_df = per_range_df.filter("NOT _unsure").unionByName(
            boundary_df.filter("_unsure")
        )
        return result_df.drop("_range", *boundary_flags)

    def as_of(self, rows: DataFrame, versions: DataFrame) -> DataFrame:
        """As-of join each row to the latest version of its key at or before the row's time.

        ``versions`` must be unique on the key and time columns. Its remaining columns are added to
        the result, and are null for rows that precede all versions.
        """
        value_columns = [
            name for name in versions.columns if name not in (self._key, self._time)
        ]
        version_struct = struct(*map(quote, value_columns)).alias("_version")
        versions = versions.select(quote(self._key), quote(self._time), version_struct)
        # Nulls sort first, so a version precedes all rows with the same timestamp.
        null_tiebreak = lit(None).cast(self._place["tiebreak"].dataType)
        versions = self._ranged(versions.withColumn(self._tiebreak, null_tiebreak))
        combined_df = union_all(
            [self._ranged(rows), versions, self._carried_over(versions)]
        )
        running_window = self._window("_range").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            combined_df.withColumn(
                "_current", last("_version", ignorenulls=True).over(running_window)
            )
            .filter("_version IS NULL")
            .select(*map(quote, rows.columns), "_current.*")
        )

    def _carried_over(self, versions: DataFrame) -> DataFrame:
        """Forward-fill each range's latest version to later ranges that start while it is valid."""
        schema = f"{quote(self._key)} {self._place['key'].dataType.simpleString()}, _last int"
        last_ranges_df = inline_table(
            versions.sparkSession, self._last_ranges.items(), schema
        )
        latest_df = latest_per_key(
            versions.filter(self._is_cut), [self._key, "_range"], [self._time]
        )
        end_range = coalesce(lead("_range").over(self._window()), "_last")
        return (
            latest_df.join(broadcast(last_ranges_df), self._key)
            .withColumn("_last", end_range)
            .filter("_last > _range")
            .withColumn("_range", F.expr("explode(sequence(_range + 1, _last))"))
            .drop("_last")
        )

    @property
    def _is_cut(self) -> str:
        return is_in(quote(self._key), self._last_ranges)

    def _window(self, *partition_columns: str) -> WindowSpec:
        sort_columns = quote(self._time), quote(self._tiebreak)
        return Window.partitionBy(quote(self._key), *partition_columns).orderBy(
            *sort_columns
        )

    def _ranged(self, rows: DataFrame) -> DataFrame:
        def build_sort_key(*fields: str) -> str:
            return f"CAST(({', '.join(fields)}) AS {self._place.simpleString()})"

        boundaries = [
            build_sort_key(*map(literal, boundary)) for boundary in self._cuts
        ]
        sort_key = build_sort_key(*map(quote, (self._key, self._time, self._tiebreak)))
        return with_rank(rows, sort_key, boundaries, "_range")
