"""Compute the overlap between pairs of column sets in a single pass.

Hot values are pre-aggregated map-side; all others are counted after one shuffle by value. The sets
containing each value are then collected into an array bounded by the number of sets. Cost therefore
scales with the number of sets rather than the number of pairs, as in Kruse et al., "Scaling Out the
Discovery of Inclusion Dependencies" (2015).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopwright.functions.sql import aliased_columns
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    lookup_by_set_id,
    summarize_value_counts,
)

Pair = tuple[ColumnSet, ColumnSet]


class Overlap(NamedTuple):
    """Counts of the distinct ``values`` two sets share and the first set's matching ``rows``.

    ``paired_rows`` sums the smaller of the two sets' row counts for each shared value.
    """

    values: int = 0
    rows: int = 0
    paired_rows: int = 0


def compute_overlaps(tables: Tables, pairs: Collection[Pair]) -> dict[Pair, Overlap]:
    """Return each pair's exact overlap. A self-pair gives the set's distinct and row counts."""
    if not pairs:
        return {}
    column_sets, cogrouped_df = cogroup_values(tables, pairs)
    matches_df = cogrouped_df.selectExpr("own", "partners", "explode(holders) AS other")
    matches_df = matches_df.filter("array_contains(partners, other.set_id)")
    agg_exprs = aliased_columns(
        values="count(*)",
        rows="sum(own.rows)",
        paired="sum(least(own.rows, other.rows))",
    )
    overlaps_df = matches_df.groupBy(
        *aliased_columns(own_id="own.set_id", other_id="other.set_id")
    ).agg(*agg_exprs)
    return dict.fromkeys(pairs, Overlap()) | {
        (column_sets[left_id], column_sets[right_id]): Overlap(*counts)
        for left_id, right_id, *counts in overlaps_df.collect()
    }


def cogroup_values(
    tables: Tables, pairs: Collection[Pair]
) -> tuple[Sequence[ColumnSet], DataFrame]:
    """Return the column sets, indexed by ``set_id``, and one row per set and distinct value.

    Each row has the value's slot columns, ``own`` (the set's ``set_id`` and ``rows``), ``holders``
    (the same struct for every set containing the value) and ``partners`` (the paired sets' IDs).
    """
    column_sets = list(
        dict.fromkeys(column_set for pair in pairs for column_set in pair)
    )
    set_ids = {column_set: set_id for set_id, column_set in enumerate(column_sets)}
    partner_ids = defaultdict(list)
    for left, right in pairs:
        partner_ids[left].append(str(set_ids[right]))
    partners_expr = lookup_by_set_id(
        [f"array({', '.join(partner_ids[column_set])})" for column_set in column_sets]
    )

    def collect_sets_per_value(counts_df: DataFrame, slots: list[str]) -> DataFrame:
        set_count_expr = "struct(set_id, rows)"
        holders_expr = (
            f"collect_list({set_count_expr}) OVER (PARTITION BY {', '.join(slots)})"
        )
        return counts_df.selectExpr(
            *slots, "set_id", f"{set_count_expr} AS own", f"{holders_expr} AS holders"
        )

    cogrouped_df = summarize_value_counts(
        tables, column_sets, lambda column: column != "set_id", collect_sets_per_value
    )
    return column_sets, cogrouped_df.selectExpr(
        "* EXCEPT (set_id)", f"{partners_expr} AS partners"
    )
