"""How the values of some columns lie within the values of others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shopwright.functions.sql import named
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    packed_counts,
    per_set,
    session_of,
    stack,
)
from shopwright.runtime import inline_table


class KeyUsage:
    """Counts every value in a key and in the columns that refer to it, side by side.

    All keys share one pre-aggregated shuffle and nothing is joined. A hot value costs one row per
    task, and a key is shuffled once however many columns refer to it.
    """

    def __init__(
        self, tables: Tables, referrers: Mapping[ColumnSet, Sequence[ColumnSet]]
    ) -> None:
        self._tables = tables
        self._members = [
            (key, member, role)
            for key, columns in referrers.items()
            for role, member in enumerate((key, *columns))
        ]

    def values(self) -> DataFrame:
        """Per ``set_id`` and value: its ``rows`` in that set and its ``key_rows`` in the key."""
        cells = stack(self._tables, [member for _, member, _ in self._members])
        slots = cells.columns[1:]
        roles = [role for _, _, role in self._members]
        counts = ", ".join(
            f"count_if(role = {role})" for role in range(max(roles, default=0) + 1)
        )
        return (
            cells.selectExpr("*", f"{per_set(roles)} AS role")
            .selectExpr("set_id - role AS key_id", "role", *slots)
            .groupBy("key_id", *slots)
            .agg(*named(counts=f"array({counts})"))
            .selectExpr("*", "posexplode(counts) AS (role, rows)")
            .filter("rows > 0")
            .selectExpr(
                "key_id + role AS set_id", *slots, "rows", "counts[0] AS key_rows"
            )
        )

    def names(self) -> DataFrame:
        """Per ``set_id``: its table and columns, its key's table, and whether it is that key."""
        rows = [
            (set_id, member.table, member.name, key.table, role == 0)
            for set_id, (key, member, role) in enumerate(self._members)
        ]
        schema = "set_id int, table_name string, column_name string, key_table string, is_key boolean"
        return inline_table(session_of(self._tables), rows, schema)

    def summary(self, **aggregates: str) -> DataFrame:
        """Every set's names with aggregates over its :meth:`values`, null if it has none."""
        measured = self.values().groupBy("set_id").agg(*named(**aggregates))
        return self.names().join(measured, "set_id", "left")


def overlaps_with_keys(tables: Tables, columns: Sequence[ColumnSet]) -> DataFrame:
    """Exact overlaps of integer columns with those among them that have no nulls or repeats.

    One row per overlapping ``child_id`` and ``parent_id``, which are places in ``columns``, with
    the child's ``distinct_values`` and the ``matched_values`` that the parent holds.

    Columns are compared by their packed bit masks. Those of one block meet in a list that is no
    longer than ``columns``.
    """
    masks = packed_counts(tables, columns).selectExpr(
        "block", "struct(set_id, mask, rows <=> bit_count(mask) AS clean) AS held"
    )
    partners = "filter(holders, p -> p.set_id = child.set_id OR p.clean AND p.mask & child.mask != 0)"
    return (
        masks.groupBy("block")
        .agg(*named(holders="collect_list(held)"))
        .selectExpr("holders", "explode(holders) AS child")
        .selectExpr("child", f"explode({partners}) AS parent")
        .groupBy(*named(child_id="child.set_id", parent_id="parent.set_id"))
        .agg(
            *named(
                matched_values="sum(bit_count(child.mask & parent.mask))",
                clean="bool_and(parent.clean)",
            )
        )
        .selectExpr(
            "*", "bool_and(clean) OVER (PARTITION BY parent_id) AS parent_is_key"
        )
        .selectExpr(
            "*", "max(matched_values) OVER (PARTITION BY child_id) AS distinct_values"
        )
        .filter("parent_is_key AND child_id != parent_id")
        .select("child_id", "parent_id", "distinct_values", "matched_values")
    )
