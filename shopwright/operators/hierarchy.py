"""Traverse a parent-child hierarchy of any depth, detecting dangling references and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.sql import quote
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize

ROOTED = "rooted"
DANGLING = "dangling"
CYCLE = "cycle"

_JUMPS_PER_PASS = 3


def resolve_hierarchy(
    nodes_df: DataFrame, node_column: str, parent_column: str, label: str | None = None
) -> DataFrame:
    """Resolve the ancestor path of every node.

    Returns one row per ``node``. ``state`` is rooted if the path ends at a node without a parent,
    dangling if it references a missing parent, and cycle if it revisits a node. ``line`` lists the
    distinct nodes on the path, starting with the node itself. For a rooted node, ``labels`` lists
    their values in the ``label`` column.

    Uses pointer jumping: each node appends the path already resolved for its furthest known
    ancestor. Path length quadruples with every pass, so a depth of 1,000 takes five passes.
    """
    paths_df = nodes_df.selectExpr(
        f"{quote(node_column)} AS node",
        f"array({quote(node_column)}) AS line",
        f"CAST(array({quote(label) if label else ''}) AS array<string>) AS labels",
        f"{quote(parent_column)} AS next",
        f"IF({quote(parent_column)} IS NULL, '{ROOTED}', NULL) AS state",
    )
    while True:
        previous_df = paths_df
        ancestors_df = previous_df.selectExpr(
            "node AS next", "struct(line, labels, next, state) AS ahead"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths_df = _extend_paths(
                lookup(paths_df, ancestors_df, "next", spread_by="node")
            )
        paths_df = materialize(paths_df, "climb")
        if paths_df.filter("state IS NULL").isEmpty():
            return paths_df.drop("next")


def _extend_paths(joined_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the ancestor's path in the ``ahead`` column."""
    can_extend = "state IS NULL AND ahead IS NOT NULL"
    return joined_df.selectExpr(
        "node",
        f"IF({can_extend}, array_union(line, ahead.line), line) AS line",
        f"IF({can_extend}, concat(labels, ahead.labels), labels) AS labels",
        f"IF({can_extend}, ahead.next, next) AS next",
        f"""CASE WHEN state IS NOT NULL THEN state
                 WHEN ahead IS NULL THEN '{DANGLING}'
                 WHEN array_contains(concat(line, ahead.line), ahead.next) THEN '{CYCLE}'
                 ELSE ahead.state END AS state""",
    )
