"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge list never grows, and a chain of length n converges in about log(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.sql import aliased_columns
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize


def group_by_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Group nodes that are connected by shared tokens, directly or transitively.

    ``tokens`` has the columns ``node`` and ``token``. The result has one row per ``node`` in a
    group of two or more, with the group's minimum node as ``group_id``, and its ``group_size``.
    Nodes are linked to each token's minimum node rather than pairwise, so the edge count is linear
    in the number of nodes sharing a token.
    """
    shared_tokens = (
        tokens.groupBy("token")
        .agg(*aliased_columns(low="min(node)", highest="max(node)"))
        .filter("low < highest")
        .drop("highest")
    )
    edges = lookup(tokens, shared_tokens, "token", "inner", spread_by="node").filter(
        "low < node"
    )
    roots = find_component_roots(edges.select("node", "low"))

    sizes = roots.groupBy("root").agg(*aliased_columns(group_size="count(*) + 1"))
    members = lookup(roots, sizes, "root", "inner", spread_by="node")
    return members.selectExpr("node", "root AS group_id", "group_size").union(
        sizes.select("root", "root", "group_size")
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Roots have no output row.
    """
    edges = input_edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star_step(_large_star(edges), high_ends=edges), "edges"
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*aliased_columns(lowest="min(low)"))
        .toDF("low", "lowest")
    )
    joined = lookup(edges, min_neighbours, "low", spread_by="high")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star_step(edges: DataFrame, high_ends: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
    joined = lookup(
        edges, min_neighbours, "high", "inner", spread_by="low", keys_from=high_ends
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
        .groupBy("node")
        .agg(*aliased_columns(edges="count(*)", points="bool_or(points)"))
        .filter("points AND edges > 1")
        .isEmpty()
    )
