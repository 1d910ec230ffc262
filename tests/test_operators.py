"""Tests for the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

from collections import Counter
from contextlib import nullcontext
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from shopwright.operators import baskets
from shopwright.operators.cascade import CascadeDelete
from shopwright.operators.components import group_by_shared_tokens
from shopwright.operators.hierarchy import resolve_hierarchy
from shopwright.operators.ordering import (
    latest_per_key,
    with_row_numbers,
    with_running_total,
)
from shopwright.operators.skew import hot_keys, lookup
from shopwright.runtime import inline_table
from shopwright.schema.spec import Column, ForeignKey, Model, Table
from tests.support import as_if_large, to_multiset, collect_rows, settings


@pytest.fixture(params=["small", "as if large"])
def either_size(request, spark):
    with as_if_large(spark) if "large" in request.param else nullcontext():
        yield


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(num_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    skewed_df = make_skewed_df(spark, 600)
    lookup_df = inline_table(
        spark,
        [(7, "hot"), (7, "twice"), (4, "cold"), (None, "null")],
        "key long, note string",
    )
    with as_if_large(spark):
        assert to_multiset(
            lookup(skewed_df, lookup_df, "key", how, spread_by="id")
        ) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 300_000)
    key_counts_df = skewed_df.groupBy("key").count()
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, {**no_broadcast_or_aqe, "spark.sql.shuffle.partitions": 32}):
        assert {row.key for row in hot_keys(skewed_df, ["key"]).collect()} == {7, None}
        assert hot_keys(skewed_df, ["id"]) is None
        joined_df = lookup(skewed_df, key_counts_df, "key", spread_by="id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 3 * 300_000 / 32


def test_latest_per_key_treats_null_as_oldest(spark):
    df = inline_table(
        spark,
        [
            ("a", None, 9, "x"),
            ("a", 1, 2, None),
            ("a", 1, 1, "z"),
            ("b", None, 3, "p"),
            ("b", None, 4, "q"),
        ],
        "key string, time int, id int, note string",
    )
    latest_df = latest_per_key(df, ["key"], ["time", "id"], count_as="n")
    assert to_multiset(latest_df) == to_multiset(
        [("a", 1, 2, None, 3), ("b", None, 4, "q", 2)]
    )


def test_running_total_includes_ties(spark, either_size):
    rng = Random(1)
    rows = [(rng.randrange(60), rng.randrange(-5, 20)) for _ in range(400)]
    result_df = with_running_total(
        inline_table(spark, rows, "rank int, amount int"),
        "amount",
        desc("rank"),
        "so_far",
    )
    assert to_multiset(result_df) == to_multiset(
        (rank, amount, sum(a for r, a in rows if r >= rank)) for rank, amount in rows
    )


def test_row_numbers_have_no_gaps_within_each_group(spark, either_size):
    ids = Random(2).sample(range(-(2**60), 2**60), 500)
    groups = {"many": ids[:450], "few": ids[450:499], "one": ids[499:]}
    df = inline_table(
        spark,
        [(name, i) for name, members in groups.items() for i in members],
        "g string, id long",
    )
    expected = [
        (name, i, n)
        for name, members in groups.items()
        for n, i in enumerate(sorted(members), 1)
    ]
    assert to_multiset(with_row_numbers(df, "id", "n", within=["g"])) == to_multiset(
        expected
    )


def test_resolve_hierarchy_handles_deep_chains_long_cycles_and_missing_parents(spark):
    parents = {0: None, **{n: n - 1 for n in range(1, 300)}}
    parents |= {1000 + n: 1000 + (n + 1) % 70 for n in range(70)}
    parents |= {
        2000: 1005,
        2001: 2000,
        3000: 3000,
        4000: -1,
        **{n: n - 1 for n in range(4001, 4020)},
    }

    def walk_ancestors(node: int) -> tuple:
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return (
            path[0],
            path,
            "rooted" if node is None else "cycle" if node in path else "dangling",
        )

    hierarchy_df = resolve_hierarchy(
        inline_table(spark, parents.items(), "id long, parent long"), "id", "parent"
    )
    assert sorted(collect_rows(hierarchy_df, "node", "line", "state")) == sorted(
        map(walk_ancestors, parents)
    )


def test_connected_components_handle_long_chains_and_high_frequency_tokens(
    spark, either_size
):
    nodes = Random(3).sample(range(5000), 700)
    chain = nodes[:250]
    clique = nodes[250:650]
    isolated_nodes = nodes[650:]
    tokens = [(node, f"link {pair}") for pair in pairwise(chain) for node in pair]
    tokens += [(node, "shared") for node in clique] + [
        (node, f"own {node}") for node in isolated_nodes * 2
    ]
    components_df = group_by_shared_tokens(
        inline_table(spark, tokens, "node long, token string")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component), len(component))
        for component in (chain, clique)
        for node in component
    )


@pytest.mark.parametrize("support", [1, 3])
def test_frequent_pairs_are_exact_for_baskets_of_all_sizes(spark, either_size, support):
    rng = Random(support)
    basket_contents = [
        rng.sample(range(90), size)
        for size in [90, 60, 40, 40, 25, 12, 9] + [1, 2, 3, 4] * 25
    ]
    item_counts = Counter(item for basket in basket_contents for item in basket)
    pair_counts = Counter(
        pair for basket in basket_contents for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(basket_contents)
        for item in basket
    ]
    pairs_df = baskets.frequent_pairs(
        inline_table(spark, basket_items, "basket long, item long"),
        support,
        block_size=4,
    )
    assert to_multiset(pairs_df) == to_multiset(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= support
    )


def test_frequent_pairs_avoid_pair_explosion_for_full_catalog_baskets(spark):
    # Generating all pairs for either full-catalog basket would produce 20 billion rows.
    basket_items_df = spark.range(200_000).selectExpr(
        "explode(array(-1L, -2L, id DIV 2)) AS basket", "id AS item"
    )
    pairs_df = baskets.frequent_pairs(basket_items_df, 3)
    assert collect_rows(
        pairs_df.groupBy("together", expr("item_b - item_a")).count()
    ) == [(3, 1, 100_000)]


def test_delete_cascades_through_levels_and_is_blocked_by_restricting_foreign_key(
    spark,
):
    def make_child_table(name: str, parent: str, cascade: bool) -> Table:
        return Table(
            name,
            (Column("id"), Column("up")),
            ("id",),
            foreign_keys=(ForeignKey("up", parent, cascade),),
        )

    root = Table("root", (Column("id"), Column("up")), ("id",))
    model = Model(
        [
            root,
            make_child_table("mid", "root", True),
            make_child_table("leaf", "mid", True),
            make_child_table("pin", "leaf", False),
        ]
    )
    rows_by_table = {
        "root": [(1, None), (2, None), (3, None)],
        "mid": [(10, 1), (11, 1), (20, 2), (30, 3), (90, 9)],
        "leaf": [(100, 10), (200, 20), (300, 30), (900, None)],
        "pin": [(1, 200), (2, 200)],
    }
    tables = {
        name: inline_table(spark, rows, "id long, up long")
        for name, rows in rows_by_table.items()
    }
    cascade_delete = CascadeDelete(tables, model, "root", "id < 3")
    verdicts_df = cascade_delete.verdicts()
    verdict_rows = collect_rows(
        verdicts_df, "root_id", "deleted", "mid__up", "leaf__up", "pin__up"
    )
    assert sorted(verdict_rows) == [(1, True, 2, 1, 0), (2, False, 1, 1, 2)]
    remaining_ids = {
        name: sorted(row.id for row in df.collect())
        for name, df in cascade_delete.remaining(verdicts_df).items()
    }
    assert remaining_ids == {
        "root": [2, 3],
        "mid": [20, 30, 90],
        "leaf": [200, 300, 900],
    }
