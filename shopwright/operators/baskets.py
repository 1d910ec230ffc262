"""Count frequent item pairs exactly, without a full self-join of large baskets.

Generating all pairs in a basket is quadratic in its size, which is acceptable only if the basket
fits in one block. Three optimizations handle larger baskets without changing the result:

* Support pruning: an item below the minimum support cannot be in a frequent pair and is dropped.
* Prefix filtering, as in set-similarity joins: a pair with support ``s`` must share a basket other
  than the ``s - 1`` largest of either item, so each item *defers* its largest baskets. Deferred
  baskets generate no candidates and are only probed for candidates from other baskets. A basket
  containing the whole catalogue therefore generates none.
* Blocking: the rest of each basket is split into blocks of bounded size. Each pair of blocks is
  processed separately, so no task holds a whole basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize, get_shuffle_partitions

_PAIR_COLUMNS = ("item_a", "item_b")


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = 32
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct ``basket`` and ``item`` rows, and is scanned several
    times. The result includes the co-occurrence count, ``together``, and each item's own basket
    count, ``support_a`` and ``support_b``.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(*aliased_columns(size="count(*)"))
        .filter(f"size > {block_size:d}")
    )
    with_basket_size = lookup(basket_items, large_baskets, "basket", spread_by="item")
    items = materialize(_frequent_items(with_basket_size, min_support), "items")

    prefix_items = (
        lookup(basket_items, items, "item", "inner", spread_by="basket")
        .filter("NOT array_contains(deferred, basket)")
        .selectExpr("basket", "item", "size(deferred) AS slack")
    )
    candidates = (
        _generate_candidates(materialize(prefix_items, "members"), block_size)
        .groupBy(*_PAIR_COLUMNS)
        .agg(*aliased_columns(together="count(*)", slack="min(slack)"))
        .filter(f"together + slack >= {min_support:d}")
    )
    candidates = _with_item_details(
        materialize(candidates.drop("slack"), "candidates"), items
    )
    agg_exprs = aliased_columns(
        together="sum(together)", support_a="max(support_a)", support_b="max(support_b)"
    )
    return (
        union_all([candidates, _deferred_cooccurrences(candidates, basket_items)])
        .groupBy(*_PAIR_COLUMNS)
        .agg(*agg_exprs)
        .filter(f"together >= {min_support:d}")
    )


def _frequent_items(with_basket_size: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent ``item`` with its ``support`` and its ``deferred`` large baskets."""
    rank_expr = (
        "row_number() OVER (PARTITION BY item ORDER BY size DESC, basket) AS place"
    )
    deferred = (
        with_basket_size.filter("size IS NOT NULL")
        .selectExpr("item", "basket", rank_expr)
        .filter(f"place < {min_support:d}")
        .groupBy("item")
        .agg(*aliased_columns(deferred="collect_list(basket)"))
    )
    return (
        with_basket_size.groupBy("item")
        .agg(*aliased_columns(support="count(*)"))
        .filter(f"support >= {min_support:d}")
        .join(deferred, "item", "left")
        .selectExpr("item", "support", "coalesce(deferred, array()) AS deferred")
    )


def _generate_candidates(prefix_items: DataFrame, block_size: int) -> DataFrame:
    """Return one row per candidate pair and shared non-deferred basket.

    ``slack`` is an upper bound on the support that deferred baskets can add.
    """
    block_counts = (
        prefix_items.groupBy("basket")
        .agg(*aliased_columns(blocks=f"ceil(count(*) / {block_size:d})"))
        .filter("blocks > 1")
    )
    with_block_counts = lookup(prefix_items, block_counts, "basket", spread_by="item")

    def group_into_blocks(df: DataFrame) -> DataFrame:
        block_key = aliased_columns(block="pmod(xxhash64(item), coalesce(blocks, 1))")
        agg_exprs = aliased_columns(held="collect_list(struct(item, slack))")
        return df.groupBy("basket", "blocks", *block_key).agg(*agg_exprs)

    split_baskets = group_into_blocks(with_block_counts.filter("blocks IS NOT NULL"))
    other_blocks_expr = (
        "explode(array_remove(sequence(0L, blocks - 1), block)) AS other"
    )
    block_pair_key = ["basket", "lower_block", "upper_block"]
    across_blocks = (
        split_baskets.selectExpr("basket", "block", "held", other_blocks_expr)
        .selectExpr(
            "*",
            "least(block, other) AS lower_block",
            "greatest(block, other) AS upper_block",
        )
        .repartition(get_shuffle_partitions(prefix_items.sparkSession), *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(*aliased_columns(sides="collect_list(held)"))
        .filter("size(sides) = 2")
        .selectExpr("explode(sides[0]) AS one", "sides[1] AS partners")
    )
    within_blocks = (
        group_into_blocks(with_block_counts)
        .selectExpr("held", "posexplode(held) AS (place, one)")
        .selectExpr("one", "slice(held, 1, place) AS partners")
    )
    return (
        within_blocks.union(across_blocks)
        .selectExpr("one", "explode(partners) AS two")
        .selectExpr(
            "least(one.item, two.item) AS item_a",
            "greatest(one.item, two.item) AS item_b",
            "least(one.slack, two.slack) AS slack",
        )
    )


def _with_item_details(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Join both items' columns to each candidate pair, suffixed with ``_a`` and ``_b``."""
    items_a = items.toDF(*(f"{column}_a" for column in items.columns))
    items_b = items.toDF(*(f"{column}_b" for column in items.columns))
    with_item_a = lookup(candidates, items_a, "item_a", "inner", spread_by="item_b")
    return lookup(
        with_item_a,
        items_b,
        "item_b",
        "inner",
        spread_by="item_a",
        keys_from=candidates,
    )


def _deferred_cooccurrences(
    candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either item deferred."""
    probes = candidates.selectExpr(
        *_PAIR_COLUMNS,
        "deferred_a",
        "explode(array_union(deferred_a, deferred_b)) AS basket",
    ).selectExpr(
        *_PAIR_COLUMNS,
        "basket",
        "IF(array_contains(deferred_a, basket), item_b, item_a) AS item",
        "xxhash64(item_a, item_b) AS pair",
    )
    matches = lookup(probes, basket_items, ["basket", "item"], "semi", spread_by="pair")
    return matches.selectExpr(*_PAIR_COLUMNS, "1L AS together")
