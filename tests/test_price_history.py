"""Test range-partitioned timelines against plain Python and prices against hand-computed values."""

from __future__ import annotations

import re
from datetime import datetime
from random import Random

import pytest

from shopwright.operators.timelines import Timelines
from shopwright.plans import audits
from shopwright.runtime import inline_table
from tests.support import (
    to_multiset,
    executed_plan,
    collect_rows,
    settings,
    read_stored_table,
    table,
)

SCHEMA = "key int, time int, id int, value int"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed events: most share one key, and many of those share one timestamp."""
    rng = Random(3)
    keys = [0] * 12 + [-1, 1, 2, 3]
    times = [*range(30), *[7] * 15]
    return sorted(
        (rng.choice(keys), rng.choice(times), n, rng.randrange(9)) for n in range(300)
    )


@pytest.mark.parametrize("partitions", [3, 70])
def test_lag_lead_and_as_of_join_work_across_range_boundaries(
    spark, events, partitions
):
    def get_value_at(index: int, key: int) -> int | None:
        return (
            events[index][3]
            if 0 <= index < len(events) and events[index][0] == key
            else None
        )

    versions = [
        (0, 2, "a"),
        (0, 7, None),
        (0, 8, "c"),
        (0, 99, "d"),
        (1, -5, "e"),
        (8, 0, "f"),
    ]
    expected = [
        (key, time, *rest, get_value_at(index - 1, key), get_value_at(index + 2, key))
        + (
            next(
                (name for k, t, name in reversed(versions) if k == key and t <= time),
                None,
            ),
        )
        for index, (key, time, *rest) in enumerate(events)
    ]
    events_df = inline_table(spark, Random(0).sample(events, len(events)), SCHEMA)
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        timelines = Timelines(events_df, "key", "time", "id")
    lag_lead_df = timelines.with_neighbours(events_df, "value", before=-1, ahead=2)
    result_df = timelines.as_of(
        lag_lead_df, inline_table(spark, versions, "key int, time int, name string")
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_hot_key_is_split_into_small_window_partitions(spark, events):
    events_df = inline_table(spark, events, SCHEMA)
    ranged_df = Timelines(events_df, "key", "time", "id")._ranged(events_df)
    assert (
        max(to_multiset(ranged_df.select("key", "_range")).values()) < len(events) / 10
    )
    assert not re.search("Exchange|Join", executed_plan(ranged_df))


def test_price_change_requires_three_consecutive_sales(spark, shop, target):
    def make_timestamp(day: int | None) -> datetime | None:
        return day and datetime(2024, 3, day, 2, 30)

    sales = [(1, 9), (1, 9), (2, 7), *[(2, 5)] * 3, (3, 4), *[(4, 5)] * 3]
    sales += [*[(10, 6)] * 3, (10, -1), (11, -1), (12, -1), (None, 8), (31, 8)]
    source = shop(
        pedido=table(
            "id_pedido dt_pedido",
            (0, None),
            *((n, make_timestamp(n)) for n in range(1, 13)),
        ),
        item_pedido=table(
            "id_item pedido_id preco_unitario quantidade",
            *(
                (n, order_id or 0, price, 2)
                for n, (order_id, price) in enumerate(sales)
            ),
        ),
    )
    result_df = audits.rebuild_price_history(spark, source, target).orderBy("item_id")
    assert collect_rows(result_df, "prevailing_price", "revenue_gap") == [
        *[(None, None)] * 2,
        *[(5, -4), (5, 0), (5, 0), (5, 0), (5, 2), (5, 0), (5, 0), (5, 0)],
        *[(-1, -14)] * 3,
        *[(-1, 0)] * 3,
    ]
    history_df = read_stored_table(spark, target, "price_history").orderBy(
        "first_item_id"
    )
    assert collect_rows(history_df, "price", "valid_from", "valid_to") == [
        (5, make_timestamp(2), make_timestamp(10)),
        (6, make_timestamp(10), make_timestamp(10)),
        (-1, make_timestamp(10), None),
    ]
