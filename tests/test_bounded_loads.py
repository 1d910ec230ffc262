"""Tests that batch loads keep task sizes bounded as the feed grows. All feeds are synthetic."""

from __future__ import annotations

from random import Random
from unittest.mock import patch

from shopwright.plans.loading import batches, load_batches, load_batches_twice
from shopwright.runtime import materialize
from shopwright.sources.feed import RECORD_TYPES
from tests.support import (
    as_if_large,
    to_multiset,
    make_feed_record,
    limit_rows_per_task,
    collect_stage_metrics,
    read_stored_table,
)


def make_customer_record(record_id: int, **fields: str) -> dict:
    return make_feed_record(
        record_id,
        record_id,
        "tb_cliente",
        nome="N",
        email=f"{record_id}@shop.example",
        **fields,
    )


def shuffled_rows_per_task(spark, source: str, target) -> dict[str, float]:
    """Load the feed; return mean shuffle rows per task in each intermediate table's peak stage."""
    rows_per_task = {}

    def materialize_with_metrics(df, purpose: str, *args):
        results = []
        stages = collect_stage_metrics(
            spark, lambda: results.append(materialize(df, purpose, *args))
        )
        rows_per_task[purpose] = max(
            s.shuffleReadRecords() / s.numTasks() for s in stages
        )
        return results[0]

    with as_if_large(spark), patch.object(
        batches, "materialize", materialize_with_metrics
    ):
        load_batches(spark, source, target)
    return rows_per_task


def test_validation_and_routing_partitions_scale_with_record_count(spark, shop, target):
    reviews = [
        make_feed_record(
            n, n, "avaliacao_produto", email="a@shop.example", sku="A", nota="5"
        )
        for n in range(2000)
    ]
    source = shop(
        tb_cliente=[{"id_cliente": 1, "email": "a@shop.example"}],
        produto=[{"id_produto": 1, "sku": "A"}],
        carga_bruta=reviews,
    )
    with limit_rows_per_task(200):
        rows_per_task = shuffled_rows_per_task(spark, source, target)
    assert read_stored_table(spark, target, "avaliacao_produto").count() == 2000
    assert rows_per_task["verdicts"] <= 400
    assert rows_per_task["routed"] <= 400


def test_routing_partitions_scale_with_record_size(spark, shop, target):
    feed = [
        make_customer_record(n, note=Random(n).randbytes(1000).hex())
        for n in range(200)
    ]
    with limit_rows_per_task(400):
        rows_per_task = shuffled_rows_per_task(spark, shop(carga_bruta=feed), target)
    assert read_stored_table(spark, target, "tb_cliente").count() == 200
    assert rows_per_task["routed"] <= 30


def test_records_are_deduplicated_with_small_partitions(spark, shop, target):
    source = shop(carga_bruta=[make_customer_record(max(n, 300)) for n in range(400)])
    with as_if_large(spark), limit_rows_per_task(100):
        report = load_batches(spark, source, target)
    assert to_multiset(report) == to_multiset(
        (n, 1, 0, True, 1) for n in range(300, 400)
    )


def test_partition_size_does_not_change_loaded_rows(spark, messy, tmp_path):
    def load_and_collect(folder) -> list:
        report = to_multiset(load_batches_twice(spark, messy, folder))
        return [
            report,
            *(
                to_multiset(read_stored_table(spark, folder, table))
                for table in RECORD_TYPES
            ),
        ]

    expected = load_and_collect(tmp_path / "whole")
    with limit_rows_per_task(
        read_stored_table(spark, messy, "carga_bruta").count() // 4
    ):
        assert load_and_collect(tmp_path / "small") == expected
