"""Tests that task and shuffle sizes stay bounded as tables grow. All data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

from shopwright.operators import dependencies, references
from shopwright.operators.overlaps import compute_overlaps
from shopwright.operators.skew import lookup
from shopwright.operators.stacking import ColumnSet
from shopwright.plans import analytics, facts, migration, reports, storage
from shopwright.sources.shop import open_shop
from tests.support import (
    as_if_large,
    to_multiset,
    limit_rows_per_task,
    collect_stage_metrics,
)


def run_in_small_tasks(spark, job, source: str, rows_per_task: int) -> list:
    """Run the job with ``rows_per_task``, assert its result is unchanged, return stage metrics."""
    expected = to_multiset(job(spark, source))
    results = []
    with limit_rows_per_task(rows_per_task):
        stages = collect_stage_metrics(
            spark, lambda: results.append(to_multiset(job(spark, source)))
        )
    assert results == [expected]
    return stages


def assert_lines_are_distributed(spark, job, source: str) -> None:
    line_count = open_shop(spark, source)["item_pedido"].count()
    stages = run_in_small_tasks(spark, job, source, line_count // 40)
    assert any(
        s.numTasks() >= 40 and s.shuffleReadRecords() > line_count / 3 for s in stages
    )


def test_lookup_with_explicit_partition_count_matches_plain_join(spark):
    df = spark.range(600).selectExpr(
        "id", "IF(id % 3 = 0, 1, nullif(id % 90, 7)) AS key"
    )
    lookup_df = spark.range(80).selectExpr("id AS key", "string(id) AS name")
    with as_if_large(spark):
        joined = lookup(df, lookup_df, "key", spread_by="id", partitions=13)
        assert to_multiset(joined) == to_multiset(df.join(lookup_df, "key", "left"))
        assert joined.rdd.getNumPartitions() == 13


def test_report_comparison_partitions_scale_with_line_count(spark, messy):
    assert_lines_are_distributed(
        spark, migration.compare_reports_after_migration, messy
    )


def test_report_publishing_partitions_scale_with_line_count(spark, messy):
    with as_if_large(spark):
        assert_lines_are_distributed(spark, reports.publish_reports, messy)


def test_supplier_margin_partitions_scale_with_line_count(spark, messy):
    assert_lines_are_distributed(spark, analytics.supplier_margin, messy)


def test_legacy_store_sales_partitions_scale_with_line_count(spark, messy, target):
    storage.create_legacy_store(spark, messy, target)
    assert_lines_are_distributed(
        spark,
        lambda spark, store: facts.sales_summary(open_shop(spark, store)),
        str(target),
    )


def test_category_revenue_partitions_scale_with_line_count(spark, messy):
    assert_lines_are_distributed(spark, reports.category_revenue, messy)


def test_subtree_orders_are_distributed_across_tasks_in_deep_hierarchy(spark, shop):
    source = shop(
        categoria=[{"cat_id": n, "cat_pai": n - 1 or None} for n in range(1, 21)],
        produto=[{"id_produto": 1, "categoria_id": 20}],
        pedido=[{"id_pedido": n} for n in range(100)],
        item_pedido=[{"id_item": n, "pedido_id": n} for n in range(100)],
    )
    stages = run_in_small_tasks(spark, analytics.category_subtree_revenue, source, 25)
    assert any(s.numTasks() >= 40 and s.shuffleReadRecords() >= 2000 for s in stages)


def test_spurious_inclusion_candidates_are_pruned_on_a_sample(spark):
    ids = spark.range(1000, numPartitions=2)
    tables = {
        "parent": ids.selectExpr("id AS x", "(id + 1) % 1000 AS y"),
        "child": ids.selectExpr("id AS a", "IF(id < 200, id, (id + 1) % 1000) AS b"),
    }
    measure = references.measure_references
    with patch.object(references, "measure_references", wraps=measure) as measure_spy:
        inclusions = list(references.find_inclusions(tables, ["parent"], 0.2))
    composite_reference = references.Reference(
        "child", "parent", (("a", "x"), ("b", "y"))
    )
    assert inclusions[4:] == [(composite_reference, 1000, 200, True)]
    assert measure_spy.call_args.args[1] == [composite_reference]


def test_overlaps_shuffle_values_once_and_preaggregate_hot_keys(spark):
    ids = spark.range(6000, numPartitions=2)
    tables = {"old": ids.selectExpr("greatest(id, 3000) AS n"), "new": ids.toDF("n")}
    old = ColumnSet.filled("old", "n")
    new = ColumnSet.filled("new", "n")
    overlaps = {}
    with limit_rows_per_task(4000):
        stages = collect_stage_metrics(
            spark,
            lambda: overlaps.update(compute_overlaps(tables, [(old, new), (new, old)])),
        )
    assert overlaps == {(old, new): (3000, 6000, 3000), (new, old): (3000, 3000, 3000)}
    assert any(s.shuffleWriteRecords() == 8998 for s in stages)
    assert not any(
        s.shuffleReadRecords() and s.shuffleWriteRecords() > 3000 for s in stages
    )


def test_determinant_partitions_scale_with_row_count(spark):
    ids = spark.range(8000, numPartitions=2)
    df = ids.selectExpr("greatest(id div 2, 999) AS a", "id % 3 AS b")
    dependency = dependencies.Dependency("t", ("a",), "b")
    results = []
    with limit_rows_per_task(100):
        stats_df = dependencies.measure_dependencies({"t": df}, [dependency])
        stages = collect_stage_metrics(
            spark, lambda: results.extend(stats_df.collect())
        )
    assert results == [("t", "a", "b", 8000, 3001, 3001, 4333)]
    assert any(s.numTasks() >= 40 and s.shuffleReadRecords() >= 6000 for s in stages)
    assert all(s.shuffleWriteRecords() <= 6000 for s in stages)


def test_candidates_with_nearly_unique_determinants_are_pruned_on_a_sample(spark):
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "id % 38000 AS moment", "id % 7 AS chance", "IF(id < 40, -1, id % 5) AS decided"
    )
    measure = dependencies.measure_dependencies
    with patch.object(
        dependencies, "measure_dependencies", wraps=measure
    ) as measure_spy:
        result = dependencies.find_approximate_dependencies({"t": df}, 0.02)
    assert result.select("dependent", "rows_to_fix").collect() == [("decided", 40)]
    assert measure_spy.call_args.args[1] == [
        dependencies.Dependency("t", ("moment",), "decided")
    ]


def test_hot_key_salting_uses_explicit_partition_count_over_session_default(spark):
    lines = spark.range(12_000).selectExpr("id", "IF(id % 16 = 0, -1, id) AS product")
    products = spark.range(-1, 12_000).toDF("product")
    with as_if_large(spark):
        joined = lookup(
            lines, products, "product", "inner", spread_by="id", partitions=60
        )
        partition_sizes = to_multiset(joined.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 12_000
    assert max(partition_sizes.values()) < 2 * 12_000 / 60
