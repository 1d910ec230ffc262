"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from shopwright.operators import skew
from shopwright.operators.ordering import with_row_numbers
from shopwright.plans import analytics, facts, loading, migration, reports
from shopwright.sources.shop import open_shop
from tests.support import (
    as_if_large,
    to_multiset,
    executed_plan,
    settings,
    read_stored_table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning column names of each hash shuffle in a physical plan."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return [re.findall(r"(\w+)#", columns) for columns in shuffles]


def test_monthly_revenue_shuffles_order_items_once_after_partial_aggregation(
    spark, sample
):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(reports.monthly_revenue(spark, sample))
    assert sorted(shuffle_keys(plan)) == [["month"], ["pedido_id"], ["pedido_id"]]
    assert re.search(r"keys=\[pedido_id#\w+\], functions=\[partial_sum", plan)


def test_distinct_order_count_reuses_join_partitioning(spark, sample):
    # This threshold is high enough to broadcast categories, but not orders or products.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        keys = shuffle_keys(executed_plan(reports.category_revenue(spark, sample)))
    assert [columns for columns in keys if "pedido_id" in columns] == [
        ["pedido_id"]
    ] * 2


def test_sales_summary_scans_and_joins_order_items_once(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        plan = executed_plan(facts.sales_summary(open_shop(spark, sample)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*preco_unitario", plan)) == 1
    assert [keys for keys in shuffle_keys(plan) if "pedido_id" in keys] == [
        ["pedido_id"]
    ] * 2


@pytest.mark.parametrize("kind", ["messy", "empty"])
def test_reports_from_sales_summary_match_standalone_reports(
    spark, request, target, kind
):
    source = request.getfixturevalue(kind)
    with as_if_large(spark):
        reports.publish_reports(spark, source, target)
    for name in ("monthly_revenue", "category_revenue", "top_products", "abc_curve"):
        published_df = read_stored_table(spark, target, name)
        standalone_df = getattr(reports, name)(spark, source)
        assert (published_df.dtypes, to_multiset(published_df)) == (
            standalone_df.dtypes,
            to_multiset(standalone_df),
        )


def test_supplier_margin_avoids_expand_and_extra_order_shuffle(spark, sample):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(analytics.supplier_margin(spark, sample))
    assert "Expand" not in plan
    assert [keys for keys in shuffle_keys(plan) if "pedido_id" in keys] == [
        ["pedido_id"]
    ] * 2


def test_row_numbering_does_not_reshuffle_range_partitions(spark):
    with as_if_large(spark):
        assert not shuffle_keys(
            executed_plan(with_row_numbers(spark.range(100), "id", "number"))
        )


def test_best_sellers_use_partial_window_group_limit(spark, sample):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(analytics.category_best_sellers(spark, sample))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_abc_curve_uses_per_range_windows_instead_of_global_window(spark, sample):
    plan = executed_plan(reports.abc_curve(spark, sample))
    assert set(re.findall(r"windowspecdefinition\((\w+)#", plan)) == {"_range"}


@pytest.mark.parametrize(
    "job", [reports.publish_reports, loading.load_batches, migration.migrate_model]
)
def test_job_detects_hot_keys_once_per_table_and_key(spark, messy, job):
    with as_if_large(spark), patch.object(
        skew, "hot_keys", wraps=skew.hot_keys
    ) as hot_keys_spy:
        job(spark, messy)
    plan_hashes = [
        df.select(*keys).semanticHash() for (df, keys), _ in hot_keys_spy.call_args_list
    ]
    assert plan_hashes and len(plan_hashes) == len(set(plan_hashes))
