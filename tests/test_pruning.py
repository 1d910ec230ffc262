"""Test that pruning filters have no false negatives and few false positives."""

from __future__ import annotations

from random import Random

import pytest

from shopwright.operators.frames import union_all
from shopwright.operators.pruning import build_range_predicates, apply_bloom_filter
from shopwright.runtime import inline_table
from shopwright.sources.folder import Folder
from shopwright.sources.upsert_table import UpsertTable
from tests.support import to_multiset, count_input_rows


@pytest.mark.parametrize(
    ("value", "count", "most"),
    [
        ("id", 0, 0),
        ("IF(id = 0, NULL, 70000 + id)", 1000, 1000),
        ("IF(id = 0, -9223372036854775808, 70000 + id)", 1000, 1000),
        ("id * id * 1000", 20_000, 100_000),
    ],
)
def test_range_predicates_cover_all_keys_and_skip_gaps(spark, value, count, most):
    keys_df = spark.range(count).selectExpr(f"{value} AS id")
    predicates = build_range_predicates(keys_df, "id")
    assert union_all(map(keys_df.where, predicates)).count() == count
    assert union_all(map(spark.range(100_000).where, predicates)).count() <= most


def test_sparse_key_lookup_scans_under_ten_percent_of_state_table(spark, target):
    state = UpsertTable(Folder(spark, str(target)), "id long, rating long", ("id",))
    state.upsert(0, spark.range(1_500_000).selectExpr("id", "id % 5 AS rating"))
    keys = Random(0).sample(range(1_500_000), 1000)
    result_df = state.read(0, inline_table(spark, zip(keys), "id long"))
    assert count_input_rows(spark, result_df.collect) < 150_000
    assert to_multiset(result_df) == to_multiset((key, key % 5) for key in keys)


def test_bloom_filter_keeps_all_keys_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "string(id % 7) AS name")
    filtered_df = apply_bloom_filter(df, df.filter("id % 10 = 0"))
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.filter("id % 10 = 0").count()
        == 20_000
        <= filtered_df.count()
        < 20_100
    )
