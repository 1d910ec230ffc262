"""Test that numeric overlaps are exact and cheap for dense values. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from shopwright.operators.histograms import count_numeric_overlaps
from shopwright.operators.matching import match_tables
from shopwright.operators.stacking import ColumnSet
from shopwright.runtime import inline_table
from tests.support import limit_rows_per_task, collect_stage_metrics

OLD = ColumnSet.filled("old", "n")
NEW = ColumnSet.filled("new", "n")


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), -17, -16, -1, 0, 1, 15, 16, 2**63 - 1]),
        (
            "decimal(18,2)",
            [Decimal(n) / 100 for n in (1 - 10**18, -1, 0, 1, 100, 10**18 - 1)],
        ),
    ],
)
def test_histogram_overlap_equals_multiset_intersection_size(spark, kind, values):
    old_values = [
        value for index, value in enumerate(values) for _ in range(10 + 7 * index)
    ]
    new_values = values[1:] * 30
    tables = {
        name: inline_table(
            spark, [(value,) for value in (*column_values, None)], f"n {kind}"
        )
        for name, column_values in (("old", old_values), ("new", new_values))
    }
    with limit_rows_per_task(2):
        overlaps = count_numeric_overlaps(tables, [NEW], [OLD])
    assert overlaps == {(NEW, OLD): (Counter(old_values) & Counter(new_values)).total()}


def test_sequential_ids_are_matched_without_shuffling_every_row(spark):
    old_df, new_df = (
        spark.range(start, 16_000, numPartitions=2).toDF("n") for start in (0, 100)
    )
    matches = {}
    stages = collect_stage_metrics(
        spark, lambda: matches.update(match_tables({"new": new_df}, {"old": old_df}))
    )
    assert matches["new"].columns == [("n", "n", 15_900, 0)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000


def test_sparse_ids_fall_back_to_per_value_matching(spark):
    old_df, new_df = (
        spark.range(start, 500).selectExpr("xxhash64(id) AS n") for start in (0, 100)
    )
    assert count_numeric_overlaps({"old": old_df, "new": new_df}, [NEW], [OLD]) is None
    assert match_tables({"new": new_df}, {"old": old_df})["new"].columns == [
        ("n", "n", 400, 0)
    ]
