"""Test that inclusion dependency discovery avoids extra table scans. All data is synthetic."""

from __future__ import annotations

from shopwright.operators.overlaps import compute_overlaps
from shopwright.operators.references import with_sample
from shopwright.operators.stacking import ColumnSet
from shopwright.plans import discovery
from shopwright.runtime import inline_table
from tests.support import (
    to_multiset,
    count_input_rows,
    limit_rows_per_task,
    collect_stage_metrics,
    read_stored_table,
)


def test_tables_are_scanned_once_for_sampling_and_once_per_pass(spark, target):
    ids_df = spark.range(20_000, numPartitions=2)
    tables = {
        "parent": ids_df.selectExpr("id AS x", "id + 50000 AS y"),
        "child": ids_df.selectExpr("id div 2 AS a", "id div 2 + 50000 AS b"),
    }
    inclusions = []

    def run_discovery() -> None:
        inclusions.extend(
            discovery.discover_inclusions(spark, tables, target, ["*"]).collect()
        )

    with limit_rows_per_task(20_000):
        rows_read = count_input_rows(spark, run_discovery)
    assert inclusions == [("child", "a,b", "parent", "x,y", 20_000, 0)]
    assert read_stored_table(spark, target, "orphans").isEmpty()
    # Expect four scans: sampling, single columns, one hash range of the pairs, and all pairs.
    assert rows_read < 4.2 * 40_000


def test_shared_sample_sizes_partitions_and_detects_hot_key(spark):
    ids_df = spark.range(40_000, numPartitions=2)
    tables = {
        "old": ids_df.selectExpr("greatest(id, 20000) AS n"),
        "new": ids_df.toDF("n"),
    }
    old_column = ColumnSet.filled("old", "n")
    new_column = ColumnSet.filled("new", "n")
    overlaps = {}
    with limit_rows_per_task(1000):
        sampled_tables = with_sample(tables)
        stages = collect_stage_metrics(
            spark,
            lambda: overlaps.update(
                compute_overlaps(sampled_tables, [(old_column, new_column)])
            ),
        )
    assert overlaps == {(old_column, new_column): (20_000, 40_000, 20_000)}
    assert any(s.shuffleWriteRecords() == 59_998 for s in stages)
    assert any(s.numTasks() >= 40 and s.shuffleReadRecords() >= 59_998 for s in stages)


def test_discovery_handles_nulls_duplicates_and_edge_case_tables_regardless_of_sampling(
    spark, tmp_path
):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (2, "a"),
        (None, "a"),
        (1, None),
        (None, None),
    ]
    tables = {
        "child": inline_table(spark, child_rows, "`the id.` bigint, text string"),
        "parent": inline_table(
            spark, [(1, "a"), (2, "b"), (3, "b")], "id bigint, text string"
        ),
        "nulls": inline_table(spark, [(None, None)], "id bigint, text string"),
        "no keys": inline_table(spark, [(1.5,)], "price double"),
        "empty": inline_table(spark, [], "id bigint"),
    }
    expected_inclusion = "child", "the id.,text", "parent", "id,text"
    for rows_per_task in (2, 500_000):
        target = tmp_path / str(rows_per_task)
        with limit_rows_per_task(rows_per_task):
            inclusions_df = discovery.discover_inclusions(spark, tables, target, ["*"])
        assert to_multiset(inclusions_df) == to_multiset([(*expected_inclusion, 5, 1)])
        assert read_stored_table(spark, target, "orphans").collect() == [
            (*expected_inclusion, ["2", "a"], 1)
        ]
