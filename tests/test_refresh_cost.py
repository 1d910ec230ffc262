"""Test that a refresh avoids unnecessary writes and shuffles. All rows are synthetic."""

from __future__ import annotations

from shopwright.operators.differences import find_changed_keys
from shopwright.plans.migration.migrate import split_by_outcome
from shopwright.plans.migration.triage import REJECTED, WRITTEN
from shopwright.schema.normalized import STRICT
from shopwright.sources.shop import open_shop
from tests.support import as_if_large, to_multiset, collect_stage_metrics


def test_change_detection_batches_sequential_ids_to_reduce_shuffle_records(spark):
    old_df = spark.range(8000, numPartitions=2).selectExpr("id", "id % 7 AS n")
    new_df = old_df.filter("id != 9").selectExpr("id", "IF(id = 4000, -1, n) AS n")
    changed_keys = []
    stages = collect_stage_metrics(
        spark,
        lambda: changed_keys.extend(
            find_changed_keys(old_df, new_df, ["id"]).collect()
        ),
    )
    assert sorted(changed_keys) == [(9,), (4000,)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 2000


def test_change_detection_handles_null_duplicate_extreme_ids_and_swapped_values(spark):
    unchanged_rows = [(3, "a"), (3, "b"), (-2, None), (2**63 - 2, "a")]
    old_rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (4, "a"),
        (5, "b"),
        (-(2**63), "a"),
    ]
    new_rows = [
        (None, "b"),
        (1, "b"),
        (1, "b"),
        (2, "a"),
        (2, "a"),
        (4, "b"),
        (5, "a"),
        (-1, None),
    ]
    snapshots = (
        unchanged_rows + old_rows,
        [*new_rows, (2**63 - 1, "a"), *reversed(unchanged_rows)],
    )
    dfs = [spark.createDataFrame(rows, "id bigint, text string") for rows in snapshots]
    expected = (None, 1, 2, 4, 5, -1, -(2**63), 2**63 - 1)
    assert to_multiset(find_changed_keys(*dfs, ["id"])) == to_multiset(
        (key,) for key in expected
    )


def test_split_by_outcome_materializes_only_shuffled_input(spark, messy):
    table, dfs_by_outcome = STRICT["item_pedido"], {}
    source_df = open_shop(spark, messy)[table.name]
    outcome_expr = f"IF(id_item % 9 = 0, '{REJECTED}', '{WRITTEN}') AS outcome"
    triaged_df = source_df.selectExpr("*", "array('') AS reasons", outcome_expr)
    with as_if_large(spark):
        assert not collect_stage_metrics(
            spark,
            lambda: dfs_by_outcome.update(
                split_by_outcome(table, triaged_df, source_df)
            ),
        )
        shuffled_df = triaged_df.repartition(table.id)
        stages = collect_stage_metrics(
            spark, lambda: split_by_outcome(table, shuffled_df, source_df)
        )
    assert sum(df.count() for df in dfs_by_outcome.values()) == source_df.count()
    assert sum(stage.outputRecords() for stage in stages) == source_df.count()
