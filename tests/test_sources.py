from __future__ import annotations

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopwright.runtime import inline_table, materialize, map_concurrently, scratch_path
from shopwright.sources.folder import Folder, prepare_output_folder
from shopwright.sources.upsert_table import UpsertTable
from tests.support import to_multiset, collect_rows, stopped_at


def test_scratch_path_uses_configured_shared_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = "hdfs://example/shared/"
    assert scratch_path(mock_spark, "x").startswith("hdfs://example/shared/shopwright-")


def test_scratch_path_raises_on_cluster_without_shared_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "x")


def test_materialized_dataframe_is_read_from_files(spark):
    materialized_df = materialize(spark.range(5), "test")
    assert materialized_df.inputFiles()
    assert to_multiset(materialized_df) == to_multiset(spark.range(5))


def test_concurrent_actions_inherit_job_group_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "group")
    try:
        assert map_concurrently(
            spark, "ab", lambda _: sc.getLocalProperty("spark.jobGroup.id")
        ) == {
            "a": "group",
            "b": "group",
        }
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, [1, 0], lambda x: 1 / x)


def test_rejects_target_containing_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        prepare_output_folder(spark, tmp_path, "job", "elsewhere")
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_target_can_be_reused_but_must_differ_from_source(spark, target):
    prepare_output_folder(spark, target, "job", "elsewhere").write(
        "numbers", spark.range(3)
    )
    assert prepare_output_folder(spark, target, "job", "elsewhere").has("numbers")
    with pytest.raises(ValueError, match="own source"):
        prepare_output_folder(spark, target, "job", f"file:{target}/")


def test_rejects_target_owned_by_another_job(spark, target):
    prepare_output_folder(spark, target, "store", "elsewhere")
    with pytest.raises(FileExistsError):
        prepare_output_folder(spark, target, "purge", "elsewhere")


def test_append_does_not_commit_temporary_files_from_killed_append(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write("numbers", spark.range(1))
    stale_task_dir = (
        tmp_path / "numbers.parquet/_temporary/0/task_202501010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), stale_task_dir / "part-00000-killed.parquet")
    folder.append("numbers", spark.range(1, 2))
    assert sorted(collect_rows(folder.read("numbers"))) == [(0,), (1,)]


def test_upserts_match_dict_across_compactions_and_replayed_steps(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(Folder(spark, str(tmp_path)), schema, ("key",), fan_in=3)
    assert table.last_step() == -1
    assert table.read().isEmpty()
    rng, expected = Random(4), {}
    for step in range(14):
        changes = {key: step for key in rng.sample([None, *range(9)], 4)}
        for _ in range(2 if step % 3 == 0 else 1):
            table.upsert(step, inline_table(spark, changes.items(), schema))
        expected |= changes
        assert to_multiset(table.read()) == to_multiset(expected.items())
    scanned_steps = {int(Path(file).parent.stem) for file in table.read().inputFiles()}
    assert scanned_steps == {0, 9, 12, 13}
    keys_df = inline_table(spark, [(None,), (99,)], "key int")
    assert collect_rows(table.read(keys=keys_df)) == [(None, expected[None])]


def test_reads_ignore_incomplete_steps_and_compactions(spark, tmp_path):
    table = UpsertTable(Folder(spark, str(tmp_path)), "id long", ("id",), fan_in=2)
    table.upsert(0, spark.range(1))
    table.upsert(1, spark.range(1, 2))
    with stopped_at("write", "merged/00000002"):
        table.upsert(2, spark.range(2, 3))
    (tmp_path / "changes" / "00000003.parquet").mkdir()
    assert table.last_step() == 2
    assert to_multiset(table.read()) == to_multiset(spark.range(3))
