"""Spark runtime utilities: shared scratch space, inline tables and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwright.schema.spec import Model, Table

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopwright-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/shopwright-{sc.applicationId}/{purpose}-{uuid4().hex}"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialize(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back.

    This truncates lineage in a way that survives executor loss. The Parquet copy also provides
    accurate size statistics for join planning and enables column pruning downstream. It is
    deleted when the application exits.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path, partitionBy=list(partition_by))
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of constants or metadata that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    keys: Iterable[Key],
    action: Callable[[Key], Result],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run unrelated zero-argument actions concurrently using :func:`map_concurrently`."""
    return list(map_concurrently(spark, actions, lambda action: action()).values())


def run_in_dependency_order(
    spark: SparkSession,
    model: Model,
    action: Callable[[Table, Mapping[str, Result]], Result],
) -> dict[str, Result]:
    """Run an action for each table as soon as its parents complete, passing in their results."""
    futures: dict[str, Future] = {}

    def run_after_parents(table: Table) -> Result:
        return action(
            table, {parent: futures[parent].result() for parent in table.parents}
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        for table in model.parents_first():
            futures[table.name] = pool.submit(
                inheritable_thread_target(spark)(run_after_parents), table
            )
    return {name: future.result() for name, future in futures.items()}
