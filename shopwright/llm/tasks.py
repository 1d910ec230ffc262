"""Helpers for running this package's Python code in Spark tasks, on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

import shopwright
from shopwright.llm.arrays import slices_by_size
from shopwright.runtime import scratch_path
from shopwright.sources.folder import Folder

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]
TextFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 << 20

_ship_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, so they don't need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(shopwright.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        # Use a unique name: all tasks fail once an application has two different files of one name.
        folder = Folder(spark, scratch_path(spark, "library"))
        archive_name = f"{uuid4().hex}.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / archive_name).uri)
        _shipped_contexts.add(spark.sparkContext)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(
    arrays: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into slices of at most ``max_bytes``. A longer text gets its own slice."""
    for texts in arrays:
        for span in slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
            yield texts[span]


def iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Group items into batches of at most ``max_size`` in total. A larger item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + get_size(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += get_size(item)
    if batch:
        yield batch


def map_texts(
    text: Column | str,
    func_factory: Callable[[], TextFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to whole texts as an Arrow UDF. ``func_factory`` builds it once per task."""
    ship_library(SparkSession.active())

    def process_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func_factory(), text_slices(arrays, slice_bytes))
        _release_memory()

    return arrow_udf(process_texts, return_type)(sanitize_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library to the executors first."""
    ship_library(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which an idle worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
