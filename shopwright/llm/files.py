"""Helpers for reading and writing binary files in shared storage from Spark tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shopwright.runtime import resolve_path, scratch_path
from shopwright.sources.folder import Folder, Location

_WRITE_BUFFER_BYTES = 1 << 20


def create_output_folder(
    spark: SparkSession, target: Location | None, purpose: str
) -> Folder:
    """Create ``target``, which must be new or empty, or a scratch folder if it is ``None``."""
    folder = Folder(
        spark, scratch_path(spark, purpose) if target is None else os.fspath(target)
    )
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder for sharing files between tasks. It is deleted when the application exits."""
    folder = create_output_folder(spark, None, purpose)
    file_system, path = resolve_path(spark, folder.uri)
    file_system.deleteOnExit(path)
    return folder


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` on success.

    A failed task leaves a hidden temporary file that readers ignore, and a retry writes a new one.
    """
    file_system, path = _resolve(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _WRITE_BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
