"""A folder of Parquet tables on any file system that Spark can access."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwright.functions.sql import quote
from shopwright.runtime import resolve_path, scratch_path

log = logging.getLogger(__name__)

Location = str | os.PathLike

_OWNER_MARKER = "_SHOPWRIGHT"
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Folder:
    """Stores each table as ``<name>.parquet``, so one job's output can be another's source."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def table(self, name: str) -> Folder:
        """Return the location of the table's files."""
        return self / f"{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return (self.table(name) / _SUCCESS_MARKER).exists()

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table(name).path)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the written files."""
        self.table(name).fill(df, partition_by, **options)
        return self.read(name, df.schema).select(*map(quote, df.columns))

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but coalesce to one file. For tables that don't grow with the data."""
        return self.write(name, df.coalesce(1))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to the table.

        Hadoop commits all completed task output under the job's attempt ID, including output left
        by a killed append. A random attempt ID keeps that stale output out of this commit.
        """
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", 1 + randbelow(2**30)
        )
        writer.parquet(
            self.table(name).path, mode="append", partitionBy=list(partition_by)
        )

    def fill(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> None:
        """Write the DataFrame as Parquet directly to this folder, overwriting its contents."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.options(partitionOverwriteMode="static", **options)
        writer.parquet(self.path, mode="overwrite", partitionBy=list(partition_by))

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def table_names(self) -> list[str]:
        return [
            name.removesuffix(".parquet")
            for name in self.names()
            if name.endswith(".parquet")
        ]

    def read_text(self) -> str:
        """Read the small text file at this path."""
        file_system, path = self._resolve()
        if file_system.getScheme() == "file":
            # Bypass Hadoop's checksum, which goes stale when a local file is edited by hand.
            file_system = file_system.getRawFileSystem()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file or an empty marker file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def _resolve(self) -> tuple:
        return resolve_path(self.spark, self.path)


def read_footer_columns(df: DataFrame) -> list[str] | None:
    """Read column names from the first file's footer without a Spark job; None if no files exist."""
    if not (files := df._jdf.inputFiles()):
        return None
    spark = df.sparkSession
    jvm_class = partial(getattr, spark._jvm)
    path = jvm_class("org.apache.hadoop.fs.Path")(jvm_class("java.net.URI")(files[0]))
    reader = jvm_class("org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    schema = footer.getFileMetaData().getSchema().toString()
    return re.findall(r"^  \w+ \S+ ([^\s;]+)", schema, re.MULTILINE)


def prepare_output_folder(
    spark: SparkSession, target: Location | None, job_name: str, source: object
) -> Folder:
    """Prepare and return a job's output folder: ``target``, or a new folder in scratch space.

    Jobs overwrite their own tables on rerun. To avoid overwriting unrelated data, the target must
    be new, empty or marked as this job's output, and must not be the source.
    """
    folder = Folder(
        spark, scratch_path(spark, job_name) if target is None else os.fspath(target)
    )
    if (
        isinstance(source, Location)
        and Folder(spark, os.fspath(source)).uri == folder.uri
    ):
        raise ValueError(f"{job_name} cannot write into its own source {folder.path}")
    entries = folder.names()
    owner_marker = f"{_OWNER_MARKER}.{job_name}"
    if owner_marker not in entries:
        if entries:
            raise FileExistsError(
                f"{folder.path} already holds something other than {job_name}"
            )
        folder.write_text(owner_marker)
    log.info("%s writes to %s", job_name, folder.path)
    return folder
