"""Read the shop's tables with declared or inferred schemas."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable, Iterator, Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from shopwright.runtime import inline_table, map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES, LEGACY, OPTIONAL_TABLES, RAW_FEED
from shopwright.schema.spec import Model, Table
from shopwright.sources.folder import Folder, Location, read_footer_columns

log = logging.getLogger(__name__)

Shop = Mapping[str, DataFrame]
Source = Location | Shop

DECLARED_TABLES = {**LEGACY, RAW_FEED.name: RAW_FEED}


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


class _LazyTables(Shop):
    """Opens each table on first use and memoizes it, so all readers see the same files."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(DECLARED_TABLES[name]))
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        if name not in OPTIONAL_TABLES:
            return name in DECLARED_TABLES
        if isinstance(self._source, Mapping):
            return name in self._source
        return Folder(self._spark, os.fspath(self._source)).table(name).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in DECLARED_TABLES if name in self)

    def __len__(self) -> int:
        return sum(name in self for name in DECLARED_TABLES)

    def _open(self, table: Table) -> DataFrame:
        if table.rows:
            return inline_table(self._spark, table.rows, table.schema)
        if isinstance(self._source, Mapping):
            return self._source[table.name]
        return _read_declared(Folder(self._spark, os.fspath(self._source)), table)


def _read_declared(folder: Folder, table: Table) -> DataFrame:
    """Read with the declared schema. Raise on missing columns, which Spark would fill with nulls."""
    df = folder.read(table.name, table.schema)
    actual_columns = {
        name.lower() for name in read_footer_columns(df) or table.column_names
    }
    if missing_columns := [
        name for name in table.column_names if name not in actual_columns
    ]:
        raise SchemaMismatch(
            f"{table.name} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return the data and lookup tables by legacy name, from a folder or a DataFrame mapping."""
    return source if isinstance(source, _LazyTables) else _LazyTables(spark, source)


def restrict_model_to_export(model: Model, shop: Shop) -> Model:
    """Return the model without optional tables missing from the shop, or foreign keys to them."""
    return model.without(*(name for name in OPTIONAL_TABLES if name not in shop))


def open_with_inferred_schemas(
    spark: SparkSession, source: Source, table_names: Iterable[str] = EXPORTED_TABLES
) -> dict[str, DataFrame]:
    """Open the given tables with schemas inferred from their files."""
    if isinstance(source, Mapping):
        return {name: source[name] for name in table_names}
    return map_concurrently(spark, table_names, Folder(spark, os.fspath(source)).read)


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    """Return the names of all tables in the source."""
    if isinstance(source, Mapping):
        return list(source)
    return Folder(spark, os.fspath(source)).table_names()


def open_matching_tables(
    spark: SparkSession, source: Source, patterns: Iterable[str]
) -> dict[str, DataFrame]:
    """Open the tables whose names match any glob pattern, such as ``*``, and log those skipped."""
    available, selected = list_tables(spark, source), {}
    for pattern in patterns:
        if not (matching := [name for name in available if fnmatchcase(name, pattern)]):
            raise FileNotFoundError(f"the source has no table {pattern}")
        selected |= dict.fromkeys(matching)
    if skipped := [name for name in available if name not in selected]:
        log.warning("tables that are not examined: %s", ", ".join(skipped))
    return open_with_inferred_schemas(spark, source, selected)


def validate_schemas(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> None:
    """Raise if a declared column is missing or has the wrong type.

    Reading with a declared schema would hide this: Spark fills a missing column with nulls.
    """
    errors = []
    for name, df in open_with_inferred_schemas(spark, source, table_names).items():
        actual_types = dict(df.dtypes)
        for column in DECLARED_TABLES[name].columns:
            actual_type = actual_types.get(column.name, "missing")
            if actual_type != column.type:
                errors.append(
                    f"{name}.{column.name} should be {column.type} but is {actual_type}"
                )
    if errors:
        raise SchemaMismatch("; ".join(errors))


def open_stream(
    spark: SparkSession,
    source: Location,
    name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Open a table as a streaming file source with its declared schema."""
    folder = Folder(spark, os.fspath(source))
    if folder.table(name).exists():
        _read_declared(folder, DECLARED_TABLES[name])
    reader = spark.readStream.schema(DECLARED_TABLES[name].schema)
    # Don't skip files whose modification time is much older than the latest file's.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Use a glob so the path can be either a single file or a folder that receives new files.
    return reader.parquet(folder.table(f"{{{name}}}").path)
