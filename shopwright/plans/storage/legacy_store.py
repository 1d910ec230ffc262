"""The legacy store: a typed, working copy of the export that batches are loaded into."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal
from shopwright.operators.frames import union_all
from shopwright.runtime import map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES, LEGACY
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.namespace import Namespace
from shopwright.sources.shop import (
    Source,
    restrict_model_to_export,
    open_shop,
    validate_schemas,
)

LOAD_LOG_TABLE = "loads"


def create_legacy_store(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Copy the export and the two code lists into typed tables in a namespace, with rows unchanged.

    Returns row, column and null counts computed from each stored table. A file with a missing or
    mistyped column fails the job before any table is written. A rerun overwrites the tables unless
    batches have since been loaded into them, in which case it only adds the missing tables.
    """
    model = restrict_model_to_export(LEGACY, open_shop(spark, source))
    validate_schemas(spark, source, (table.name for table in model.data_tables))
    output = prepare_output_folder(spark, target, "legacy-store", source)
    tables_to_copy = (
        _find_missing_tables(output, model)
        if (output / LOAD_LOG_TABLE).exists()
        else model
    )
    store = _populate_store(output, namespace, model, source, tables_to_copy)
    return union_all(_compute_table_stats(name, store.read(name)) for name in model)


def open_store(
    folder: Folder,
    source: Source,
    required_tables: Collection[str],
    namespace: str | None,
) -> Namespace:
    """Open the store in ``folder``, first copying any missing required tables from ``source``."""
    missing_tables = _find_missing_tables(folder, required_tables)
    validate_schemas(folder.spark, source, set(missing_tables) & set(EXPORTED_TABLES))
    return _populate_store(folder, namespace, required_tables, source, missing_tables)


def _find_missing_tables(folder: Folder, names: Collection[str]) -> list[str]:
    return [name for name in names if not folder.has(name)]


def _populate_store(
    folder: Folder,
    namespace: str | None,
    tables: Collection[str],
    source: Source,
    tables_to_copy: Collection[str],
) -> Namespace:
    shop = open_shop(folder.spark, source)
    store = Namespace.open(folder, LEGACY, "legacy", namespace)
    store.create_tables(tables)
    map_concurrently(
        folder.spark, tables_to_copy, lambda name: store.replace(name, shop[name])
    )
    return store


def _compute_table_stats(name: str, df: DataFrame) -> DataFrame:
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.selectExpr(
        f"{literal(name)} AS table_name",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"{null_count_expr} AS null_cells",
    )
