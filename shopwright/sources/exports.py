"""Read two versions of a database export. The newer one may contain a subset of the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopwright.sources.shop import (
    SchemaMismatch,
    Shop,
    Source,
    list_tables,
    open_with_inferred_schemas,
)

V2_SUFFIX = "_v2"


def open_export_versions(
    spark: SparkSession, source: Source, v2_source: Source | None = None
) -> tuple[Shop, Shop]:
    """Return the original and newer versions of the tables present in both exports.

    If ``v2_source`` is omitted, the newer tables are read from ``source`` as ``<table>_v2``. Raises
    if the exports have no tables in common, or if a table's column names or types differ.
    """
    v2_source, suffix = (source, V2_SUFFIX) if v2_source is None else (v2_source, "")
    v2_names = set(list_tables(spark, v2_source))
    names = [name for name in list_tables(spark, source) if name + suffix in v2_names]
    if not names:
        raise FileNotFoundError("the two exports have no table in common")
    v1_tables = open_with_inferred_schemas(spark, source, names)
    v2_tables = open_with_inferred_schemas(
        spark, v2_source, [name + suffix for name in names]
    )
    v2_tables = dict(zip(names, v2_tables.values()))
    for name in names:
        if schema_diff := set(v1_tables[name].dtypes) ^ set(v2_tables[name].dtypes):
            raise SchemaMismatch(
                f"the exports of {name} differ in {sorted(schema_diff)}"
            )
    return v1_tables, v2_tables
