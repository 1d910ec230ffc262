"""Split an export into valid and quarantined rows based on its catalog's constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import to_json_object, literal
from shopwright.operators.closure import ConstraintClosure
from shopwright.operators.frames import count_rows, union_all
from shopwright.plans.discovery.catalog import infer_model, with_references
from shopwright.runtime import inline_table, map_concurrently
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.sources.catalogs import read_catalog, write_catalog
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import (
    Source,
    open_matching_tables,
    open_with_inferred_schemas,
)

_ROW_COUNTS_SCHEMA = (
    "table_name string, input_rows bigint, kept_rows bigint, quarantined_rows bigint"
)
# Each concurrent write holds its broadcasts and threads in driver memory.
_MAX_CONCURRENT_TABLES = 3


def quarantine_orphans(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    catalog: Location | None = None,
    tables: Sequence[str] = EXPORTED_TABLES,
) -> DataFrame:
    """Write a copy of the tables with referential integrity, and report the quarantined rows.

    A row is quarantined if it violates a not-null or check constraint in the ``catalog`` file, or
    if one of its parents is missing or quarantined. This applies to id, text and composite foreign
    keys. For example, an order sent to another customer's address is quarantined along with its
    lines and payments. If no catalog is given, one is inferred from the tables. Unique constraints,
    widths and ranges are not enforced.

    Valid rows are written to the target under their original table names, so other jobs can use it
    as a source. The target also gets the catalog, and the invalid rows with their violations in
    ``quarantine/<table>``. Per-table row counts are written last, to ``audit/accounts``; the job
    fails if they don't reconcile with the source.

    Returns one row per quarantined row and violation: ``table_name``, ``row_key`` (a JSON object of
    the primary key, or of the whole row if there is none), ``rule`` and ``problem`` (``not_null``,
    ``check``, ``missing_parent`` or ``parent_set_aside``).
    """
    out = prepare_output_folder(spark, target, "quarantine", source)
    if catalog is None:
        table_dfs = open_matching_tables(spark, source, tables)
        model = with_references(infer_model(table_dfs), table_dfs)
    else:
        model = read_catalog(spark, catalog)
        table_dfs = open_with_inferred_schemas(spark, source, model)
    audit_dir = out / "audit"
    quarantine_dir = out / "quarantine"
    if audit_dir.has("accounts"):
        audit_dir.write_summary("accounts", inline_table(spark, [], _ROW_COUNTS_SCHEMA))
    write_catalog(out, model)
    closure = ConstraintClosure(table_dfs, model)
    quarantined_dfs: dict[str, DataFrame] = {}

    def split_table(name: str) -> tuple:
        flagged_df = closure.judged(name)
        valid_df = out.write(name, flagged_df.filter("kept").select("row.*"))
        quarantined_dfs[name] = quarantine_dir.write(
            name, flagged_df.filter("NOT kept").drop("kept")
        )
        dfs_to_count = {
            "input": table_dfs[name],
            "kept": valid_df,
            "quarantined": quarantined_dfs[name],
        }
        return name, *count_rows(dfs_to_count).values()

    row_counts = map_concurrently(
        spark, model, split_table, _MAX_CONCURRENT_TABLES
    ).values()
    if mismatched := [
        name for name, total, *split_counts in row_counts if total != sum(split_counts)
    ]:
        raise RuntimeError(f"rows were lost or doubled in {', '.join(mismatched)}")
    audit_dir.write_summary(
        "accounts", inline_table(spark, row_counts, _ROW_COUNTS_SCHEMA)
    )
    return union_all(
        quarantined_dfs[name].selectExpr(
            f"{literal(name)} AS table_name",
            f"{to_json_object('row', table.primary_key or table.column_names)} AS row_key",
            "inline(faults)",
        )
        for name, table in model.items()
    )
