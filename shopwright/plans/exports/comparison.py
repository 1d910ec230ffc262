"""Compare a later export with the first to find row changes and constraint violations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col

from shopwright.functions.money import TOTAL_TYPE
from shopwright.functions.sql import literal, aliased_columns, quote
from shopwright.operators.differences import (
    CHANGED,
    DELETED,
    INSERTED,
    UNCHANGED,
    compare_rows,
)
from shopwright.operators.frames import union_all
from shopwright.operators.rules import count_violations
from shopwright.plans.discovery.catalog import infer_model
from shopwright.plans.integrity.table_checks import write_verdict
from shopwright.runtime import inline_table, map_concurrently
from shopwright.schema.legacy import LEGACY
from shopwright.schema.spec import Model
from shopwright.sources.catalogs import read_catalog, write_catalog
from shopwright.sources.exports import open_export_versions
from shopwright.sources.folder import Location, prepare_output_folder
from shopwright.sources.shop import Source

_CHANGE_TYPES = (INSERTED, CHANGED, DELETED, UNCHANGED)
_RULE_KEY = ["table_name", "kind", "column_names"]


def compare_exports(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    later: Location | None = None,
) -> DataFrame:
    """Find the rows inserted, changed and deleted between two exports, by primary key.

    Each table's differing rows are written to ``differences`` with their full key and their old
    and new values, and ``summary`` counts all four change types. ``row_id`` is the first key
    column. Tables not declared in the legacy model are matched on a key inferred from their data.
    """
    first_export, later_export = open_export_versions(spark, source, later)
    keys = map_concurrently(
        spark, first_export, lambda name: _primary_key(name, first_export[name])
    )
    out = prepare_output_folder(spark, target, "export-differences", source)
    summary = []

    def compare_table(name: str) -> DataFrame:
        observation = Observation()
        counts = aliased_columns(
            **{change: f"count_if(change = '{change}')" for change in _CHANGE_TYPES}
        )
        diff_df = compare_rows(
            first_export[name], later_export[name], keys[name]
        ).observe(observation, *counts)
        changes_df = (out / "differences").write(
            name, diff_df.filter(f"change != '{UNCHANGED}'")
        )
        summary.append((name, *(observation.get[change] for change in _CHANGE_TYPES)))
        return changes_df.selectExpr(
            f"{literal(name)} AS table_name",
            f"try_cast({quote(keys[name][0])} AS bigint) AS row_id",
            "change",
            "array_join(changed_columns, ',') AS changed_columns",
        )

    differences = union_all(
        map_concurrently(spark, first_export, compare_table).values()
    )
    schema = ", ".join(
        ["table_name string", *(f"{change} bigint" for change in _CHANGE_TYPES)]
    )
    out.write_summary("summary", inline_table(spark, summary, schema))
    return differences


def validate_recovered_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    later: Location | None = None,
    catalog: Location | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Infer constraints from the first export, and count their violations in the later export.

    Keys, foreign keys, required columns, widths and ranges are inferred from the data alone and
    written to ``catalog.json``. A failing constraint either held by coincidence or has since been
    violated. To correct the former, edit that file and pass it as ``catalog``. The ``verdict`` is
    pass or fail, and a failure raises if ``must_pass`` is set.
    """
    first_export, later_export = open_export_versions(spark, source, later)
    out = prepare_output_folder(spark, target, "recovered-model", source)
    catalog = catalog or write_catalog(out, infer_model(first_export, need_values=True))
    model = read_catalog(spark, catalog)
    model = model.only(*(name for name in model if name in later_export))
    violation_counts = count_violations(later_export, model, with_limits=True)
    report = violation_counts.join(
        broadcast(_rule_details(spark, model)), _RULE_KEY, "left"
    )
    columns = (*_RULE_KEY, "parent_table", "low", "high", "violations")
    return write_verdict(out, report.select(*columns), must_pass)


def _primary_key(name: str, df: DataFrame) -> tuple[str, ...]:
    model = LEGACY if name in LEGACY else infer_model({name: df})
    if not model[name].primary_key:
        raise ValueError(f"{name} has no primary key to match its rows by")
    return model[name].primary_key


def _rule_details(spark: SparkSession, model: Model) -> DataFrame:
    """Return the parent table of each foreign key and the bounds of each width and range rule."""
    rows: list[tuple[str | int | Decimal | None, ...]] = []
    for name, table in model.items():
        rows += [
            (name, "foreign_key", fk.column, fk.parent, None, None)
            for fk in table.foreign_keys
        ]
        rows += [(name, "width", c.name, None, None, c.width) for c in table.columns]
        rows += [
            (name, "range", c.name, None, *c.bounds) for c in table.columns if c.bounds
        ]
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    schema = ", ".join(
        f"{column} string" for column in (*_RULE_KEY, "parent_table", "low", "high")
    )
    bounds = {bound: col(bound).try_cast(TOTAL_TYPE) for bound in ("low", "high")}
    return inline_table(spark, string_rows, schema).withColumns(bounds)
