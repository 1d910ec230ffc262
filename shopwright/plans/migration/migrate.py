"""Create the normalized model and migrate the legacy rows into it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from shopwright.functions.sql import literal, aliased_columns
from shopwright.operators.frames import count_rows
from shopwright.operators.partitioning import needs_shuffle
from shopwright.operators.rules import find_violated_rules
from shopwright.operators.skew import is_broadcastable
from shopwright.plans.integrity.table_checks import ValidationFailed
from shopwright.plans.migration.naming import to_legacy, to_normalized
from shopwright.plans.migration.repairs import MIGRATION_TIME
from shopwright.plans.migration.triage import (
    DEDUPLICATED,
    REJECTED,
    WRITTEN,
    possible_outcomes,
    triage_model,
)
from shopwright.runtime import (
    inline_table,
    materialize,
    map_concurrently,
    run_concurrently,
)
from shopwright.schema.documents import render_er_diagram
from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.schema.normalized import NORMALIZED, STRICT, table_name
from shopwright.schema.spec import Model, Table
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.namespace import Namespace
from shopwright.sources.shop import (
    Shop,
    Source,
    restrict_model_to_export,
    open_shop,
    validate_schemas,
)

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """table_name string, input_rows bigint, written bigint, deduplicated bigint,
              rejected bigint"""


def create_normalized_schema(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the sixteen empty normalized tables and return a description of their columns.

    The schema derives from the legacy one, so the source tables must have their declared columns.
    Keys and checks are stored as table properties, and the model is also saved as ``schema.sql``
    and ``diagram.mmd``. Existing tables are left unchanged.
    """
    validate_schemas(spark, source, EXPORTED_TABLES)
    return _create_tables(
        prepare_output_folder(spark, target, "normalized", source), namespace
    ).describe()


def migrate_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
    now: datetime = MIGRATION_TIME,
    must_pass: bool = False,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Migrate the legacy tables to the normalized model and reconcile the row counts.

    Superseded reviews and duplicate coupon uses go to ``deduplicated``, and nulls are filled with
    defaults. Rows that still violate a rule go to ``rejected`` with their reasons, as do all rows
    that depend on them. When rows share a value in a unique column, the lowest id is kept.

    The source is counted independently, and the job fails unless the three outcomes sum to that
    count. The written tables are then revalidated, and ``violations`` lists the violated rules.
    Only duplicate primary keys can remain: they indicate a corrupt export and need manual
    resolution. They are logged, or fail the job if ``must_pass`` is set. Pass up-to-date
    ``row_counts`` for any of the source tables to skip counting them again.

    The source is read-only and every output is overwritten, so an interrupted job is safe to rerun.
    """
    validate_schemas(spark, source, EXPORTED_TABLES)
    shop = open_shop(spark, source)
    out = prepare_output_folder(spark, target, "normalized", source)
    tables = _create_tables(out, namespace)
    outcome_counts: dict[str, list[int]] = {}

    def write_table(table: Table, triaged: DataFrame) -> DataFrame:
        rows = split_by_outcome(table, triaged, shop[table.name])
        outcome_counts[table.name] = _write_outcomes(tables, table, rows)
        return to_legacy(tables.read(table_name(table.name)), table)

    def write_code_list(table: Table) -> None:
        tables.replace(table.name, inline_table(spark, table.rows, table.schema))

    def count_source() -> dict[str, int]:
        known = row_counts or {}
        names = [t.name for t in restrict_model_to_export(STRICT, shop).data_tables]
        uncounted = {name: shop[name] for name in names if name not in known}
        counts = {**known, **count_rows(uncounted)} if uncounted else known
        return {name: counts[name] for name in names}

    source_counts, *_ = run_concurrently(
        spark,
        count_source,
        lambda: triage_model(spark, shop, STRICT, now, write_table),
        lambda: map_concurrently(spark, NORMALIZED.code_lists, write_code_list),
    )
    for name, count in source_counts.items():
        if (outcome_total := sum(outcome_counts[name])) != count:
            raise ValidationFailed(
                f"{outcome_total} of {count} rows of {name} have an outcome"
            )
    summary_rows = [
        (name, count, *outcome_counts[name]) for name, count in source_counts.items()
    ]
    model = restrict_model_to_export(NORMALIZED, shop)
    written = {table.name: tables.read(table.name) for table in model.data_tables}
    _, summary = run_concurrently(
        spark,
        lambda: verify_migration(out, written, model, must_pass),
        lambda: out.write_summary(
            "summary", inline_table(spark, summary_rows, _SUMMARY_SCHEMA)
        ),
    )
    return summary


def split_by_outcome(
    table: Table, triaged: DataFrame, source: DataFrame
) -> dict[str, DataFrame]:
    """Split rows by outcome: accepted rows normalized, the rest as legacy rows with reasons.

    A large triage plan that shuffles is materialized once, partitioned by outcome. Other plans are
    only a scan, which is cheaper to repeat than sorting all rows and writing them twice.
    """
    if not is_broadcastable(source) and needs_shuffle(triaged):
        triaged = materialize(triaged, "triaged", ["outcome"])
    rows = {
        name: triaged.filter(f"outcome = {literal(name)}")
        for name in possible_outcomes(table)
    }
    legacy_rows = {
        name: df.select(*table.column_names, "reasons") for name, df in rows.items()
    }
    return legacy_rows | {WRITTEN: to_normalized(rows[WRITTEN], table)}


def verify_migration(out: Folder, written: Shop, model: Model, must_pass: bool) -> None:
    """Write the migrated tables' rule violations to ``violations``, and fail or warn on them."""
    report = out.write_summary("violations", find_violated_rules(written, model))
    for table, kind, columns, violations in report.collect():
        message = (
            f"{violations} migrated rows of {table} break the {kind} rule on {columns}"
        )
        if must_pass or kind != "primary_key":
            raise ValidationFailed(message)
        log.warning(message)


def _create_tables(out: Folder, namespace: str | None) -> Namespace:
    tables = Namespace.open(out, NORMALIZED, "normalized", namespace)
    tables.create_tables(NORMALIZED)
    out.write_text("schema.sql", tables.script())
    out.write_text("diagram.mmd", render_er_diagram(NORMALIZED))
    return tables


def _write_outcomes(
    tables: Namespace, table: Table, rows: dict[str, DataFrame]
) -> list[int]:
    """Write the table's rows and return the observed written, deduplicated and rejected counts."""

    def write(outcome: str) -> int:
        observation = Observation()
        observed = rows[outcome].observe(observation, *aliased_columns(rows="count(*)"))
        if outcome == WRITTEN:
            tables.replace(table_name(table.name), observed)
        else:
            (tables.folder / outcome).write(table.name, observed)
        return observation.get["rows"]

    counts = map_concurrently(tables.folder.spark, rows, write)
    return [counts.get(outcome, 0) for outcome in (WRITTEN, DEDUPLICATED, REJECTED)]
