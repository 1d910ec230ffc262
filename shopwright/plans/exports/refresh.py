"""Incrementally refresh the migrated model with the changes in a later export.

``migrated`` holds the migration of the first export, and is never rewritten. A refresh writes to
``refreshes/<number>``, and is committed once its ``report`` exists. For each affected table, it
writes the quarantine and two overlays: the legacy rows that differ from the first export, and the
normalized rows that differ from the first migration. The ``tables.json`` manifest records which
refresh last wrote each of these, and the catalog views merge the overlays with the migrated tables
on read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import literal, quote
from shopwright.operators.differences import (
    CHANGED,
    UNCHANGED,
    find_changed_keys,
    compare_rows,
)
from shopwright.operators.frames import union_all
from shopwright.operators.id_sets import build_id_bitmap
from shopwright.operators.pruning import filter_by_keys
from shopwright.plans.exports.impact import (
    TableChanges,
    find_affected_keys,
    materialize_if_nonempty,
    select_with_unique_conflicts,
)
from shopwright.plans.migration.migrate import (
    migrate_model,
    split_by_outcome,
    verify_migration,
)
from shopwright.plans.migration.repairs import MIGRATION_TIME
from shopwright.plans.migration.triage import WRITTEN, possible_outcomes, triage_rows
from shopwright.runtime import (
    inline_table,
    materialize,
    map_concurrently,
    run_in_dependency_order,
)
from shopwright.schema.normalized import NORMALIZED, STRICT, table_name
from shopwright.schema.spec import Column, Model, Table
from shopwright.sources.exports import open_export_versions
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.namespace import Namespace
from shopwright.sources.shop import Shop, Source, restrict_model_to_export, open_shop

_REPORT_SCHEMA = "table_name string, row_id bigint, second_id bigint, action string, indirect boolean"


def refresh_migrated_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    later: Location | None = None,
    now: datetime = MIGRATION_TIME,
    must_pass: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Apply a later export to the migrated model, and return a report of the changed rows.

    The first run migrates the first export, which must remain the ``source``. Each run then updates
    the tables in ``namespace``, and those under ``rejected`` and ``deduplicated``, to match a full
    migration of the later export. Tables missing from it keep their last exported state.

    Exports are compared by row hash. Only changed rows are reprocessed, along with their dependent
    rows and any that conflict with them on a unique constraint. Newly rejected rows are deleted,
    and newly valid rows are inserted. A change is ``indirect`` if the legacy row is unchanged, for
    example when its parent was rejected. Refreshes are idempotent, and an interrupted refresh
    restarts on the next run.
    """
    _, later_export = open_export_versions(spark, source, later)
    out = prepare_output_folder(spark, target, "refreshed-model", source)
    if not out.has("first_migration"):
        summary = migrate_model(
            spark, source, (out / "migrated").path, namespace, now, must_pass
        )
        out.write("first_migration", summary)
    state = _RefreshState(out)
    first_export = open_shop(spark, source)
    model = restrict_model_to_export(STRICT, first_export)
    refresh = _Refresh(state, model, first_export, later_export, now)
    data_model = model.without(*(table.name for table in model.code_lists))
    source_changes = map_concurrently(
        spark,
        [name for name in data_model if name in later_export],
        refresh.exported_changes,
    )
    run_in_dependency_order(
        spark,
        data_model,
        lambda table, parent_changes: refresh.apply(
            table, source_changes.get(table.name), parent_changes
        ),
    )

    if updated_tables := [
        table.name for table in NORMALIZED.data_tables if state.is_new(table.name)
    ]:
        affected_model = _select_affected_rules(
            restrict_model_to_export(NORMALIZED, first_export), updated_tables
        )
        verify_migration(
            out,
            {name: state.migrated(name) for name in affected_model},
            affected_model,
            must_pass,
        )
    report = state.commit(
        union_all([inline_table(spark, [], _REPORT_SCHEMA), *refresh.reports])
    )
    state.publish(model, namespace)
    return report


def open_refreshed(spark: SparkSession, location: Location) -> Shop:
    """Read the normalized tables in a refresh target, as of the last committed refresh."""
    state = _RefreshState(Folder(spark, os.fspath(location)))
    return {name: state.migrated(name) for name in NORMALIZED}


class _RefreshState:
    """Table state as of the last committed refresh, plus the current refresh's pending writes."""

    def __init__(self, out: Folder) -> None:
        self._out, self._steps = out, out / "refreshes"
        committed = [
            name for name in self._steps.names() if (self._steps / name).has("report")
        ]
        self._step = f"{len(committed):06d}"
        manifest = (
            (self._steps / committed[-1] / "tables.json").read_text()
            if committed
            else "{}"
        )
        self._written_by: dict[str, str] = json.loads(manifest)

    def exported(self, table: Table, first: DataFrame) -> DataFrame:
        """Return a legacy table as it was last exported."""
        return self._overlaid(f"exported/{table.name}", first, table)

    def migrated(self, name: str) -> DataFrame:
        table = NORMALIZED[name]
        return self._overlaid(
            name, (self._out / "migrated").read(name, table.schema), table
        )

    def is_new(self, name: str) -> bool:
        return self._written_by.get(name) == self._step

    def overlay(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Upsert ``df`` into the overlay, and write tombstones for any ``keys`` missing from ``df``."""
        tombstones = keys.join(df, keys.columns, "anti").selectExpr(
            "*", "true AS deleted"
        )
        overlay_df = union_all([df.selectExpr("*", "false AS deleted"), tombstones])
        if name in self._written_by:
            self.replace_rows(name, keys, overlay_df)
        else:
            self._write(name, overlay_df)

    def replace_rows(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        unchanged_df = (
            self._holder(name).read(name, df.schema).join(keys, keys.columns, "anti")
        )
        self._write(name, df.unionByName(unchanged_df))

    def commit(self, report: DataFrame) -> DataFrame:
        (self._steps / self._step).write_text(
            "tables.json", json.dumps(self._written_by, indent=2)
        )
        return (self._steps / self._step).write("report", report)

    def publish(self, model: Model, namespace: str | None) -> None:
        """Point the catalog at the current tables, and copy the quarantines to the output folder."""
        spark, out = self._out.spark, self._out
        catalog = Namespace.open(out / "migrated", NORMALIZED, "normalized", namespace)
        overlaid = [name for name in NORMALIZED if name in self._written_by]
        catalog.create_tables(name for name in NORMALIZED if name not in overlaid)
        map_concurrently(
            spark,
            overlaid,
            lambda name: catalog.replace_by_view(name, self._query(name)),
        )
        quarantines = [
            f"{outcome}/{table.name}"
            for table in model.data_tables
            for outcome in possible_outcomes(table)
            if outcome != WRITTEN
        ]
        stale = [
            name
            for name in quarantines
            if name in self._written_by or not out.has(name)
        ]
        map_concurrently(
            spark, stale, lambda name: out.write(name, self._holder(name).read(name))
        )

    def _query(self, name: str) -> str:
        base_table, overlay_table = (
            f"parquet.{quote(folder.table(name).uri)}"
            for folder in (self._out / "migrated", self._holder(name))
        )
        table = NORMALIZED[name]
        columns = ", ".join(table.column_names)
        key_columns = ", ".join(table.primary_key)
        return f"""SELECT {columns} FROM {base_table} LEFT ANTI JOIN {overlay_table} USING ({key_columns})
                   UNION ALL SELECT {columns} FROM {overlay_table} WHERE NOT deleted"""

    def _overlaid(self, name: str, first: DataFrame, table: Table) -> DataFrame:
        if name not in self._written_by:
            return first
        overlay_df = self._holder(name).read(name, f"{table.schema}, deleted boolean")
        unchanged_df = first.join(overlay_df, list(table.primary_key), "anti")
        return union_all([unchanged_df, overlay_df.filter("NOT deleted")]).select(
            *table.column_names
        )

    def _holder(self, name: str) -> Folder:
        refresh_id = self._written_by.get(name)
        return self._steps / refresh_id if refresh_id else self._out / "migrated"

    def _write(self, name: str, df: DataFrame) -> None:
        (self._steps / self._step).write(name, df)
        self._written_by[name] = self._step


class _Refresh:
    """Applies a later export table by table, and accumulates the changes in ``reports``."""

    def __init__(
        self,
        state: _RefreshState,
        model: Model,
        first: Shop,
        later: Shop,
        now: datetime,
    ) -> None:
        self._state = state
        self._model = model
        self._later = later
        self._now = now
        self._before = {
            t.name: state.exported(t, first[t.name]) for t in model.data_tables
        }
        self._after = {
            name: later[name].select(*df.columns) if name in later else df
            for name, df in self._before.items()
        }
        self._surviving_ids = cache(self._packed_ids)
        self.reports: list[DataFrame] = []

    def apply(
        self,
        table: Table,
        source_changes: DataFrame | None,
        parent_changes: Mapping[str, TableChanges],
    ) -> TableChanges:
        table = self._model[table.name]
        keys = find_affected_keys(
            table, self._after[table.name], source_changes, parent_changes
        )
        if (
            keys is None
            or (changes := self._judge_again(table, keys, list(parent_changes))) is None
        ):
            return TableChanges(source_changes, None)
        self.reports.append(_build_report(table, changes, source_changes))
        inserted_or_deleted = changes.filter(f"change != '{CHANGED}'").drop("change")
        return TableChanges(
            source_changes,
            None if inserted_or_deleted.isEmpty() else inserted_or_deleted,
        )

    def exported_changes(self, name: str) -> DataFrame | None:
        """Record changed legacy rows and return their old and new versions, or None.

        This does not depend on any parent table being processed first.
        """
        table = self._model[name]
        versions = self._before[table.name], self._after[table.name]
        if (
            keys := materialize_if_nonempty(
                find_changed_keys(*versions, table.primary_key), "changed-keys"
            )
        ) is None:
            return None
        old_df, new_df = (
            filter_by_keys(df, keys, table.primary_key[0]) for df in versions
        )
        changes = materialize(
            union_all([old_df, new_df.selectExpr("*", "true AS is_new")]),
            "changed-rows",
        )
        self._state.overlay(
            f"exported/{table.name}", keys, changes.filter("is_new").drop("is_new")
        )
        return changes.drop("is_new")

    def _judge_again(
        self, table: Table, keys: DataFrame, parents: list[str]
    ) -> DataFrame | None:
        """Reprocess ``keys``, store their outcomes, and return those whose migrated row changed."""
        spark = keys.sparkSession
        df = select_with_unique_conflicts(table, self._after[table.name], keys)
        parent_ids = map_concurrently(spark, parents, self._surviving_ids)
        triaged = triage_rows(
            {**self._after, table.name: df}, table, parent_ids, self._now
        )
        triaged = materialize(triaged.join(keys, keys.columns, "semi"), "triaged")
        outcomes = split_by_outcome(table, triaged, triaged)

        def write_outcome(outcome: str) -> DataFrame | None:
            if outcome == WRITTEN:
                return self._update(
                    NORMALIZED[table_name(table.name)], keys, outcomes[outcome]
                )
            return self._state.replace_rows(
                f"{outcome}/{table.name}", keys, outcomes[outcome]
            )

        return map_concurrently(spark, outcomes, write_outcome)[WRITTEN]

    def _packed_ids(self, parent: str) -> DataFrame:
        return materialize(
            build_id_bitmap(self._state.migrated(table_name(parent)), "id"),
            "parent-ids",
        )

    def _update(
        self, table: Table, keys: DataFrame, new_df: DataFrame
    ) -> DataFrame | None:
        key_columns = table.primary_key
        current_df = filter_by_keys(
            self._state.migrated(table.name), keys.toDF(*key_columns), key_columns[0]
        )
        diff_df = compare_rows(current_df, new_df, key_columns).filter(
            f"change != '{UNCHANGED}'"
        )
        if (
            changes := materialize_if_nonempty(
                diff_df.select(*key_columns, "change", "new"), "updates"
            )
        ) is None:
            return None
        upserts = changes.filter("new IS NOT NULL").select("new.*")
        self._state.overlay(table.name, changes.select(*key_columns), upserts)
        return changes.drop("new").toDF(*keys.columns, "change")


def _build_report(
    table: Table, changes: DataFrame, source_changes: DataFrame | None
) -> DataFrame:
    key_columns = list(table.primary_key)
    if source_changes is not None:
        changes = changes.join(
            source_changes.selectExpr(*key_columns, "true AS direct").distinct(),
            key_columns,
            "left",
        )
    return changes.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{key_columns[0]} AS row_id",
        f"{key_columns[1] if key_columns[1:] else 'bigint(NULL)'} AS second_id",
        f"IF(change = '{CHANGED}', 'updated', change) AS action",
        f"{'true' if source_changes is None else 'direct IS NULL'} AS indirect",
    )


def _select_affected_rules(model: Model, updated_tables: list[str]) -> Model:
    """Select the constraints to revalidate: those on updated tables and foreign keys to them."""

    def prune_constraints(table: Table) -> Table:
        if table.name in updated_tables or table.rows:
            return table
        foreign_keys = tuple(
            fk for fk in table.foreign_keys if fk.parent in updated_tables
        )
        columns = tuple(Column(column.name, column.type) for column in table.columns)
        return replace(
            table, columns=columns, unique=(), foreign_keys=foreign_keys, checks=()
        )

    related_tables = {
        *updated_tables,
        *(parent for name in updated_tables for parent in model[name].parents),
    }
    related_tables |= {
        child.name for name in updated_tables for child, _ in model.children_of(name)
    }
    return Model(
        prune_constraints(table)
        for name, table in model.items()
        if name in related_tables
    )
