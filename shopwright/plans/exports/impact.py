"""Find the rows that a migration must reprocess when rows in the export change."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import union_all
from shopwright.operators.pruning import filter_by_keys
from shopwright.runtime import materialize
from shopwright.schema.spec import Table


class TableChanges(NamedTuple):
    """Changes detected in one table during a refresh. Either field is None if it has no rows.

    ``exported`` holds the old and new versions of each changed legacy row. ``flipped`` holds
    the keys of the rows inserted into or deleted from the migrated table.
    """

    exported: DataFrame | None
    flipped: DataFrame | None


def find_affected_keys(
    table: Table,
    df: DataFrame,
    source_changes: DataFrame | None,
    parent_changes: Mapping[str, TableChanges],
) -> DataFrame | None:
    """Return the primary keys whose outcome or migrated values may have changed, or None.

    ``df`` is the latest export of the table, and ``source_changes`` holds its changed rows.
    """
    key_columns = list(table.primary_key)
    affected_dfs = list(_propagate_parent_changes(table, df, parent_changes))
    if source_changes is not None:
        affected_dfs += [
            source_changes,
            *_find_unique_conflicts(table, df, source_changes),
        ]
        if any(fk.parent == table.name for fk in table.foreign_keys):
            # In a self-referencing table, a change can propagate to any depth.
            affected_dfs.append(df)
    if not affected_dfs:
        return None
    return materialize_if_nonempty(
        union_all(frame.select(*key_columns) for frame in affected_dfs).distinct(),
        "affected",
    )


def select_with_unique_conflicts(
    table: Table, df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the rows matching ``keys``, plus any that conflict with them on a unique constraint."""
    matched_df = materialize(
        filter_by_keys(df, keys, table.primary_key[0]), "affected-rows"
    )
    if not table.unique:
        return matched_df
    conflict_keys = (
        conflicts.select(*keys.columns)
        for conflicts in _find_unique_conflicts(table, df, matched_df)
    )
    expanded_keys = materialize(
        union_all([keys, *conflict_keys]).distinct(), "rival-keys"
    )
    return materialize(
        filter_by_keys(df, expanded_keys, table.primary_key[0]), "affected-rows"
    )


def materialize_if_nonempty(df: DataFrame, label: str) -> DataFrame | None:
    """Materialize the DataFrame to scratch space and return it, or None if it is empty."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *aliased_columns(rows="count(*)")), label
    )
    return materialized_df if observation.get["rows"] else None


def _find_unique_conflicts(
    table: Table, df: DataFrame, affected_df: DataFrame
) -> Iterator[DataFrame]:
    for columns in table.unique:
        yield filter_by_keys(df, affected_df.select(*columns).distinct(), table.id)


def _propagate_parent_changes(
    table: Table, df: DataFrame, parent_changes: Mapping[str, TableChanges]
) -> Iterator[DataFrame]:
    for fk in table.foreign_keys:
        if (
            fk.parent in parent_changes
            and (parent_keys := parent_changes[fk.parent].flipped) is not None
        ):
            spread_by = next(
                column for column in table.primary_key if column != fk.column
            )
            yield filter_by_keys(df, parent_keys.toDF(fk.column), spread_by)

    # Two repairs copy a value from a parent's legacy row, regardless of that row's outcome.
    if (
        table.name == "pedido"
        and (addresses := parent_changes["endereco_cliente"].exported) is not None
    ):
        customer_ids = addresses.filter("principal").select("cliente_id").distinct()
        yield filter_by_keys(
            df.filter("endereco_entrega_id IS NULL"), customer_ids, table.id
        )
    if (
        table.name == "pagamento"
        and (orders := parent_changes["pedido"].exported) is not None
    ):
        order_ids = orders.selectExpr("id_pedido AS pedido_id")
        yield filter_by_keys(df.filter("dt_pagamento IS NULL"), order_ids, table.id)
