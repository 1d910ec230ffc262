"""Repair legacy rows and classify them as written, deduplicated or rejected."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import is_in, matching_labels, aliased_columns
from shopwright.operators.hierarchy import DANGLING, resolve_hierarchy
from shopwright.operators.id_sets import flag_missing_ids, build_id_bitmap
from shopwright.operators.rules import row_rules
from shopwright.operators.skew import is_broadcastable, lookup
from shopwright.plans import facts
from shopwright.plans.migration import repairs
from shopwright.runtime import materialize, run_in_dependency_order
from shopwright.schema.normalized import STRICT
from shopwright.schema.spec import ForeignKey, Model, Table
from shopwright.sources.shop import Shop, restrict_model_to_export

WRITTEN = "written"
DEDUPLICATED = "deduplicated"
REJECTED = "rejected"

_COPIES_PER_ARRAY = 100_000


def triage_model(
    spark: SparkSession,
    shop: Shop,
    model: Model,
    now: datetime,
    keep: Callable[[Table, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Triage the model's tables in dependency order and return the accepted rows of each.

    The ``keep`` callback receives a table's repaired rows with their ``outcome`` and ``reasons``.
    It persists what it needs and returns the accepted rows under legacy names. Child tables are
    validated against those, so rejections cascade to all dependent rows. Every join here is a left
    join to distinct keys, so each source row gets exactly one outcome.
    """
    model = restrict_model_to_export(model, shop)
    data_model = model.without(*(table.name for table in model.code_lists))
    accepted_by_table: dict[str, DataFrame] = {}

    def triage_table(
        table: Table, parent_ids: Mapping[str, DataFrame]
    ) -> DataFrame | None:
        triaged = triage_rows(shop, model[table.name], parent_ids, now)
        accepted_by_table[table.name] = accepted = keep(model[table.name], triaged)
        if not data_model.children_of(table.name):
            return None
        return materialize(build_id_bitmap(accepted, table.id), "surviving-ids")

    run_in_dependency_order(spark, data_model, triage_table)
    return accepted_by_table


def possible_outcomes(table: Table) -> list[str]:
    """Return the outcomes that the table's rows can have."""
    is_deduplicated = table.name in ("avaliacao_produto", "pedido_cupom")
    return [WRITTEN, REJECTED, *([DEDUPLICATED] if is_deduplicated else [])]


def triage_rows(
    shop: Shop, table: Table, parent_ids: Mapping[str, DataFrame], now: datetime
) -> DataFrame:
    """Repair the table's rows and add ``outcome`` and ``reasons``, given its parent id bitmaps."""
    rows = repaired = _apply_repairs(shop, table, now)
    violations = {}
    for column in (columns[0] for columns in table.unique if len(columns) == 1):
        rows, violations[f"{column}: unique"] = _check_unique_constraint(
            rows, shop[table.name], table, column
        )
    rows = repairs.with_defaults(rows, table, now)
    violations |= {
        f"{rule.column_names}: {rule.kind}": rule.broken for rule in row_rules(table)
    }
    for key in table.foreign_keys:
        keys = repaired if key.column == "endereco_entrega_id" else shop[table.name]
        rows, orphaned = _check_foreign_key(rows, keys, table, key, parent_ids)
        violations[f"{key.column}: foreign_key"] = orphaned

    superseded = "superseded" if DEDUPLICATED in possible_outcomes(table) else "false"
    return rows.selectExpr("*", f"{matching_labels(violations)} AS reasons").selectExpr(
        *table.column_names,
        *(["data_registro"] if table.name == "pagamento" else []),
        "reasons",
        f"""CASE WHEN {superseded} THEN '{DEDUPLICATED}'
                 WHEN size(reasons) > 0 THEN '{REJECTED}'
                 ELSE '{WRITTEN}' END AS outcome""",
    )


def _apply_repairs(shop: Shop, table: Table, now: datetime) -> DataFrame:
    """Apply table-specific repairs, flagging rows replaced by another row as ``superseded``."""
    rows = shop[table.name]
    match table.name:
        case "pedido":
            return repairs.with_delivery_address(shop)
        case "pagamento":
            return repairs.with_recorded_at(shop, now)
        case "avaliacao_produto":
            latest = facts.latest_reviews(
                rows.select(*facts.REVIEW_PAIR, *facts.REVIEW_KEY)
            )
            ids = materialize(build_id_bitmap(latest, table.id), "latest-reviews")
            return flag_missing_ids(
                rows, table.id, ids, "superseded", spread_by=table.id, keys_from=rows
            )
        case "pedido_cupom":
            return _flag_duplicates(rows)
    return rows


def _flag_duplicates(rows: DataFrame) -> DataFrame:
    """Flag all but one copy of each row as ``superseded``. Duplicates are counted, not shuffled."""
    return (
        rows.groupBy(*rows.columns)
        .agg(*aliased_columns(last="count(*) - 1"))
        .selectExpr("*", f"explode(sequence(0L, last, {_COPIES_PER_ARRAY})) AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_PER_ARRAY} - 1, last)))",
        )
        .selectExpr(*rows.columns, "col > 0 AS superseded")
    )


def _check_unique_constraint(
    rows: DataFrame, source: DataFrame, table: Table, column: str
) -> tuple[DataFrame, str]:
    """Return the rows joined to duplicate values, and a predicate for all but the lowest id."""
    min_id_column = f"{column}_owner"
    id_bounds = aliased_columns(
        **{min_id_column: f"min({table.id})", "highest": f"max({table.id})"}
    )
    values = source.filter(f"{column} IS NOT NULL").groupBy(column).agg(*id_bounds)
    duplicates = values.filter(f"{min_id_column} < highest").drop("highest")
    duplicates = (
        duplicates
        if is_broadcastable(source)
        else materialize(duplicates, "repeated-values")
    )
    joined = lookup(rows, duplicates, column, spread_by=table.id, keys_from=source)
    return joined, f"{min_id_column} < {table.id}"


def _check_foreign_key(
    rows: DataFrame,
    keys: DataFrame,
    table: Table,
    key: ForeignKey,
    parent_ids: Mapping[str, DataFrame],
) -> tuple[DataFrame, str]:
    """Return the rows, joined as needed, and a predicate for a missing or rejected parent.

    ``keys`` is the cheapest DataFrame that contains the foreign key's repaired values.
    """
    parent = STRICT[key.parent]
    if parent.rows:
        return rows, f"NOT {is_in(key.column, (row[0] for row in parent.rows))}"
    if parent.name == table.name:
        # Categories have no other rules, so they are rejected exactly when an ancestor is missing.
        dangling = resolve_hierarchy(keys, table.id, key.column).filter(
            f"state = '{DANGLING}'"
        )
        dangling = dangling.selectExpr(
            f"node AS {table.id}", "true AS dangles"
        ).distinct()
        return rows.join(dangling, table.id, "left"), "dangles"
    orphaned = f"{key.column}_orphaned"
    ids = parent_ids[parent.name]
    spread_by = next(column for column in table.primary_key if column != key.column)
    flagged = flag_missing_ids(
        rows, key.column, ids, orphaned, spread_by=spread_by, keys_from=keys
    )
    return flagged, orphaned
