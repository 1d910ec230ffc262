"""Validate tables against the rules declared in a model.

Nulls follow SQL semantics: they violate only not-null rules and checks that test for null.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwright.functions.sql import is_in, literal, aliased_columns, quote, unpivot
from shopwright.operators.dependencies import count_duplicates
from shopwright.operators.frames import union_all
from shopwright.operators.id_sets import bit_mask_expr, block_index_expr
from shopwright.operators.inclusion import KeyUsage
from shopwright.operators.references import declared_references, measure_references
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    lookup_by_set_id,
    get_spark_session,
    stack_column_sets,
)
from shopwright.runtime import inline_table
from shopwright.schema.spec import Model, Table

_RULE_SCHEMA = "table_name string, kind string, column_names string"


@dataclass(frozen=True)
class RowRule:
    """A row-level rule. ``broken`` is a SQL predicate that is true for rows that violate it."""

    kind: str
    columns: tuple[str, ...]
    broken: str

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)


def row_rules(table: Table) -> list[RowRule]:
    """Return the table's not-null and check rules."""
    return [
        *(
            RowRule("not_null", (name,), f"{quote(name)} IS NULL")
            for name in table.required
        ),
        *(
            RowRule("check", check.columns, f"NOT ({check.predicate})")
            for check in table.checks
        ),
    ]


def value_limit_rules(table: Table) -> list[RowRule]:
    """Return the max-length and value range rules for the table's columns."""
    rules = []
    for column in table.columns:
        quoted_column = quote(column.name)
        rule_columns = (column.name,)
        if column.width is not None:
            rules.append(
                RowRule(
                    "width",
                    rule_columns,
                    f"char_length({quoted_column}) > {column.width:d}",
                )
            )
        if column.bounds:
            low, high = map(literal, column.bounds)
            rules.append(
                RowRule(
                    "range",
                    rule_columns,
                    f"{quoted_column} NOT BETWEEN {low} AND {high}",
                )
            )
    return rules


def count_violations(
    tables: Tables, model: Model, with_limits: bool = False
) -> DataFrame:
    """Return ``table_name``, ``kind``, ``column_names`` and ``violations`` for every model rule.

    Primary key and unique rules count duplicates after the first occurrence of each value.
    ``with_limits`` adds max-length and value range rules. The same columns can have several
    references, so each is labeled with its target, e.g. ``a,b -> parent(x,y)``.
    """
    table_dfs = {table.name: tables[table.name] for table in model.data_tables}
    keys = _keys(model)
    key_rules_df = inline_table(
        get_spark_session(table_dfs),
        [(k.table, kind, k.name) for kind, k in keys],
        _RULE_SCHEMA,
    )
    duplicates_df = count_duplicates(
        table_dfs, list(dict.fromkeys(key for _, key in keys))
    )
    duplicates_df = duplicates_df.join(
        broadcast(key_rules_df), ["table_name", "column_names"]
    ).selectExpr(*key_rules_df.columns, "surplus_rows AS violations")
    orphans_df = (
        _key_usage(tables, model)
        .summary(orphans="sum(IF(key_rows = 0, rows, 0))")
        .filter("NOT is_key")
        .selectExpr(
            "table_name",
            "'foreign_key' AS kind",
            "column_name AS column_names",
            "coalesce(orphans, 0) AS violations",
        )
    )
    row_violation_dfs = [
        _count_row_violations(tables[table.name], table, rules)
        for table in model.data_tables
        if (
            rules := row_rules(table)
            + (value_limit_rules(table) if with_limits else [])
        )
    ]
    return union_all(
        [
            duplicates_df,
            orphans_df,
            *row_violation_dfs,
            _count_reference_orphans(tables, model),
        ]
    )


def find_violated_rules(tables: Tables, model: Model) -> DataFrame:
    """Return the rows of :func:`count_violations` with violations, optimized for valid tables.

    The fast path takes one scan per table and one shuffle of bit-packed IDs. Violations are counted
    per rule only if that check fails. Any declared references require a separate pass.
    """
    table_dfs = with_code_lists(tables, model)
    if _satisfies_all_rules(table_dfs, model):
        return _count_reference_orphans(tables, model).filter("violations > 0")
    return count_violations(tables, model).filter("violations > 0")


def find_missing_parents(tables: Tables, model: Model) -> DataFrame:
    """Return each foreign key value absent from its parent, as ``missing_value`` with a row count."""
    usage = _key_usage(tables, model)
    return (
        usage.values()
        .filter("key_rows = 0")
        .join(broadcast(usage.names()), "set_id")
        .selectExpr(
            "table_name",
            "column_name",
            "integer_0 AS missing_value",
            "rows AS row_count",
        )
    )


def compute_fan_out(tables: Tables, model: Model) -> DataFrame:
    """Compute children-per-parent statistics for each foreign key, excluding orphan rows."""
    composite_key_columns = [
        f"{table.name}.{column}"
        for table in model.values()
        for column in table.primary_key
        if len(table.primary_key) > 1
    ]
    is_many_to_many = is_in(
        "concat(table_name, '.', column_name)", composite_key_columns
    )
    matched_filter = "FILTER (WHERE key_rows > 0)"
    summary_df = _key_usage(tables, model).summary(
        child_rows=f"sum(rows) {matched_filter}",
        used_parents=f"sum(key_rows) {matched_filter}",
        min_children=f"min(rows) {matched_filter}",
        max_children=f"max(rows) {matched_filter}",
    )
    return (
        summary_df.fillna(0, ["child_rows", "used_parents"])
        .selectExpr(
            "*",
            "max(IF(is_key, child_rows, 0)) OVER (PARTITION BY key_table) AS parents",
        )
        .filter("NOT is_key")
        .selectExpr(
            "table_name AS child_table",
            "column_name AS child_column",
            "key_table AS parent_table",
            "parents AS parent_rows",
            "child_rows",
            "parents - used_parents AS childless_parents",
            "min_children",
            "max_children",
            "IF(max_children > 1, '1:N', '1:1') AS cardinality",
            f"{is_many_to_many} AS many_to_many",
        )
    )


def _keys(model: Model) -> list[tuple[str, ColumnSet]]:
    """Return the kind and column set of each primary key and unique rule."""
    return [
        (kind, ColumnSet.filled(table.name, *columns))
        for table in model.data_tables
        for kind, keys in (
            ("primary_key", [table.primary_key]),
            ("unique", table.unique),
        )
        for columns in keys
        if columns
    ]


def _satisfies_all_rules(tables: Tables, model: Model) -> bool:
    """Check key and row rules by grouping each key with its referencing columns per bitmap block.

    A row that violates a row-level rule is treated as a reference to an empty key.
    """
    key_groups = {key: [] for _, key in _keys(model)} | _referencing_columns(model)
    members = [
        (column_set, group_id, column_set is key)
        for group_id, (key, referencing_columns) in enumerate(key_groups.items())
        for column_set in (key, *referencing_columns)
    ]
    members += [
        (
            ColumnSet(table.name, (), " OR ".join(rule.broken for rule in rules)),
            -1,
            False,
        )
        for table in model.data_tables
        if (rules := row_rules(table))
    ]
    column_sets, group_ids, is_key_flags = zip(*members)
    stacked_df = stack_column_sets(tables, column_sets)
    id_expr = "coalesce(integer_0, 0L)"
    grouping_exprs = aliased_columns(
        group_id=lookup_by_set_id(group_ids), block=block_index_expr(id_expr)
    )
    return (
        stacked_df.selectExpr(
            "*",
            f"{lookup_by_set_id(is_key_flags)} AS is_key",
            f"{bit_mask_expr(id_expr)} AS bit",
        )
        .groupBy(*grouping_exprs, *stacked_df.drop("set_id", "integer_0").columns)
        .agg(
            *aliased_columns(
                rows="count_if(is_key)",
                held="bit_or(IF(is_key, bit, 0))",
                used="bit_or(bit)",
            )
        )
        .selectExpr("count_if(rows > bit_count(held) OR used != held) = 0")
        .first()[0]
    )


def _count_row_violations(
    df: DataFrame, table: Table, rules: list[RowRule]
) -> DataFrame:
    counts_df = df.selectExpr(
        *(f"count_if({rule.broken}) AS rule_{i}" for i, rule in enumerate(rules))
    )
    rows = (
        (
            literal(table.name),
            literal(rule.kind),
            literal(rule.column_names),
            f"rule_{i}",
        )
        for i, rule in enumerate(rules)
    )
    return counts_df.selectExpr(
        unpivot(rows, ("table_name", "kind", "column_names", "violations"))
    )


def _count_reference_orphans(tables: Tables, model: Model) -> DataFrame:
    table_dfs = with_code_lists(tables, model)
    rows = []
    for inclusion in measure_references(table_dfs, declared_references(model)):
        rows.append(
            (
                inclusion.reference.child,
                "reference",
                inclusion.reference.label,
                inclusion.orphan_rows,
            )
        )
    return inline_table(
        get_spark_session(table_dfs), rows, f"{_RULE_SCHEMA}, violations bigint"
    )


def _key_usage(tables: Tables, model: Model) -> KeyUsage:
    return KeyUsage(with_code_lists(tables, model), _referencing_columns(model))


def _referencing_columns(model: Model) -> dict[ColumnSet, list[ColumnSet]]:
    columns_by_parent_key = defaultdict(list)
    for table in model.values():
        for foreign_key in table.foreign_keys:
            parent_key = ColumnSet.filled(
                foreign_key.parent, model[foreign_key.parent].id
            )
            columns_by_parent_key[parent_key].append(
                ColumnSet.filled(table.name, foreign_key.column)
            )
    return columns_by_parent_key


def with_code_lists(tables: Tables, model: Model) -> Tables:
    """Return the model's data tables together with its static code list tables."""
    table_dfs = {table.name: tables[table.name] for table in model.data_tables}
    spark = get_spark_session(table_dfs)
    return table_dfs | {
        table.name: inline_table(spark, table.rows, table.schema)
        for table in model.code_lists
    }
