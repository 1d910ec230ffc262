"""Find the largest subset of rows that satisfies row-level rules and referential integrity.

Rejecting a row can orphan others through references of any column count and type, including
self-references and cycles between tables. Only each key's invalid values are tracked, never the
rows: a row is rejected if and only if it violates a row-level rule or references an invalid value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shopwright.functions.sql import all_set, literal, aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.references import Reference, declared_references
from shopwright.operators.rules import row_rules, with_code_lists
from shopwright.operators.skew import lookup
from shopwright.operators.stacking import ColumnSet, Tables, get_spark_session
from shopwright.runtime import materialize, map_concurrently
from shopwright.schema.spec import Model

MISSING_PARENT = "missing_parent"
PARENT_SET_ASIDE = "parent_set_aside"

_VIOLATIONS_SCHEMA = "array<struct<rule: string, problem: string>>"


class ConstraintClosure:
    """Validate tables against a model's not-null rules, checks, foreign keys and references.

    A reference containing a null always passes. Keys need not be unique: a value stays valid while
    any valid row has it. Rows in a reference cycle are kept unless one of them is rejected.
    Duplicate rows get the same result, and tables do not need a primary key.

    Each key costs one shuffle of its distinct values, however many columns reference it. Only keys
    of tables in a dependency cycle are re-evaluated, until they reach a fixed point.
    """

    def __init__(self, tables: Tables, model: Model) -> None:
        self._tables = with_code_lists(tables, model)
        self._model = model
        self._from: dict[str, list[Reference]] = {name: [] for name in model}
        self._to: dict[ColumnSet, list[Reference]] = defaultdict(list)
        for reference in all_references(model):
            self._from[reference.child].append(reference)
            self._to[reference.sets[1]].append(reference)
        self._lost: dict[ColumnSet, DataFrame] = {}
        self._settle()

    def judged(self, name: str) -> DataFrame:
        """Return each ``row`` of a table with a ``kept`` flag and its violations in ``faults``.

        Each violation has a ``rule`` and a ``problem``. For row-level rules, the problem is the
        rule's kind; for references, it indicates whether the parent is missing or was rejected.
        """
        table = self._model[name]
        checks = [
            (rule.column_names, f"IF({rule.broken}, {literal(rule.kind)}, NULL)")
            for rule in row_rules(table)
        ]
        row_key_expr = ", ".join(map(quote, table.primary_key)) or "to_json(struct(*))"
        df = base_df = self._tables[name].selectExpr(
            "struct(*) AS row",
            f"xxhash64({row_key_expr}) AS spread",
            *(f"{expr} AS problem_{i}" for i, (_, expr) in enumerate(checks)),
        )
        rules = [rule for rule, _ in checks]
        for reference in self._from[name]:
            child_key, parent_key = reference.sets
            if parent_key not in self._lost:
                continue
            join_keys = {
                alias: F.expr(expr)
                for alias, expr in _key_aliases(child_key, "row.").items()
            }
            invalid_keys = self._lost[parent_key].withColumnRenamed(
                "problem", f"problem_{len(rules)}"
            )
            df = df.withColumns(join_keys)
            keys = base_df.withColumns(join_keys)
            df = lookup(
                df, invalid_keys, list(join_keys), spread_by="spread", keys_from=keys
            )
            rules.append(reference.label)

        problem_columns = [f"problem_{i}" for i in range(len(rules))]
        violations_sql = ", ".join(
            f"IF({column} IS NULL, NULL, struct({literal(rule)} AS rule, {column} AS problem))"
            for rule, column in zip(rules, problem_columns)
        )
        return df.selectExpr(
            "row",
            f"{' AND '.join(f'{column} IS NULL' for column in problem_columns) or 'true'} AS kept",
            f"CAST(array_distinct(array_compact(array({violations_sql}))) AS {_VIOLATIONS_SCHEMA}) AS faults",
        )

    def _settle(self) -> None:
        """Propagate invalid key values from parent to child tables until reaching a fixed point."""
        spark = get_spark_session(self._tables)
        counts = defaultdict(int)
        pending = set(self._to)
        while pending:
            ready = self._topmost(pending)
            pending -= ready
            for key, (invalid_keys, count) in map_concurrently(
                spark, ready, self._lost_values
            ).items():
                if count > counts[key]:
                    self._lost[key], counts[key] = invalid_keys, count
                    affected_tables = {reference.child for reference in self._to[key]}
                    pending |= {
                        other for other in self._to if other.table in affected_tables
                    }

    def _topmost(self, keys: Collection[ColumnSet]) -> set[ColumnSet]:
        """Return the keys with no upstream dependency in ``keys``, except within their cycle."""
        ancestors = {key.table: self._ancestors(key.table) for key in keys}
        return {
            key
            for key in keys
            if all(
                key.table in ancestors[table]
                for table in ancestors[key.table] & ancestors.keys()
            )
        }

    def _ancestors(self, name: str) -> set[str]:
        visited, frontier = set(), {name}
        while (
            frontier := {ref.parent for table in frontier for ref in self._from[table]}
            - visited
        ):
            visited |= frontier
        return visited

    def _lost_values(self, key: ColumnSet) -> tuple[DataFrame, int]:
        """Return the referenced key values that have no valid parent row, and their count."""
        key_columns = list(_key_aliases(key))
        referenced_keys = [
            self._tables[child_key.table].select(
                *aliased_columns(**_key_aliases(child_key), used="true")
            )
            for child_key, _ in (reference.sets for reference in self._to[key])
        ]
        validated_df = self.judged(key.table)
        parent_keys = validated_df.select(
            *aliased_columns(**_key_aliases(key, "row.")), "kept"
        )
        problem_expr = (
            f"IF(kept IS NULL, '{MISSING_PARENT}', '{PARENT_SET_ASIDE}') AS problem"
        )
        invalid_keys = (
            union_all([parent_keys, *referenced_keys])
            .filter(all_set(key_columns))
            .groupBy(*key_columns)
            .agg(*aliased_columns(used="bool_or(used)", kept="bool_or(kept)"))
            .filter("used AND kept IS NOT TRUE")
            .selectExpr(*key_columns, problem_expr)
        )
        invalid_keys = materialize(invalid_keys, "lost-values")
        for reference in self._to[key]:
            if reference.child == key.table and not invalid_keys.isEmpty():
                invalid_keys = _with_descendants(
                    invalid_keys,
                    _find_unique_parents(validated_df, reference),
                    key_columns,
                )
        return invalid_keys, invalid_keys.count()


def all_references(model: Model) -> list[Reference]:
    """Return the model's foreign keys and declared references, deduplicated."""
    fk_references = [
        Reference(table.name, fk.parent, ((fk.column, model[fk.parent].id),))
        for table in model.values()
        for fk in table.foreign_keys
    ]
    return list(dict.fromkeys([*fk_references, *declared_references(model)]))


def _key_aliases(columns: ColumnSet, within: str = "") -> dict[str, str]:
    return {
        f"value_{i}": within + quote(column) for i, column in enumerate(columns.columns)
    }


def _find_unique_parents(validated_df: DataFrame, reference: Reference) -> DataFrame:
    """Return the referenced keys of a self-referencing table whose valid rows share one parent.

    The parent key is in ``above``. Such a key becomes invalid as soon as its parent does.
    """
    fk_aliases, key_aliases = (_key_aliases(side, "row.") for side in reference.sets)
    parent_expr = f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in fk_aliases.items())})"
    edges = validated_df.filter("kept").select(
        *aliased_columns(**key_aliases, above=parent_expr)
    )
    return (
        union_all(
            [edges, validated_df.select(*aliased_columns(**fk_aliases, used="true"))]
        )
        .filter(all_set(key_aliases))
        .groupBy(*key_aliases)
        .agg(
            *aliased_columns(
                used="bool_or(used)", above="min(above)", highest="max(above)"
            )
        )
        .filter("used AND above = highest")
        .select(*key_aliases, "above")
    )


def _with_descendants(
    invalid_keys: DataFrame, pointers: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the invalid keys and all their descendants.

    Pointer jumping doubles the distance on each iteration, so 1,000 levels take ten passes.
    """
    key_struct = f"struct({', '.join(key_columns)})"
    while True:
        ancestors = pointers.selectExpr(
            f"{key_struct} AS start", f"xxhash64({key_struct}) AS spread", "above.*"
        )
        ancestors = materialize(ancestors.filter(all_set(key_columns)), "jumps")
        orphans = lookup(
            ancestors, invalid_keys, key_columns, "semi", spread_by="spread"
        ).select("start.*")
        orphans = orphans.join(invalid_keys, key_columns, "anti").withColumn(
            "problem", lit(PARENT_SET_ASIDE)
        )
        if (orphans := materialize(orphans, "lost-values")).isEmpty():
            return invalid_keys
        invalid_keys = invalid_keys.unionByName(orphans)
        next_hops = ancestors.selectExpr("start.*", f"{key_struct} AS above")
        pointers = lookup(
            ancestors, next_hops, key_columns, "inner", spread_by="spread"
        )
        pointers = pointers.select("start.*", "above")
