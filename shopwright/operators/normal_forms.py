"""Determine a table's normal form from its keys and dependencies, decompose it, and rejoin it.

Decomposition uses the synthesis algorithm from Bernstein, "Synthesizing Third Normal Form Relations
from Functional Dependencies" (1976), adding a key relation if no other relation contains a key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence, Set
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, to_json, xxhash64

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.lattice import Columns, FunctionalDependency, TableStructure
from shopwright.operators.skew import lookup
from shopwright.schema.spec import Column, KeyReference, Model, Table

ALLOWED = "allowed"
PARTIAL = "partial"
TRANSITIVE = "transitive"

# A functional dependency as (determinant columns, dependent column), or (lhs, rhs).
Rule = tuple[frozenset[str], str]


class Relation(NamedTuple):
    """One table in a decomposition, with all its minimal keys."""

    columns: Columns
    keys: list[Columns]


def classify_dependency(
    dependency: FunctionalDependency, keys: Sequence[Columns]
) -> str:
    """Classify a dependency as allowed, partial or transitive.

    It is allowed if the dependent is part of a key. Otherwise it is partial if the determinant is
    a subset of a key, and transitive if not.
    """
    if any(dependency.dependent in key for key in keys):
        return ALLOWED
    return (
        PARTIAL
        if any(set(dependency.determinant) <= set(key) for key in keys)
        else TRANSITIVE
    )


def normal_form(structure: TableStructure) -> int:
    """Return the highest normal form the table satisfies, up to 3NF."""
    kinds = {
        classify_dependency(dependency, structure.keys)
        for dependency in structure.dependencies
    }
    return 1 if PARTIAL in kinds else 2 if TRANSITIVE in kinds else 3


def derive_rules(structure: TableStructure) -> list[Rule]:
    """Return the table's functional dependencies, including those implied by its keys."""
    explicit_rules = [
        (frozenset(fd.determinant), fd.dependent) for fd in structure.dependencies
    ]
    return explicit_rules + [
        (frozenset(key), column)
        for key in structure.keys
        for column in structure.columns
        if column not in key
    ]


def closure(columns: Iterable[str], rules: Sequence[Rule]) -> frozenset[str]:
    """Return the attribute closure of ``columns`` under ``rules``."""
    result = frozenset(columns)
    while new_columns := {rhs for lhs, rhs in rules if lhs <= result} - result:
        result |= new_columns
    return result


def minimal_cover(rules: Sequence[Rule]) -> list[Rule]:
    """Return an equivalent rule set with no redundant rules or extraneous determinant columns."""
    left_reduced = (
        (_minimize_determinant(lhs, {rhs}, rules), rhs) for lhs, rhs in rules
    )
    return _drop_redundant_rules(list(dict.fromkeys(left_reduced)), [])


def synthesize_3nf(structure: TableStructure) -> list[Relation]:
    """Return a lossless, dependency-preserving decomposition into third normal form.

    The first relation contains a key of the original table, and no relation is a subset of another.
    """
    rules = derive_rules(structure)
    cover = minimal_cover(rules)
    determinants = defaultdict(set)
    for lhs, _ in cover:
        determinants[closure(lhs, rules)].add(lhs)
    # Equivalent determinants share a table, which can make additional rules redundant.
    equivalence_rules = [
        (lhs, column)
        for equivalent in determinants.values()
        for lhs, other in permutations(equivalent, 2)
        for column in other
    ]
    tables = {
        lhs_closure: frozenset().union(*equivalent)
        for lhs_closure, equivalent in determinants.items()
    }
    for lhs, rhs in _drop_redundant_rules(cover, equivalence_rules):
        tables[closure(lhs, rules)] |= {rhs}
    key_table = tables.pop(
        frozenset(structure.columns), frozenset(min(structure.keys, key=len))
    )
    candidates = [key_table, *tables.values()]

    def order_columns(columns: frozenset[str]) -> Columns:
        return tuple(column for column in structure.columns if column in columns)

    return [
        Relation(
            order_columns(table),
            sorted(map(order_columns, _enumerate_keys(table, rules))),
        )
        for table in candidates
        if not any(table < other for other in candidates)
    ]


def build_decomposed_model(
    relations: Mapping[str, Relation], types: Mapping[str, str]
) -> Model:
    """Build a model in which each table references every other table whose key it contains.

    Keys become unique constraints rather than primary keys because they may contain nulls. A table
    of constants has the empty key, which cannot be expressed as a constraint.
    """

    def build_table(name: str, relation: Relation) -> Table:
        contained_keys = {
            other: [key for key in keys if key and set(key) <= set(relation.columns)]
            for other, (_, keys) in relations.items()
            if other != name
        }
        foreign_keys = {
            other: min(keys, key=len) for other, keys in contained_keys.items() if keys
        }
        return Table(
            name,
            tuple(Column(column, types[column]) for column in relation.columns),
            unique=tuple(filter(None, relation.keys)),
            references=tuple(
                KeyReference(key, other, key) for other, key in foreign_keys.items()
            ),
        )

    return Model(build_table(name, relation) for name, relation in relations.items())


def join_decomposition(
    dfs: Sequence[DataFrame], structure: TableStructure
) -> DataFrame:
    """Return the null-safe natural join of the decomposed tables.

    Each step adds only columns determined by those already joined, so the join never fans out.
    """
    rules, (joined_df, *pending) = derive_rules(structure), dfs

    def get_determined_columns(df: DataFrame) -> list[str]:
        determined = closure(set(df.columns) & set(joined_df.columns), rules)
        return [column for column in df.columns if column in determined]

    while pending:
        next_df = next(
            (df for df in pending if get_determined_columns(df) == df.columns), None
        )
        if next_df is not None:
            joined_df, pending = _join_relation(joined_df, next_df), [
                df for df in pending if df is not next_df
            ]
        else:
            df = next(
                df
                for df in pending
                if set(get_determined_columns(df)) - set(joined_df.columns)
            )
            joined_df = _join_relation(
                joined_df, df.select(*map(quote, get_determined_columns(df))).distinct()
            )
    return joined_df.select(*map(quote, structure.columns))


def is_lossless_join(joined_df: DataFrame, original_df: DataFrame) -> bool:
    """Check that ``joined_df`` has each distinct original row exactly once, and no other rows."""
    combined_df = joined_df.withColumn("_joined", lit(1)).union(
        original_df.withColumn("_joined", lit(0))
    )
    is_preserved = aliased_columns(_intact="sum(_joined) = 1 AND count(*) > 1")
    return (
        combined_df.groupBy(*map(quote, joined_df.columns))
        .agg(*is_preserved)
        .filter("NOT _intact")
        .isEmpty()
    )


def _join_relation(df: DataFrame, relation_df: DataFrame) -> DataFrame:
    join_columns = [column for column in relation_df.columns if column in df.columns]
    if not join_columns:
        return df.withColumns(
            {
                name: relation_df.select(quote(name)).scalar()
                for name in relation_df.columns
            }
        )
    join_key = to_json(
        array(*(col(quote(column)).cast("string") for column in join_columns))
    )
    keyed_df = df.withColumns(
        {"_on": join_key, "_row": xxhash64(*map(quote, df.columns))}
    )
    lookup_df = relation_df.withColumn("_on", join_key).drop(*join_columns)
    return lookup(keyed_df, lookup_df, "_on", "inner", spread_by="_row").drop(
        "_on", "_row"
    )


def _minimize_determinant(
    lhs: frozenset[str], dependents: Set[str], rules: Sequence[Rule]
) -> frozenset[str]:
    """Return a minimal subset of ``lhs`` that still determines ``dependents``."""
    for column in sorted(lhs):
        if closure(lhs - {column}, rules).issuperset(dependents):
            lhs -= {column}
    return lhs


def _drop_redundant_rules(rules: list[Rule], assumed_rules: list[Rule]) -> list[Rule]:
    """Drop rules implied by the others and ``assumed_rules``, widest determinants first."""
    for rule in sorted(reversed(rules), key=lambda rule: -len(rule[0])):
        others = [other for other in rules if other != rule]
        if rule[1] in closure(rule[0], others + assumed_rules):
            rules = others
    return rules


def _enumerate_keys(
    table: frozenset[str], rules: Sequence[Rule]
) -> list[frozenset[str]]:
    """Find all minimal keys, searching only subsets that do not contain a known key."""
    keys, candidates = [], {table}
    while candidates := {
        subset for subset in candidates if closure(subset, rules) >= table
    }:
        keys.append(
            key := _minimize_determinant(min(candidates, key=sorted), table, rules)
        )
        superkeys = {subset for subset in candidates if key <= subset}
        candidates = candidates - superkeys | {
            superkey - {c} for superkey in superkeys for c in key
        }
    return keys
