"""Discover composite and string-keyed references between tables, and find their orphan rows.

Composite candidates are built from narrower references one column at a time, as in De Marchi et
al., "Unary and n-ary Inclusion Dependency Discovery in Relational Databases" (2009).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, to_json, xxhash64

from shopwright.functions.sql import all_set, matching_labels, quote
from shopwright.operators.overlaps import Pair, cogroup_values, compute_overlaps
from shopwright.operators.samples import SampledTables
from shopwright.operators.skew import lookup
from shopwright.operators.stacking import ColumnSet, Tables, get_spark_session
from shopwright.runtime import inline_table, materialize
from shopwright.schema.spec import KeyReference, Model

REFERENCE_SCHEMA = "child_table string, child_columns string, parent_table string, parent_columns string"

_KEY_TYPES = ("bigint", "string")
# Added to the allowed orphan ratio to get the fraction of values checked by the prefilter.
_PROBE_MARGIN = Fraction(1, 20)


@dataclass(frozen=True)
class Reference:
    """A reference whose ``links`` pair child columns with parent columns of the same type.

    Rows with a null in any linked column are ignored on both sides.
    """

    child: str
    parent: str
    links: tuple[tuple[str, str], ...]

    @property
    def sets(self) -> Pair:
        child_columns, parent_columns = zip(*self.links)
        return ColumnSet.filled(self.child, *child_columns), ColumnSet.filled(
            self.parent, *parent_columns
        )

    @property
    def names(self) -> tuple[str, str, str, str]:
        child_set, parent_set = self.sets
        return self.child, child_set.name, self.parent, parent_set.name

    @property
    def label(self) -> str:
        """A label identifying the reference within its child table, e.g. ``a,b -> parent(x,y)``."""
        _, child_columns, parent, parent_columns = self.names
        return f"{child_columns} -> {parent}({parent_columns})"

    @property
    def parts(self) -> list[Reference]:
        """The sub-references formed by dropping one column pair."""
        return [
            replace(self, links=subset)
            for subset in combinations(self.links, len(self.links) - 1)
        ]

    @property
    def rule(self) -> KeyReference:
        """The equivalent ``KeyReference`` constraint on the child table."""
        child_columns, parent_columns = zip(*self.links)
        return KeyReference(child_columns, self.parent, parent_columns)


class Inclusion(NamedTuple):
    """A reference's row and orphan counts, and whether its parent columns form a unique key."""

    reference: Reference
    checked_rows: int
    orphan_rows: int
    to_key: bool


def declared_references(model: Model) -> list[Reference]:
    """Return the model's declared references, deduplicated."""
    return [
        Reference(table.name, key.parent, tuple(zip(key.columns, key.parent_columns)))
        for table in model.values()
        for key in dict.fromkeys(table.references)
    ]


def with_sample(tables: Tables) -> SampledTables:
    """Wrap the tables with a sample of their bigint and string columns, reused across passes."""
    return SampledTables(tables, _KEY_TYPES)


def find_inclusions(
    tables: Tables,
    parents: Collection[str],
    max_orphan_ratio: float,
    candidate_filter: Callable[[Reference], bool] = lambda reference: True,
) -> Iterator[Inclusion]:
    """Yield bigint and string inclusion dependencies from any table to another in ``parents``.

    A reference is valid if it has rows, its orphan ratio is at most ``max_orphan_ratio``, and all
    its sub-references are valid. Each arity takes one pass over the remaining candidate columns.
    Most composite candidates are spurious and are pruned first using a subset of their values.
    ``candidate_filter`` selects which single-column references to consider.
    """
    orphan_tolerance = Fraction(str(max_orphan_ratio))
    type_compatible = [
        Reference(child, parent, ((child_column, parent_column),))
        for child, parent in product(tables, parents)
        for (child_column, child_type), (parent_column, parent_type) in product(
            tables[child].dtypes, tables[parent].dtypes
        )
        if child != parent and child_type == parent_type and child_type in _KEY_TYPES
    ]
    candidates = unary_references = list(filter(candidate_filter, type_compatible))
    while candidates:
        valid_inclusions = [
            inclusion
            for inclusion in measure_references(tables, candidates)
            if inclusion.checked_rows
            and inclusion.orphan_rows <= orphan_tolerance * inclusion.checked_rows
        ]
        yield from valid_inclusions
        row_counts = {
            inclusion.reference: inclusion.checked_rows
            for inclusion in valid_inclusions
        }
        extended_references = _extend_references(
            list(row_counts), unary_references, tables
        )
        max_row_counts = {
            reference: min(row_counts[part] for part in reference.parts)
            for reference in extended_references
        }
        candidates = _prefilter_references(tables, max_row_counts, orphan_tolerance)


def measure_references(
    tables: Tables, references: Collection[Reference]
) -> Iterator[Inclusion]:
    """Count each reference's child rows and how many of them have no matching parent row."""
    pairs = [reference.sets for reference in references]
    self_pairs = dict.fromkeys(
        (column_set, column_set) for pair in pairs for column_set in pair
    )
    overlaps = compute_overlaps(tables, [*pairs, *self_pairs])
    for reference, (child, parent) in zip(references, pairs):
        checked_rows = overlaps[child, child].rows
        parent_stats = overlaps[parent, parent]
        orphan_count = checked_rows - overlaps[child, parent].rows
        yield Inclusion(
            reference,
            checked_rows,
            orphan_count,
            parent_stats.values == parent_stats.rows,
        )


def orphans(tables: Tables, references: Collection[Reference]) -> DataFrame:
    """Return each orphan ``value`` per reference, as a string array, with its ``row_count``."""
    spark = get_spark_session(tables)
    if not references:
        return inline_table(
            spark, [], f"{REFERENCE_SCHEMA}, value array<string>, row_count bigint"
        )
    column_sets, cogrouped_df = cogroup_values(
        tables, [reference.sets for reference in references]
    )
    rows = [
        (*map(column_sets.index, reference.sets), *reference.names)
        for reference in references
    ]
    references_df = inline_table(
        spark, rows, f"child_id int, parent_id int, {REFERENCE_SCHEMA}"
    )
    slots_by_position = defaultdict(list)
    for slot in cogrouped_df.drop("own", "holders", "partners").columns:
        slots_by_position[int(slot.partition("_")[2])].append(f"string({slot})")
    value_exprs = ", ".join(
        f"coalesce({', '.join(slots_by_position[position])})"
        for position in sorted(slots_by_position)
    )
    orphans_df = cogrouped_df.selectExpr(
        "own.set_id AS child_id",
        "explode(array_except(partners, holders.set_id)) AS parent_id",
        f"array_compact(array({value_exprs})) AS value",
        "own.rows AS row_count",
    )
    return (
        broadcast(references_df)
        .join(orphans_df, references_df.columns[:2])
        .drop(*references_df.columns[:2])
    )


def orphan_rows(tables: Tables, reference: Reference) -> DataFrame:
    """Return each orphan child row as a ``row`` struct, along with its ``unknown_columns``.

    ``unknown_columns`` lists the columns whose value appears in no parent row. If it is empty, each
    value exists in the parent but the combination does not. Only distinct keys are joined to the
    parent, and only orphan keys are joined back to the child rows.
    """
    join_keys = [f"value_{i}" for i in range(len(reference.links))]
    child_keys_df, parent_keys_df = (
        tables[column_set.table]
        .select(*map(quote, column_set.columns))
        .toDF(*join_keys)
        for column_set in reference.sets
    )
    keys_not_null = all_set(join_keys)
    orphan_keys_df = (
        child_keys_df.filter(keys_not_null)
        .distinct()
        .join(parent_keys_df.filter(keys_not_null).distinct(), join_keys, "anti")
    )
    flagged_df = orphan_keys_df = materialize(
        orphan_keys_df.withColumn("spread", xxhash64(*join_keys)), "orphans"
    )
    unknown_predicates = {}
    for key, (column, _) in zip(join_keys, reference.links):
        parent_values_df = (
            parent_keys_df.select(key).distinct().withColumn(f"known_{key}", lit(True))
        )
        flagged_df = lookup(
            flagged_df,
            parent_values_df,
            key,
            spread_by="spread",
            keys_from=orphan_keys_df,
        )
        unknown_predicates[column] = f"known_{key} IS NULL"

    key_exprs = (
        col(quote(column)).alias(key)
        for key, (column, _) in zip(join_keys, reference.links)
    )
    child_df = (
        tables[reference.child]
        .select(struct("*").alias("row"), *key_exprs)
        .filter(keys_not_null)
    )
    labeled_keys_df = flagged_df.selectExpr(
        *join_keys, f"{matching_labels(unknown_predicates)} AS unknown_columns"
    )
    labeled_keys_df = materialize(labeled_keys_df, "judged-orphans")
    salted_df = child_df.withColumn("spread", xxhash64(to_json("row")))
    orphans_df = lookup(
        salted_df, labeled_keys_df, join_keys, "inner", spread_by="spread"
    )
    return orphans_df.select("row", "unknown_columns")


def _prefilter_references(
    tables: Tables, max_row_counts: Mapping[Reference, int], orphan_tolerance: Fraction
) -> list[Reference]:
    """Drop references whose orphans in a hash-based sample already exceed the full-table limit.

    Equal values have equal hashes, so any orphan in the sample is a true orphan. ``max_row_counts``
    bounds each reference's row count, which cannot exceed that of any of its sub-references.
    """
    references = list(max_row_counts)
    fraction = orphan_tolerance + _PROBE_MARGIN
    if not references or fraction >= Fraction(1, 2):
        return references

    def sample_by_hash(column_set: ColumnSet) -> ColumnSet:
        hash_expr = f"xxhash64({', '.join(map(quote, column_set.columns))})"
        predicate = (
            f"{column_set.where} AND {hash_expr} BETWEEN 0 AND {int(fraction * 2**64)}"
        )
        return replace(column_set, where=predicate)

    child_sets = list(dict.fromkeys(reference.sets[0] for reference in references))
    pairs = [tuple(map(sample_by_hash, reference.sets)) for reference in references]
    overlaps = compute_overlaps(
        tables, [*pairs, *((child, child) for child in map(sample_by_hash, child_sets))]
    )
    return [
        reference
        for reference, (child, parent) in zip(references, pairs)
        if overlaps[child, child].rows - overlaps[child, parent].rows
        <= orphan_tolerance * max_row_counts[reference]
    ]


def _extend_references(
    valid_references: list[Reference], unary_references: list[Reference], tables: Tables
) -> Iterator[Reference]:
    """Yield one-column extensions, in child column order, whose sub-references are all valid."""
    valid_set = set(valid_references)
    links_by_table_pair = defaultdict(list)
    for unary in unary_references:
        links_by_table_pair[unary.child, unary.parent] += unary.links
    for reference in valid_references:
        column_order, (child, parent) = tables[reference.child].columns, reference.sets
        for child_column, parent_column in links_by_table_pair[
            reference.child, reference.parent
        ]:
            if (
                column_order.index(child_column) > column_order.index(child.columns[-1])
                and parent_column not in parent.columns
            ):
                candidate = replace(
                    reference, links=(*reference.links, (child_column, parent_column))
                )
                if valid_set.issuperset(candidate.parts):
                    yield candidate
