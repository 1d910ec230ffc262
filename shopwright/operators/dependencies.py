"""Unique key and functional dependency discovery.

Candidates are validated against all rows. To keep the shuffle small, they are first pruned using
bounds derived from cheaper statistics.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwright.functions.sql import all_set, is_in, aliased_columns, quote
from shopwright.operators.id_sets import bit_mask_expr, block_index_expr
from shopwright.operators.profiling import Frequencies, collect_frequencies
from shopwright.operators.repeats import find_duplicate_candidates
from shopwright.operators.sketches import estimate_distinct_counts
from shopwright.operators.stacking import (
    ColumnSet,
    Tables,
    packed_counts,
    get_spark_session,
    describe_column_sets,
    stack_column_sets,
    summarize_value_counts,
)
from shopwright.runtime import inline_table, materialize, map_concurrently
from shopwright.schema.spec import INTEGER_TYPES

_DEPENDENCY_SCHEMA = "table_name string, determinant string, dependent string"
_PROBE_HASH_RANGE = 2**64 // 32
_PROBE_ROW_FRACTION = 1 / 256
# Up to this duplicate ratio, extracting a column's duplicates is cheaper than grouping all rows.
_LOW_DUPLICATE_RATIO = 0.25
# A dependency violated by most duplicates exceeds its tolerance on a sample of groups whose
# fraction is only a few times that tolerance.
_PROBE_TOLERANCE_MULTIPLIER = 4
# Sixteen standard errors below a sketch's estimate, treated as a safe lower bound on the count.
_ESTIMATE_LOWER_BOUND_FACTOR = 0.9


@dataclass(frozen=True)
class Dependency:
    """A candidate functional dependency ``determinant -> dependent`` within a table."""

    table: str
    determinant: tuple[str, ...]
    dependent: str

    @property
    def column_set(self) -> ColumnSet:
        """The dependent followed by the determinant, excluding rows with a null in the latter."""
        return ColumnSet(
            self.table, (self.dependent, *self.determinant), all_set(self.determinant)
        )


def count_duplicates(tables: Tables, column_sets: Sequence[ColumnSet]) -> DataFrame:
    """Count rows and duplicates per column set.

    ``surplus_rows`` is the number of ``counted_rows`` beyond the first occurrence of each value.
    """
    agg_exprs = aliased_columns(
        counted_rows="sum(rows)", surplus_rows="sum(rows - distinct_values)"
    )
    return (
        describe_column_sets(tables, column_sets)
        .join(
            packed_counts(tables, column_sets).groupBy("set_id").agg(*agg_exprs),
            "set_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "table_name", "column_name AS column_names", "counted_rows", "surplus_rows"
        )
    )


def duplicate_lower_bound(first: Frequencies, second: Frequencies) -> int:
    """Return a lower bound on a column pair's duplicate count, by the pigeonhole principle."""
    return max(
        0,
        first.top_count - second.nulls - second.distinct_count,
        second.top_count - first.nulls - first.distinct_count,
        first.filled - second.nulls - first.distinct_count * second.distinct_count,
    )


def find_minimal_keys(tables: Tables) -> DataFrame:
    """Find all minimal unique keys of one or two columns, ignoring rows with a null in the key.

    Single columns are profiled first. A pair is fully shuffled only if neither column is unique
    and neither their frequencies nor a sample prove that it has duplicates.
    """
    single_keys = []
    candidate_pairs = []
    row_counts = []
    for table, column_stats in collect_frequencies(tables).items():
        row_counts.append(
            (table, max(stats.row_count for stats in column_stats.values()))
        )
        single_keys += [
            (table, name, 1, c.filled)
            for name, c in column_stats.items()
            if c.top_count == 1
        ]
        non_unique_columns = [
            name for name, stats in column_stats.items() if stats.surplus
        ]
        candidate_pairs += [
            ColumnSet.filled(table, first, second)
            for first, second in combinations(non_unique_columns, 2)
            if not duplicate_lower_bound(column_stats[first], column_stats[second])
        ]

    spark = get_spark_session(tables)
    schema = "table_name string, column_names string, width int, counted_rows bigint"
    table_sizes = inline_table(spark, row_counts, "table_name string, size bigint")
    unique_pairs = count_duplicates(
        tables, _prefilter_unique_sets(tables, candidate_pairs)
    )
    unique_pairs = unique_pairs.filter("counted_rows > 0 AND surplus_rows = 0")
    return (
        inline_table(spark, single_keys, schema)
        .union(
            unique_pairs.selectExpr("table_name", "column_names", "2", "counted_rows")
        )
        .join(broadcast(table_sizes), "table_name")
        .selectExpr("* EXCEPT (size)", "counted_rows = size AS primary_candidate")
    )


def measure_dependencies(tables: Tables, candidates: Sequence[Dependency]) -> DataFrame:
    """Compute violation metrics for each candidate dependency.

    Rows with a null determinant are skipped, and a null dependent counts as a distinct value.
    ``rows_to_fix`` is the minimum number of rows to change for the dependency to hold.
    """
    metrics_df = (
        _determinant_groups(tables, [candidate.column_set for candidate in candidates])
        .groupBy("set_id")
        .agg(
            *aliased_columns(
                counted_rows="sum(rows)",
                group_count="count(*)",
                violating_groups="count_if(variants > 1)",
                rows_to_fix="sum(rows - agreeing)",
            )
        )
    )
    candidates_df = inline_table(
        metrics_df.sparkSession,
        [
            (i, c.table, ",".join(c.determinant), c.dependent)
            for i, c in enumerate(candidates)
        ],
        f"set_id int, {_DEPENDENCY_SCHEMA}",
    )
    return candidates_df.join(metrics_df, "set_id", "left").drop("set_id").fillna(0)


def find_approximate_dependencies(tables: Tables, tolerance: float) -> DataFrame:
    """Find approximate functional dependencies between pairs of columns.

    ``tolerance`` limits violations to a fraction of the determinant's duplicate rows.

    Each distinct value pair beyond one per determinant value implies at least one violation, so
    distinct-count sketches of the pairs prune most candidates without a shuffle. Sketches cannot
    prune nearly unique determinants, so those are first checked on their few duplicate rows.

    ``repeated_share`` is the determinant's duplicate ratio, and ``majority_share`` is the fraction
    of rows with the dependent's most common value, including null.
    """
    counts = collect_frequencies(tables)
    candidates = [
        Dependency(table, (determinant,), dependent)
        for table, column_stats in counts.items()
        for (determinant, det_stats), (dependent, dep_stats) in permutations(
            column_stats.items(), 2
        )
        if 1 < det_stats.distinct_count < det_stats.filled
        and _violation_lower_bound(det_stats, dep_stats)
        <= tolerance * det_stats.surplus
    ]
    estimates = estimate_distinct_counts(
        tables, [candidate.column_set for candidate in candidates]
    )
    shortlist = []
    for row in estimates.collect():
        candidate = candidates[row.set_id]
        det_stats = counts[candidate.table][candidate.determinant[0]]
        extra_pairs = (
            _ESTIMATE_LOWER_BOUND_FACTOR * row.distinct_estimate
            - det_stats.distinct_count
        )
        if extra_pairs <= tolerance * det_stats.surplus:
            shortlist.append(candidate)

    shortlist = _prefilter_dependencies(tables, shortlist, counts, tolerance)
    shares = []
    for dependency in shortlist:
        det_stats, dep_stats = (
            counts[dependency.table][c]
            for c in (*dependency.determinant, dependency.dependent)
        )
        majority_share = max(dep_stats.top_count, dep_stats.nulls) / dep_stats.row_count
        names = dependency.table, *dependency.determinant, dependency.dependent
        shares.append((*names, det_stats.surplus / det_stats.filled, majority_share))
    shares = inline_table(
        get_spark_session(tables),
        shares,
        f"{_DEPENDENCY_SCHEMA}, repeated_share double, majority_share double",
    )
    return (
        measure_dependencies(tables, shortlist)
        .filter(f"rows_to_fix <= {tolerance} * (counted_rows - group_count)")
        .join(broadcast(shares), shares.columns[:3])
    )


def find_unique_sets(
    tables: Tables, column_sets: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return the column sets without duplicates, fully shuffling only those unique in a sample.

    A leading integer column would usually pass the sample check, so it is fully checked in that
    same scan. A table is then rescanned only if another of its column sets appears unique.
    """

    def is_leading_integer(column_set: ColumnSet) -> bool:
        name, data_type = tables[column_set.table].dtypes[0]
        return column_set.columns == (name,) and data_type in INTEGER_TYPES

    id_columns = list(filter(is_leading_integer, column_sets))
    candidates = _prefilter_unique_sets(tables, column_sets, in_full=id_columns)
    unverified = [
        column_set for column_set in candidates if column_set not in id_columns
    ]
    duplicate_counts = (
        count_duplicates(tables, unverified).filter("surplus_rows > 0").collect()
    )
    non_unique = {(row.table_name, row.column_names) for row in duplicate_counts}
    return [
        column_set
        for column_set in candidates
        if (column_set.table, column_set.name) not in non_unique
    ]


def _prefilter_unique_sets(
    tables: Tables,
    column_sets: Sequence[ColumnSet],
    in_full: Collection[ColumnSet] = (),
) -> list[ColumnSet]:
    """Return the column sets with no duplicates in a hash-range sample, pending a full check.

    Equal values have equal hashes, so any duplicate in the sample is real. On a large table this
    prunes nearly every non-unique set at a fraction of the shuffle cost. A low-cardinality set may
    have no values in the range, so some rows are also sampled at random. Sets in ``in_full`` are
    fully checked in the same scan. Integers are shuffled as bitmaps, as in :func:`packed_counts`.
    """
    stacked_df = stack_column_sets(tables, column_sets)
    in_hash_range = (
        f"xxhash64({', '.join(stacked_df.columns)}) BETWEEN 0 AND {_PROBE_HASH_RANGE}"
    )
    needs_full_check = is_in("set_id", map(column_sets.index, in_full))
    duplicates_df = (
        stacked_df.filter(
            f"{needs_full_check} OR {in_hash_range} OR rand(0) < {_PROBE_ROW_FRACTION}"
        )
        .groupBy(
            *stacked_df.drop("integer_0").columns,
            *aliased_columns(block=block_index_expr("integer_0")),
        )
        .agg(
            *aliased_columns(
                rows="count(*)", mask=f"bit_or({bit_mask_expr('integer_0')})"
            )
        )
        .filter("rows > coalesce(bit_count(mask), 1)")
    )
    non_unique_ids = {
        row.set_id for row in duplicates_df.select("set_id").distinct().collect()
    }
    return [
        column_set
        for set_id, column_set in enumerate(column_sets)
        if set_id not in non_unique_ids
    ]


def _determinant_groups(tables: Tables, column_sets: Sequence[ColumnSet]) -> DataFrame:
    """Aggregate by determinant value.

    ``rows`` is the group size, ``variants`` the number of distinct dependent values, and
    ``agreeing`` the row count of the most common one.
    """
    agg_exprs = aliased_columns(
        variants="count(*)", rows="sum(rows)", agreeing="max(rows)"
    )
    return summarize_value_counts(
        tables,
        column_sets,
        lambda slot: not slot.endswith("_0"),
        lambda counts, determinant: counts.groupBy(*determinant).agg(*agg_exprs),
    )


def _prefilter_dependencies(
    tables: Tables,
    candidates: list[Dependency],
    counts: Mapping[str, Mapping[str, Frequencies]],
    tolerance: float,
) -> list[Dependency]:
    """Drop candidates whose violations in a sample already exceed the whole table's tolerance.

    A nearly unique determinant is checked on its duplicates, since no other row can be a violation.
    Other determinants are sampled by hash range. Both methods keep groups intact, so every
    violation found is real.
    """

    def get_determinant_stats(candidate: Dependency) -> Frequencies:
        return counts[candidate.table][candidate.determinant[0]]

    def materialize_duplicate_candidates(table: str) -> DataFrame:
        table_candidates = [
            candidate for candidate in near_unique if candidate.table == table
        ]
        columns = dict.fromkeys(
            quote(name)
            for candidate in table_candidates
            for name in candidate.column_set.columns
        )
        df = find_duplicate_candidates(
            tables[table].select(*columns),
            determinants[table],
            get_determinant_stats(table_candidates[0]).row_count,
        )
        not_null = f"array({', '.join(map(all_set, determinants[table]))})[_set]"
        return materialize(df.filter(not_null), "possible-repeats")

    def build_sample_set(candidate: Dependency) -> ColumnSet:
        full_set = candidate.column_set
        if candidate in near_unique:
            set_index = determinants[candidate.table].index(candidate.determinant)
            return replace(
                full_set,
                table=f"repeats {candidate.table}",
                where=f"_set = {set_index}",
            )
        hash_expr = f"xxhash64({', '.join(map(quote, candidate.determinant))})"
        max_hash = int(min(_PROBE_TOLERANCE_MULTIPLIER * tolerance, 0.25) * 2**64)
        sample_filter = f"{full_set.where} AND {hash_expr} BETWEEN 0 AND {max_hash}"
        return replace(full_set, table=f"all {candidate.table}", where=sample_filter)

    if not candidates:
        return candidates
    near_unique = [
        c
        for c in candidates
        if get_determinant_stats(c).surplus
        <= _LOW_DUPLICATE_RATIO * get_determinant_stats(c).filled
    ]
    determinants = {
        name: sorted({c.determinant for c in near_unique if c.table == name})
        for name in tables
    }
    duplicate_dfs = map_concurrently(
        get_spark_session(tables),
        filter(determinants.get, tables),
        materialize_duplicate_candidates,
    )
    sources = {f"all {name}": df for name, df in tables.items()}
    sources |= {f"repeats {name}": df for name, df in duplicate_dfs.items()}
    groups = _determinant_groups(
        sources, list(map(build_sample_set, candidates))
    ).groupBy("set_id")
    results = groups.agg(*aliased_columns(fixes="sum(rows - agreeing)")).collect()
    violations = {candidates[set_id]: count for set_id, count in results}
    # Allow one extra row so borderline candidates are decided by the exact full count.
    return [
        c
        for c in candidates
        if violations.get(c, 0) <= tolerance * get_determinant_stats(c).surplus + 1
    ]


def _violation_lower_bound(determinant: Frequencies, dependent: Frequencies) -> int:
    """Return a lower bound on the number of violating rows.

    If a dependency holds, the dependent has neither more distinct values nor smaller groups than
    the determinant.
    """
    return max(
        dependent.distinct_count - determinant.nulls - determinant.distinct_count,
        determinant.top_count - max(dependent.top_count, dependent.nulls),
    )
