"""Discover minimal keys and functional dependencies of any width without predefined candidates.

The search traverses the lattice of column sets bottom-up from the empty set. Each pass groups the
rows by all pending candidates at once. A group with multiple rows invalidates more than its own
candidate: no subset of its agree set (the columns on which the rows are equal) is a key, or
determines a column on which they differ. This prunes whole regions of the lattice, as in Papenbrock
and Naumann, "A Hybrid Approach to Functional Dependency Discovery" (2016).

For large tables, a candidate is first checked on a hash-based sample of groups, plus a few random
rows in case its cardinality is too low for that. Only candidates that pass are shuffled in full,
and every reported result is validated on all rows. For nearly unique candidates, only the hashes
are shuffled, followed by the rows with duplicate hashes. No other row can be a duplicate on a
superset, so those rows are materialized to validate supersets without rescanning the table.

Column sets are represented as bitmasks, with the table's first column as the lowest bit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from shopwright.functions.sql import all_set, aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.partitioning import choose_partition_count
from shopwright.operators.repeats import find_duplicate_candidates
from shopwright.operators.stacking import Tables, get_spark_session
from shopwright.runtime import inline_table, materialize, map_concurrently

Columns = tuple[str, ...]

MAX_COLUMNS = 63

_KEYS_SCHEMA = """table_name string, column_names string, width int, counted_rows bigint,
           primary_candidate boolean"""
_PROBED_GROUPS = 10_000
_GROUPS_PER_SAMPLED_ROW = 4
_PROBES_PER_PASS = 256
# Nearly unique sets produce about one group per hash, so each task gets half as many hashes.
_HASH_WEIGHT = 2
# Limits the distinct agree sets reported per candidate. A lower value would only add passes.
_MAX_COUNTEREXAMPLES = 64


class FunctionalDependency(NamedTuple):
    """A dependency ``determinant -> dependent``.

    ``repeats`` is the row count minus the number of distinct determinant values.
    """

    determinant: Columns
    dependent: str
    repeats: int


@dataclass(frozen=True)
class TableStructure:
    """A table's columns, with its minimal keys and dependencies."""

    columns: Columns
    keys: list[Columns]
    dependencies: list[FunctionalDependency]


def infer_table_structure(
    rows: DataFrame, min_duplicate_ratio: float
) -> TableStructure:
    """Find all minimal keys and the minimal dependencies whose determinant has enough duplicates.

    Nulls compare equal, and identical rows are deduplicated. The empty set is the key of a table
    with at most one row; otherwise it determines the table's constant columns.
    """
    row_hash = f"xxhash64({', '.join(map(quote, rows.columns))})"
    size, distinct_hashes = rows.selectExpr(
        "count(*)", f"count(DISTINCT {row_hash})"
    ).first()
    if distinct_hashes < size:
        rows = materialize(rows.distinct(), "distinct-rows")
        size = rows.count()
    min_duplicates = max(ceil(Fraction(str(min_duplicate_ratio)) * size), 1)
    search = _LatticeSearch(
        rows, size, len(rows.columns), min_duplicates, skip_nulls=False
    )
    return TableStructure(
        tuple(rows.columns), list(search.keys()), list(search.dependencies())
    )


def find_candidate_keys(tables: Tables, max_width: int) -> DataFrame:
    """Find every minimal unique set of up to ``max_width`` columns.

    Rows with a null in the set are ignored. A set with a null in every row is not unique.
    """

    def find_table_keys(name: str) -> list[tuple]:
        size = tables[name].count()
        key_counts = _LatticeSearch(
            tables[name], size, max_width, None, skip_nulls=True
        ).keys()
        return [
            (name, ",".join(key), len(key), n, n == size)
            for key, n in key_counts.items()
            if n
        ]

    spark = get_spark_session(tables)
    return inline_table(
        spark,
        chain(*map_concurrently(spark, tables, find_table_keys).values()),
        _KEYS_SCHEMA,
    )


class _Probe(NamedTuple):
    """Group by ``columns``, sample one in ``stride`` groups, and compare ``watched`` columns."""

    columns: int
    watched: int
    stride: int


class _Border:
    """The minimal sets of ``allowed`` columns that are not a subset of any invalidated set."""

    def __init__(self, allowed: int, max_width: int) -> None:
        self.sets = {0}
        self._allowed = allowed
        self._max_width = max_width

    def refute(self, mask: int) -> None:
        invalidated = {candidate for candidate in self.sets if not candidate & ~mask}
        self.sets -= invalidated
        for candidate in invalidated:
            if candidate.bit_count() < self._max_width:
                supersets = [
                    candidate | bit for bit in _iter_set_bits(self._allowed & ~mask)
                ]
                self.sets |= {
                    s for s in supersets if not _is_superset_of_any(s, self.sets)
                }


class _LatticeSearch:
    """Search until every border set is validated. Without ``min_duplicates``, find keys only."""

    def __init__(
        self,
        rows: DataFrame,
        size: int,
        max_width: int,
        min_duplicates: int | None,
        skip_nulls: bool,
    ) -> None:
        if len(rows.columns) > MAX_COLUMNS:
            raise ValueError(
                f"the search takes at most {MAX_COLUMNS} columns of a table"
            )
        self._names = rows.columns
        self._all = (1 << len(rows.columns)) - 1
        self._rows = rows.toDF(*(f"c{bit}" for bit in _iter_set_bits(self._all)))
        self._min_repeats = min_duplicates or 0
        self._skip_nulls = skip_nulls
        self._size = size
        self._stride = max(size // _PROBED_GROUPS, 1)
        self._keys = _Border(self._all, max_width)
        self._determinants = {
            bit: _Border(self._all & ~bit, max_width)
            for bit in _iter_set_bits(self._all)
            if min_duplicates
        }
        self._repeats: dict[int, int] = {}
        self._probed: set[int] = set()
        self._rare: set[int] = set()
        self._seemingly_rare: set[int] = set()
        self._suspects: list[tuple[list[int], DataFrame]] = []
        if skip_nulls:
            self._keys.refute(0)
        while probes := self._open_trials()[:_PROBES_PER_PASS]:
            self._learn(probes, self._run(probes) if size else [])

    def keys(self) -> dict[Columns, int]:
        """Map each key to the number of rows it uniquely identifies."""
        keys = [self._named(key) for key in sorted(self._keys.sets)]
        if not (self._skip_nulls and self._size and keys):
            return dict.fromkeys(keys, self._size)
        non_null_counts = (f"count_if({all_set(key)})" for key in keys)
        return dict(
            zip(
                keys, self._rows.toDF(*self._names).selectExpr(*non_null_counts).first()
            )
        )

    def dependencies(self) -> Iterator[FunctionalDependency]:
        for bit, border in self._determinants.items():
            for mask in sorted(border.sets):
                yield FunctionalDependency(
                    self._named(mask), *self._named(bit), self._repeats[mask]
                )

    def _named(self, mask: int) -> Columns:
        return tuple(name for i, name in enumerate(self._names) if mask >> i & 1)

    def _open_trials(self) -> list[_Probe]:
        """Return the pending probes, ordered by ascending column count.

        Sets that appear nearly unique are counted exactly to prune their supersets. These counts
        take several scans, so they are deferred and batched once no other probes are pending.
        """
        borders = self._determinants.items()
        counted = self._repeats.keys()
        unverified = sorted(self._seemingly_rare - counted, key=int.bit_count)
        candidates = self._keys.sets | {
            next(
                (subset for subset in unverified if not subset & ~determinant),
                determinant,
            )
            for _, border in borders
            for determinant in border.sets - counted
        }
        if candidates == {0} and not self._probed:
            # Single columns always follow the empty set, so probe them in the same pass.
            candidates.update(_iter_set_bits(self._all))

        def build_probe(mask: int) -> _Probe:
            if self._kept_part(mask) is not None:
                return _Probe(mask, self._all & ~mask, 1)
            if mask not in self._probed:
                return _Probe(mask, self._all & ~mask, self._stride)
            dependents = sum(
                bit for bit, border in borders if _is_superset_of_any(mask, border.sets)
            )
            return _Probe(mask, dependents & ~mask, 1)

        probes = list(map(build_probe, sorted(candidates - counted, key=int.bit_count)))
        return [probe for probe in probes if not self._needs_suspects(probe)] or probes

    def _kept_part(self, mask: int) -> int | None:
        """Return a subset whose duplicate rows are materialized and fit in one probe, if any."""
        subsets = [
            subset
            for masks, _ in self._suspects
            for subset in masks
            if not subset & ~mask
        ]
        eligible = [
            subset for subset in subsets if 2 * self._repeats[subset] <= _PROBED_GROUPS
        ]
        return min(eligible, key=self._repeats.get, default=None)

    def _needs_suspects(self, probe: _Probe) -> bool:
        return (
            probe.columns in self._seemingly_rare
            and self._kept_part(probe.columns) is None
        )

    def _learn(self, probes: list[_Probe], summaries: list[Row]) -> None:
        summaries_by_mask = defaultdict(list)
        counterexamples = set()
        for summary in summaries:
            summaries_by_mask[summary.columns].append(summary)
        for mask, watched, stride in probes:
            duplicates = sum(
                summary.rows - summary.groups for summary in summaries_by_mask[mask]
            )
            self._probed.add(mask)
            if stride == 1:
                self._repeats[mask] = duplicates
            if duplicates * stride < self._min_repeats:
                (self._rare if stride == 1 else self._seemingly_rare).add(mask)
            counterexamples |= {
                (mask | agree_set, watched & ~agree_set)
                for summary in summaries_by_mask[mask]
                for agree_set in (summary.widest, summary.common)
                if agree_set is not None
            }
        for agree_set, diff_set in sorted(
            counterexamples, key=lambda pair: -pair[0].bit_count()
        ):
            self._keys.refute(agree_set)
            for bit in self._determinants.keys() & _iter_set_bits(diff_set):
                self._determinants[bit].refute(agree_set)
        for border in self._determinants.values():
            border.sets = {
                mask
                for mask in border.sets
                if not _is_superset_of_any(mask, self._rare)
            }

    def _run(self, probes: list[_Probe]) -> list[Row]:
        """Collect a few summary rows per probe with group counts, row counts and agree sets."""
        bits = list(_iter_set_bits(self._all))
        keys = {f"k{bit}": f"IF(columns & {bit} != 0, c{bit}, NULL)" for bit in bits}
        watched = {bit: f"IF(watched & {bit} != 0, h{bit}, NULL)" for bit in bits}
        constant_mask = " + ".join(
            f"IF(min({h}) = max({h}), {bit}L, 0L)" for bit, h in watched.items()
        )
        agree_set_expr = f"IF(count(*) > 1, ({constant_mask}) & ~bit_or(skipped), NULL)"
        groups_df = (
            self._tried_rows(probes)
            .select("*", *aliased_columns(**keys))
            .filter("columns & skipped = 0")
            .filter(f"stride = 1 OR drawn OR xxhash64({', '.join(keys)}) % stride = 0")
            .groupBy("columns", *keys)
            .agg(*aliased_columns(rows="count(*)", agreed=agree_set_expr))
        )
        summary_aggs = aliased_columns(
            groups="count(*)",
            rows="sum(rows)",
            widest="max_by(agreed, bit_count(agreed))",
            common="bit_and(agreed)",
        )
        bucket = aliased_columns(lane=f"pmod(hash(agreed), {_MAX_COUNTEREXAMPLES})")
        return groups_df.groupBy("columns", *bucket).agg(*summary_aggs).collect()

    def _tried_rows(self, probes: list[_Probe]) -> DataFrame:
        """Replicate the rows once per probe.

        Single-row groups cannot invalidate a candidate and may be omitted. Nearly unique sets run
        in a separate pass, which materializes their duplicate candidates if the table is large.
        """
        bits = list(_iter_set_bits(self._all))
        null_mask = " + ".join(f"IF(c{bit} IS NULL, {bit}L, 0L)" for bit in bits)
        hashes = {f"h{bit}": f"xxhash64(c{bit})" for bit in bits}
        is_sampled = f"rand(0) * {_GROUPS_PER_SAMPLED_ROW * self._stride} < 1"
        derived = aliased_columns(
            **hashes, skipped=null_mask if self._skip_nulls else "0L", drawn=is_sampled
        )

        def to_array_expr(batch: list[_Probe]) -> str:
            return f"array({', '.join('({}L, {}L, {}L)'.format(*probe) for probe in batch)})"

        def explode_probes(rows: DataFrame, array_expr: str) -> DataFrame:
            inline_expr = f"inline({array_expr}) AS (columns, watched, stride)"
            return rows.select("*", *derived).selectExpr("*", inline_expr).drop("_set")

        probes_by_subset = defaultdict(list)
        for probe in probes:
            probes_by_subset[self._kept_part(probe.columns)].append(probe)
        near_unique = [probe.columns for probe in probes if self._needs_suspects(probe)]
        if choose_partition_count(
            self._rows.sparkSession, self._size * len(near_unique), narrow=True
        ):
            column_sets = [
                [f"c{bit}" for bit in _iter_set_bits(mask)] for mask in near_unique
            ]
            candidates_df = find_duplicate_candidates(
                self._rows, column_sets, _HASH_WEIGHT * self._size
            )
            self._suspects.append((near_unique, materialize(candidates_df, "suspects")))
            probes_by_subset = {probe.columns: [probe] for probe in probes}

        dfs = (
            [explode_probes(self._rows, to_array_expr(probes_by_subset[None]))]
            if None in probes_by_subset
            else []
        )
        for masks, candidates_df in self._suspects:
            if indices := [
                i for i, mask in enumerate(masks) if mask in probes_by_subset
            ]:
                cases = (
                    f"WHEN {i} THEN {to_array_expr(probes_by_subset[masks[i]])}"
                    for i in indices
                )
                dfs.append(
                    explode_probes(candidates_df, f"CASE _set {' '.join(cases)} END")
                )
        return union_all(dfs)


def _iter_set_bits(mask: int) -> Iterator[int]:
    return (1 << i for i in range(mask.bit_length()) if mask >> i & 1)


def _is_superset_of_any(mask: int, others: Iterable[int]) -> bool:
    return any(not other & ~mask for other in others)
