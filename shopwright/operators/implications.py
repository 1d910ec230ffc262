"""If-then rules that a table's rows nearly always keep.

A row is reduced to the conditions that it meets, and equal sets of conditions are counted once.
Premises then grow a condition at a time, and are counted on those sets instead of the rows. One is
extended only while it is frequent and narrows each of its parts; otherwise it matches the same rows
as a shorter one, and so do its extensions (Bastide et al., "Mining Frequent Patterns with Counting
Inference", 2000).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import combinations, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopwright.functions.sql import literal, named, quote
from shopwright.operators.frames import union_all
from shopwright.operators.profiling import small_domains
from shopwright.operators.stacking import Tables, session_of
from shopwright.runtime import inline_table, materialize

_RULES = """table_name string, premise string, conclusion string, matching_rows bigint,
            violations bigint"""
# The number of a condition that every row meets.
_ALWAYS = -1

# A table and the ascending numbers of some conditions on different columns of it.
_Premise = tuple[str, tuple[int, ...]]


class _Condition(NamedTuple):
    table: str
    column: str
    wording: str
    test: str


@dataclass(frozen=True)
class Thresholds:
    """What it takes for a rule to qualify; see ``discover_conditional_rules``."""

    min_share: float = 0.01
    max_violation_share: float = 0.05
    min_expected: float = 10
    max_share_of_expected: float = 0.5

    def is_frequent(self, matching: int, size: int) -> bool:
        return matching > 0 and matching >= Fraction(str(self.min_share)) * size

    def is_convincing(self, matching: int, violations: int, expected: Fraction) -> bool:
        _, of_matching, least, of_expected = (
            Fraction(str(bound)) for bound in astuple(self)
        )
        rare = violations <= of_matching * matching
        return rare and expected >= least and violations < of_expected * expected


def conditional_rules(
    tables: Tables, max_values: int, thresholds: Thresholds
) -> DataFrame:
    """The qualifying rules of which no part of the premise qualifies for the same conclusion."""
    conditions = list(_conditions(tables, max_values))
    patterns = union_all(
        _patterns(name, frame, conditions) for name, frame in tables.items()
    )
    patterns = materialize(patterns, "patterns")
    level = overall = _tally(patterns, [(table, ()) for table in tables])
    concluded: dict[_Premise, set[int]] = defaultdict(set)
    rules = []
    while premises := list(_extensions(level, overall, conditions, thresholds)):
        level = _tally(patterns, premises)
        for (table, premise), met in level.items():
            matching = met[_ALWAYS]
            everywhere = overall[table, ()]
            known = concluded[table, premise]
            known.update(*(concluded[table, part] for part in _parts(premise)))
            used = {conditions[number].column for number in premise}
            for number in everywhere.keys() - known - {_ALWAYS}:
                conclusion = conditions[number]
                violations = matching - met[number]
                expected = matching * (
                    1 - Fraction(everywhere[number], everywhere[_ALWAYS])
                )
                convincing = thresholds.is_convincing(matching, violations, expected)
                if convincing and conclusion.column not in used:
                    known.add(number)
                    wording = " and ".join(conditions[part].wording for part in premise)
                    rules.append(
                        (table, wording, conclusion.wording, matching, violations)
                    )
    return inline_table(session_of(tables), sorted(rules), _RULES)


def _conditions(tables: Tables, max_values: int) -> Iterator[_Condition]:
    """Column by column: its codes, if it has few, then being null, and last not being null."""
    codes = defaultdict(list)
    for table, column, value, _ in sorted(
        small_domains(tables, max_values).dropna().collect()
    ):
        codes[table, column].append(value)
    for table, frame in tables.items():
        for column, data_type in frame.dtypes:
            for value in (
                ("false", "true") if data_type == "boolean" else codes[table, column]
            ):
                test = f"{quote(column)} = CAST({literal(value)} AS {data_type})"
                yield _Condition(table, column, f"{column} = {value}", test)
            for state in ("is null", "is not null"):
                yield _Condition(
                    table, column, f"{column} {state}", f"{quote(column)} {state}"
                )


def _patterns(table: str, rows: DataFrame, conditions: list[_Condition]) -> DataFrame:
    """Each set of conditions that is ``met`` together, with its number of ``rows``."""
    own = [
        (number, found)
        for number, found in enumerate(conditions)
        if found.table == table
    ]
    states, met = {}, [str(_ALWAYS)]
    for _, of_column in groupby(own, lambda numbered: numbered[1].column):
        tests = {number: found.test for number, found in of_column}
        *_, null, filled = tests
        branches = " ".join(
            f"WHEN {test} THEN {number}" for number, test in tests.items()
        )
        states[f"state_{null}"] = f"CASE {branches} END"
        met += [f"state_{null}", f"IF(state_{null} = {null}, {null}, {filled})"]
    counted = rows.groupBy(*named(**states)).agg(*named(rows="count(*)"))
    numbers = f"array_distinct(array({', '.join(met)}))"
    return counted.select(*named(table=literal(table), met=numbers), "rows")


def _tally(patterns: DataFrame, premises: list[_Premise]) -> dict[_Premise, Counter]:
    """For each premise that has rows, how many of them meet each condition."""
    listed = [
        (place, table, list(numbers)) for place, (table, numbers) in enumerate(premises)
    ]
    asked = inline_table(
        patterns.sparkSession, listed, "place int, table string, given array<int>"
    )
    counts = (
        patterns.join(broadcast(asked), "table")
        .filter("size(array_except(given, met)) = 0")
        .selectExpr("place", "explode(met) AS number", "rows")
        .groupBy("place", "number")
        .sum("rows")
    )
    tallies: dict[_Premise, Counter] = defaultdict(Counter)
    for place, number, rows in counts.collect():
        tallies[premises[place]][number] = rows
    return dict(tallies)


def _extensions(
    level: dict[_Premise, Counter],
    overall: dict[_Premise, Counter],
    conditions: list[_Condition],
    thresholds: Thresholds,
) -> Iterator[_Premise]:
    """The frequent premises of one more condition that match fewer rows than all their parts."""
    for (table, premise), met in level.items():
        used = {conditions[number].column for number in premise}
        for number, matching in met.items():
            if (
                number <= max(premise, default=_ALWAYS)
                or conditions[number].column in used
            ):
                continue
            parts = [level.get((table, part)) for part in _parts((*premise, number))]
            narrows = all(part and part[_ALWAYS] > matching for part in parts)
            if narrows and thresholds.is_frequent(
                matching, overall[table, ()][_ALWAYS]
            ):
                yield table, (*premise, number)


def _parts(premise: Collection[int]) -> Iterator[tuple[int, ...]]:
    return combinations(premise, len(premise) - 1)
