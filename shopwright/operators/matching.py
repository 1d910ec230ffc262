"""Matching the columns of tables by their values alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from math import inf
from typing import NamedTuple

from shopwright.operators.frames import count_rows
from shopwright.operators.histograms import paired_numbers
from shopwright.operators.overlaps import Pair, overlaps
from shopwright.operators.stacking import ColumnSet, Tables, session_of, single_columns
from shopwright.runtime import run_each


class ColumnMatch(NamedTuple):
    """A column, its ``source`` if it has one, and its overlaps with that and with any other."""

    column: str
    source: str | None
    shared_rows: int
    rival_rows: int


@dataclass(frozen=True)
class TableMatch:
    """The table that another continues, if any, and the sources of that other one's columns."""

    source: str | None
    score: Fraction
    columns: list[ColumnMatch]


def match_tables(later: Tables, earlier: Tables) -> dict[str, TableMatch]:
    """For each later table, the best one-to-one pairing with the columns of one earlier table.

    Two columns of one type overlap by the rows that can be paired off on equal, non-null values. A
    pairing's score is its total overlap over the rows of the larger table. Names and positions only
    break ties: the first table by name wins, and then each column takes the earliest source.
    """
    new = {f"later {name}": frame for name, frame in later.items()}
    old = {f"earlier {name}": earlier[name] for name in sorted(earlier)}
    tables = new | old
    columns = {
        name: single_columns({name: tables[name]}, with_nulls=False) for name in tables
    }
    types = {
        c: kind
        for name in tables
        for c, (_, kind) in zip(columns[name], tables[name].dtypes)
    }
    sources = [column for name in old for column in columns[name]]
    sought = [column for name in new for column in columns[name]]
    measured = _paired_rows(tables, sought, sources, types)
    sizes = count_rows(tables)

    def overlap(column: ColumnSet, source: ColumnSet | None) -> int:
        return measured.get((column, source), 0)

    def described(column: ColumnSet, source: ColumnSet | None) -> ColumnMatch:
        rival = max(
            (overlap(column, other) for other in sources if other != source), default=0
        )
        return ColumnMatch(
            column.name, source and source.name, overlap(column, source), rival
        )

    def match(name: str, other: str) -> TableMatch:
        places = best_pairing(
            [[overlap(a, b) for b in columns[other]] for a in columns[name]]
        )
        chosen = [None if place is None else columns[other][place] for place in places]
        found = list(map(described, columns[name], chosen))
        score = Fraction(
            sum(c.shared_rows for c in found), max(sizes[name], sizes[other], 1)
        )
        return TableMatch(
            other.removeprefix("earlier ") if score else None, score, found
        )

    best = (
        max((match(name, other) for other in old), key=lambda m: m.score)
        for name in new
    )
    return dict(zip(later, best))


def best_pairing(weights: Sequence[Sequence[int]]) -> list[int | None]:
    """Each row's column, or None, in the heaviest one-to-one pairing of positive weights.

    Of equally heavy pairings, the one wins whose first differing row has the earliest column. That
    preference is appended to the weights as lower digits, which makes the optimum unique.
    """
    height, width = len(weights), len(weights[0])
    base = width + 1

    def cost(row: int, column: int) -> int:
        if column >= width or weights[row][column] <= 0:
            return 0
        return -weights[row][column] * base**height - (width - column) * base ** (
            height - 1 - row
        )

    costs = [
        [cost(row, column) for column in range(width + height)] for row in range(height)
    ]
    chosen = _cheapest_assignment(costs)
    return [chosen[row] if costs[row][chosen[row]] else None for row in range(height)]


def _paired_rows(
    tables: Tables,
    sought: Sequence[ColumnSet],
    sources: Sequence[ColumnSet],
    types: Mapping[ColumnSet, str],
) -> dict[Pair, int]:
    """The overlaps of columns of one type: from histograms where those pay off, else by value."""

    def from_histograms(kind: str) -> dict[Pair, int] | None:
        sides = (
            [column for column in side if types[column] == kind]
            for side in (sought, sources)
        )
        return paired_numbers(tables, *sides)

    pairs = [(a, b) for a, b in product(sought, sources) if types[a] == types[b]]
    counted = run_each(
        session_of(tables), {types[a] for a, _ in pairs}, from_histograms
    )
    by_value = overlaps(tables, [(a, b) for a, b in pairs if counted[types[a]] is None])
    found = {
        pair: rows for some in counted.values() if some for pair, rows in some.items()
    }
    return found | {pair: overlap.paired_rows for pair, overlap in by_value.items()}


def _cheapest_assignment(costs: list[list[int]]) -> dict[int, int]:
    """Seat the rows one by one, each along the cheapest chain of moves to a free column."""
    columns, seated = range(len(costs[0])), {}
    for row, own in enumerate(costs):
        price, vacated_by, changed = list(own), dict.fromkeys(columns), set(seated)
        while changed:
            taken = changed.pop()
            moves = costs[seated[taken]]
            for column in columns:
                if (offer := price[taken] - moves[taken] + moves[column]) < price[
                    column
                ]:
                    price[column], vacated_by[column] = offer, taken
                    changed |= {column} & seated.keys()
        column = min(
            columns, key=lambda column: inf if column in seated else price[column]
        )
        while (previous := vacated_by[column]) is not None:
            seated[column], column = seated[previous], previous
        seated[column] = row
    return {row: column for column, row in seated.items()}
