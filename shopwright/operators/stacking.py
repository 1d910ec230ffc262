"""Many columns of many tables as one narrow frame.

Profiling and key checks ask the same question of dozens of column sets. Stacked, they need one
scan per table and one pre-aggregated shuffle in all, instead of a job per column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from shopwright.functions.sql import all_set, named, quote, unpivot
from shopwright.operators.frames import count_rows, union_all
from shopwright.operators.id_sets import bit_of, block_of
from shopwright.operators.partitioning import summarize_by
from shopwright.operators.samples import SampledTables
from shopwright.runtime import inline_table

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnSet:
    """Some columns of one table, on the rows for which ``where`` holds."""

    table: str
    columns: tuple[str, ...]
    where: str = "true"

    @classmethod
    def filled(cls, table: str, *columns: str) -> ColumnSet:
        """The columns on those rows where none of them is null."""
        return cls(table, columns, all_set(columns))

    @property
    def name(self) -> str:
        return ",".join(self.columns)


def single_columns(
    tables: Tables, types: Collection[str] | None = None, with_nulls: bool = True
) -> list[ColumnSet]:
    """One set for each column, or for each column of the given types."""
    return [
        ColumnSet(table, (column,)) if with_nulls else ColumnSet.filled(table, column)
        for table, frame in tables.items()
        for column, data_type in frame.dtypes
        if types is None or data_type in types
    ]


def stack(tables: Tables, sets: Sequence[ColumnSet]) -> DataFrame:
    """One row per set and table row: ``set_id``, the set's place in ``sets``, and its values.

    A value sits in the column ``<family>_<position>``, where the family is integer, decimal, time
    or text and the position counts the set's columns from 0. All other columns are null.
    """
    if not sets:
        return inline_table(session_of(tables), [], "set_id int, integer_0 bigint")
    types = [
        [tables[s.table].schema[column].dataType for column in s.columns] for s in sets
    ]
    filled = [
        {
            f"{_family(kind)}_{place}": s.columns[place]
            for place, kind in enumerate(kinds)
        }
        for s, kinds in zip(sets, types)
    ]
    slots = sorted({"integer_0"}.union(*filled))
    family_types = _family_types([kind for kinds in types for kind in kinds])

    def cell(set_id: int, slot: str) -> str:
        column = filled[set_id].get(slot)
        family = slot.partition("_")[0]
        return f"CAST({quote(column) if column else 'NULL'} AS {family_types[family]})"

    rows_by_table = defaultdict(list)
    for set_id, column_set in enumerate(sets):
        label = f"IF({column_set.where}, {set_id}, NULL)"
        rows_by_table[column_set.table].append(
            [label, *(cell(set_id, slot) for slot in slots)]
        )
    return union_all(
        tables[table].selectExpr(unpivot(rows, ["set_id", *slots]))
        for table, rows in rows_by_table.items()
    ).filter("set_id IS NOT NULL")


def value_counts(tables: Tables, sets: Sequence[ColumnSet]) -> DataFrame:
    """Like :func:`stack`, with one row per set and distinct value and its number of ``rows``."""
    cells = stack(tables, sets)
    return cells.groupBy(*cells.columns).agg(*named(rows="count(*)"))


def summarize_cells(
    tables: Tables,
    sets: Sequence[ColumnSet],
    is_key: Callable[[str], bool],
    summarize: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Summarize :func:`value_counts` by those columns that are keys, in tasks of bounded size.

    ``summarize`` gets counts and the names of the keys, and must treat each key on its own.
    Tables are counted and sampled to plan the tasks, unless they bring their own sample.
    """
    cells = stack(tables, sets)
    used = {each.table: tables[each.table] for each in sets}
    keys = list(filter(is_key, cells.columns))

    def counted(some: DataFrame) -> DataFrame:
        return summarize(
            some.groupBy(*cells.columns).agg(*named(rows="count(*)")), keys
        )

    def sample(fraction: float) -> DataFrame:
        if isinstance(tables, SampledTables):
            return stack({name: tables.sample(name, fraction) for name in used}, sets)
        return stack(
            {name: rows.sample(fraction, seed=0) for name, rows in used.items()}, sets
        )

    if isinstance(tables, SampledTables):
        sizes = tables.sizes
    else:
        sizes = count_rows(used) if used else {}
    return summarize_by(
        cells, keys, counted, sum(sizes[each.table] for each in sets), sample
    )


def packed_counts(tables: Tables, sets: Sequence[ColumnSet]) -> DataFrame:
    """Like :func:`value_counts`, for when only the number of ``distinct_values`` matters.

    A leading integer is packed with its neighbours, 64 to a ``block``, into a bit ``mask``. Ids
    make up most distinct values of a database, and serial ones shrink up to 64-fold before the
    shuffle. Scattered ones cost what they would cost anyway.
    """
    cells = stack(tables, sets)
    contents = named(
        mask=f"bit_or({bit_of('integer_0')})",
        rows="count(*)",
        low="min(integer_0)",
        high="max(integer_0)",
    )
    return (
        cells.groupBy(
            *cells.drop("integer_0").columns, *named(block=block_of("integer_0"))
        )
        .agg(*contents)
        .selectExpr("*", "coalesce(bit_count(mask), 1) AS distinct_values")
    )


def set_names(tables: Tables, sets: Sequence[ColumnSet]) -> DataFrame:
    """``set_id`` with the ``table_name``, ``column_name`` and ``data_type`` that it stands for."""
    types = {s.table: dict(tables[s.table].dtypes) for s in sets}
    rows = [
        (
            set_id,
            s.table,
            s.name,
            ",".join(types[s.table][column] for column in s.columns),
        )
        for set_id, s in enumerate(sets)
    ]
    schema = "set_id int, table_name string, column_name string, data_type string"
    return inline_table(session_of(tables), rows, schema)


def per_set(values: Sequence[object]) -> str:
    """An expression that picks a row's entry from SQL values listed in the order of the sets."""
    return f"array({', '.join(map(str, values))})[set_id]"


def session_of(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _family(kind: DataType) -> str:
    if isinstance(kind, (IntegralType, BooleanType)):
        return "integer"
    if isinstance(kind, DecimalType):
        return "decimal"
    if isinstance(kind, (DateType, TimestampNTZType, TimestampType)):
        return "time"
    return "text"


def _family_types(kinds: list[DataType]) -> dict[str, str]:
    """The narrowest type per family that holds all of its members."""
    decimals = [kind for kind in kinds if isinstance(kind, DecimalType)]
    scale = max((kind.scale for kind in decimals), default=0)
    digits = max((kind.precision - kind.scale for kind in decimals), default=1)
    return {
        "integer": "bigint",
        "decimal": f"decimal({min(digits + scale, 38)},{scale})",
        "time": "timestamp_ntz",
        "text": "string",
    }
