"""Declarative definitions of tables and their constraints.

Parquet does not enforce keys, checks or defaults. Declaring them once as metadata lets the same
definitions drive reading, validation, loading, deletion, migration and DDL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from graphlib import TopologicalSorter

from shopwright.functions.sql import quote

NOW = "localtimestamp()"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Column:
    """A column definition. ``default`` is a SQL literal or NOW.

    ``width`` is the maximum string length in code points; ``bounds`` is an inclusive numeric range.
    """

    name: str
    type: str = "bigint"
    width: int | None = None
    required: bool = False
    default: str | None = None
    comment: str | None = None
    bounds: tuple[Decimal, Decimal] | None = None

    @property
    def is_number(self) -> bool:
        return self.type in INTEGER_TYPES or self.type.startswith("decimal")

    @property
    def scale(self) -> int:
        """The number of digits after the decimal point."""
        return int(self.type.rstrip(")").partition(",")[2] or 0)

    @property
    def typed(self) -> str:
        """A SQL expression that casts the column to its declared type, keeping its name."""
        return f"CAST({quote(self.name)} AS {self.type}) AS {quote(self.name)}"

    def default_at(self, timestamp_expr: str) -> str:
        """Return SQL for the typed default, substituting ``timestamp_expr`` for NOW."""
        value = timestamp_expr if self.default == NOW else self.default or "NULL"
        return f"CAST({value} AS {self.type})"


@dataclass(frozen=True)
class ForeignKey:
    """A column referencing the parent's primary key. ``cascade`` means ON DELETE CASCADE."""

    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class KeyReference:
    """A reference to any key of the parent table, single-column or composite, of any type.

    Rows with a null in any referencing column satisfy the constraint. Unlike a
    :class:`ForeignKey`, it does not affect load order, so circular references are allowed.
    """

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    def __post_init__(self) -> None:
        keys = self.columns, self.parent_columns
        if (
            not self.columns
            or len({len(cols) for key in keys for cols in (key, set(key))}) > 1
        ):
            raise ValueError(
                f"a reference to {self.parent} must pair its columns one to one"
            )


@dataclass(frozen=True)
class Check:
    """A CHECK constraint. ``template`` references columns by position, so they can be renamed."""

    columns: tuple[str, ...]
    template: str

    @property
    def predicate(self) -> str:
        return self.template.format(*map(quote, self.columns))

    def __str__(self) -> str:
        return self.template.format(*self.columns)


def not_negative(column: str) -> Check:
    return Check((column,), "{0} >= 0")


def positive(column: str) -> Check:
    return Check((column,), "{0} > 0")


def between(column: str, low: int, high: int) -> Check:
    return Check((column,), f"{{0}} BETWEEN {low} AND {high}")


def exactly_one(first: str, second: str) -> Check:
    return Check((first, second), "({0} IS NULL) <> ({1} IS NULL)")


@dataclass(frozen=True)
class Table:
    """A table and its constraints. Lookup tables define static ``rows`` and need no data file."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    rows: tuple[tuple, ...] = ()
    comment: str | None = None
    references: tuple[KeyReference, ...] = ()

    def __post_init__(self) -> None:
        used_columns = {*self.primary_key, *(key.column for key in self.foreign_keys)}
        used_columns.update(
            *self.unique, *(c.columns for c in (*self.checks, *self.references))
        )
        if unknown := used_columns - set(self.column_names):
            raise ValueError(
                f"rules of {self.name} name unknown columns: {sorted(unknown)}"
            )

    def __getitem__(self, name: str) -> Column:
        return {column.name: column for column in self.columns}[name]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        """Names of the non-nullable columns, including the primary key."""
        return [
            c.name for c in self.columns if c.required or c.name in self.primary_key
        ]

    @property
    def id(self) -> str:
        """The name of the single-column primary key."""
        if len(self.primary_key) != 1:
            raise ValueError(f"{self.name} has no one-column primary key")
        return self.primary_key[0]

    @property
    def parents(self) -> list[str]:
        """Names of the tables referenced by foreign keys, excluding self-references."""
        return sorted({key.parent for key in self.foreign_keys} - {self.name})

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{quote(column.name)} {column.type}" for column in self.columns
        )

    def renamed(self, tables: Mapping[str, str], columns: Mapping[str, str]) -> Table:
        """Return a copy with table and column renames applied, including in its constraints."""

        def rename(*names: str) -> tuple[str, ...]:
            return tuple(columns.get(name, name) for name in names)

        return replace(
            self,
            name=tables.get(self.name, self.name),
            columns=tuple(
                replace(c, name=columns.get(c.name, c.name)) for c in self.columns
            ),
            primary_key=rename(*self.primary_key),
            unique=tuple(rename(*names) for names in self.unique),
            foreign_keys=tuple(
                ForeignKey(
                    *rename(key.column), tables.get(key.parent, key.parent), key.cascade
                )
                for key in self.foreign_keys
            ),
            checks=tuple(
                replace(check, columns=rename(*check.columns)) for check in self.checks
            ),
            references=tuple(
                KeyReference(
                    rename(*key.columns),
                    tables.get(key.parent, key.parent),
                    (
                        rename(*key.parent_columns)
                        if key.parent == self.name
                        else key.parent_columns
                    ),
                )
                for key in self.references
            ),
        )


class Model(Mapping[str, Table]):
    """A mapping of names to table definitions. Every referenced table must be included."""

    def __init__(self, tables: Iterable[Table]) -> None:
        self._tables = {table.name: table for table in tables}
        for table in self.values():
            if unknown := {
                *table.parents,
                *(key.parent for key in table.references),
            } - set(self):
                raise ValueError(
                    f"{table.name} refers to unknown tables: {sorted(unknown)}"
                )
            for key in table.references:
                parent_types = {
                    column.name: column.type for column in self[key.parent].columns
                }
                for col, ref_col in zip(key.columns, key.parent_columns):
                    if parent_types.get(ref_col) != table[col].type:
                        raise ValueError(
                            f"{key.parent} has no {table[col].type} column {ref_col}"
                        )

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    @property
    def data_tables(self) -> list[Table]:
        return [table for table in self.values() if not table.rows]

    @property
    def code_lists(self) -> list[Table]:
        return [table for table in self.values() if table.rows]

    def only(self, *names: str) -> Model:
        """Return a model of the named tables, dropping foreign keys and references to others."""

        def prune(keys: tuple) -> tuple:
            return tuple(key for key in keys if key.parent in names)

        return Model(
            replace(
                t, foreign_keys=prune(t.foreign_keys), references=prune(t.references)
            )
            for t in map(self.__getitem__, names)
        )

    def without(self, *names: str) -> Model:
        return self.only(*(name for name in self if name not in names))

    def upstream_of(self, *names: str) -> Model:
        """Return a model of the named tables and their transitive foreign key dependencies."""
        selected = set(names)
        for table in reversed(self.parents_first()):
            if table.name in selected:
                selected.update(table.parents)
        return self.only(*(name for name in self if name in selected))

    def children_of(self, name: str) -> list[tuple[Table, ForeignKey]]:
        return [
            (t, key)
            for t in self.values()
            for key in t.foreign_keys
            if key.parent == name
        ]

    def parents_first(self) -> list[Table]:
        sorter = TopologicalSorter(
            {table.name: table.parents for table in self.values()}
        )
        return [self[name] for name in sorter.static_order()]
