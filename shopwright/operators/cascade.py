"""Cascade deletes along a model's foreign keys, following relational database semantics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopwright.functions.sql import aliased_columns, quote
from shopwright.operators.frames import union_all
from shopwright.operators.skew import lookup
from shopwright.operators.stacking import Tables
from shopwright.schema.spec import ForeignKey, Model, Table


@dataclass(frozen=True)
class CascadeDelete:
    """A request to delete the rows of the ``root`` table that match a SQL ``condition``.

    Child rows are deleted recursively along cascading foreign keys. A non-cascading reference to a
    root row, or to a descendant that would be deleted with it, blocks deletion of that root only.
    """

    tables: Tables
    model: Model
    root: str
    condition: str

    def verdicts(self) -> DataFrame:
        """Return one row per requested ``root_id`` with a ``deleted`` flag and reference counts.

        Referencing rows are counted in one ``<table>__<column>`` column per foreign key.
        """
        root = self.model[self.root]
        requested = self.tables[root.name].filter(self.condition)
        requested = requested.selectExpr(f"{quote(root.id)} AS root_id")
        refs = list(
            self._referring_rows(root, requested.selectExpr("root_id AS id", "root_id"))
        )
        count_exprs = {name: f"coalesce(sum({quote(name)}), 0)" for name, _, _ in refs}
        restrict_checks = [
            f"{quote(name)} = 0" for name, fk, _ in refs if not fk.cascade
        ]
        flagged = requested.selectExpr("root_id", "true AS requested")
        return (
            union_all([flagged, *(df for _, _, df in refs)])
            .groupBy("root_id")
            .agg(*aliased_columns(requested="bool_or(requested)", **count_exprs))
            .filter("requested")
            .selectExpr(
                "* EXCEPT (requested)",
                f"{' AND '.join(restrict_checks) or 'true'} AS deleted",
            )
        )

    def remaining(self, verdicts: DataFrame) -> dict[str, DataFrame]:
        """Return the root and its cascading child tables after the deletes in ``verdicts``."""
        root = self.model[self.root]
        deleted_ids = verdicts.filter("deleted").select("root_id").toDF(root.id)
        retained = {
            root.name: self.tables[root.name].join(deleted_ids, root.id, "anti")
        }
        self._remove_children(root, deleted_ids, retained)
        return {
            name: df.select(*map(quote, self.tables[name].columns))
            for name, df in retained.items()
        }

    def _referring_rows(
        self, parent: Table, parent_ids: DataFrame, ancestors: tuple[str, ...] = ()
    ) -> Iterator[tuple[str, ForeignKey, DataFrame]]:
        """Recursively yield partial counts by ``root_id`` of rows referencing ``parent_ids``."""
        for child, fk in self.model.children_of(parent.name):
            name = f"{child.name}__{fk.column}"
            child_df = self.tables[child.name]
            if ancestors:
                counts_by_parent = (
                    child_df.groupBy(quote(fk.column)).count().toDF("id", name)
                )
                yield name, fk, counts_by_parent.join(parent_ids, "id").drop("id")
            else:
                yield name, fk, child_df.select(
                    *aliased_columns(**{"root_id": quote(fk.column), name: "1L"})
                )
            if fk.cascade and self.model.children_of(child.name):
                if child.name in (*ancestors, parent.name):
                    raise ValueError(f"cascading deletes of {child.name} form a cycle")
                edges = child_df.selectExpr(
                    f"{quote(fk.column)} AS id", f"{quote(child.id)} AS child"
                )
                edges = lookup(edges, parent_ids, "id", "inner", spread_by="child")
                child_ids = edges.selectExpr("child AS id", "root_id")
                yield from self._referring_rows(
                    child, child_ids, (*ancestors, parent.name)
                )

    def _remove_children(
        self, parent: Table, deleted_ids: DataFrame, retained: dict[str, DataFrame]
    ) -> None:
        for child, fk in self.model.children_of(parent.name):
            if not fk.cascade:
                continue
            child_df = retained.get(child.name, self.tables[child.name])
            parent_ids = deleted_ids.toDF(fk.column)
            spread_by = next(
                (c for c in child.primary_key if c != fk.column), fk.column
            )
            retained[child.name] = lookup(
                child_df, parent_ids, fk.column, "anti", spread_by=spread_by
            )
            if any(
                child_fk.cascade for _, child_fk in self.model.children_of(child.name)
            ):
                deleted_df = lookup(
                    child_df, parent_ids, fk.column, "semi", spread_by=spread_by
                )
                self._remove_children(
                    child, deleted_df.select(quote(child.id)), retained
                )
