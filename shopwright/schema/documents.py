"""Convert a model to and from a JSON catalog, and render its entity-relationship diagram."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from shopwright.schema.spec import Check, Column, ForeignKey, KeyReference, Model, Table


def model_to_catalog(model: Model) -> dict:
    """Serialize each table's columns (with defaults, widths and ranges), keys and checks.

    Range bounds are stored as strings to preserve precision. Defaults are SQL expressions.
    """

    def serialize_table(table: Table) -> dict:
        return {
            "columns": [
                {
                    "name": column.name,
                    "type": column.type,
                    "nullable": column.name not in table.required,
                    "default": column.default,
                    "width": column.width,
                    "range": column.bounds
                    and [f"{bound:f}" for bound in column.bounds],
                }
                for column in table.columns
            ],
            "checks": [
                {"columns": list(check.columns), "condition": check.template}
                for check in table.checks
            ],
            "primary_key": list(table.primary_key),
            "unique_columns": [",".join(columns) for columns in table.unique],
            "foreign_keys": [
                {
                    "column": key.column,
                    "parent_table": key.parent,
                    "parent_column": model[key.parent].id,
                    "cascade": key.cascade,
                }
                for key in table.foreign_keys
            ],
            "references": [
                {
                    "columns": list(key.columns),
                    "parent_table": key.parent,
                    "parent_columns": list(key.parent_columns),
                }
                for key in table.references
            ],
        }

    return {
        "relationship_count": sum(
            len(t.foreign_keys) + len(t.references) for t in model.values()
        ),
        "tables": {name: serialize_table(table) for name, table in model.items()},
    }


def catalog_to_model(catalog: dict) -> Model:
    """Parse a catalog into a model. Hand-written catalogs may omit any constraint or default."""

    def parse_column(entry: dict) -> Column:
        bounds = (
            tuple(Decimal(str(bound)) for bound in entry.get("range") or ()) or None
        )
        constraints = (
            entry.get("width"),
            not entry.get("nullable", True),
            entry.get("default"),
        )
        return Column(entry["name"], entry["type"], *constraints, bounds=bounds)

    def parse_foreign_key(entry: dict) -> ForeignKey:
        return ForeignKey(
            entry["column"], entry["parent_table"], entry.get("cascade", False)
        )

    def parse_reference(entry: dict) -> KeyReference:
        child_columns = tuple(entry["columns"])
        parent_columns = tuple(entry["parent_columns"])
        return KeyReference(child_columns, entry["parent_table"], parent_columns)

    def parse_table(name: str, entry: dict) -> Table:
        spec = defaultdict(tuple, entry)
        return Table(
            name,
            tuple(map(parse_column, entry["columns"])),
            tuple(spec["primary_key"]),
            tuple(tuple(names.split(",")) for names in spec["unique_columns"]),
            tuple(map(parse_foreign_key, spec["foreign_keys"])),
            tuple(
                Check(tuple(check["columns"]), check["condition"])
                for check in spec["checks"]
            ),
            references=tuple(map(parse_reference, spec["references"])),
        )

    return Model(parse_table(name, entry) for name, entry in catalog["tables"].items())


def render_er_diagram(model: Model) -> str:
    """Render the model as a Mermaid ER diagram in crow's foot notation.

    A parent is optional if the foreign key is nullable, and has at most one child if the
    foreign key is unique.
    """
    sections = (
        _render_entity(table) + _render_relationships(table) for table in model.values()
    )
    return "erDiagram\n" + "".join(sections)


def _render_entity(table: Table) -> str:
    key_columns = {
        "PK": table.primary_key,
        "FK": [
            column for columns, _ in _get_parent_references(table) for column in columns
        ],
        "UK": [
            names[0]
            for names in table.unique
            if len(names) == 1 and names != table.primary_key
        ],
    }

    def render_column(name: str, data_type: str) -> str:
        key_types = ", ".join(
            key_type for key_type, names in key_columns.items() if name in names
        )
        return f"    {data_type.partition('(')[0]} {name} {key_types}".rstrip() + "\n"

    return f"  {table.name} {{\n{''.join(render_column(c.name, c.type) for c in table.columns)}  }}\n"


def _render_relationships(table: Table) -> str:
    def render_relationship(columns: tuple[str, ...], parent: str) -> str:
        parent_cardinality = "||" if set(columns) <= set(table.required) else "|o"
        child_cardinality = (
            "o|" if any(set(key) <= set(columns) for key in table.unique) else "o{"
        )
        label = f'"{", ".join(columns)}"' if columns[1:] else columns[0]
        return f"  {parent} {parent_cardinality}--{child_cardinality} {table.name} : {label}\n"

    return "".join(
        render_relationship(*reference) for reference in _get_parent_references(table)
    )


def _get_parent_references(table: Table) -> list[tuple[tuple[str, ...], str]]:
    """Return the columns and parent table of each foreign key and key reference."""
    foreign_keys = [((key.column,), key.parent) for key in table.foreign_keys]
    return foreign_keys + [(key.columns, key.parent) for key in table.references]
