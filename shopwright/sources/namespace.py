"""Register a model's tables in a Spark catalog namespace so they can be queried with SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shopwright.functions.sql import literal, quote
from shopwright.runtime import inline_table, map_concurrently
from shopwright.schema.spec import Column, Model, Table
from shopwright.sources.folder import Folder

_DESCRIPTION_SCHEMA = """table_name string, column_name string, position int, data_type string,
                  required boolean"""


def create_namespace(folder: Folder, prefix: str, name: str | None = None) -> str:
    """Register the folder as a namespace if needed, and return the namespace name.

    ``name`` defaults to the prefix plus a hash of the location, so the same folder always maps to
    the same namespace.
    """
    spark, location = folder.spark, folder.uri
    name = name or f"{prefix}_{sha256(location.encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote(name)} LOCATION {literal(location)}"
    )
    registered_location = Folder(
        spark, spark.catalog.getDatabase(quote(name)).locationUri
    ).uri
    if unquote(registered_location) != unquote(location):
        raise ValueError(f"namespace {name} already exists, at {registered_location}")
    return name


@dataclass(frozen=True)
class Namespace:
    """External Parquet tables in one folder, registered under one namespace name."""

    name: str
    folder: Folder
    model: Model

    @classmethod
    def open(
        cls, folder: Folder, model: Model, prefix: str, name: str | None = None
    ) -> Namespace:
        """Return the folder's namespace, creating an empty one if it doesn't exist."""
        return cls(
            create_namespace(folder, prefix, name),
            Folder(folder.spark, folder.uri),
            model,
        )

    def create_tables(self, tables: Iterable[str]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        map_concurrently(self.folder.spark, tables, self._create_table)

    def read(self, table: str) -> DataFrame:
        """Read the table's current files."""
        return self.folder.read(table, self.model[table].schema)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the written files."""
        write = (
            self.folder.write_summary if self.model[table].rows else self.folder.write
        )
        written_df = write(table, self._typed(table, df))
        self.folder.spark.catalog.refreshTable(self._identifier(table))
        return written_df

    def append(self, table: str, df: DataFrame) -> None:
        self.folder.append(table, self._typed(table, df))
        self.folder.spark.catalog.refreshTable(self._identifier(table))

    def replace_by_view(self, table: str, query: str) -> None:
        """Replace the table with a view. The table is external, so its files are not deleted."""
        spark = self.folder.spark
        identifier = self._identifier(table)
        catalog = spark.catalog
        if (
            catalog.tableExists(identifier)
            and catalog.getTable(identifier).tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {identifier}")
        spark.sql(f"CREATE OR REPLACE VIEW {identifier} AS {query}")

    def script(self) -> str:
        """Return the DDL for all tables, for registering them in another catalog."""
        return "".join(
            f"{self._definition(table)};\n\n" for table in self.model.parents_first()
        )

    def describe(self) -> DataFrame:
        """Return catalog metadata with one row per column."""
        spark = self.folder.spark
        metadata_by_table = map_concurrently(spark, self.model, self._describe_table)
        return inline_table(
            spark, chain.from_iterable(metadata_by_table.values()), _DESCRIPTION_SCHEMA
        )

    def _identifier(self, table: str) -> str:
        return f"{quote(self.name)}.{quote(table)}"

    def _typed(self, table: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(column.typed for column in self.model[table].columns))

    def _create_table(self, table: str) -> None:
        self.folder.table(table).create()
        self.folder.spark.sql(self._definition(self.model[table]))

    def _definition(self, table: Table) -> str:
        columns = ",\n".join(
            f"  {_column_definition(table, column)}" for column in table.columns
        )
        properties = ",\n".join(
            f"  'rules.{rule}' = {literal(json.dumps(value))}"
            for rule, value in _constraint_properties(table).items()
        )
        comment = f"COMMENT {literal(table.comment)}\n" if table.comment else ""
        return (
            f"CREATE TABLE IF NOT EXISTS {self._identifier(table.name)} (\n{columns}\n)\n"
            f"USING parquet\n{comment}LOCATION {literal(self.folder.table(table.name).path)}\n"
            f"TBLPROPERTIES (\n{properties}\n)"
        )

    def _describe_table(self, table: str) -> list[tuple]:
        statement = f"DESCRIBE TABLE EXTENDED {self._identifier(table)} AS JSON"
        metadata = json.loads(self.folder.spark.sql(statement).collect()[0][0])
        required_columns = json.loads(
            metadata.get("table_properties", {}).get("rules.required", "[]")
        )
        columns = self.folder.spark.table(self._identifier(table)).dtypes
        return [
            (table, column, position, data_type, column in required_columns)
            for position, (column, data_type) in enumerate(columns, start=1)
        ]


def _column_definition(table: Table, column: Column) -> str:
    parts = (
        f"{quote(column.name)} {column.type}",
        column.name in table.required and "NOT NULL",
        column.default and f"DEFAULT {column.default}",
        column.comment and f"COMMENT {literal(column.comment)}",
    )
    return " ".join(filter(None, parts))


def _constraint_properties(table: Table) -> dict[str, object]:
    """Return the constraints that Parquet tables cannot enforce, to store as table properties."""
    return {
        "primary_key": table.primary_key,
        "required": table.required,
        "unique": table.unique,
        "foreign_keys": [asdict(key) for key in table.foreign_keys],
        "references": [asdict(key) for key in table.references],
        "checks": [str(check) for check in table.checks],
        "widths": {
            column.name: column.width for column in table.columns if column.width
        },
    }
