"""Convert rows between the legacy and normalized schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.sql import recode
from shopwright.plans.migration.repairs import STATUS_ID
from shopwright.schema.codes import CUSTOMER_STATUS_IDS
from shopwright.schema.legacy import CUSTOMERS, EXPORTED_TABLES, LEGACY
from shopwright.schema.normalized import NORMALIZED, column_names, table_name
from shopwright.schema.spec import Table
from shopwright.sources.folder import Folder, Location
from shopwright.sources.shop import Shop

_STATUS_LETTER = recode(
    "status_id", {code: letter for letter, code in CUSTOMER_STATUS_IDS.items()}
)


def to_normalized(rows: DataFrame, table: Table) -> DataFrame:
    """Convert a legacy table's repaired rows to the normalized schema."""
    source_exprs = {new: old for old, new in column_names(table).items()}
    if table.name == CUSTOMERS.name:
        source_exprs["status_id"] = STATUS_ID
    columns = NORMALIZED[table_name(table.name)].column_names
    return rows.selectExpr(
        *(f"{source_exprs.get(name, name)} AS {name}" for name in columns)
    )


def to_legacy(rows: DataFrame, table: Table) -> DataFrame:
    """Convert normalized rows to the schema of the given legacy table."""
    source_exprs = column_names(table)
    if table.name == CUSTOMERS.name:
        source_exprs["status"] = _STATUS_LETTER
    return rows.selectExpr(
        *(f"{expr} AS {name}" for name, expr in source_exprs.items())
    )


def open_normalized(spark: SparkSession, location: Location) -> Shop:
    """Read a migrated folder under legacy names, so that any job can use it as its ``source``."""
    folder = Folder(spark, os.fspath(location))

    def read(name: str) -> DataFrame:
        normalized_table = NORMALIZED[table_name(name)]
        return to_legacy(
            folder.read(normalized_table.name, normalized_table.schema), LEGACY[name]
        )

    return {name: read(name) for name in EXPORTED_TABLES}
