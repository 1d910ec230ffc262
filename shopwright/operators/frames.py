"""Helpers that operate on multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shopwright.functions.sql import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of every table in a single job."""
    table_names_df = union_all(
        df.selectExpr(f"{literal(name)} AS name") for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        table_names_df.groupBy("name").count().collect()
    )
