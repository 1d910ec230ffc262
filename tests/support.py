"""Test helpers for building small shop datasets, inspecting results and injecting failures."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shopwright.schema.legacy import EXPORTED_TABLES
from shopwright.schema.spec import Column
from shopwright.sources.exports import V2_SUFFIX
from shopwright.sources.folder import Folder
from shopwright.sources.shop import DECLARED_TABLES

V2_TABLES = ("tb_cliente", "endereco_cliente", "pedido", "item_pedido")
FILES = (*EXPORTED_TABLES, "carga_bruta", *(name + V2_SUFFIX for name in V2_TABLES))
ISSUED_AT = datetime(2025, 9, 10, 8, 0)
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_TYPE_CONVERTERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def _get_cell_value(row: Mapping, column: Column, row_index: int) -> object:
    placeholder = (
        f"{column.name}{row_index}"[-(column.width or 99) :]
        if column.type == "string"
        else 1
    )
    value = row.get(column.name, placeholder if column.required else None)
    convert = _TYPE_CONVERTERS.get(column.type.partition("(")[0])
    return convert(value) if convert and isinstance(value, (str, int)) else value


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write dict rows to Parquet. Omitted columns get a placeholder if required, else null."""
    rows = list(rows)
    columns = {
        c.name: pa.array(
            [_get_cell_value(row, c, i) for i, row in enumerate(rows)],
            _ARROW_TYPES[c.type],
        )
        for c in DECLARED_TABLES[name.removesuffix(V2_SUFFIX)].columns
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_shop(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete shop export, leaving unspecified tables empty."""
    for name in FILES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build dict rows from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_feed_record(
    record_id: int,
    batch_id: int,
    kind: str,
    order_id: int | None = None,
    **fields: str | None,
) -> dict:
    """Build a raw feed record with ``fields`` as its JSON payload."""
    return {
        "id_registro": record_id,
        "lote_id": batch_id,
        "emitido_em": ISSUED_AT,
        "tabela": kind,
        "pedido_id": order_id,
        "dados": json.dumps(fields),
    }


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting a subset of columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-insensitive comparison, rounding floats to nine significant digits."""
    tuples = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in tuples
    )


def read_stored_table(spark: SparkSession, folder: Path | str, name: str) -> DataFrame:
    return Folder(spark, str(folder)).read(name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each exported table registered as a view of the same name."""
    connection = duckdb.connect()
    for name in FILES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def final_plan(df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.partition("\n+- == Initial Plan ==")[0]


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return final_plan(df)


def patch_with_plan_check(method: str) -> AbstractContextManager:
    """Patch a ``DataFrameWriter`` method to fail if the plan contains an unscalable operator."""
    write = getattr(DataFrameWriter, method)

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not UNSCALABLE_OPERATORS.search(
            writer._df._jdf.queryExecution().sparkPlan().toString()
        )
        write(writer, *args, **kwargs)

    return patch.object(DataFrameWriter, method, check_and_write)


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total input row count across its stages."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each executed stage."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages early, so their info may be missing.
    executed = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    return [context.statusStore().lastStageAttempt(info.stageId) for info in executed]


def limit_rows_per_task(rows_per_task: int) -> AbstractContextManager:
    """Lower the rows-per-task target so that small tables are split into many partitions."""
    return patch("shopwright.operators.partitioning._ROWS_PER_TASK", rows_per_task)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: disable auto-broadcast and coalescing, and salt hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides), patch(
        "shopwright.operators.skew._SAMPLE_FRACTION", 1.0
    ):
        yield


@contextmanager
def stopped_at(method: str, name: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after a ``Folder`` method writes a table."""
    original = getattr(Folder, method)

    def inject_failure(folder: Folder, table_name: str, *args, **kwargs):
        if not folder.table(table_name).path.endswith(f"/{name}.parquet"):
            return original(folder, table_name, *args, **kwargs)
        if after:
            original(folder, table_name, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    with (
        patch.object(Folder, method, inject_failure),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
