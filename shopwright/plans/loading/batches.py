"""Load multi-table batches into the legacy store, all or nothing per batch.

Parquet has no multi-table transactions, so each run keeps a write-ahead log in ``loads/<number>``:

1. ``records`` holds the parsed new records, ``rows/<table>`` the staged rows of the accepted ones,
   including ids, and ``quarantine`` all records from any load that are still rejected.
   ``files`` lists the feed files that the load has fully processed.
2. ``batches`` is written next and commits the load. Until then the store is untouched.
3. The rows are appended, parent tables first, and ``row_counts`` marks the load as complete.

A run that finds a committed but incomplete load first appends that load's missing rows. If a batch
appears in several loads, the latest entry takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from shopwright.functions.sql import aliased_columns
from shopwright.operators.frames import count_rows, union_all
from shopwright.operators.ordering import latest_per_key
from shopwright.operators.partitioning import choose_partition_count
from shopwright.operators.skew import estimated_bytes, is_broadcastable, lookup
from shopwright.plans.loading.derivations import with_new_ids
from shopwright.plans.loading.labels import LABEL_COLUMNS
from shopwright.plans.loading.rows import build_new_rows
from shopwright.plans.loading.screening import parse_records, validate_records
from shopwright.plans.storage.legacy_store import LOAD_LOG_TABLE, open_store
from shopwright.runtime import (
    inline_table,
    materialize,
    map_concurrently,
    run_in_dependency_order,
    run_concurrently,
    get_shuffle_partitions,
)
from shopwright.schema.legacy import LEGACY, RAW_FEED
from shopwright.schema.spec import Table
from shopwright.sources.feed import RECORD_TYPES
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.namespace import Namespace
from shopwright.sources.shop import Shop, Source, open_shop

_REQUIRED_TABLES = {*RECORD_TYPES, *(table for table, _ in LABEL_COLUMNS.values())}
_BATCHES_SCHEMA = """batch_id bigint, records bigint, faulty_records bigint, loaded boolean,
              rows_written bigint, loaded_records bigint"""
_LATE_FAULT_POLICIES = ("stop", "discard", "quarantine")
_COLUMNS_WITH_REASONS = (*RAW_FEED.column_names, "concat(flaws, conflicts) AS reasons")
# A file overwritten at the same path is treated as a new file.
_FILE_FINGERPRINT = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
                     unix_micros(_metadata.file_modification_time))"""
# Sorting a parsed record takes as much memory as several table rows. Large records are weighted
# by their stored size instead.
_RECORD_WEIGHT = 4
_STORED_BYTES_PER_ROW = 32


class LateFaultError(RuntimeError):
    """Raised when an invalid record arrives for a batch that is already loaded."""


def load_batches(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
    late_faults: str = "stop",
) -> DataFrame:
    """Load the raw feed into the legacy store at ``target``, and report on every batch.

    One invalid record quarantines its whole batch. Valid batches get their defaults, list prices
    and ids, and are appended; existing coupon uses are skipped. Tables missing from the store are
    first copied from the source.

    Reruns are incremental. Valid new records are added to their batch if it is already loaded, and
    a batch's rejected records are revalidated along with its new ones. If a loaded batch receives
    an invalid record, ``late_faults`` sets the policy: "stop" the run before it changes the store,
    "discard" that batch's new records as if they had never arrived, or "quarantine" them. Loaded
    rows are never rolled back. Only one load may run on a store at a time. Files processed by an
    earlier load are skipped unless their size or modification time has changed.
    """
    out = prepare_output_folder(spark, target, "legacy-store", source)
    records = open_shop(spark, source)[RAW_FEED.name]
    files = None
    if isinstance(source, Location):
        records = records.filter(
            ~expr(_FILE_FINGERPRINT).isin(
                _list_processed_files(_list_committed_loads(out))
            )
        )
        files = records.selectExpr(f"{_FILE_FINGERPRINT} AS file").distinct()
    loads = _load_incremental(out, source, records, namespace, late_faults, files)
    return _batch_report(loads).drop("loaded_records")


def load_batches_twice(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    namespace: str | None = None,
    late: str = "id_registro % 5 = 0",
) -> DataFrame:
    """Load the feed without its ``late`` records and then with them, and compare the two loads.

    This simulates late-arriving data. A late parent record can make a rejected batch valid. An
    invalid late record causes its batch's unloaded records to be rejected, which leaves a loaded
    batch partial. ``faulty_records`` reflects a batch's most recent validation.

    Each load also writes a cumulative ``report`` to the load log. Reruns never duplicate rows.
    """
    out = prepare_output_folder(spark, target, "legacy-store", source)
    records = open_shop(spark, source)[RAW_FEED.name]
    for incoming in (records.filter(f"({late}) IS NOT TRUE"), records):
        loads = _load_incremental(out, source, incoming, namespace, "quarantine")
        if not loads[-1].has("report"):
            loads[-1].write("report", _report_since_first_load(loads))
    return loads[-1].read("report")


def read_post_load_row_counts(store: Folder) -> dict[str, int]:
    """Return the target tables' row counts, as recorded when the store's last load completed."""
    row_counts = _list_committed_loads(store)[-1].read(
        "row_counts", "table_name string, row_count bigint"
    )
    return dict(row_counts.collect())


def _report_since_first_load(loads: list[Folder]) -> DataFrame:
    first_report = _batch_report(loads[:1])
    first_report = first_report.selectExpr(
        "batch_id", "records AS early", "rows_written AS rows"
    )
    comparison = (
        _batch_report(loads)
        .join(first_report, "batch_id", "left")
        .fillna(0, ["early", "rows"])
    )
    return comparison.selectExpr(
        "batch_id",
        "records",
        "records - early AS new_records",
        "faulty_records",
        "CASE loaded_records WHEN records THEN 'loaded' WHEN 0 THEN 'refused' ELSE 'partial' END"
        " AS outcome",
        "rows AS first_rows",
        "rows_written - rows AS second_rows",
    )


def _list_committed_loads(out: Folder) -> list[Folder]:
    load_log = out / LOAD_LOG_TABLE
    return [
        load_log / name for name in load_log.names() if (load_log / name).has("batches")
    ]


def _list_processed_files(loads: list[Folder]) -> list[str]:
    if not (loads_with_files := [load for load in loads if load.has("files")]):
        return []
    return [
        file
        for (file,) in _read_all(loads_with_files, "files", "file string").collect()
    ]


def _filter_new_records(records: DataFrame, loads: list[Folder]) -> DataFrame:
    """Drop records that earlier loads have already processed.

    Record ids increase, so Parquet statistics let the scan skip older files in the load log.
    """
    (min_id,) = records.selectExpr("min(id_registro)").first()
    processed_ids = _read_all(loads, "records", "id_registro bigint").filter(
        col("id_registro") >= min_id
    )
    return records.join(processed_ids.distinct(), "id_registro", "anti")


def _load_incremental(
    out: Folder,
    source: Source,
    records: DataFrame,
    namespace: str | None,
    late_faults: str,
    files: DataFrame | None = None,
) -> list[Folder]:
    """Load the records that have not been processed yet, and return all committed loads.

    ``files`` lists the feed files that are fully contained in ``records``.
    """
    if late_faults not in _LATE_FAULT_POLICIES:
        raise ValueError(
            f"late_faults must be one of {', '.join(_LATE_FAULT_POLICIES)}"
        )
    spark = out.spark
    store = open_store(out, source, _REQUIRED_TABLES, namespace)
    load_log = out / LOAD_LOG_TABLE
    loads = _list_committed_loads(out)
    if loads and not loads[-1].has("row_counts"):
        _append_to_store(loads[-1], store, resuming=True)

    if loads:
        records = _filter_new_records(records, loads)
    if is_broadcastable(records):
        # A small feed is one input split, so it would otherwise be parsed on a single core.
        records = records.repartition(get_shuffle_partitions(spark), "id_registro")
    if not loads or not records.isEmpty():
        load = load_log / f"{len(loads):06d}"
        stored = open_shop(spark, store.folder.path)
        processed_files = (
            inline_table(spark, [], "file string") if files is None else files
        )
        parsed, _ = run_concurrently(
            spark,
            lambda: load.write("records", parse_records(records)),
            lambda: load.write("files", processed_files),
        )
        if loads:
            parsed, validation_df = _validate_with_history(parsed, stored, loads)
            validation_df = _handle_late_faults(
                load, parsed, validation_df, loads, late_faults
            )
        else:
            validation_df = materialize(validate_records(parsed, stored), "verdicts")
        _commit_load(
            load,
            validation_df,
            _stage_load(load, parsed, validation_df, stored, loads),
            loads,
        )
        _append_to_store(load, store, resuming=False)
        loads.append(load)
    return loads


def _validate_with_history(
    new: DataFrame, stored: Shop, earlier: list[Folder]
) -> tuple[DataFrame, DataFrame]:
    """Validate new records together with the quarantined records of the same batches.

    Returns the combined records and their validation results.
    """
    history = _read_all(earlier, "records", new.schema)
    rejected_ids = _filter_quarantine(earlier, new, "semi").select("id_registro")
    retry_records = lookup(
        history, rejected_ids, "id_registro", "semi", spread_by="copy"
    )
    parsed = new.unionByName(materialize(retry_records, "reopened"))
    return parsed, materialize(validate_records(parsed, stored, history), "verdicts")


def _filter_quarantine(
    earlier: list[Folder], records: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join the latest quarantine with the batch ids in ``records``."""
    batch_ids = records.select("lote_id").distinct()
    return lookup(
        earlier[-1].read("quarantine"),
        batch_ids,
        "lote_id",
        how,
        spread_by="id_registro",
    )


def _handle_late_faults(
    load: Folder,
    parsed: DataFrame,
    validation_df: DataFrame,
    earlier: list[Folder],
    late_faults: str,
) -> DataFrame:
    """Apply the ``late_faults`` policy to loaded batches that have an invalid record.

    "quarantine" returns the validation results unchanged. Otherwise those batches' new records are
    written to the load log, then "stop" raises and "discard" drops them from the results.
    """
    if late_faults == "quarantine":
        return validation_df
    affected_batches = _latest_batch_stats(
        earlier, validation_df.filter("faulty")
    ).filter("loaded_records > 0")
    affected_batches = materialize(affected_batches.select("lote_id"), "spoiled")
    if affected_batches.isEmpty():
        return validation_df
    late_results = lookup(
        validation_df, affected_batches, "lote_id", "semi", spread_by="id_registro"
    )
    load.write(
        "late_faults",
        _join_records(late_results, parsed).selectExpr(*_COLUMNS_WITH_REASONS),
    )
    if late_faults == "stop":
        raise LateFaultError(
            f"loaded batches have faulty records; see {load.table('late_faults').path}"
        )
    return lookup(
        validation_df, affected_batches, "lote_id", "anti", spread_by="id_registro"
    )


def _stage_load(
    load: Folder,
    parsed: DataFrame,
    validation_df: DataFrame,
    stored: Shop,
    earlier: list[Folder],
) -> list[DataFrame]:
    """Write the quarantine, stage each table's new rows, and return the staged rows."""
    invalid_batches = validation_df.filter("faulty").select("lote_id").distinct()
    rejected = lookup(
        validation_df, invalid_batches, "lote_id", "semi", spread_by="id_registro"
    )
    accepted = lookup(
        validation_df, invalid_batches, "lote_id", "anti", spread_by="id_registro"
    )
    routes = [
        rejected.selectExpr("*", "'quarantine' AS destination"),
        with_new_ids(accepted, stored).selectExpr("*", "tabela AS destination"),
    ]
    routed = materialize(
        _join_records(union_all(routes), parsed), "routed", ["destination"]
    )

    def write_destination(destination: str) -> DataFrame:
        if destination in RECORD_TYPES:
            return load.write(
                f"rows/{destination}", build_new_rows(destination, routed, stored)
            )
        quarantined = routed.filter("destination = 'quarantine'").selectExpr(
            *_COLUMNS_WITH_REASONS
        )
        carried_over = (
            [_filter_quarantine(earlier, validation_df, "anti")] if earlier else []
        )
        return load.write(destination, union_all([quarantined, *carried_over]))

    written_dfs = map_concurrently(
        load.spark, [*RECORD_TYPES, "quarantine"], write_destination
    )
    return [written_dfs[table] for table in RECORD_TYPES]


def _join_records(validation_df: DataFrame, parsed: DataFrame) -> DataFrame:
    """Join each validation result to one copy of its parsed record.

    This is the only join of full records. Partition size is bounded because each task sorts its
    records for the join and again for the write.
    """
    join_keys = ["id_registro", "copy"]
    records = parsed.drop("lote_id", "tabela")
    weighted_count = max(
        _RECORD_WEIGHT * parsed.count(),
        estimated_bytes(parsed) // _STORED_BYTES_PER_ROW,
    )
    if num_partitions := choose_partition_count(parsed.sparkSession, weighted_count):
        records = records.repartition(num_partitions, *join_keys)
        validation_df = validation_df.repartition(num_partitions, *join_keys)
    return records.join(validation_df, join_keys)


def _commit_load(
    load: Folder,
    validation_df: DataFrame,
    staged_dfs: list[DataFrame],
    earlier: list[Folder],
) -> None:
    """Commit the load by writing cumulative statistics for the batches it affects."""
    metric_dfs = [
        validation_df.selectExpr(
            "lote_id", "1L AS records", "bigint(faulty) AS faulty_records"
        ),
        *(df.selectExpr("lote_id", "1L AS rows_written") for df in staged_dfs),
    ]
    if earlier:
        carryover_exprs = (
            "lote_id",
            "loaded_records",
            "loaded_records AS records",
            "rows_written",
        )
        metric_dfs.append(
            _latest_batch_stats(earlier, validation_df).selectExpr(*carryover_exprs)
        )
    previously_loaded = "coalesce(sum(loaded_records), 0)" if earlier else "0"
    agg_exprs = aliased_columns(
        records="sum(records)",
        faulty_records="sum(faulty_records)",
        loaded="sum(faulty_records) = 0",
        rows_written="coalesce(sum(rows_written), 0)",
        loaded_records=f"IF(sum(faulty_records) = 0, sum(records), {previously_loaded})",
    )
    load.write(
        "batches",
        union_all(metric_dfs)
        .groupBy(*aliased_columns(batch_id="lote_id"))
        .agg(*agg_exprs),
    )


def _append_to_store(load: Folder, store: Namespace, resuming: bool) -> None:
    def append_table(table: Table, _parents: object) -> DataFrame:
        staged_df = load.read(f"rows/{table.name}", table.schema)
        if resuming:
            staged_df = staged_df.join(
                store.read(table.name), list(table.primary_key), "anti"
            )
        store.append(table.name, staged_df)
        return store.read(table.name)

    table_dfs = run_in_dependency_order(
        load.spark, LEGACY.only(*RECORD_TYPES), append_table
    )
    row_counts = inline_table(
        load.spark, count_rows(table_dfs).items(), "table_name string, row_count bigint"
    )
    load.write_summary("row_counts", row_counts)


def _read_all(loads: list[Folder], name: str, schema: str | StructType) -> DataFrame:
    return (
        loads[0]
        .spark.read.schema(schema)
        .parquet(*(load.table(name).path for load in loads))
    )


def _batch_report(loads: list[Folder], records: DataFrame | None = None) -> DataFrame:
    """Return the latest statistics for each batch, optionally limited to batches in ``records``."""
    reports = _read_all(loads, "batches", _BATCHES_SCHEMA).selectExpr(
        "*", "_metadata.file_path AS file"
    )
    if records is not None:
        reports = reports.join(
            records.select("lote_id").distinct().toDF("batch_id"), "batch_id"
        )
    latest = (
        reports if len(loads) == 1 else latest_per_key(reports, ["batch_id"], ["file"])
    )
    return latest.drop("file")


def _latest_batch_stats(loads: list[Folder], records: DataFrame) -> DataFrame:
    return _batch_report(loads, records).withColumnRenamed("batch_id", "lote_id")
