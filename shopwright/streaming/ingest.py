"""Ingest the raw record stream into the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.dates import to_date, month_start
from shopwright.functions.sql import literal, aliased_columns
from shopwright.schema.legacy import RAW_FEED
from shopwright.sources import feed
from shopwright.sources.folder import Folder, Location, prepare_output_folder
from shopwright.sources.shop import open_stream
from shopwright.streaming.runner import run_stream

_LANDING = "landing"
_QUARANTINE = "quarantine"
_PARTITION_COLUMNS = ("destination", "month")
_LANDING_SCHEMA = f"{RAW_FEED.schema}, destination string, month date"


def stream_ingest_feed(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    files_per_trigger: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each raw record exactly once, and count records and batches per destination and day.

    Each record type has its own partition, ``landing.parquet/destination=<tabela>``; unparseable
    records go to ``destination=quarantine`` with their raw text. Records are deduplicated against
    the landing table, which handles both redelivery and micro-batch replay. Duplicates have the
    same event time, so only the files in the micro-batch's time range are scanned.
    """
    output_folder = prepare_output_folder(spark, target, "landing", source)
    output_folder.table(_LANDING).create()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_df = batch_df.distinct().join(
            _read_landed_ids(output_folder.table(_LANDING), batch_df),
            "id_registro",
            "anti",
        )
        routed_df = feed.parse_feed(new_df).selectExpr(
            *RAW_FEED.column_names,
            f"IF(fields IS NULL, {literal(_QUARANTINE)}, tabela) AS destination",
            f"{month_start('emitido_em')} AS month",
        )
        output_folder.append(
            _LANDING,
            routed_df.sortWithinPartitions(*_PARTITION_COLUMNS, "emitido_em"),
            _PARTITION_COLUMNS,
        )

    run_stream(
        open_stream(spark, source, RAW_FEED.name, files_per_trigger),
        output_folder,
        process_batch,
        every,
    )
    return (
        output_folder.read(_LANDING, _LANDING_SCHEMA)
        .groupBy("destination", *aliased_columns(day=to_date("emitido_em")))
        .agg(*aliased_columns(records="count(*)", batches="count(DISTINCT lote_id)"))
    )


def _read_landed_ids(landing_folder: Folder, batch_df: DataFrame) -> DataFrame:
    """Read ingested record IDs in the micro-batch's time ranges, without listing other months."""
    by_month = batch_df.groupBy(*aliased_columns(month=month_start("emitido_em")))
    time_ranges = by_month.agg(
        *aliased_columns(first="min(emitido_em)", last="max(emitido_em)")
    ).collect()
    partition_folders = [
        landing_folder / f"destination={destination}/month={time_range.month}"
        for destination in (*feed.RECORD_TYPES, _QUARANTINE)
        for time_range in time_ranges
    ]
    paths = [folder.path for folder in partition_folders if folder.exists()]
    if not paths:
        return batch_df.filter("false").select("id_registro")
    range_predicates = [
        f"emitido_em BETWEEN {literal(time_range.first)} AND {literal(time_range.last)}"
        for time_range in time_ranges
    ]
    landed_df = landing_folder.spark.read.schema(RAW_FEED.schema).parquet(*paths)
    return landed_df.filter(" OR ".join(range_predicates)).select("id_registro")
