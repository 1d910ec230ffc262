"""Tests for streaming jobs with out-of-order data, incremental input and interrupted runs."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from shopwright import streaming
from shopwright.jobs import duckdb_statements
from shopwright.plans import facts
from shopwright.runtime import inline_table
from shopwright.schema.legacy import REVIEWS
from shopwright.sources.folder import Folder
from shopwright.sources.upsert_table import RunningTotalsTable, UpsertTable
from shopwright.streaming.payments import EARLY_PAYMENTS_SCHEMA
from tests.messy_shop import generate_messy_tables
from tests.support import (
    to_multiset,
    connect_duckdb,
    count_input_rows,
    stopped_at,
    read_stored_table,
    write_table,
)

TABLES = generate_messy_tables(seed=11)
NUM_CHUNKS = 4


def write_stream_files(folder: Path, table_name: str, *chunk_ids: int) -> None:
    """Write one Parquet file per chunk, keeping each hidden from Spark until it is complete."""
    for chunk_id in chunk_ids:
        staging_path = folder / f"{table_name}.parquet" / f".{chunk_id}"
        write_table(staging_path, table_name, TABLES[table_name][chunk_id::NUM_CHUNKS])
        staging_path.rename(staging_path.with_name(f"{chunk_id}.parquet"))


def query_expected_rows(folder: Path, job) -> object:
    return to_multiset(
        connect_duckdb(str(folder)).sql(duckdb_statements()[job.__name__]).fetchall()
    )


@pytest.mark.parametrize(
    ("job", "streamed", "stop_after"),
    [
        (streaming.stream_ingest_feed, ["carga_bruta"], ("append", "landing")),
        (
            streaming.stream_monthly_revenue,
            ["item_pedido"],
            ("write", "orders/changes/00000001"),
        ),
        (
            streaming.stream_monthly_revenue,
            ["item_pedido"],
            ("write", "report/changes/00000002"),
        ),
        (
            streaming.stream_cancellation_windows,
            ["pedido"],
            ("write", "changes/00000001"),
        ),
        (
            streaming.stream_payment_matching,
            ["pedido", "pagamento"],
            ("write", "changes/00000002"),
        ),
        (
            streaming.stream_product_ratings,
            ["avaliacao_produto"],
            ("write", "reviews/changes/00000001"),
        ),
    ],
)
def test_stream_matches_batch_result_across_new_files_and_restarts(
    spark, tmp_path, target, job, streamed, stop_after
):
    source = tmp_path / "source"
    if "pedido" not in streamed:
        write_stream_files(source, "pedido", *range(NUM_CHUNKS))
    for name in streamed:
        write_stream_files(source, name, 0)
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)

    for name in streamed:
        write_stream_files(source, name, *range(1, NUM_CHUNKS))
    with stopped_at(*stop_after, after=True):
        job(spark, source, target, files_per_trigger=1)
    assert to_multiset(
        job(spark, source, target, files_per_trigger=1)
    ) == query_expected_rows(source, job)
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)


def test_early_payments_stay_pending_until_order_arrives(spark, tmp_path, target):
    source = tmp_path / "source"
    job = streaming.stream_payment_matching
    write_stream_files(source, "pagamento", *range(NUM_CHUNKS))
    (source / "pedido.parquet").mkdir()
    assert job(spark, source, target).isEmpty()

    write_stream_files(source, "pedido", *range(NUM_CHUNKS))
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)
    early_payments_table = UpsertTable(
        Folder(spark, str(target / "early")),
        EARLY_PAYMENTS_SCHEMA,
        ("order_id", "payment_id"),
    )
    pending_order_ids = {
        row.order_id for row in early_payments_table.read().filter("waiting").collect()
    }
    assert pending_order_ids
    assert pending_order_ids.isdisjoint(
        order["id_pedido"] for order in TABLES["pedido"]
    )


def test_early_order_lines_are_counted_after_order_arrives(spark, tmp_path, target):
    source = tmp_path / "source"
    job = streaming.stream_monthly_revenue
    write_stream_files(source, "item_pedido", 0, 1)
    write_stream_files(source, "pedido", 0)
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)
    write_stream_files(source, "item_pedido", 2)
    write_stream_files(source, "pedido", *range(1, NUM_CHUNKS))
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (streaming.stream_monthly_revenue, ["pedido", "item_pedido"]),
        (streaming.stream_payment_matching, ["pedido", "pagamento"]),
        (streaming.stream_product_ratings, ["avaliacao_produto"]),
    ],
)
def test_single_row_micro_batch_scans_fraction_of_large_state(
    spark, sample, tmp_path, target, job, names
):
    source = tmp_path / "source"
    large_sample_dir = Path(sample).with_name("sf0.1")
    tables = [pq.read_table(large_sample_dir / f"{name}.parquet") for name in names]
    if "pagamento" in names:
        tables[-1] = tables[-1].filter(tables[-1]["aprovado"]).drop_null()
    for name, rows in zip(names, tables):
        (source / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(rows[1:], source / f"{name}.parquet" / "bulk.parquet")
    job(spark, source, target)

    pq.write_table(tables[-1][:1], source / f"{names[-1]}.parquet" / "one.parquet")
    assert (
        0
        < count_input_rows(spark, lambda: job(spark, source, target))
        < len(tables[0]) / 10
    )
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)


def test_upserting_random_reviews_scans_under_ten_percent_of_state(
    spark, sample, tmp_path, target
):
    source = tmp_path / "source"
    job = streaming.stream_product_ratings
    batch_size = 1000
    rows = pq.read_table(Path(sample).with_name("sf0.1") / f"{REVIEWS.name}.parquet")
    rows = rows.take(Random(0).sample(range(len(rows)), len(rows)))
    reviews_dir = source / f"{REVIEWS.name}.parquet"
    reviews_dir.mkdir(parents=True)
    pq.write_table(rows[batch_size:], reviews_dir / "bulk.parquet")
    job(spark, source, target)

    pq.write_table(rows[:batch_size], reviews_dir / "scattered.parquet")
    assert (
        batch_size
        <= count_input_rows(spark, lambda: job(spark, source, target))
        < len(rows) / 10
    )
    assert to_multiset(job(spark, source, target)) == query_expected_rows(source, job)
    latest_reviews_table = UpsertTable(
        Folder(spark, f"{target}/reviews"), REVIEWS.schema, facts.REVIEW_PAIR
    )
    assert to_multiset(latest_reviews_table.read()) == to_multiset(
        facts.latest_reviews(read_stored_table(spark, source, REVIEWS.name))
    )


def test_running_totals_count_each_step_once_across_compaction_and_replay(
    spark, target
):
    totals_table = RunningTotalsTable(
        Folder(spark, str(target)), "id bigint, n bigint", ("id",), fan_in=2
    )
    for step in (0, 1, 2, 2, 3):
        totals_table.add(
            step,
            inline_table(spark, [(None, 1), (7, step), (7, -1)], totals_table.schema),
        )
    assert to_multiset(totals_table.read()) == to_multiset([(None, 4), (7, 2)])
    assert to_multiset(totals_table.read(2)) == to_multiset([(None, 3), (7, 0)])


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path, target):
    source = tmp_path / "source"
    job = streaming.stream_cancellation_windows
    (source / "pedido.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source, target, every="100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for chunk_id in range(2):
                write_stream_files(source, "pedido", chunk_id)
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_multiset(future.result()) == query_expected_rows(source, job)


def test_ingest_deduplicates_raw_records_and_partitions_by_destination(
    spark, messy, target
):
    streaming.stream_ingest_feed(spark, messy, target)
    feed_df = read_stored_table(spark, messy, "carga_bruta")
    assert to_multiset(
        read_stored_table(spark, target, "landing").select(*feed_df.columns)
    ) == to_multiset(feed_df.distinct())
    orders_df = spark.read.parquet(
        str(target / "landing.parquet" / "destination=pedido")
    )
    assert {row.tabela for row in orders_df.collect()} == {"pedido"}
