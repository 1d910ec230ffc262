"""Test incremental loading of new and modified feed files. All personal data is synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

from shopwright.plans import loading
from shopwright.plans.loading import batches
from shopwright.schema.legacy import EXPORTED_TABLES
from tests.support import (
    make_feed_record,
    collect_rows,
    count_input_rows,
    stopped_at,
    read_stored_table,
    write_table,
)


def write_feed_file(source: Path, file_stem: str, record_ids: list[int]) -> None:
    records = [
        make_feed_record(n, n, "tb_cliente", nome="Ana", email=f"{n}@example.com")
        for n in record_ids
    ]
    write_table(
        source / "carga_bruta.parquet" / f"{file_stem}.parquet", "carga_bruta", records
    )


def test_incremental_load_reads_only_new_and_modified_files(spark, tmp_path, target):
    source = tmp_path / "source"
    for name in EXPORTED_TABLES:
        write_table(source / f"{name}.parquet", name, [])
    write_feed_file(source, "bulk", list(range(500)))
    write_feed_file(source, "latest", [500])
    loading.load_batches(spark, source, target)

    write_feed_file(source, "latest", [500, 501])
    write_feed_file(source, "new", [502, 502, 503])
    with stopped_at("write", "records"):
        loading.load_batches(spark, source, target)
    with patch.object(
        batches, "parse_records", wraps=batches.parse_records
    ) as parse_spy:
        report_df = loading.load_batches(spark, source, target)
    assert sorted(collect_rows(report_df, "batch_id", "rows_written")) == [
        (n, 1) for n in range(504)
    ]
    assert 0 < count_input_rows(spark, parse_spy.call_args.args[0].collect) < 200

    loading.load_batches(spark, source, target)
    assert read_stored_table(spark, target, "tb_cliente").count() == 504
    assert len(list((target / "loads").iterdir())) == 2
