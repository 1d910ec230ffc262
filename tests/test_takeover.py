"""Tests for the end-to-end takeover pipeline and the CLI."""

from __future__ import annotations

import inspect

import pytest

from shopwright import cli
from shopwright.jobs import JOBS, duckdb_statements
from shopwright.plans.takeover import full_cycle
from tests.support import to_multiset, connect_duckdb, stopped_at


def test_interrupted_full_cycle_resumes_at_incomplete_stage(spark, messy, target):
    with stopped_at("write", "stages/load_batches"):
        full_cycle(spark, messy, target)
    with stopped_at("write", "stages/migrate_model"):
        full_cycle(spark, messy, target)
    assert not (target / "reports").exists()
    completed_mtimes = {
        path: path.stat().st_mtime_ns
        for subdir in ("legacy", "catalog")
        for path in (target / subdir).rglob("*")
    }

    expected = to_multiset(
        connect_duckdb(messy).sql(duckdb_statements()["full_cycle"]).fetchall()
    )
    assert to_multiset(full_cycle(spark, messy, target)) == expected
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
    )
    assert (target / "catalog/catalog.json").exists()
    assert (target / "reports/manifest.parquet").exists()
    assert to_multiset(full_cycle(spark, messy, target)) == expected


def test_cli_forwards_options_and_saves_or_prints_result(
    spark, messy, tmp_path, capsys
):
    cli.main(["top_products", messy, "--limit", "3", "--save", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    cli.main(["profile_columns", messy, "--tables", "categoria"])
    stdout = capsys.readouterr().out
    assert "cat_nome" in stdout
    assert "sku" not in stdout


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring_summary(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert inspect.getdoc(JOBS[name]).splitlines()[0] in capsys.readouterr().out
