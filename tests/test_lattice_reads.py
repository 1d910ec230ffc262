"""Tests that key and functional dependency discovery shares table scans. All data is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from shopwright.operators.lattice import infer_table_structure
from tests.support import count_input_rows, limit_rows_per_task
from tests.test_normal_forms import make_df, plain_structure


def make_near_key_rows(num_rows: int) -> list[tuple]:
    """Build rows with a unique ID, three near-key columns and a low-cardinality code.

    Each near-key column has a single duplicate, in the same two rows.
    """
    return [(n, max(n, 1), -max(n, 1), 7 * max(n, 1), n % 3) for n in range(num_rows)]


def test_near_key_supersets_are_checked_without_rescanning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("shopwright.operators.lattice._PROBED_GROUPS", 100)
    rows, results = make_near_key_rows(4000), []
    make_df(spark, rows, 5).write.parquet(path := str(tmp_path / "rows"))
    df = spark.read.parquet(path)
    with limit_rows_per_task(1000):
        rows_read = count_input_rows(
            spark, lambda: results.append(infer_table_structure(df, 0.05))
        )
    assert sorted(results[0].keys) == sorted(plain_structure(rows).keys)
    assert not results[0].dependencies
    # Expect five scans: one count, one probe, and three to find rows with duplicate hashes.
    assert rows_read < 5.5 * len(rows)


@pytest.mark.parametrize("seed", range(3))
def test_retained_rows_match_brute_force_with_nulls_duplicates_and_skew(
    spark, monkeypatch, seed
):
    monkeypatch.setattr("shopwright.operators.lattice._PROBED_GROUPS", 20)
    rng, rows = Random(seed), []
    for n in range(400):
        zone = rng.randrange(40)
        near_key = rng.randrange(20_000) if n > 2 else None
        region = zone % 4 or None if n else 9
        rows.append(
            (max(n, 1), near_key, zone, region, max(n, 30 * seed), zone // 2, None)
        )
    rows += rows[: 5 * seed]
    with limit_rows_per_task(100):
        actual = infer_table_structure(make_df(spark, rows), 0.05)
        expected = plain_structure(rows)
    assert sorted(actual.keys) == sorted(expected.keys)
    assert sorted(actual.dependencies) == sorted(expected.dependencies)


@pytest.mark.parametrize("rows", [[], [(None, 1)], [(None, 1)] * 3])
def test_key_is_empty_for_at_most_one_distinct_row(spark, rows):
    structure = infer_table_structure(make_df(spark, rows, 2), 0.05)
    assert (structure.keys, structure.dependencies) == ([()], [])
