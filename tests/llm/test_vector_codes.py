"""Tests for GNAT nearest-neighbour search and product quantization against brute force."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan
from unittest.mock import patch

import numpy as np
import pytest

from shopwright.llm import gnat, jobs
from shopwright.llm.gnat import Gnat
from shopwright.llm.vector_codes import train_codebooks
from shopwright.runtime import inline_table
from tests.llm.support import with_conflicting_columns
from tests.support import as_if_large, to_multiset, collect_rows


def make_vectors_df(spark, rows):
    vectors_df = inline_table(
        spark, rows, "vec_id long, embedding array<double>, kind int"
    )
    return (
        with_conflicting_columns(vectors_df)
        .drop("label")
        .withColumnRenamed("kind", "label")
    )


def brute_force_nearest(
    queries: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = ((queries[:, None] - centroids) ** 2).sum(2)
    return sq_distances.argmin(1), sq_distances.min(1)


def reference_codes(rows: list[tuple], num_centroids: int = 256) -> list[tuple]:
    rows = [
        r
        for r in rows
        if r[1] is not None and None not in r[1] and all(map(isfinite, r[1]))
    ]
    rows.sort(key=lambda row: (inf if row[0] is None else row[0], row[1]))
    dim = -(-max(len(row[1]) for row in rows) // 4) * 4
    vectors = np.array(
        [([floor(1024 * x) for x in row[1]] + [0] * dim)[:dim] for row in rows]
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(vectors, 4, axis=1):
        codebook = subvectors[:num_centroids].copy()
        for _ in range(4):
            nearest, _ = brute_force_nearest(subvectors, codebook)
            for cluster in set(nearest):
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(0) // (nearest == cluster).sum()
                )
        nearest, sq_distances = brute_force_nearest(subvectors, codebook)
        codebooks, codes, errors = (
            [*codebooks, *codebook.flat],
            [*codes, nearest.tolist()],
            errors + sq_distances,
        )
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    digest = sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return [
        (row[0], bytes(code).hex(), error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, zip(*codes), errors)
    ]


@pytest.mark.parametrize("degree", [2, 5, 16])
@pytest.mark.parametrize(
    ("width", "spread", "step"), [(1, 3, 1), (2, 9, 1), (3, 4, 10**8 + 1), (16, 300, 1)]
)
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_index(
    degree, width, spread, step
):
    rng = np.random.default_rng(width)
    centroids, queries = (
        rng.integers(-spread, spread, (n, width)) * step for n in (256, 2000)
    )
    queries += rng.integers(-1, 2, queries.shape)
    assert np.array_equal(
        Gnat(centroids, degree).nearest(queries),
        brute_force_nearest(queries, centroids),
    )


def test_tie_on_range_boundary_is_not_pruned():
    centroids = np.random.default_rng(0).permutation(200)[:, None] * [6, 8]
    queries = np.arange(-2, 402)[:, None] * [3, 4]
    assert np.array_equal(
        Gnat(centroids, 3).nearest(queries), brute_force_nearest(queries, centroids)
    )


def test_most_subtrees_are_pruned_for_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.integers(-5000, 5000, (16, 16))
    points = centres[np.arange(1256) % 16] + rng.integers(50, size=(1256, 16))
    indexed_points, queries = np.split(points, [256])
    tree = Gnat(indexed_points)
    with patch.object(gnat, "squared_distances", wraps=gnat.squared_distances) as spy:
        tree.nearest(queries)
    num_comparisons = sum(
        len(call.args[0]) * len(call.args[1]) for call in spy.call_args_list
    )
    assert num_comparisons < len(indexed_points) * len(queries) / 6


def test_edge_case_rows_match_brute_force_with_salted_labels(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-3, 3, (300, 8)) / 2000).tolist()
    rows = [(n - 9, vector, [None, 0, 0, n][n % 4]) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0, None],
        [nan] * 8,
        [inf] * 8,
        [-inf] * 8,
        [-0.0] * 8,
    ]
    rows += [(-20 - n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [rows[0], (-9, vectors[7], 2), (None, vectors[8], None)]
    make_vectors_df(spark, rows).repartition(5).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    with as_if_large(spark):
        actual = to_multiset(jobs.compress_embeddings(spark, tmp_path, entries=40))
    assert actual == to_multiset(reference_codes(rows, 40))


def test_small_training_set_round_trips_at_fixed_point_precision(spark):
    vectors_df = make_vectors_df(
        spark, [(2, [0.5, -1, 0.25, 3], 0), (1, [1.0, 2, -0.0001, 0], 0)]
    )
    codebooks = train_codebooks(vectors_df, parts=2)
    encoded_df = vectors_df.select(codebooks.encode("embedding").alias("coded")).select(
        "coded.*"
    )
    assert collect_rows(
        encoded_df.select("code", "error", codebooks.decode("code"))
    ) == [
        (b"\1\1", 0, [0.5, -1, 0.25, 3]),
        (b"\0\0", 0, [1, 2, -1 / 1024, 0]),
    ]


def test_quantization_error_overflow_raises(spark):
    with pytest.raises(OverflowError):
        train_codebooks(make_vectors_df(spark, [(1, [1e30] * 4, 0)]))


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [nan], 0)]])
def test_output_is_empty_without_finite_vectors(spark, tmp_path, rows):
    make_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.compress_embeddings(spark, tmp_path).isEmpty()


def test_job_matches_brute_force(spark, sample):
    rows = collect_rows(spark.read.parquet(f"{sample}/embeddings.parquet"))
    assert to_multiset(jobs.compress_embeddings(spark, sample)) == to_multiset(
        reference_codes(rows)
    )


def test_invalid_vectors_encode_and_decode_to_null(spark):
    invalid_vectors = [None, [1.0, None], [nan, 1.0], [-inf, 1.0]]
    vectors = [[0.5, -1.0], *invalid_vectors, [2.0, 0.25]]
    vectors_df = inline_table(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )

    def round_trip(training_df) -> list:
        codebooks = train_codebooks(training_df, parts=2, passes=0)
        decoded = codebooks.decode(codebooks.encode("embedding").code)
        return [row[0] for row in vectors_df.coalesce(1).select(decoded).collect()]

    assert round_trip(vectors_df) == [
        vectors[0],
        *[None] * len(invalid_vectors),
        vectors[-1],
    ]
    assert round_trip(vectors_df.limit(0)) == [None] * len(vectors)
