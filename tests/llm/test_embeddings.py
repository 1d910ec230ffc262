"""Tests for HNSW search and embedding similarity grouping against brute-force results."""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import inf, nan

import numpy as np
import pytest

from shopwright.llm import jobs
from shopwright.llm.embedding_shards import ShardLinks, SearchSettings, Shard
from shopwright.llm.embeddings import group_by_embedding
from shopwright.llm.hnsw import HnswGraph
from shopwright.runtime import inline_table
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import to_multiset, collect_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors(size: int = 1500, dim: int = 32) -> np.ndarray:
    """Generate random vectors, near-threshold pairs, duplicates, and tight and loose clusters."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=(size, dim))

    def sample_near(centres: np.ndarray, count: int, std: float) -> np.ndarray:
        return centres + std * rng.normal(size=(count, dim))

    clusters = [
        sample_near(base[-n], 300, std) for n, std in enumerate((0, 0.03, 0.25), 1)
    ]
    return rng.permutation(
        np.vstack([base, sample_near(base[:400], 400, 0.3), *clusters])
    )


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        inline_table(spark, rows, "vec_id long, embedding array<double>")
    )


def test_hnsw_builds_layers_and_finds_nearest_neighbour():
    rng = np.random.default_rng(1)
    vectors, queries = (
        l2_normalize(rng.normal(size=(count, 16))) for count in (3000, 200)
    )
    graph = HnswGraph.build(vectors, degree=8, beam=32, top=16)
    assert [len(layer) for layer in graph.layers] == [5, 46, 375, 3000]
    nodes, _ = graph.search(queries, beam=64)
    assert np.mean(nodes[:, 0] == (queries @ vectors.T).argmax(1)) > 0.95


def test_beam_width_grows_until_min_recall_is_met():
    settings = SearchSettings(degree=3, build_beam=4, first_beam=4)
    vectors = generate_vectors()
    shard = Shard.build(np.arange(len(vectors)), vectors, settings)
    links = ShardLinks(shard, shard, settings)
    assert links.beam > settings.first_beam and links.recall >= settings.min_recall


@pytest.mark.parametrize("shard_values", [1 << 22, 10_000])
def test_groups_match_brute_force(spark, shard_values):
    vectors = generate_vectors()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    expected_counts = adjacency.sum(1) - 1
    roots = reference_connected_components(range(len(vectors)), np.argwhere(adjacency))
    result = group_by_embedding(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        shard_values=shard_values,
    )
    ids, counts, components, is_kept = np.array(sorted(collect_rows(result.groups))).T

    assert ids.tolist() == list(roots) and (is_kept == (ids == components)).all()
    assert (counts <= expected_counts).all() and counts.sum() % 2 == 0
    assert (
        counts.sum() >= 0.99 * expected_counts.sum()
        and counts[expected_counts == 1].mean() >= 0.98
    )
    assert all(
        roots[component] == roots[vec_id] for vec_id, component in zip(ids, components)
    )
    assert np.mean(components == list(roots.values())) >= 0.99
    assert result.audits.filter("recall < 0.98").isEmpty()
    shard_pairs = to_multiset(
        sorted(pair) for pair in collect_rows(result.audits, "left", "right")
    )
    assert shard_pairs == to_multiset(
        combinations_with_replacement(sorted({pair[0] for pair in shard_pairs}), 2)
    )


def test_handles_edge_cases_and_leaves_invalid_vectors_unlinked(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 0.0],
        [-1.0, 0.0],
        [1.0, 0, 0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e290]),
        (3, [1e-300, 0.0]),
        (4, [2.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(edge_cases * 2, 10)]
    expected = [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (None, 0, None)]
    expected += [(n, 0, n) for n in (*range(10, 16), *range(18, 24))]
    expected += [(16, 1, 16), (24, 1, 16), (17, 1, 17), (25, 1, 17)]
    assert to_multiset(
        group_by_embedding(make_embeddings_df(spark, rows)).groups.drop("kept")
    ) == to_multiset(expected)
    assert group_by_embedding(make_embeddings_df(spark, [])).groups.isEmpty()


def test_similarity_threshold_is_inclusive():
    vectors = np.array([[1, 0, 0, 0, 0], [19, 5, 3, 2, 1], [19, -5, -3, -2, -1.000001]])
    shard = Shard.build(np.arange(3), vectors, SearchSettings())
    ids, counts, _ = ShardLinks(shard, shard, SearchSettings()).linked_vectors()
    assert dict(zip(ids, counts)) == {0: 1, 1: 1}


def test_job_keeps_dissimilar_vectors(spark, sample):
    groups = jobs.group_similar_embeddings(spark, sample).collect()
    assert len(groups) == spark.read.parquet(f"{sample}/embeddings.parquet").count()
    assert all(row.kept for row in groups if not row.n_links)


def test_job_detects_injected_near_duplicates(spark, sample, tmp_path):
    rows = collect_rows(
        spark.read.parquet(f"{sample}/embeddings.parquet"), "vec_id", "embedding"
    )
    noise = np.random.default_rng(2).normal(scale=0.02, size=len(rows[0][1]))
    near_duplicates = [
        (10_000 + n, (vector + noise).tolist()) for n, vector in rows[:60]
    ]
    make_embeddings_df(spark, rows + near_duplicates).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    linked = jobs.group_similar_embeddings(spark, tmp_path).filter("n_links > 0")
    expected = [
        (n + offset, 1, n, not offset) for n, _ in rows[:60] for offset in (0, 10_000)
    ]
    assert to_multiset(linked) == to_multiset(expected)
