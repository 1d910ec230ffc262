"""HNSW-indexed embedding shards and recall-audited similarity search between two shards.

Duplicates would degrade the graph and produce a quadratic number of links. Each shard therefore
clusters near-identical vectors into balls small enough that all members link to each other, and
indexes only the centres. The triangle inequality then resolves most ball pairs without comparing
their members.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import acos

import numpy as np

from shopwright.llm.arrays import (
    UnionFind,
    expand_rows,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shopwright.llm.hnsw import NO_NODE, HnswGraph

_BALL_MERGE_ROUNDS = 6
_NUM_HYPERPLANES = 20
_COSINE_BATCH_SIZE = 1 << 21
# Rounding tolerances for float32 cosines, and for angles computed from cosines close to 1.
_COSINE_TOLERANCE = 1e-5
_ANGLE_TOLERANCE = 1e-6

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """Similarity threshold, HNSW parameters and the minimum recall required by audits.

    If even ``widest_beam`` fails the recall audit, the search falls back to brute force.
    """

    min_cosine: float = 0.95
    degree: int = 24
    build_beam: int = 32
    first_beam: int = 16
    widest_beam: int = 256
    min_recall: float = 0.98
    audit_queries: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine < 1 or self.degree < 2:
            raise ValueError(
                "min_cosine must lie between 0 and 1, and degree be at least 2"
            )

    @property
    def angle(self) -> float:
        return acos(self.min_cosine)


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by ball. Each ball starts at its offset, with its centre first.

    The graph is audited once, using synthetic queries just within the threshold of indexed vectors.
    ``beam`` is the beam width that passed, and ``recall`` is the recall measured at that width.
    """

    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    radii: np.ndarray
    beam: int
    recall: float
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings
    ) -> Shard:
        rng = np.random.default_rng(0)
        order = rng.permutation(np.argsort(ids))
        # Scaling by a power of two is exact and prevents overflow when the values are squared.
        _, exponents = np.frexp(abs(vectors).max(1, keepdims=True))
        ids = ids[order]
        vectors = np.ldexp(vectors, -exponents)[order]
        centres, radii = _cluster_into_balls(
            _l2_normalize(vectors), settings.angle / 3, rng
        )
        is_centre = centres == np.arange(len(ids))
        order = np.lexsort((~is_centre, centres))
        offsets = lengths_to_offsets(
            np.bincount(centres, minlength=len(ids))[is_centre]
        )
        graph = HnswGraph.build(
            _l2_normalize(vectors[is_centre]), settings.degree, settings.build_beam
        )
        arrays = ids[order], vectors[order], offsets, radii[is_centre]
        shard = cls(*arrays, settings.first_beam, 1.0, graph.layers)

        sampled_centres = shard.centres[
            rng.integers(len(shard.radii), size=settings.audit_queries)
        ]
        queries = _rotate_randomly(sampled_centres, 0.99 * settings.angle, rng)
        searcher = ShardSearcher(shard, settings, queries, np.zeros(len(queries)))
        return replace(shard, beam=searcher.beam, recall=searcher.recall)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        ids, vectors, offsets, radii, beam, recall, *layers = np.load(
            io.BytesIO(content)
        ).values()
        return cls(ids, vectors, offsets, radii, int(beam), float(recall), layers)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        arrays = (self.ids, self.vectors, self.offsets, self.radii)
        np.savez(buffer, *arrays, self.beam, self.recall, *self.layers)
        return buffer.getvalue()

    @cached_property
    def centres(self) -> np.ndarray:
        return _l2_normalize(self.vectors[self.offsets[:-1]])

    @cached_property
    def graph(self) -> HnswGraph:
        return HnswGraph(self.centres.astype(np.float32), self.layers)


class ShardSearcher:
    """Searches the HNSW graph of ``index`` with a beam width tuned on sample query balls.

    The beam width grows by 50% until recall against brute force reaches ``min_recall``.
    """

    def __init__(
        self,
        index: Shard,
        settings: SearchSettings,
        centres: np.ndarray,
        radii: np.ndarray,
    ) -> None:
        self._index = index
        self._settings = settings
        self.beam = index.beam
        exact_batches = _brute_force_search(centres, radii, index, settings.angle)
        exact_counts = sum(
            np.bincount(rows, minlength=len(centres)) for rows, _ in exact_batches
        )
        has_neighbours = exact_counts > 0
        while True:
            (rows, _), is_dense = self.look_up(
                centres[has_neighbours], radii[has_neighbours]
            )
            n_expected = exact_counts[has_neighbours][~is_dense].sum()
            self.recall = min(len(rows) / n_expected, 1.0) if n_expected else 1.0
            if self.recall >= settings.min_recall:
                break
            self.beam += (self.beam + 1) // 2

    def look_up(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[Pairs, np.ndarray]:
        """Return the (query, ball) pairs found within range, and a mask of the dense queries.

        A query is dense if in-range balls fill at least half its beam. It may have more neighbours
        than the beam can hold, so it returns no pairs here and needs a brute-force search.
        """
        beam = self.beam
        pairs = [np.empty((2, 0), np.int64)]
        is_dense = np.ones(len(centres), bool)
        if beam <= self._settings.widest_beam:
            batch_size = max(_COSINE_BATCH_SIZE // beam, 1)
            for start in range(0, len(centres), batch_size):
                span = slice(start, start + batch_size)
                balls, cosines = self._index.graph.search(centres[span], beam)
                max_angles = (
                    self._settings.angle + radii[span, None] + self._index.radii[balls]
                )
                hits = (balls != NO_NODE) & (
                    cosines >= np.cos(max_angles) - _COSINE_TOLERANCE
                )
                is_dense[span] = 2 * hits.sum(1) >= beam
                rows, cols = np.nonzero(hits & ~is_dense[span, None])
                pairs.append(np.array([start + rows, balls[rows, cols]]))
        return tuple(np.hstack(pairs)), is_dense


class ShardLinks:
    """Verified links between two shards, stored as per-vector counts and a union-find over balls.

    The left shard queries the right shard's graph, after a recall audit on a sample of the queries.
    Each link is counted for both endpoints. Pass the same shard twice for a self-join.
    """

    def __init__(self, left: Shard, right: Shard, settings: SearchSettings) -> None:
        self._left = left
        self._right = right
        self._settings = settings
        self._ball_counts = [
            np.zeros(len(shard.radii), np.int64) for shard in (left, right)
        ]
        self._own_counts = [
            np.zeros(len(shard.ids), np.int64) for shard in (left, right)
        ]
        self._forest = UnionFind(len(left.radii) + len(right.radii))
        sample_idx = np.random.default_rng(0).permutation(len(left.radii))[
            : settings.audit_queries
        ]
        searcher = ShardSearcher(
            right, settings, left.centres[sample_idx], left.radii[sample_idx]
        )
        self.beam = searcher.beam
        self.recall = min(searcher.recall, right.recall)
        for left_balls, right_balls in self._candidates(
            *searcher.look_up(left.centres, left.radii)
        ):
            self._verify(left_balls, right_balls)

    def linked_vectors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id, link count and component representative of each linked vector."""
        shards = self._left, self._right
        centre_ids = np.concatenate([shard.ids[shard.offsets[:-1]] for shard in shards])
        root_ids = np.split(centre_ids[self._forest.roots], [len(self._left.radii)])
        results = []
        for side, shard in enumerate(shards):
            balls = offsets_to_row_indices(shard.offsets)
            counts = self._own_counts[side] + self._ball_counts[side][balls]
            results.append(np.array([shard.ids, counts, root_ids[side][balls]]))
        if self._left is self._right:
            results = [results[0] - [[0], [1], [0]]]
        ids, counts, root_ids = np.hstack(results)
        return ids[counts > 0], counts[counts > 0], root_ids[counts > 0]

    def _candidates(self, hnsw_pairs: Pairs, is_dense: np.ndarray) -> Iterator[Pairs]:
        """Yield batches of distinct (left ball, right ball) candidate pairs that are within range.

        For a self-join, each pair appears in both orders and each ball is paired with itself.
        """
        left, right, (left_balls, right_balls) = self._left, self._right, hnsw_pairs
        if left is right:
            self_pairs = np.tile(np.arange(len(left.radii)), (2, 1))
            pairs = np.unique(
                np.hstack([hnsw_pairs, hnsw_pairs[::-1], self_pairs]), axis=1
            )
            left_balls, right_balls = pairs[:, ~is_dense[pairs].any(0)]
        yield left_balls, right_balls

        dense_idx = np.flatnonzero(is_dense)
        angle = self._settings.angle
        for rows, right_balls in _brute_force_search(
            left.centres[dense_idx], left.radii[dense_idx], right, angle
        ):
            yield dense_idx[rows], right_balls
            if left is right:
                yield right_balls[~is_dense[right_balls]], dense_idx[
                    rows[~is_dense[right_balls]]
                ]

    def _verify(self, left_balls: np.ndarray, right_balls: np.ndarray) -> None:
        left, right = self._left, self._right
        batch_size = max(_COSINE_BATCH_SIZE // left.vectors.shape[1], 1)
        for start in range(0, len(left_balls), batch_size):
            a = left_balls[start : start + batch_size]
            b = right_balls[start : start + batch_size]
            max_angles = (
                _angles(left.centres[a], right.centres[b])
                + left.radii[a]
                + right.radii[b]
            )
            all_linked = max_angles <= self._settings.angle - _ANGLE_TOLERANCE
            np.add.at(
                self._ball_counts[0],
                a[all_linked],
                np.diff(right.offsets)[b[all_linked]],
            )
            np.add.at(
                self._ball_counts[1],
                b[all_linked],
                np.diff(left.offsets)[a[all_linked]],
            )
            self._forest.join(a[all_linked], len(left.radii) + b[all_linked])
            unresolved = np.flatnonzero(~all_linked)[np.argsort(a[~all_linked])]
            balls, starts = np.unique(a[unresolved], return_index=True)
            if edges := list(
                map(self._compare_members, balls, np.split(b[unresolved], starts[1:]))
            ):
                self._forest.join(*np.hstack(edges))

    def _compare_members(self, left_ball: int, right_balls: np.ndarray) -> np.ndarray:
        """Compare members pairwise, update their link counts and return the ball pairs to union."""
        left, right = self._left, self._right
        ball_idx, member_idx = expand_rows(right.offsets, right_balls)
        right_vectors = right.vectors[member_idx]
        right_counts = np.zeros(len(member_idx), np.int64)
        right_norms = np.linalg.norm(right_vectors, axis=1)
        ball_start, ball_end = left.offsets[left_ball : left_ball + 2]
        batch_size = max(_COSINE_BATCH_SIZE // len(member_idx), 1)
        for start in range(ball_start, ball_end, batch_size):
            span = slice(start, min(start + batch_size, ball_end))
            norms = np.linalg.norm(left.vectors[span], axis=1)[:, None] * right_norms
            links = (
                left.vectors[span] @ right_vectors.T / norms
                >= self._settings.min_cosine
            )
            self._own_counts[0][span] += links.sum(1)
            right_counts += links.sum(0)
        self._own_counts[1][member_idx] += right_counts
        linked_balls = (
            len(left.radii) + right_balls[np.unique(ball_idx[right_counts > 0])]
        )
        return np.array([np.full(len(linked_balls), left_ball), linked_balls])


def _cluster_into_balls(
    unit_vectors: np.ndarray, max_radius: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's centre and the angular radius around each centre.

    Each round buckets the balls with random-hyperplane LSH and merges them into the first ball in
    their bucket, provided that its radius stays within ``max_radius``.
    """
    centres = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    for _ in range(_BALL_MERGE_ROUNDS):
        balls = np.unique(centres)
        bits = (
            unit_vectors[balls]
            @ rng.normal(size=(unit_vectors.shape[1], _NUM_HYPERPLANES))
            > 0
        )
        hashes = bits @ (1 << np.arange(_NUM_HYPERPLANES))
        _, first_idx, bucket_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        targets = balls[first_idx[bucket_idx]]
        can_merge = (
            _angles(unit_vectors[balls], unit_vectors[targets]) + radii[balls]
            <= max_radius
        )
        centres[balls[can_merge]] = targets[can_merge]
        centres = centres[centres]
        np.maximum.at(radii, centres, _angles(unit_vectors, unit_vectors[centres]))
    return centres, radii


def _brute_force_search(
    centres: np.ndarray, radii: np.ndarray, shard: Shard, angle: float
) -> Iterator[Pairs]:
    """Yield batches of all (query ball, shard ball) pairs within range, by exhaustive search."""
    batch_size = max(_COSINE_BATCH_SIZE // len(shard.radii), 1)
    min_cosine = (
        np.cos(angle + radii.max(initial=0) + shard.radii.max()) - _COSINE_TOLERANCE
    )
    for start in range(0, len(centres), batch_size):
        cosines = centres[start : start + batch_size] @ shard.centres.T
        rows, balls = np.nonzero(cosines >= min_cosine)
        max_angles = angle + radii[start + rows] + shard.radii[balls]
        in_range = cosines[rows, balls] >= np.cos(max_angles) - _COSINE_TOLERANCE
        yield start + rows[in_range], balls[in_range]


def _rotate_randomly(
    unit_vectors: np.ndarray, angle: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by ``angle`` in a random direction. 1-D vectors are returned unchanged."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = _l2_normalize(
        noise - np.vecdot(noise, unit_vectors)[:, None] * unit_vectors
    )
    return np.cos(angle) * unit_vectors + np.sin(angle) * orthogonal


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.vecdot(left, right).clip(-1, 1))
