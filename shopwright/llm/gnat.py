"""Exact nearest-neighbour search over integer vectors using a geometric near-neighbour access tree.

See Brin, "Near Neighbor Search in Large Metric Spaces" (1995). Each node has a few split points and
assigns every other entry to the child of its nearest split point. The node stores the distance
range for each (split point, child) pair, so the triangle inequality can prune entire subtrees given
a query's distance to any split point.

Square roots are rounded outwards to integers, and a child is pruned only if its lower bound
strictly exceeds the best distance so far. The remaining candidates are compared by exact squared
distance, so ties are always resolved correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Well above the relative error of casting an integer to a double and taking its square root.
_SQRT_TOLERANCE = 2.0**-48


@dataclass(frozen=True)
class _Node:
    """``near[i, j]`` and ``far[i, j]`` bound distances from entry ``splits[i]`` to child ``j``."""

    splits: np.ndarray
    children: list[_Node]
    near: np.ndarray
    far: np.ndarray


class Gnat:
    """Nearest-neighbour index over int64 ``entries``. Squared distances must fit in int64."""

    def __init__(self, entries: np.ndarray, degree: int = 16) -> None:
        if degree < 2:
            raise ValueError("a node needs at least two split points")
        self._entries, self._degree = entries, degree
        # Deduplicate the entries, since only the first occurrence can ever be returned.
        self._root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest entry index (lowest on ties) and its squared distance."""
        best_ids = np.full(len(queries), len(self._entries))
        best_sq = np.full(len(queries), np.iinfo(np.int64).max)

        def visit(node: _Node, rows: np.ndarray) -> None:
            sq_dists = squared_distances(queries[rows], self._entries[node.splits])
            closest_ids = node.splits[sq_dists.argmin(1)]
            min_sq = sq_dists.min(1)
            improved = (min_sq < best_sq[rows]) | (
                (min_sq == best_sq[rows]) & (closest_ids < best_ids[rows])
            )
            best_ids[rows[improved]], best_sq[rows[improved]] = (
                closest_ids[improved],
                min_sq[improved],
            )
            for child, bounds in zip(node.children, _lower_bounds(node, sq_dists)):
                if len(active_rows := rows[bounds <= _sqrt_upper_bound(best_sq[rows])]):
                    visit(child, active_rows)

        visit(self._root, np.arange(len(queries)))
        return best_ids, best_sq

    def _build(self, entry_ids: np.ndarray) -> _Node:
        splits = (
            entry_ids
            if len(entry_ids) <= 2 * self._degree
            else self._far_apart(entry_ids)
        )
        remaining_ids = np.setdiff1d(entry_ids, splits)
        sq_dists = squared_distances(
            self._entries[splits], self._entries[remaining_ids]
        )
        assignments = sq_dists.argmin(0)
        child_masks = [assignments == split_idx for split_idx in np.unique(assignments)]
        near = np.array(
            [_sqrt_lower_bound(sq_dists[:, mask].min(1)) for mask in child_masks]
        ).T
        far = np.array(
            [_sqrt_upper_bound(sq_dists[:, mask].max(1)) for mask in child_masks]
        ).T
        return _Node(
            splits,
            [self._build(remaining_ids[mask]) for mask in child_masks],
            near,
            far,
        )

    def _far_apart(self, entry_ids: np.ndarray) -> np.ndarray:
        """Select split points by farthest-first traversal and return them in ascending order."""
        vectors, selected = self._entries[entry_ids], [0]
        while len(selected) < self._degree:
            selected.append(
                squared_distances(vectors, vectors[selected]).min(1).argmax()
            )
        return np.sort(entry_ids[selected])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances between the ``left`` and ``right`` vectors."""
    return (
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * (left @ right.T)
    )


def _lower_bounds(node: _Node, sq_dists: np.ndarray) -> np.ndarray:
    """For each child and query, return a lower bound on the distance to any entry in the child."""
    bounds = np.zeros((len(node.children), len(sq_dists)))
    for split_sq_dists, near, far in zip(sq_dists.T, node.near, node.far):
        np.maximum(
            bounds, near[:, None] - _sqrt_upper_bound(split_sq_dists), out=bounds
        )
        np.maximum(bounds, _sqrt_lower_bound(split_sq_dists) - far[:, None], out=bounds)
    return bounds


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(sq_dists) * (1 - _SQRT_TOLERANCE))


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(sq_dists) * (1 + _SQRT_TOLERANCE))
