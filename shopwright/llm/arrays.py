"""NumPy helpers for ragged arrays: variable-length rows stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_SUM_BATCH_SIZE = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_rows(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``rows`` and into the flat array for all values of the selected rows."""
    new_offsets = lengths_to_offsets(offsets[rows + 1] - offsets[rows])
    row_indices = offsets_to_row_indices(new_offsets)
    return (
        row_indices,
        np.arange(new_offsets[-1]) + (offsets[rows] - new_offsets[:-1])[row_indices],
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows are yielded alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def row_sums(
    load: Callable[[slice], np.ndarray], offsets: np.ndarray, width: int
) -> np.ndarray:
    """Sum integer vectors per row. ``load`` returns the vectors for one batch of flat indices.

    Integer addition is exact, so a row's sum does not depend on neighboring rows.
    """
    sums = np.zeros((len(offsets) - 1, width), np.int64)
    nonempty = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty]
    for start in range(0, offsets[-1], _SUM_BATCH_SIZE):
        stop = min(start + _SUM_BATCH_SIZE, offsets[-1])
        rows = slice(
            np.searchsorted(starts, start, "right") - 1, np.searchsorted(starts, stop)
        )
        bounds = np.maximum(starts[rows] - start, 0)
        sums[nonempty[rows]] += np.add.reduceat(
            load(slice(start, stop)), bounds, dtype=np.int64
        )
    return sums


class UnionFind:
    """Union-find over ``range(size)``. ``roots`` maps each element to its set's smallest member."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
