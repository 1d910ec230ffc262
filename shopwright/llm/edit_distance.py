"""Bit-parallel minimum edit distance between a pattern and any substring of a text.

The recurrence is from Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on
Dynamic Programming" (1999). It runs on Python integers for a single pattern of any length, and is
vectorized over arrays of 64-bit words for batches of short patterns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np

from shopwright.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from shopwright.llm.words import code_points

Bits = TypeVar("Bits", int, np.ndarray)

WORD_BITS = 64
_NUM_CHAR_CLASSES = 128


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance from a non-empty pattern to any text substring."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    match_masks = (char_masks[char] for char in text)
    return min(_iter_distances(match_masks, len(pattern), (1 << len(pattern)) - 1))


class ShortPatternMatcher:
    """Vectorized matcher that checks patterns of 1 to 64 characters against many text windows."""

    def __init__(self, patterns: Sequence[str]) -> None:
        offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
        rows = offsets_to_row_indices(offsets)
        bits = np.uint64(1) << (np.arange(offsets[-1]) - offsets[rows]).astype(
            np.uint64
        )
        self._lengths = np.diff(offsets).astype(np.uint64)
        self._places = np.zeros(len(patterns) * _NUM_CHAR_CLASSES, np.uint64)
        np.bitwise_or.at(
            self._places,
            rows * _NUM_CHAR_CLASSES + self.classes("".join(patterns)),
            bits,
        )

    @staticmethod
    def classes(text: str) -> np.ndarray:
        """Map each character to one of 128 classes. Non-ASCII characters collide with ASCII."""
        return (code_points(text) % _NUM_CHAR_CLASSES).astype(np.uint8)

    def lower_bounds(
        self,
        pattern_ids: np.ndarray,
        char_classes: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Return a lower bound on each pattern's edit distance within its text window."""
        offsets = pattern_ids * _NUM_CHAR_CLASSES
        match_masks = (
            self._places[offsets + char_classes.take(starts + i, mode="clip")]
            for i in range(width)
        )
        ones = np.full(len(pattern_ids), np.iinfo(np.uint64).max, np.uint64)
        return reduce(
            np.minimum, _iter_distances(match_masks, self._lengths[pattern_ids], ones)
        )


def _iter_distances(
    match_masks: Iterable[Bits], length: Bits, ones: Bits
) -> Iterator[Bits]:
    """Yield the initial distance, then that of the best match ending at each text character.

    Each match mask has a bit set wherever the pattern equals that text character. ``vp``/``vn``
    and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and ``d0`` marks zero
    diagonal deltas.
    """
    vp = ones
    vn = ones ^ ones
    distance = length
    top_bit = length - 1
    yield distance
    for eq in match_masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp >> top_bit & 1) - (hn >> top_bit & 1)
        yield distance
        hp = hp << 1
        vp = (hn << 1 | ~(d0 | hp)) & ones
        vn = hp & d0 & ones
