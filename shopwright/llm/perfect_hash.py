"""A minimal perfect hash over bytes or integers, with vectorized lookups on Arrow arrays.

Construction uses hash-and-displace (Belazzougui et al., "Hash, Displace, and Compress", 2009).
Keys are hashed into small buckets, and each bucket gets a pilot value that maps its keys to free
slots. There are exactly as many slots as keys, and a lookup reads one pilot and compares one key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shopwright.llm.arrays import lengths_to_offsets

ABSENT = -1

_KEYS_PER_BUCKET = 2
# Odd multipliers with well-distributed bits.
_PILOT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTOR = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``keys`` to ``values``, both stored in slot order.

    A negative pilot is the bitwise complement of a single-key bucket's slot.
    """

    seed: int
    pilots: np.ndarray
    keys: pa.Array
    values: np.ndarray

    @classmethod
    def build(cls, mapping: Mapping[bytes, int] | Mapping[int, int]) -> PerfectHash:
        """Build a perfect hash from a non-empty mapping."""
        keys = pa.array(list(mapping))
        for seed in count():
            if len(np.unique(hashes := _hash_keys(keys, seed))) == len(keys):
                break
        pilots = _choose_pilots(hashes)
        order = np.argsort(_lookup_slots(hashes, pilots, len(keys)))
        return cls(
            seed,
            pilots,
            keys.take(order),
            np.fromiter(mapping.values(), np.int32)[order],
        )

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return each key's slot: unique for known keys, arbitrary for unknown ones."""
        return _lookup_slots(_hash_keys(keys, self.seed), self.pilots, len(self.keys))

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if the key is missing."""
        slots = self.slots(keys)
        found = pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False)
        return np.where(found, self.values[slots], ABSENT)


def _choose_pilots(hashes: np.ndarray) -> np.ndarray:
    """Assign a collision-free pilot to each bucket, largest buckets first.

    Each candidate pilot is tested on all pending buckets of the same size at once.
    """
    pilots = np.zeros(len(hashes) // _KEYS_PER_BUCKET + 1, np.int32)
    buckets = (hashes % len(pilots)).astype(np.int64)
    sizes = np.bincount(buckets, minlength=len(pilots))
    offsets = lengths_to_offsets(sizes)
    bucketed_hashes = hashes[np.argsort(buckets)]
    occupied = np.zeros(len(hashes), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        pilot = np.zeros(1, np.int32)
        while len(pending):
            slots = _displace(
                bucketed_hashes[offsets[pending, None] + np.arange(size)],
                pilot,
                len(occupied),
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence & ~occupied[slots]).all(1)
            occupied[slots[placed]], pilots[pending[placed]] = True, pilot
            pending, pilot = pending[~placed], pilot + 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _lookup_slots(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    key_pilots = pilots[hashes % len(pilots)]
    return np.where(key_pilots < 0, ~key_pilots, _displace(hashes, key_pilots, n_slots))


def _displace(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    mixed = (hashes ^ pilots.astype(np.uint64) * _PILOT_FACTOR) * _MIX_FACTOR
    return ((mixed ^ mixed >> 32) % n_slots).astype(np.int64)


def _hash_keys(keys: pa.Array, seed: int) -> np.ndarray:
    key_array = keys.to_numpy(zero_copy_only=False)
    if keys.type == pa.int64():
        mixed = key_array.view(np.uint64) * _PILOT_FACTOR
        return mixed ^ mixed >> 29
    return np.fromiter(
        map(xxh3_64_intdigest, key_array, repeat(seed)), np.uint64, len(keys)
    )
