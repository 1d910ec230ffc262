"""BPE merging of pre-token bytes using a min-heap over a linked list.

Each pre-token starts as a doubly linked list of bytes. Every adjacent pair that forms a token is
added to a heap as a merge candidate. The lowest-ranked candidate is merged, with ties going to the
leftmost, until none remain.

Short pre-tokens are merged in batches vectorized with NumPy, with one heap per pre-token. Long
pre-tokens need many iterations and are too rare to batch well, so they are merged individually.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.perfect_hash import ABSENT, PerfectHash

_ID_BITS = 32
_NO_CANDIDATE = np.iinfo(np.int64).max
_MAX_SHARED_HEAP_DEPTH = 8
_LEAF_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables from bytes to token IDs and from bit-packed ID pairs to merged token IDs.

    ``ABSENT`` never forms a pair. It marks removed positions and both ends of each linked list.
    """

    byte_ids: np.ndarray
    pairs: PerfectHash

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> MergeTable:
        pairs = {
            ranks[token[:split]] << _ID_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(byte_ids, PerfectHash.build(pairs or {ABSENT: ABSENT}))

    def apply(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Merge the bytes of each pre-token and return its token IDs."""
        depths = np.frexp(pc.binary_length(pre_tokens).to_numpy())[1]
        merged = [pa.array([], pa.list_(pa.int32()))]
        for depth in np.unique(depths).tolist():
            bucket = pre_tokens.filter(depths == depth)
            if depth > _MAX_SHARED_HEAP_DEPTH:
                merged.append(
                    pa.array(map(self._merge_one, bucket.to_pylist()), merged[0].type)
                )
            else:
                starts = range(0, len(bucket), step := _LEAF_BATCH_SIZE >> depth)
                merged += [
                    self._merge_together(bucket.slice(i, step), depth) for i in starts
                ]
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )

    def _merge_together(self, pre_tokens: pa.Array, depth: int) -> pa.ListArray:
        """Merge a batch of pre-tokens under ``2 ** depth`` bytes. Each heap is a min tournament
        tree with a fixed leaf per position. ``levels`` stores all the heaps, leaves first.
        """
        byte_mask = (
            np.arange(1 << depth) < pc.binary_length(pre_tokens).to_numpy()[:, None]
        )
        content = pc.binary_join(
            pa.ListArray.from_arrays([0, len(pre_tokens)], pre_tokens), b""
        )[0]
        ids = np.full(byte_mask.size, ABSENT)
        positions = np.flatnonzero(byte_mask)
        ids[positions] = self.byte_ids[np.frombuffer(content.as_py(), np.uint8)]
        prev_pos = np.arange(len(ids)) - 1
        next_pos = np.arange(len(ids)) + 1

        def get_candidates(pos: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get(
                pa.array(ids[pos] << _ID_BITS | ids[next_pos[pos] % len(ids)])
            )
            return np.where(
                ranks == ABSENT, _NO_CANDIDATE, ranks.astype(np.int64) << _ID_BITS | pos
            )

        levels = [np.full(len(ids), _NO_CANDIDATE)]
        levels[0][positions] = get_candidates(positions)
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(best_candidates := levels[-1][levels[-1] != _NO_CANDIDATE]):
            positions = best_candidates & (1 << _ID_BITS) - 1
            removed = next_pos[positions]
            ids[positions], ids[removed] = best_candidates >> _ID_BITS, ABSENT
            next_pos[positions] = successors = next_pos[removed]
            prev_pos[successors] = positions
            stale = np.concatenate([prev_pos[positions], positions])
            levels[0][stale], levels[0][removed] = get_candidates(stale), _NO_CANDIDATE
            nodes = np.concatenate([stale, removed])
            for children, parents in pairwise(levels):
                minima = np.minimum(children[nodes], children[nodes ^ 1])
                nodes = nodes >> 1
                parents[nodes] = minima
        token_mask = ids != ABSENT
        offsets = lengths_to_offsets(token_mask.reshape(byte_mask.shape).sum(1))
        return pa.ListArray.from_arrays(offsets, ids[token_mask].astype(np.int32))

    def _merge_one(self, pre_token: bytes) -> list[int]:
        """Merge one pre-token with lazy deletion: stale heap entries are skipped when popped."""
        ids = [*self.byte_ids[list(pre_token)].tolist(), ABSENT]
        get_rank = self._pair_ranks.get
        prev_pos = list(range(-1, len(pre_token)))
        next_pos = list(range(1, len(pre_token) + 2))
        candidates = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(ids))
            if (rank := get_rank(left << _ID_BITS | right)) not in (None, ABSENT)
        ]
        heapify(candidates)
        while candidates:
            rank, pos = heappop(candidates)
            removed = next_pos[pos]
            if get_rank(ids[pos] << _ID_BITS | ids[removed]) != rank:
                continue
            ids[pos], ids[removed] = rank, ABSENT
            next_pos[pos] = successor = next_pos[removed]
            prev_pos[successor] = pos
            for left, right in ((prev_pos[pos], pos), (pos, successor)):
                if (rank := get_rank(ids[left] << _ID_BITS | ids[right])) is not None:
                    heappush(candidates, (rank, left))
        return [token for token in ids if token != ABSENT]

    @cached_property
    def _pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.pairs.keys.to_pylist(), self.pairs.values.tolist()))
