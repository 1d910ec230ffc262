"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

Each fingerprint is split into a ring of ``m`` segments. If two are within Hamming distance ``d``,
there is a start segment from which every chain of ``n`` consecutive segments differs in at most
``n * d / m`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018). Chains with a distance budget of at most one bit become shuffle keys, and longer
chains prune candidate pairs within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, islice, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from xxhash import xxh64_intdigest

from shopwright.functions.sql import aliased_columns, quote
from shopwright.llm.arrays import UnionFind
from shopwright.llm.tasks import Batches, map_batches, map_texts
from shopwright.operators.components import find_component_roots
from shopwright.operators.frames import union_all
from shopwright.operators.id_sets import bit_mask_expr, block_index_expr
from shopwright.operators.skew import is_broadcastable, lookup
from shopwright.runtime import inline_table, materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_BUCKET_KEY_COLUMNS = ["start", "mask", "bits"]


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the lowest id in the component, or null if all its ids are null. ``kept``
    marks the row with that id, with ties broken by the lowest text hash. Texts without words,
    including null and empty ones, have fingerprint zero and are matched normally. Long texts are not
    truncated, duplicate rows get identical results, other columns are ignored, and empty input gives
    empty output.

    Fingerprints are deduplicated before the search. A bucket with more than ``bucket_rows`` distinct
    fingerprints is split by applying the pigeonring principle to its remaining bits, which changes
    the query plan but never the result.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), fingerprint_col
    )
    hashed_docs = materialize(hashed_docs, "fingerprints")
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    fingerprint_groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            *aliased_columns(first=f"min({sort_key})")
        ),
        "classes",
    )

    edges = _find_links(
        fingerprint_groups.select("fingerprint"), max_distance, bucket_rows
    )
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct())
    representatives = (
        fingerprint_groups.join(members, "fingerprint")
        .groupBy("root")
        .agg(*aliased_columns(lowest="min(first)"))
    )
    components = lookup(
        members,
        representatives,
        "root",
        "inner",
        spread_by="fingerprint",
        keys_from=roots,
    )
    representatives = fingerprint_groups.join(
        components, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(lowest, first) AS first")
    return lookup(
        hashed_docs, representatives, "fingerprint", spread_by="doc_id"
    ).selectExpr(
        *hashed_docs.columns,
        "first.doc_id AS component_id",
        f"first = {sort_key} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_by_simhash`.

    No text is shuffled if every row has a unique integer id and the kept ids, packed into bit masks,
    are small enough to broadcast. Otherwise, deduplication and the semi join to the kept rows share
    a single shuffle of the documents. The result is the same either way.
    """
    groups = group_by_simhash(docs, shingle_words, max_distance)
    block = block_index_expr("doc_id")
    bit = bit_mask_expr("doc_id")
    packed_ids = groups.groupBy(*aliased_columns(block=block)).agg(
        *aliased_columns(
            mask=f"bit_or(IF(kept, {bit}, 0))",
            own=f"bit_count(bit_or({bit})) <=> count(*)",
        )
    )
    masks = materialize(packed_ids, "kept-ids")

    join_keys = ["id", "text_hash"]
    non_null_id_expr = "coalesce(string(doc_id), '') AS id"
    keyed_docs = docs.selectExpr(
        "doc_id", non_null_id_expr, "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    if is_broadcastable(masks) and masks.filter("NOT own").isEmpty():
        keyed_docs = keyed_docs.join(
            masks, expr(f"{block} = block AND {bit} & mask != 0"), "semi"
        )
    else:
        kept_keys = groups.filter("kept").selectExpr(non_null_id_expr, "text_hash")
        keyed_docs = keyed_docs.dropDuplicates(join_keys).join(
            kept_keys, join_keys, "semi"
        )
    return keyed_docs.select(*(f"row.{quote(column)}" for column in docs.columns))


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles. Words are
    split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(text, lambda: fingerprint_batch, "long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = len(words) - shingle_size + 1
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


class Ring:
    """A pigeonring partition of bit positions into ``2 * (max_distance + 1)`` segments."""

    def __init__(
        self, max_distance: int, positions: Sequence[int] = range(_FINGERPRINT_BITS)
    ) -> None:
        self.size = 2 * (max_distance + 1)
        parts = np.array_split(np.array(positions), self.size)
        self._segments = [
            sum(1 << int(position) for position in part) for part in parts
        ]
        self.budgets = [
            (length + 1) * max_distance // self.size for length in range(self.size)
        ]

    def chains(self, start: int) -> list[int]:
        """Return the bit masks of the chains from segment ``start``, aligned with ``budgets``."""
        return list(accumulate(self._from(start), or_))

    def keys(self) -> Iterator[tuple[int, int]]:
        """Yield ``(start, mask)`` keys such that near-duplicates match under at least one mask.

        In the longest chain with a one-bit budget, at most one segment differs, and it cannot be in
        the zero-budget prefix.
        """
        n_exact = self.budgets.count(0)
        n_one_bit = self.budgets.count(1)
        for start in range(self.size):
            for excluded_segment in self._from(start)[n_exact : n_exact + n_one_bit]:
                yield start, self.chains(start)[
                    n_exact + n_one_bit - 1
                ] & ~excluded_segment

    def _from(self, start: int) -> list[int]:
        return self._segments[start:] + self._segments[:start]


def _find_links(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``."""
    ring = Ring(max_distance)
    keys = [(start, _to_signed(mask)) for start, mask in ring.keys()] or [(0, -1)]
    keys_sql = ", ".join(
        f"struct({start}Y AS start, {mask}L AS mask)" for start, mask in keys
    )
    entries = fingerprints.selectExpr("fingerprint", f"inline(array({keys_sql}))")
    bounded_entries = []
    while True:
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        bucket_sizes = (
            entries.filter(f"bit_count(~mask) >= {ring.size}")
            .groupBy(*_BUCKET_KEY_COLUMNS)
            .count()
        )
        skewed_buckets = materialize(
            bucket_sizes.filter(f"count > {bucket_rows}").select(*_BUCKET_KEY_COLUMNS),
            "buckets",
        )
        masks = [row.mask for row in skewed_buckets.select("mask").distinct().collect()]
        if not masks:
            break
        bounded_entries.append(
            lookup(
                entries,
                skewed_buckets,
                _BUCKET_KEY_COLUMNS,
                "anti",
                spread_by="fingerprint",
            )
        )
        entries = lookup(
            entries,
            skewed_buckets,
            _BUCKET_KEY_COLUMNS,
            "semi",
            spread_by="fingerprint",
        )
        entries = _split_buckets(materialize(entries, "crowded"), masks, max_distance)

    buckets = (
        union_all([*bounded_entries, entries])
        .repartition(*_BUCKET_KEY_COLUMNS)
        .sortWithinPartitions(*_BUCKET_KEY_COLUMNS)
    )
    find_edges = partial(_link_buckets, ring, max_distance)
    return map_batches(
        buckets.drop("bits"), find_edges, "fingerprint long, linked long"
    )


def _split_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Split buckets by extending each entry's mask with every key of a ring over its unused bits."""
    mask_pairs = []
    for mask in masks:
        ring = Ring(
            max_distance,
            [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1],
        )
        mask_pairs += [(mask, mask | _to_signed(key)) for _, key in ring.keys()]
    mask_lookup = inline_table(
        entries.sparkSession, mask_pairs, "mask long, wider long"
    )
    entries = entries.join(broadcast(mask_lookup), "mask")
    return entries.selectExpr("fingerprint", "start", "wider AS mask")


def _link_buckets(ring: Ring, max_distance: int, batches: Batches) -> Batches:
    """Yield a spanning forest of each bucket's matching pairs, so edges never outnumber entries."""
    chains = np.array([ring.chains(start) for start in range(ring.size)], np.uint64).T
    longest_by_budget = dict(zip(ring.budgets[:-1], chains))
    for fingerprints, starts, bucket_ids in _iter_complete_buckets(batches):
        forest = UnionFind(len(fingerprints))
        positions = np.flatnonzero(bucket_ids[1:] == bucket_ids[:-1])
        offset = 1
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
        while len(positions):
            left = positions
            diff_bits = fingerprints[positions] ^ fingerprints[positions + offset]
            for budget, chain in longest_by_budget.items():
                within_budget = (
                    np.bitwise_count(diff_bits & chain[starts[left]]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            forest.join(left, left + offset)
            offset += 1
            positions = positions[positions + offset < bucket_ends[positions]]
        signed = fingerprints.view(np.int64)
        is_non_root = signed != signed[forest.roots]
        yield pa.record_batch(
            {
                "fingerprint": signed[is_non_root],
                "linked": signed[forest.roots[is_non_root]],
            }
        )


def _iter_complete_buckets(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield fingerprints, chain starts and bucket ids of sorted entries, keeping buckets whole."""
    buffer = np.empty((3, 0), np.uint64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("fingerprint", "start", "mask")]
        fingerprints, starts, masks = buffer = np.hstack(
            [buffer, np.array(columns).view(np.uint64)]
        )
        is_boundary = np.diff([starts, masks, fingerprints & masks]).any(0)
        bucket_ids = np.append(0, np.cumsum(is_boundary))
        tail_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield fingerprints[:tail_start], starts[:tail_start], bucket_ids[:tail_start]
        buffer = buffer[:, tail_start:]
    yield buffer[0], buffer[1], np.zeros(buffer.shape[1], np.int64)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)
