"""Word vectors learned by random indexing, and document features pooled from them.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors over the whole corpus (Sahlgren, "An Introduction to Random Indexing",
2005). Words keep their case and punctuation, and are hashed into a fixed-size table. Word shapes
are indexed in the same way, so an out-of-vocabulary word still gets an informative vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from shopwright.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums
from shopwright.llm.tasks import Batches, map_batches, text_slices, sanitize_text
from shopwright.llm.words import code_points, split_words
from shopwright.operators.skew import estimated_bytes
from shopwright.runtime import get_shuffle_partitions

DIMENSIONS = 48
WORD_ROWS = 1 << 15

_NONZEROS = 4
# A word's shape encodes which of four character classes it has, its symbol count, and its length.
_UPPER, _LETTER, _DIGIT, _SIGN = 1, 2, 4, 8
_SHAPE_DIMENSIONS = (16, 4, 16)
_SHAPE_ROWS = int(np.prod(_SHAPE_DIMENSIONS))
_NUM_BLOCKS = 256
_MAX_TASKS = 2**31 - 1
_BLOCK_SUMS_SCHEMA = "block long, sums binary"
_QUANTIZATION_SCALE = 127


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with an int8-quantized unit vector per word hash bucket and word shape."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, all zeros for a text without words.

        Words and shapes each contribute the mean vector, its squared norm (higher for repetitive
        text), and the mean cosine similarity of adjacent vectors. The last feature is the
        log-scaled word count.
        """
        words = split_words(texts)
        has_previous = np.diff(offsets_to_row_indices(words.offsets), prepend=-1) == 0
        features = []
        for rows in _rows(words.distinct, len(self.table) - _SHAPE_ROWS):
            sums = self._sums(rows[words.ids], has_previous, words.offsets)
            means = (
                sums[:, :-1]
                / np.maximum(words.counts, 1)[:, None]
                / _QUANTIZATION_SCALE
            )
            cosines = (
                sums[:, -1] / np.maximum(words.counts - 1, 1) / _QUANTIZATION_SCALE**2
            )
            features += [means, np.vecdot(means, means), cosines]
        return np.column_stack([*features, np.log1p(words.counts) / 10])

    def _sums(
        self, rows: np.ndarray, has_previous: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's vector sum, followed by the sum of adjacent vectors' dot products."""
        previous_rows = np.roll(rows, 1)

        def compute_dot_products(span: slice) -> np.ndarray:
            pair = self.table.take(rows[span], 0), self.table.take(
                previous_rows[span], 0
            )
            return (np.einsum("ij,ij->i", *pair, dtype=np.int32) * has_previous[span])[
                :, None
            ]

        vector_sums = row_sums(
            lambda span: self.table.take(rows[span], 0), offsets, DIMENSIONS
        )
        return np.hstack([vector_sums, row_sums(compute_dot_products, offsets, 1)])


def learn_word_vectors(
    docs: DataFrame, word_rows: int = WORD_ROWS, bytes_per_task: int = 256 << 20
) -> WordVectors:
    """Learn word vectors from all texts. Each is the word's index vector plus its context vector.

    Words are hashed into ``word_rows`` rows, which must be a multiple of 256. Each task accumulates
    partial sums in a local table (384 bytes per row), and the tables are merged block by block.
    Small input splits are coalesced up to about ``bytes_per_task`` of stored data, which is the
    amount reprocessed when a task fails.
    """
    if word_rows < 1 or word_rows % _NUM_BLOCKS:
        raise ValueError(f"word_rows must be a positive multiple of {_NUM_BLOCKS}")
    texts = docs.select(sanitize_text().alias("text")).coalesce(
        _task_limit(docs, bytes_per_task)
    )
    partial_sums = map_batches(
        texts, partial(_sum_contexts, word_rows), _BLOCK_SUMS_SCHEMA
    ).repartition("block")
    totals = map_batches(
        partial_sums,
        lambda batches: _serialize_blocks(_added(batches, word_rows)),
        _BLOCK_SUMS_SCHEMA,
    )
    contexts = _l2_normalize(
        _added(totals.toArrow().to_batches(), word_rows).reshape(-1, DIMENSIONS)
    )
    has_context = contexts.any(1)
    contexts[has_context] -= contexts.sum(0) / max(has_context.sum(), 1)

    index_vectors = np.zeros(contexts.shape)
    for positions, signs in zip(*_index_vectors(word_rows)):
        index_vectors[np.arange(len(index_vectors)), positions] = signs
    return WordVectors(
        np.rint(
            _l2_normalize(_l2_normalize(index_vectors) + _l2_normalize(contexts))
            * _QUANTIZATION_SCALE
        ).astype(np.int8)
    )


def _task_limit(docs: DataFrame, bytes_per_task: int) -> int:
    spark = docs.sparkSession
    min_tasks = ceil(estimated_bytes(docs) / bytes_per_task)
    n_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism, min_tasks
    )
    return min(n_tasks, _MAX_TASKS)


def _sum_contexts(word_rows: int, batches: Batches) -> Batches:
    n_rows = word_rows + _SHAPE_ROWS
    index_vectors = list(zip(*_index_vectors(word_rows)))
    contexts = np.zeros(n_rows * DIMENSIONS, np.int64)
    for texts in text_slices(batch["text"] for batch in batches):
        words = split_words(texts)
        same_text = np.diff(offsets_to_row_indices(words.offsets)) == 0
        for rows in _rows(words.distinct, word_rows):
            sequence = rows[words.ids]
            codes = (sequence[:-1] * n_rows + sequence[1:])[same_text]
            codes, counts = np.unique(codes, return_counts=True)
            pairs = np.divmod(codes, n_rows)
            for target, neighbour in (pairs, pairs[::-1]):
                for positions, signs in index_vectors:
                    flat_indices = target * DIMENSIONS + positions[neighbour]
                    np.add.at(contexts, flat_indices, signs[neighbour] * counts)
    return _serialize_blocks(contexts.reshape(_NUM_BLOCKS, -1))


def _serialize_blocks(table: np.ndarray) -> Batches:
    for block in np.flatnonzero(table.any(1)):
        yield pa.record_batch({"block": [block], "sums": [table[block].tobytes()]})


def _added(batches: Batches, word_rows: int) -> np.ndarray:
    table = np.zeros(
        (_NUM_BLOCKS, (word_rows + _SHAPE_ROWS) * DIMENSIONS // _NUM_BLOCKS), np.int64
    )
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            table[block] += np.frombuffer(sums.as_buffer(), np.int64)
    return table


def _index_vectors(word_rows: int = WORD_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and signs of each row's nonzero entries, one per vector segment."""
    rng = np.random.default_rng(0)
    segment_size = DIMENSIONS // _NONZEROS
    positions = rng.integers(
        segment_size, size=(_NONZEROS, word_rows + _SHAPE_ROWS), dtype=np.int8
    )
    positions += np.arange(0, DIMENSIONS, segment_size, dtype=np.int8)[:, None]
    return positions, rng.choice(np.array([-1, 1], np.int8), positions.shape)


def _rows(words: pa.Array, word_rows: int = WORD_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row indices for each word and for its shape."""
    encoded = words.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh32_intdigest, encoded), np.int64, len(words))
    lengths = pc.utf8_length(words).to_numpy()
    char_classes = _classify_chars(code_points(b"".join(encoded).decode()))
    starts = lengths_to_offsets(lengths)[:-1]
    symbol_counts = np.add.reduceat(char_classes == _SIGN, starts)
    shape = np.bitwise_or.reduceat(char_classes, starts), symbol_counts, lengths
    return hashes % word_rows, word_rows + np.ravel_multi_index(
        shape, _SHAPE_DIMENSIONS, mode="clip"
    )


def _classify_chars(codes: np.ndarray) -> np.ndarray:
    char_classes = np.minimum(np.bincount(codes), 1).astype(np.uint8)
    for code in np.flatnonzero(char_classes):
        character = chr(code)
        if character.isalpha():
            char_classes[code] = _UPPER if character.isupper() else _LETTER
        else:
            char_classes[code] = _DIGIT if character.isdigit() else _SIGN
    return char_classes[codes]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
