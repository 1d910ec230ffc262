"""Term matching and feature selection, where a term is a word or a word stem.

A stem has a trailing wildcard, as in ``idiot*``, and matches every word with that prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, transform

from shopwright.functions.sql import aliased_columns
from shopwright.llm.arrays import (
    expand_rows,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from shopwright.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    text_slices,
    sanitize_text,
)
from shopwright.llm.words import normalize_texts, split_words

MAX_REPEATS = 3

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_MIN_CONTINUATIONS = 3


class TermFinder:
    """Maps each text to the indices of the terms it contains, in ascending order.

    A stem is emitted once per distinct matching word, up to ``MAX_REPEATS`` times.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._n_terms = max(len(terms), 1)
        by_length: dict[int | None, dict[str, int]] = defaultdict(dict)
        for term_id, term in enumerate(terms):
            stem = term.removesuffix("*")
            by_length[None if stem == term else len(stem)][stem] = term_id
        self._lookups = [
            (length, pa.array(list(term_ids)), np.array(list(term_ids.values())))
            for length, term_ids in by_length.items()
        ]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(normalize_texts(texts))
        pair_keys = [np.empty(0, np.int64)]
        for length, vocab, term_ids in self._lookups:
            keys = (
                pc.utf8_slice_codeunits(words.distinct, 0, length)
                if length
                else words.distinct
            )
            indices = pc.index_in(keys, vocab).fill_null(-1).to_numpy()
            hits = np.flatnonzero(indices >= 0)
            pair_keys.append(hits * self._n_terms + term_ids[indices[hits]])
        word_offsets, word_terms = self._grouped(
            np.concatenate(pair_keys), len(words.distinct)
        )

        matched = np.flatnonzero(np.diff(word_offsets)[words.ids])
        word_row_keys = (
            words.ids[matched].astype(np.int64) * len(texts)
            + offsets_to_row_indices(words.offsets)[matched]
        )
        word_ids, rows = np.divmod(np.unique(word_row_keys), max(len(texts), 1))
        pair_indices, indices = expand_rows(word_offsets, word_ids)
        offsets, terms = self._grouped(
            rows[pair_indices] * self._n_terms + word_terms[indices], len(texts)
        )
        return pa.ListArray.from_arrays(offsets, terms.astype(np.int32))

    def _grouped(
        self, pair_keys: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        rows, terms = np.divmod(
            unique_keys.repeat(counts.clip(max=MAX_REPEATS)), self._n_terms
        )
        return lengths_to_offsets(np.bincount(rows, minlength=n_rows)), terms


class TermMatrix:
    """Sparse document-term matrix of a bounded sample, collected to the driver.

    If ``n_voters`` is set, the sample's ``votes`` are appended as features after the terms.
    """

    def __init__(
        self, sample: DataFrame, terms: Sequence[str], n_voters: int = 0
    ) -> None:
        feature_ids = map_texts("text", lambda: TermFinder(terms), "array<int>")
        if n_voters:
            feature_ids = concat(
                feature_ids, transform("votes", lambda lf_index: lf_index + len(terms))
            )
        table = (
            sample.select("doc_id", "label", feature_ids.alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        self.labels = table["label"].to_numpy().astype(np.float64)
        self.rows, self.terms = to_coo(table["terms"].combine_chunks())
        self.n_terms = len(terms) + n_voters

    def sum_by_row(self, term_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, term_values[self.terms], len(self.labels))

    def sum_by_term(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, row_values[self.rows], self.n_terms)


def to_coo(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element (COO format)."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def select_predictive_terms(sample: DataFrame, min_precision: float) -> list[str]:
    """Return all terms in a bounded sample that predict a high ``label``, which is in [0, 1].

    A term needs a mean label of at least ``min_precision`` and a label sum above one. A ``text``
    counts once per distinct matching word. A stem must also be followed by several different
    characters in words that meet the precision threshold, so that "pathetic" alone does not select
    ``path*``. The most predictive terms come first.
    """
    texts = sample.select(sanitize_text().alias("text"), "label")
    word_counts = map_batches(
        texts, _count_words, "word string, n long, positive double"
    )
    word_counts = word_counts.groupBy("word").agg(
        *aliased_columns(n="sum(n)", positive="round(sum(positive), 6)")
    )
    meets_precision = f"positive >= {min_precision} * n"
    stem_exprs = ", ".join(
        f"(IF(length(word) >= {size}, left(word, {size}) || '*', NULL), {size + 1})"
        for size in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    next_char_bit = "shiftleft(1L, ascii(substr(word, following, 1)) % 61)"
    agg_exprs = aliased_columns(
        n="sum(n)",
        positive="round(sum(positive), 6)",
        continuations=f"bit_count(bit_or(IF({meets_precision}, {next_char_bit}, 0)))",
    )
    terms = (
        word_counts.selectExpr(
            "*", f"inline(array((word || '', 0), {stem_exprs})) AS (term, following)"
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*agg_exprs)
        .filter(f"positive > 1 AND {meets_precision}")
        .filter(f"continuations >= {_MIN_CONTINUATIONS} OR NOT endswith(term, '*')")
    )
    return [
        term
        for _, term in sorted(terms.selectExpr("n - 2 * positive", "term").collect())
    ]


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in text_slices([batch["text"]]):
            words, (slice_labels, labels) = split_words(
                normalize_texts(texts)
            ), np.split(labels, [len(texts)])
            word_row_keys = np.unique(
                words.ids.astype(np.int64) * len(texts)
                + offsets_to_row_indices(words.offsets)
            )
            word_ids, rows = np.divmod(word_row_keys, len(texts))
            label_sums = np.bincount(word_ids, slice_labels[rows]).astype(np.float64)
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "n": np.bincount(word_ids),
                    "positive": label_sums,
                }
            )
