"""Benchmark decontamination using approximate substring matching.

An item with an error budget of ``k`` is split into ``k + 1`` segments. By the pigeonhole principle,
any match contains at least one segment unchanged. A single Aho-Corasick pass finds all exact
segment hits, and Myers' algorithm computes the edit distance around them.

Most hits are false positives. A cheap prefilter applies the same principle one level up: segments
are grouped into sections that fit in a machine word, and in any match some section of ``n``
segments has fewer than ``n`` errors.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, pmod, size, xxhash64

from shopwright.llm.arrays import expand_rows, lengths_to_offsets, slices_by_size
from shopwright.llm.edit_distance import (
    WORD_BITS,
    ShortPatternMatcher,
    substring_distance,
)
from shopwright.llm.files import create_file, open_file, create_scratch_folder
from shopwright.llm.tasks import SLICE_BYTES, TextFunction, map_texts
from shopwright.llm.words import normalize
from shopwright.runtime import materialize

MIN_CHARS = 30

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, error_budget: int, is_evidence: boolean>>"
_MATCH_TYPE = pa.struct(
    dict(
        item_id=pa.int64(),
        distance=pa.int32(),
        error_budget=pa.int32(),
        is_evidence=pa.bool_(),
    )
)
_HIT_BATCH_SIZE = 1 << 14
_BLOCKS_IN_MEMORY = 4
# If the blocks don't all fit in the cache, each is reloaded per slice. Larger slices amortize that.
_LARGE_SLICE_BYTES = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = MIN_CHARS,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Find approximate matches of benchmark items in documents.

    Returns ``doc_id``, ``item_id``, ``distance``, ``error_budget`` and ``is_evidence`` per match.

    ``benchmark`` must have ``item_id`` and ``text``. Both sides are lowercased, with a single space
    between words and at each end, so matching part of a word costs an edit. An item matches if its
    edit distance to some substring of the document is at most ``error_rate`` times the item's
    length; there are no false negatives. Items shorter than ``min_chars``, such as "No.", occur in
    ordinary text, so their matches are not flagged as evidence of leakage.

    Items without words never match, and duplicate items count once. Null or empty documents have
    no matches, long ones are not truncated, and duplicates each produce their own rows. Null ids
    are preserved, other columns are ignored, and the result is empty if either input is empty.

    Documents are scanned once with no shuffle. Items are indexed in blocks of about ``block_chars``
    characters, written to shared storage, and each scan task caches only a few blocks at a time.
    """
    matches = _match_items(_items(benchmark, 1), error_rate, min_chars, block_chars)
    return docs.select("doc_id", inline(matches))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = MIN_CHARS,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Drop rows where :func:`find_contamination` finds evidence of leakage, keeping all columns."""
    matches = _match_items(
        _items(benchmark, max(min_chars, 1)), error_rate, min_chars, block_chars
    )
    return docs.filter(size(matches) == 0)


def _items(benchmark: DataFrame, min_chars: int) -> DataFrame:
    normalized_text = map_texts("text", lambda: normalize, "string").alias("words")
    distinct_items = benchmark.select(
        col("item_id").cast("long"), normalized_text
    ).distinct()
    return materialize(distinct_items, "items").filter(F.length("words") >= min_chars)


def _match_items(
    items: DataFrame, error_rate: float, min_chars: int, block_chars: int
) -> Column:
    """Index the items and return an array column of their matches in ``text``."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    uri = create_scratch_folder(items.sparkSession, "item-indexes").uri

    def build_index(key: tuple, table: pa.Table) -> pa.Table:
        block_items = list(
            zip(table["item_id"].to_pylist(), table["words"].to_pylist())
        )
        with create_file(file := f"{uri}/{key[0]}.index") as stream:
            pickle.dump(BenchmarkIndex(block_items, error_rate, min_chars), stream)
        return pa.table({"file": [file]})

    (total_chars,) = items.selectExpr("coalesce(sum(length(words)), 1)").first()
    block = pmod(xxhash64("item_id", "words"), ceil(total_chars / block_chars))
    indexes = (
        items.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(build_index, "file string")
    )
    files = sorted(row.file for row in indexes.collect())

    def make_matcher() -> TextFunction:
        load_cached = lru_cache(_BLOCKS_IN_MEMORY)(_load_index)

        def match_texts(texts: pa.Array) -> pa.Array:
            documents = [f" {text} " for text in normalize(texts).to_pylist()]
            by_block = [load_cached(file).matches_in(documents) for file in files]
            matches = [
                [m for block in by_block for m in block[row]]
                for row in range(len(texts))
            ]
            return pa.array(matches, pa.list_(_MATCH_TYPE))

        return match_texts

    slice_bytes = SLICE_BYTES if len(files) <= _BLOCKS_IN_MEMORY else _LARGE_SLICE_BYTES
    return map_texts("text", make_matcher, _MATCHES_SCHEMA, slice_bytes)


def _load_index(file: str) -> BenchmarkIndex:
    with open_file(file) as stream:
        return pickle.loads(stream.read())


class BenchmarkIndex:
    """Segment index over benchmark items, given as ``(item_id, normalized_text)`` pairs."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_rate: float,
        min_chars: int = MIN_CHARS,
    ) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._items = [f" {text} " for _, text in items]
        self._budgets = [int(error_rate * len(text)) for _, text in items]
        self._is_evidence = [len(text) >= min_chars for _, text in items]
        sections: list[str] = []
        postings: dict[str, list[tuple[int, ...]]] = defaultdict(list)
        for item_idx, (item, budget) in enumerate(zip(self._items, self._budgets)):
            for bounds in _section_cuts(len(item), budget + 1):
                for start, end in pairwise(bounds):
                    posting = (
                        item_idx,
                        end,
                        len(sections),
                        end - bounds[0],
                        len(bounds) - 2,
                    )
                    postings[item[start:end]].append(posting)
                sections.append(item[bounds[0] : bounds[-1]][:WORD_BITS])

        self._sections = ShortPatternMatcher(sections)
        self._use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._uses = np.rec.fromarrays(
            np.array(list(chain.from_iterable(postings.values()))).T,
            names="item, end_in_item, section, end_in_section, section_budget",
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self._pieces.add_word(segment, segment_id)
        self._pieces.make_automaton()

    def matches_in(self, documents: list[str]) -> list[list[tuple]]:
        """Return the matches per document. Documents must be normalized and space-padded."""
        offsets = lengths_to_offsets([len(document) + 1 for document in documents])
        candidate_starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for postings, ends in self._likely_hits("\n".join(documents)):
            rows = np.searchsorted(offsets, ends) - 1
            starts = ends - offsets[rows] - postings.end_in_item
            for row, item, start in zip(
                rows.tolist(), postings["item"].tolist(), starts.tolist()
            ):
                candidate_starts[row, item].add(start)

        matches: list[list[tuple]] = [[] for _ in documents]
        for (row, item), starts in candidate_starts.items():
            distance = self._distance(item, documents[row], starts)
            if distance <= (budget := self._budgets[item]):
                matches[row].append(
                    (self._ids[item], distance, budget, self._is_evidence[item])
                )
        return matches

    def _likely_hits(self, text: str) -> Iterator[tuple[np.recarray, np.ndarray]]:
        """Yield the postings and end offsets of segment hits that pass the section prefilter."""
        char_classes = ShortPatternMatcher.classes(text)
        hits = self._pieces.iter(text)
        while batch := list(islice(hits, _HIT_BATCH_SIZE)):
            last_positions, segment_ids = np.array(batch).T
            n_postings = (
                self._use_offsets[segment_ids + 1] - self._use_offsets[segment_ids]
            )
            for span in slices_by_size(n_postings, _HIT_BATCH_SIZE):
                hit_idx, posting_idx = expand_rows(self._use_offsets, segment_ids[span])
                postings = self._uses[posting_idx]
                ends = last_positions[span][hit_idx] + 1
                starts = ends - postings.end_in_section - postings.section_budget
                width = WORD_BITS + 2 * postings.section_budget.max()
                bounds = self._sections.lower_bounds(
                    postings.section, char_classes, starts, width
                )
                within_budget = bounds <= postings.section_budget
                yield postings[within_budget], ends[within_budget]

    def _distance(self, item_idx: int, document: str, starts: Iterable[int]) -> int:
        """Return the item's minimum edit distance over windows around the candidate starts."""
        item = self._items[item_idx]
        budget = self._budgets[item_idx]
        windows: list[list[int]] = []
        for start in sorted(starts):
            if not windows or start - budget > windows[-1][1]:
                windows.append([max(start - budget, 0), 0])
            windows[-1][1] = start + len(item) + budget
        return min(
            substring_distance(item, document[low:high]) for low, high in windows
        )


def _section_cuts(length: int, n_segments: int) -> Iterator[list[int]]:
    """Split ``length`` evenly and yield the segment boundaries of each machine-word section."""
    bounds = [length * segment // n_segments for segment in range(n_segments + 1)]
    n_sections = ceil(n_segments / max(WORD_BITS // ceil(length / n_segments), 1))
    section_offsets = [
        n_segments * section // n_sections for section in range(n_sections + 1)
    ]
    return (bounds[start : end + 1] for start, end in pairwise(section_offsets))
