"""License detection in documents using the Dice coefficient over word bigrams.

A license notice is a tiny part of its document, so each template is compared with every passage
(contiguous span of words).

A passage and a template can reach a coefficient ``t`` only if they share at least ``t / (2 - t)``
of the larger one's bigrams. The search is therefore pruned to regions with that density of template
bigrams and, within each region, to templates with enough overlap for their size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopwright.llm.arrays import expand_rows, lengths_to_offsets
from shopwright.llm.license_templates import Template, standard_templates
from shopwright.llm.tasks import map_texts
from shopwright.llm.words import Words, normalize_texts, split_words

_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, first_line: int, last_line: int>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
    }
)
_UNKNOWN_ID = -1
_EMPTY_ARRAY = np.empty(0, np.int64)
_ROUNDING_TOLERANCE = 1e-9


class _Match(NamedTuple):
    license: str
    dice: float
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, its ``matches``, and the best match's ``license`` and ``dice``.

    Matching ignores case and punctuation, normalizes "licence" to "license" and "v2.0" to "2", and
    counts every occurrence of a bigram. A template matches its highest-scoring passage, provided
    that passage contains the required phrases. When passages overlap, the one that shares the most
    with its template is kept. Each license is listed once, with the 1-based line range of its best
    passage. Ties are broken by license name, then by position.

    Texts with no match, including null and empty ones, get empty ``matches`` and a null license.
    Long texts are not truncated, rows with null or duplicate ids are scanned normally, other columns
    are ignored, and empty input gives empty output. No shuffle is required.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_list = standard_templates() if templates is None else list(templates)
    matches = map_texts(
        "text", partial(LicenseMatcher, template_list, min_dice), _MATCHES_SCHEMA
    )
    return docs.select("doc_id", matches.alias("matches")).selectExpr(
        "doc_id",
        "get(matches, 0).license AS license",
        "get(matches, 0).dice AS dice",
        "matches",
    )


class LicenseMatcher:
    """Finds each text's license matches, best first, using integer ids for words and bigrams."""

    def __init__(self, templates: Sequence[Template], min_dice: float) -> None:
        self._names = [template.license for template in templates]
        self._min_dice = min_dice
        self._min_share = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
        phrases = [phrase for template in templates for phrase in template.required]
        words = _tokenize(
            pa.array([template.text for template in templates] + phrases, pa.string())
        )
        self._vocabulary = words.distinct.unique()
        word_ids = self._numbers(words)
        sequences = (word_ids[start:stop] for start, stop in pairwise(words.offsets))
        codes = [
            self._codes(sequence) for sequence in islice(sequences, len(templates))
        ]
        encoded_phrases = map(_word_ids_to_string, sequences)
        self._required = [
            list(islice(encoded_phrases, len(template.required)))
            for template in templates
        ]

        self._sizes = np.array(list(map(len, codes)), np.int64)
        self._known, bigrams = np.unique(
            np.concatenate([_EMPTY_ARRAY, *codes]), return_inverse=True
        )
        template_ids = np.repeat(np.arange(len(codes)), self._sizes)
        postings, self._use_counts = np.unique(
            [bigrams, template_ids], axis=1, return_counts=True
        )
        self._use_offsets = lengths_to_offsets(np.bincount(postings[0]))
        self._use_templates = postings[1]
        self._smallest_holder = np.minimum.reduceat(
            self._sizes[postings[1]], self._use_offsets[:-1]
        )
        self._matches_in = lru_cache(1024)(self._match_region)

    def __call__(self, texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(texts, "\n")
        words = _tokenize(lines.flatten())
        first_lines = lines.offsets.to_numpy()
        word_ids = self._numbers(words)
        text_offsets = words.offsets[first_lines]

        candidates: list[list[_Match]] = [[] for _ in range(len(texts))]
        for row, start, stop in self._regions(word_ids, text_offsets):
            for name, dice, match_start, match_stop in self._matches_in(
                word_ids[start:stop].tobytes()
            ):
                candidates[row].append(
                    _Match(name, dice, start + match_start, start + match_stop)
                )

        def to_record(match: _Match, first_line: int) -> tuple:
            line_bounds = (
                bisect_right(words.offsets, word)
                for word in (match.start, match.stop - 1)
            )
            return (
                match.license,
                match.dice,
                *(line - first_line for line in line_bounds),
            )

        rows = zip(candidates, first_lines.tolist())
        matches = [
            [to_record(match, first_line) for match in _resolve(row)]
            for row, first_line in rows
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _numbers(self, words: Words) -> np.ndarray:
        word_ids = pc.index_in(words.distinct, self._vocabulary).fill_null(_UNKNOWN_ID)
        return word_ids.to_numpy().astype(np.int64)[words.ids]

    def _codes(self, numbers: np.ndarray) -> np.ndarray:
        left_ids, right_ids = numbers[:-1], numbers[1:]
        both_known = np.minimum(left_ids, right_ids) != _UNKNOWN_ID
        return np.where(
            both_known, left_ids * len(self._vocabulary) + right_ids, _UNKNOWN_ID
        )

    def _bigrams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of the bigrams that occur in any template."""
        codes = self._codes(numbers)
        positions = np.flatnonzero(codes != _UNKNOWN_ID)
        bigrams = np.searchsorted(self._known, codes[positions])
        is_known = np.append(self._known, _UNKNOWN_ID)[bigrams] == codes[positions]
        return positions[is_known], bigrams[is_known]

    def _regions(
        self, numbers: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield ``[row, start, stop]`` for each candidate region. Nothing can match outside them."""
        positions, bigrams = self._bigrams(numbers)
        rows = np.searchsorted(text_offsets, positions, "right") - 1
        same_text = positions + 1 < text_offsets[rows + 1]
        positions = positions[same_text]
        bigrams = bigrams[same_text]
        rows = rows[same_text]
        if not len(positions):
            return
        # A passage is dense enough if this surplus has no net decrease across it. The row term
        # forces a large drop between texts, so that no region spans two of them.
        surplus = (
            np.arange(len(positions))
            - self._min_share * positions
            - rows * (len(positions) + 1)
        )
        prefix_min = np.minimum.accumulate(surplus)
        suffix_max = np.maximum.accumulate(surplus[::-1])[::-1] + 1 - self._min_share
        starts = np.flatnonzero(
            np.append(True, suffix_max[1:] < prefix_min[:-1] - 1e-3)
        )
        counts = np.diff(starts, append=len(positions))
        min_template_sizes = np.minimum.reduceat(self._smallest_holder[bigrams], starts)
        regions = np.column_stack(
            [rows[starts], positions[starts], positions[starts + counts - 1] + 2]
        )
        yield from regions[counts >= self._min_share * min_template_sizes].tolist()

    def _match_region(self, packed_word_ids: bytes) -> list[_Match]:
        word_ids = np.frombuffer(packed_word_ids, np.int64)
        positions, bigrams = self._bigrams(word_ids)
        distinct, local_ids, region_counts = np.unique(
            bigrams, return_inverse=True, return_counts=True
        )
        posting_bigrams, postings = expand_rows(self._use_offsets, distinct)
        template_ids = self._use_templates[postings]
        counts = self._use_counts[postings]
        overlap = np.bincount(
            template_ids,
            np.minimum(counts, region_counts[posting_bigrams]),
            len(self._sizes),
        )

        def has_required_phrases(template_id: int, passage: str) -> bool:
            return all(phrase in passage for phrase in self._required[template_id])

        matches = []
        region = _word_ids_to_string(word_ids)
        for template_id in np.flatnonzero(
            (overlap > 0) & (overlap >= self._min_share * self._sizes)
        ):
            if has_required_phrases(template_id, region):
                in_template = template_ids == template_id
                template_counts = np.bincount(
                    posting_bigrams[in_template], counts[in_template], len(distinct)
                ).astype(np.int64)
                hits = template_counts[local_ids] > 0
                template_size = self._sizes[template_id]
                dice, start, stop = _find_best_passage(
                    positions[hits],
                    local_ids[hits],
                    template_counts,
                    template_size,
                    self._min_dice,
                )
                if dice >= self._min_dice and has_required_phrases(
                    template_id, region[start:stop]
                ):
                    matches.append(_Match(self._names[template_id], dice, start, stop))
        return matches


def _find_best_passage(
    positions: np.ndarray,
    bigrams: np.ndarray,
    template_counts: np.ndarray,
    template_size: int,
    min_dice: float,
) -> tuple[float, int, int]:
    """Return ``(dice, start, stop)`` for the highest-scoring passage, preferring the earliest.

    The result is only guaranteed to be optimal if it reaches ``min_dice``.

    ``positions`` holds the start of each occurrence of a template bigram. The template has
    ``template_size`` bigrams in total, with frequencies ``template_counts``. A bigram's count in a
    passage is capped at its count in the template.
    """
    order = np.argsort(bigrams, kind="stable")
    lag_indices = np.arange(len(bigrams)) - template_counts[bigrams[order]]
    same_bigram = (lag_indices >= 0) & (
        bigrams[order[lag_indices.clip(0)]] == bigrams[order]
    )
    last_capped_start = np.empty(len(bigrams), np.int64)
    last_capped_start[order] = np.where(same_bigram, order[lag_indices.clip(0)], -1)

    best = 0.0, 0, 0
    for first in range(len(positions)):
        overlap = np.cumsum(last_capped_start[first:] < first)
        if 2 * overlap[-1] / (overlap[-1] + template_size) < max(best[0], min_dice):
            break
        dice = 2 * overlap / (positions[first:] - positions[first] + 1 + template_size)
        if dice[last := dice.argmax()] > best[0]:
            best = (
                float(dice[last]),
                int(positions[first]),
                int(positions[first + last]) + 2,
            )
    return best


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into normalized words. A version number is one token, with "p" for its dot."""
    escaped = pc.replace_substring_regex(texts, r"(\d)\.(\d)", r"\1p\2")
    words = split_words(pc.replace_substring(normalize_texts(escaped), "gplv", "gpl v"))
    normalized = pc.replace_substring(words.distinct, "licenc", "licens")
    normalized = pc.replace_substring_regex(
        normalized, r"^v?(\d+(?:p[1-9])?)(?:p0)?$", r"\1"
    )
    return Words(normalized, words.ids, words.offsets)


def _word_ids_to_string(numbers: np.ndarray) -> str:
    """Encode each word id as one character, so phrases can be found by substring search."""
    return "".join(map(chr, (numbers - _UNKNOWN_ID).tolist()))


def _resolve(matches: Iterable[_Match]) -> list[_Match]:
    """Resolve overlapping matches and return the best one per license, highest score first."""
    disjoint: list[_Match] = []
    for match in sorted(matches, key=lambda m: (m.dice**2 * (m.start - m.stop), m)):
        index = bisect_right(disjoint, match.start, key=lambda other: other.stop)
        if index == len(disjoint) or disjoint[index].start >= match.stop:
            disjoint.insert(index, match)
    best_by_license: dict[str, _Match] = {}
    for match in sorted(disjoint, key=lambda m: (-m.dice, m)):
        best_by_license.setdefault(match.license, match)
    return list(best_by_license.values())
