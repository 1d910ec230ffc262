"""Cheap, noisy labeling functions (LFs) for toxicity: lexicons and regexes that fire or abstain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.tasks import TextFunction, map_texts
from shopwright.llm.terms import (
    MAX_REPEATS,
    TermFinder,
    TermMatrix,
    to_coo,
    select_predictive_terms,
)

# Common abusive English terms, by category.
LEXICONS = {
    "name_calling": "bastard* clown clowns coward* creep freak jerk jerks loser* scum scumbag*",
    "belittling": "brainless cretin* dumb dumbass* fool fools idiot* imbecil* moron* stupid*",
    "contempt": "despicable pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage repulsive trash vermin vile",
    "profanity": "asshole* bitch* bullshit crap damn fuck* shit shitty",
}
# Patterns common in hostile text, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a (?:complete|total))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\bi(?: will|'ll) (?:beat|destroy|hurt|kill) you\b",
    "wishing_harm": r"(?i)\b(?:drop dead|hope you die|kill yourself)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch)",
    "shouting": r"(?:[A-Z]{3,}[!,.]* ){4}",
    "exclaiming": r"!!",
}

_NUM_MINED_LEXICONS = 3
_MIN_MINED_PRECISION = 0.8
_MIN_TERM_SUPPORT = 5


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicons (space-separated terms) and regular expressions, keyed by name.

    ``quorums`` sets the minimum number of matches for a lexicon to fire, which defaults to one.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    quorums: Mapping[str, int] = field(default_factory=dict)

    def __or__(self, other: LabelingFunctions) -> LabelingFunctions:
        return LabelingFunctions(
            *({**left, **right} for left, right in zip(astuple(self), astuple(other)))
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, text: Column | str) -> Column:
        """Return the LFs that fire on the text, as ascending indices into ``names``."""
        return map_texts(text, self.prepare, "array<int>")

    def prepare(self) -> TextFunction:
        """Build the function that computes :meth:`votes` for a batch of texts."""
        lexicons = [set(lexicon.split()) for lexicon in self.lexicons.values()]
        terms = sorted(set().union(*lexicons))
        lexicon_masks = [
            np.array([term in lexicon for term in terms], bool) for lexicon in lexicons
        ]
        find_terms = TermFinder(terms)

        def compute_votes(texts: pa.Array) -> pa.Array:
            fired, (rows, term_ids) = np.zeros(
                (len(texts), len(self.names)), bool
            ), to_coo(find_terms(texts))
            for lf_index, (name, mask) in enumerate(zip(self.lexicons, lexicon_masks)):
                hits = np.bincount(rows[mask[term_ids]], minlength=len(texts))
                fired[:, lf_index] = hits >= self.quorums.get(name, 1)
            for lf_index, pattern in enumerate(
                self.patterns.values(), len(lexicon_masks)
            ):
                fired[:, lf_index] = pc.match_substring_regex(texts, pattern)
            lf_indices = np.nonzero(fired)[1].astype(np.int32)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(fired.sum(1)), lf_indices
            )

        return compute_votes


def mine_labeling_functions(seeds: DataFrame) -> LabelingFunctions:
    """Mine lexicons in any language from a bounded sample of ``text`` with a 0/1 ``label``.

    The first lexicons are disjoint sets of high-precision terms, each a greedy set cover of the
    toxic texts. A term needs a net gain of at least two texts, which excludes benign words from a
    heavily duplicated toxic text. The remaining lexicons cover all terms with enough support and
    require multiple matches to fire.
    """
    terms = select_predictive_terms(seeds, _MIN_MINED_PRECISION)
    matrix = TermMatrix(seeds, terms)
    matrix.rows, matrix.terms = np.unique([matrix.rows, matrix.terms], axis=1)
    false_positives = matrix.sum_by_term(1 - matrix.labels)
    selected = np.zeros(len(terms), bool)
    lexicons = {}
    for i in range(_NUM_MINED_LEXICONS if terms else 0):
        uncovered, lexicon = matrix.labels.copy(), []
        while (
            gains := (matrix.sum_by_term(uncovered) - false_positives) * ~selected
        ).max() >= 2:
            best_term_id = gains.argmax()
            uncovered[matrix.rows[matrix.terms == best_term_id]] = 0
            selected[best_term_id] = True
            lexicon.append(terms[best_term_id])
        lexicons[f"mined_{i + 1}"] = " ".join(lexicon)

    frequent_terms = set(
        compress(terms, matrix.sum_by_term(matrix.labels) >= _MIN_TERM_SUPPORT)
    )
    broad_lexicon = " ".join(
        sorted(
            term for term in frequent_terms if not _has_stem_among(term, frequent_terms)
        )
    )
    min_hits = {
        f"mined_{hits}_times": hits
        for hits in range(2, MAX_REPEATS + 1)
        if frequent_terms
    }
    return LabelingFunctions(
        lexicons | dict.fromkeys(min_hits, broad_lexicon), {}, min_hits
    )


def _has_stem_among(term: str, terms: set[str]) -> bool:
    stems = {f"{term[:size]}*" for size in range(len(term) + 1)}
    return not terms.isdisjoint(stems - {term})
