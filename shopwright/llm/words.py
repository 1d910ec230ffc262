"""Tokenize Arrow string arrays into words without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwright.llm.arrays import lengths_to_offsets

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace and dictionary-encode the words."""
    word_lists = _word_lists(texts)
    encoded = word_lists.values.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, combining marks and digits with spaces."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    validity, offsets, data = lowered.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_ASCII_NON_ALNUM_TO_SPACE))
    return pa.Array.from_buffers(
        lowered.type, len(lowered), [validity, offsets, cleaned_data]
    )


def normalize(texts: pa.Array) -> pa.Array:
    """Apply :func:`normalize_texts`, then trim and collapse whitespace to single spaces."""
    return pc.binary_join(
        _word_lists(normalize_texts(texts)), pa.scalar(" ", texts.type)
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _word_lists(texts: pa.Array) -> pa.ListArray:
    # Arrow emits empty tokens for leading or trailing whitespace and for empty strings.
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), word_lists.flatten())
