"""Shared utilities for the token operators: tokenizer loading and cached word-level encoding.

Text is split on whitespace into chunks, and each chunk is pre-tokenized into words that the
tokenizer's model encodes independently. Both repeat often, so each task caches their token ids.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.tasks import TextFunction
from shopwright.llm.words import split_words
from shopwright.sources.folder import Location

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())

# Maps distinct words in the byte-level alphabet to (token count per word, flattened token ids).
EncodeWords = Callable[[list[str]], tuple[list[int], Iterable[int]]]

_REMEMBERED_BYTES = 32 << 20
# The tokenizers library allocates an object per token, so keep its batches small.
_LIBRARY_WORD_BATCH_SIZE = 1000
# Added tokens are written as this prefix plus their id. It is not in the byte-level alphabet.
_ADDED_TOKEN_MARKER = "\0"
# Printable Latin characters, whose classes are the same in every Unicode version.
_LATIN_CHARS = [*map(chr, range(0x21, 0x7F)), *map(chr, range(0xA1, 0x250))]
# Normalizers that process each of those characters independently.
_CHARACTERWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_definition(path: Location | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the word-level BPE in ``TOKENIZER_DIR``.

    The file is read on the driver and its contents are shipped with the tasks.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is byte-level and matches its added tokens verbatim."""
    is_byte_level = "ByteLevel" in (
        step["type"] for step in _steps(tokenizer.pre_tokenizer)[-1:]
    )
    has_normalizer = tokenizer.normalizer is not None
    return is_byte_level and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and has_normalizer)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def word_encoder(
    tokenizer: Tokenizer, encode_words: EncodeWords, batch_size: int = 100_000
) -> TextFunction:
    """Build an encoder from texts to token ids. The tokenizer only normalizes and pre-tokenizes."""

    def encode_batch(words: pa.Array) -> pa.Array:
        lengths, ids = encode_words(words.to_pylist())
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.fromiter(ids, np.int32)
        )

    def encode_in_batches(words: pa.Array) -> pa.Array:
        starts = range(0, len(words), batch_size)
        return pa.concat_arrays(
            [encode_batch(words.slice(start, batch_size)) for start in starts]
        )

    def parse_added_ids(words: pa.Array) -> pa.Array:
        return pa.array(([int(word[1:])] for word in words.to_pylist()), ID_LIST_TYPE)

    def encode_pre_tokens(words: pa.Array) -> pa.Array:
        return _apply_conditionally(
            words,
            pc.starts_with(words, _ADDED_TOKEN_MARKER),
            parse_added_ids,
            encode_in_batches,
        )

    pre_tokenizer = _PreTokenizer(tokenizer)
    caching_encoder = _CachingEncoder(encode_pre_tokens)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return caching_encoder(pre_tokenizer(texts))

    return (
        _CachingEncoder(encode_texts)
        if pre_tokenizer.ignores_white_space()
        else encode_texts
    )


def library_encoder(tokenizer: Tokenizer) -> TextFunction:
    """Build a text encoder that uses the ``tokenizers`` library and adds no special tokens."""

    def encode_words(words: list[str]) -> tuple[list[int], Iterable[int]]:
        tokens = list(map(tokenizer.model.tokenize, words))
        return list(map(len, tokens)), map(
            attrgetter("id"), chain.from_iterable(tokens)
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array((encoding.ids for encoding in encodings), ID_LIST_TYPE)

    if not encodes_by_word(tokenizer):
        return encode_texts
    return word_encoder(tokenizer, encode_words, _LIBRARY_WORD_BATCH_SIZE)


def pack_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of ids into a binary value of little-endian unsigned 32-bit integers."""
    offsets = 4 * lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(id_lists.flatten().to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
        pa.binary()
    )


class _CachingEncoder:
    """Concatenates the ids of a text's whitespace-delimited parts, encoding only cache misses."""

    def __init__(self, encode: TextFunction) -> None:
        self._encode = encode
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._parts.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._parts, self._ids = self._parts[:0], self._ids[:0]
        parts = split_words(texts.cast(pa.string()))
        batch_indices = (
            pc.index_in(self._parts, parts.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(parts.distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        if len(misses := parts.distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(misses))
            self._parts = pa.concat_arrays([self._parts, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        ids = self._ids.take(cache_indices).take(parts.ids)
        return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


class _PreTokenizer:
    """Normalizes and pre-tokenizes each text into space-separated words and added tokens.

    The ``tokenizers`` library is slow at this. If it only lowercases and extracts regex matches, an
    Arrow fast path handles chunks whose characters are verified to give the same output in both.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content: f"{_ADDED_TOKEN_MARKER}{token_id}"
            for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pattern = _word_pattern(tokenizer) if self.ignores_white_space() else None
        arrow_results = (
            self._cut_plain(pa.array(_LATIN_CHARS)).to_pylist() if self._pattern else []
        )
        safe_chars = (
            c
            for c, words in zip(_LATIN_CHARS, arrow_results)
            if words == f"{self._cut(c)} "
        )
        self._plain_chunk = f"^[{re.escape(''.join(safe_chars))}]+$"

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._pattern is None:
            return self._cut_each(texts)
        use_fast_path = pc.match_substring_regex(texts, self._plain_chunk)
        for token in self._added:
            use_fast_path = pc.and_not(use_fast_path, pc.match_substring(texts, token))
        return _apply_conditionally(
            texts, use_fast_path, self._cut_plain, self._cut_each
        )

    def ignores_white_space(self) -> bool:
        """Return whether splitting on whitespace first leaves pre-tokenization output unchanged."""
        probe = " ".join([" a b  1\t2\n.\v,\f'\rs", *self._added, ""])
        return self._cut(probe) == " ".join(map(self._cut, probe.split()))

    def _cut(self, text: str) -> str:
        words = []
        for part in self._around_added.split(text):
            if part in self._added:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._pre_tokenize(self._normalize(part))]
        return " ".join(words)

    def _cut_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._cut, texts.to_pylist()), pa.string())

    def _cut_plain(self, chunks: pa.Array) -> pa.Array:
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), "\n")
        (delimited,) = pc.replace_substring_regex(
            pc.utf8_lower(lines), self._pattern, r"\0 "
        )
        byte_level_text, _ = charmap_decode(
            delimited.as_buffer(), "strict", _BYTE_ALPHABET
        )
        return pc.split_pattern(pa.array([byte_level_text]), "\n").values


def _apply_conditionally(
    values: pa.Array, condition: pa.Array, if_true: TextFunction, if_false: TextFunction
) -> pa.Array:
    """Apply ``if_true`` where the condition holds and ``if_false`` elsewhere, preserving order."""
    if condition.true_count in (0, len(values)):
        return if_true(values) if condition.true_count else if_false(values)
    results = [
        if_false(values.filter(pc.invert(condition))),
        if_true(values.filter(condition)),
    ]
    return pa.concat_arrays(results).take(
        np.argsort(pc.sort_indices(condition), kind="stable")
    )


def _steps(component: Normalizer | PreTokenizer | None) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get("normalizers", config.get("pretokenizers", [config]))


def _word_pattern(tokenizer: Tokenizer) -> str | None:
    """Return the regex that matches words, or None if the tokenizer cannot be reduced to one."""
    is_characterwise = all(
        step in _CHARACTERWISE_NORMALIZERS for step in _steps(tokenizer.normalizer)
    )
    match _steps(tokenizer.pre_tokenizer):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            is_characterwise and "(?" not in pattern
        ):
            return pattern
    return None


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table of the byte-level alphabet, keeping spaces and newlines.

    Printable bytes map to themselves, and the rest map to consecutive characters from U+0100.
    """
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(
        sorted(character for character in alphabet if ord(character) > 255)
    )
    byte_to_char = [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]
    return "".join(
        chr(byte) if byte in b" \n" else byte_to_char[byte] for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()
