"""Byte-level BPE encoding and decoding based on a token rank file.

A regex splits text into pre-tokens, which are deduplicated per batch and encoded in two tiers. A
minimal perfect hash resolves pre-tokens that exactly match a token. The rest are merged in rank
order using a heap over a linked list of bytes, so even a very long pre-token takes ``O(n log n)``.
"""

from __future__ import annotations

import os
import sys
from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.byte_merges import MergeTable
from shopwright.llm.perfect_hash import ABSENT, PerfectHash
from shopwright.llm.tasks import TextFunction, map_texts, ship_library
from shopwright.sources.folder import Location

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenizer of public byte-level vocabularies: contractions, words, numbers, symbols, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by ID (``tokens``), exact-match lookup (``whole``) and BPE rules (``merges``)."""

    tokens: pa.Array
    whole: PerfectHash
    merges: MergeTable

    @classmethod
    def read(cls, path: Location | None = None) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default in ``TOKENIZER_DIR``."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        entries = filter(None, map(bytes.split, content.splitlines()))
        return cls.of({b64decode(token): int(rank) for token, rank in entries})

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary using ranks as token IDs. All 256 byte values must be tokens."""
        has_missing_byte = any(bytes([byte]) not in ranks for byte in range(256))
        if has_missing_byte or len(set(ranks.values())) < len(ranks):
            raise ValueError(
                "ranks must be distinct, and there must be one for every byte"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        return cls(tokens, PerfectHash.build(ranks), MergeTable.of(ranks))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to bytes, treating null lists as empty. Raise on unknown IDs."""
        token_bytes = self.tokens.take(ids.flatten())
        if token_bytes.null_count:
            raise IndexError("some ids are not in the vocabulary")
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")


def encode_documents(
    docs: DataFrame,
    vocab: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and, optionally, the ``decoded`` bytes for each row.

    IDs match tiktoken without special tokens: the lowest-ranked pair merges first, and ties go to
    the leftmost pair. Null or empty text produces no IDs, long text is not truncated, and rows with
    a null or duplicate ID are encoded normally. Other columns are ignored, empty input produces
    empty output, and no shuffle is needed.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocab)
    mask_pattern = _newer_unicode_pattern()

    def build_encoder() -> TextFunction:
        encoder = Encoder(broadcast_vocab.value, pattern, mask_pattern)

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            decoded = {"decoded": broadcast_vocab.value.decode(ids)} if decode else {}
            return pa.record_batch({"token_ids": ids, **decoded}).to_struct_array()

        return encode_texts

    fields = "token_ids: array<int>" + (", decoded: binary" if decode else "")
    encoded = map_texts("text", build_encoder, f"struct<{fields}>")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_ids(token_ids: Column | str, vocab: Vocabulary) -> Column:
    """Decode token IDs to bytes. A partial sequence may not be valid UTF-8."""
    ship_library(SparkSession.active())

    def decode(ids: pa.Array) -> pa.Array:
        return vocab.decode(ids)

    return arrow_udf(decode, "binary")(token_ids)


class Encoder:
    """Encodes texts to token IDs.

    ``mask_pattern`` matches characters that ``pattern`` must treat as neither letters nor numbers.
    """

    def __init__(
        self,
        vocab: Vocabulary,
        pattern: str = SPLIT_PATTERN,
        mask_pattern: str | None = None,
    ) -> None:
        self._vocabulary = vocab
        self._split = regex.compile(pattern)
        self._newer = _newer_unicode_pattern() if mask_pattern is None else mask_pattern
        if self._split.groups:
            raise ValueError("the split pattern must not capture")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self._pre_tokens(texts)
        dict_array = pre_tokens.values.cast(pa.binary()).dictionary_encode()
        encoded = self._encode_distinct(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(pre_tokens.offsets), encoded.values
        )

    def _pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        def split(text: str, needs_masking: bool) -> list[str]:
            if not needs_masking:
                return self._split.findall(text)
            matches = self._split.finditer(
                regex.sub(self._newer, _REPLACEMENT_CHAR, text)
            )
            return [text[match.start() : match.end()] for match in matches]

        needs_masking = pc.match_substring_regex(texts, self._newer).to_pylist()
        return pa.array(
            map(split, texts.to_pylist(), needs_masking), pa.list_(pa.string())
        )

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        ids = self._vocabulary.whole.get(pre_tokens)
        unmatched = ids == ABSENT
        merged = self._vocabulary.merges.apply(pre_tokens.filter(unmatched))
        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[unmatched] = pc.list_value_length(merged).to_numpy()
        values = np.repeat(ids, lengths)
        values[values == ABSENT] = merged.values.to_numpy()
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


@cache
def _newer_unicode_pattern() -> str:
    """Build a character class of letters and numbers known only to ``regex``'s newer Unicode data.

    Arrow uses the same Unicode version as tiktoken, in which these code points are unassigned.
    """
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), _SURROGATES, assume_unique=True
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    new_chars = alnum.filter(
        pc.invert(pc.or_(pc.utf8_is_alpha(alnum), pc.utf8_is_numeric(alnum)))
    )
    code_points = np.array(
        sorted(map(ord, [_REPLACEMENT_CHAR, *new_chars.to_pylist()]))
    )
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges) + "]"
