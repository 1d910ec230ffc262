"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, and decoding.

The encoding of a prefix is the encoding of a shorter prefix plus one final token. Of the tokens
that are suffixes of the prefix, exactly one can follow the preceding token without a merge across
their boundary; see Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023). Storing one
final token per trie node is therefore enough to encode all words, and shared prefixes are
processed only once.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopwright.llm.arrays import lengths_to_offsets, slices_by_size
from shopwright.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    ship_library,
    sanitize_text,
)
from shopwright.llm.tokenizing import (
    encodes_by_word,
    load_tokenizer,
    pack_ids,
    word_encoder,
)

# Code point offset that turns a word's last byte into a distinct end-of-word symbol.
_FINAL_SHIFT = 0x200
_PAIR_CACHE_SIZE = 1 << 19
_DECODE_BATCH_SIZE = 1 << 20


def encode_documents(
    docs: DataFrame, tokenizer_json: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the ``tokenizers`` library.

    ``tokenizer_json`` must define a byte-level BPE tokenizer. Special tokens are not added, but any
    that appear in the text are mapped to their IDs. Null or empty text produces no IDs. If
    ``packed`` is set, IDs are returned as binary little-endian 32-bit integers. If ``decode`` is
    set, a ``decoded`` text column is added (see :func:`decode_ids`).

    Texts and words are never truncated. Rows with a null or duplicate ID are encoded normally,
    other columns are ignored, and empty input produces empty output. No shuffle is needed: each
    task builds tries from the distinct words in its own partition.
    """
    merges = MergeRules(tokenizer_json)

    def encode_batches(batches: Batches) -> Batches:
        tokenizer = load_tokenizer(tokenizer_json)
        encode = word_encoder(tokenizer, TrieEncoder(merges))
        decoder = _Decoder(tokenizer)
        for batch in batches:
            for span in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                ids = encode(batch["text"][span])
                rows = batch[span].select(["doc_id"])
                rows = rows.append_column("token_ids", pack_ids(ids) if packed else ids)
                yield rows.append_column("decoded", decoder(ids)) if decode else rows

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = f"doc_id long, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        texts_df, encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_ids(token_ids: Column | str, tokenizer_json: str) -> Column:
    """Decode token IDs to text, including special tokens.

    Null lists are treated as empty, and null or unknown IDs are skipped. Tokens are passed to the
    tokenizer's decoder, or joined with spaces if it has none.
    """
    ship_library(SparkSession.active())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(load_tokenizer(tokenizer_json))
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield from (
                decoder(batch[span])
                for span in slices_by_size(lengths, _DECODE_BATCH_SIZE)
            )

    return arrow_udf(decode, "string")(token_ids)


class MergeRules:
    """Merge rules of a byte-level BPE model and the tokens reachable through them."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"the model must be a BPE without {', '.join(unsupported_options)}"
            )
        if not encodes_by_word(load_tokenizer(tokenizer_json)):
            raise ValueError(
                "the tokenizer must be byte-level and match added tokens as written"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._final_shift = _FINAL_SHIFT if suffix else 0
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins: dict[int, tuple[int, int, int]] = {}

        symbols_by_id = {vocab[byte]: byte for byte in ByteLevel.alphabet()}
        symbols_by_id |= {
            vocab[byte + suffix]: self.spell(byte) for byte in ByteLevel.alphabet()
        }
        self._origins.update((token, (-1, token, token)) for token in symbols_by_id)
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = vocab[parts[0]], vocab[parts[1]], vocab["".join(parts)]
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    f"the merge {merge} must make a new token of two earlier ones"
                )
            if (
                left in symbols_by_id
                and right in symbols_by_id
                and self.stay_apart(left, right)
            ):
                symbols_by_id[token] = symbols_by_id[left] + symbols_by_id[right]
            self._ranks[left, right] = rank
            self._origins[token] = rank, left, right
        self.tokens = {symbols: token for token, symbols in symbols_by_id.items()}

    def spell(self, word: str) -> str:
        """Convert a word to one-character symbols, marking the last if the model requires it."""
        return word[:-1] + chr(ord(word[-1]) + self._final_shift)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated symbols yields the same pair.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have a
        merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = inf
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class Trie:
    """A trie of distinct words, stored as a list of branches in depth-first order.

    Words are inserted in sorted order. Each adds one branch for its remaining symbols, starting at
    the depth of its longest common prefix with the previous word.
    """

    def __init__(self, words: Iterable[str]) -> None:
        self.branches: list[tuple[int, str]] = []
        self._path = ""
        for word in sorted(words):
            self._insert(word)

    def _insert(self, word: str) -> None:
        depth = 0
        for path_symbol, symbol in zip(self._path, word):
            if path_symbol != symbol:
                break
            depth += 1
        self.branches.append((depth, word))
        self._path = word


class TrieEncoder:
    """Encodes distinct words to token IDs, visiting each trie node once."""

    def __init__(self, merges: MergeRules) -> None:
        self._merges = merges
        self._root = _SuffixState.of_nothing(merges.tokens)
        self._may_follow: dict[int, dict[int, bool]] = defaultdict(dict)

    def __call__(self, words: list[str]) -> tuple[list[int], Iterable[int]]:
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        symbol_strings = list(map(self._merges.spell, words))
        encodings = list(
            map(dict(self._walk(Trie(symbol_strings))).get, symbol_strings)
        )
        return list(map(len, encodings)), chain.from_iterable(encodings)

    def _walk(self, trie: Trie) -> Iterator[tuple[str, list[int]]]:
        """Yield each word in the trie with its token IDs.

        ``path`` has one entry per node, starting at the root: the node's suffix state, its final
        token, and a back-pointer to the entry preceding that token.
        """
        pair_cache = self._may_follow
        path = [(self._root, None, None)]
        for depth, word in trie.branches:
            del path[depth + 1 :]
            state = path[-1][0]
            for symbol in word[depth:]:
                state = state[symbol]
                for length, token in state.tokens:
                    prev_entry = path[-length]
                    if (left := prev_entry[1]) is None:
                        break
                    if (compatible := pair_cache[token].get(left)) is None:
                        compatible = pair_cache[token][left] = self._merges.stay_apart(
                            left, token
                        )
                    if compatible:
                        break
                path.append((state, token, prev_entry))

            ids, (_, token, prev_entry) = [], path[-1]
            while prev_entry:
                ids.append(token)
                _, token, prev_entry = prev_entry
            yield word, ids[::-1]


class _SuffixState(dict):
    """Automaton state for the longest suffix of the input that is a prefix of some token.

    ``tokens`` holds the length and ID of each token that ends at this position, longest first. The
    dict maps the next symbol to the next state, computing transitions lazily.
    """

    __slots__ = ("tokens", "_text", "_vocabulary", "_endings")

    def __init__(self, text: str, vocab: dict[str, int], states: dict) -> None:
        self._text = text
        self._vocabulary = vocab
        self._endings = states
        suffixes = (text[start:] for start in range(len(text)))
        self.tokens = tuple(
            (len(suffix), vocab[suffix]) for suffix in suffixes if suffix in vocab
        )

    @classmethod
    def of_nothing(cls, vocab: dict[str, int]) -> _SuffixState:
        prefixes = (token[: i + 1] for token in vocab for i in range(len(token)))
        return cls("", vocab, dict.fromkeys(prefixes))

    def __missing__(self, symbol: str) -> _SuffixState:
        text = self._text + symbol
        while len(text) > 1 and text not in self._endings:
            text = text[1:]
        if self._endings[text] is None:
            self._endings[text] = _SuffixState(text, self._vocabulary, self._endings)
        return self.setdefault(symbol, self._endings[text])


class _Decoder:
    def __init__(self, tokenizer: Tokenizer) -> None:
        max_id = max(tokenizer.get_vocab().values())
        self._spellings = pa.array(
            map(tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )
        self._decoder = tokenizer.decoder

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if not (in_vocab := (ids >= 0) & (ids < len(self._spellings))).all():
            ids = ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())
