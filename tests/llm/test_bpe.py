"""Tests for the BPE trie encoder and decoder against the tokenizers library."""

from __future__ import annotations

import json
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from shopwright.llm import jobs
from shopwright.llm.bpe import (
    MergeRules,
    Trie,
    TrieEncoder,
    decode_ids,
    encode_documents,
)
from shopwright.llm.tokenizing import (
    library_encoder,
    load_tokenizer,
    read_definition,
    word_encoder,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset, collect_rows

FRAGMENTS = st.sampled_from(
    [*"aaabeinst!.'1 \n\x01éΣ", "the", "ing", "'ll", "</w>", "<|endoftext|>", "́", "🙂"]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=40).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    definition = read_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    tokenizer = load_tokenizer(definition)
    trie_encoder = word_encoder(tokenizer, TrieEncoder(MergeRules(definition)))
    return tokenizer, trie_encoder, library_encoder(tokenizer)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@example(texts=["a" * size for size in range(40)] + ["!" * size for size in range(40)])
def test_encoders_match_library_token_ids(encoders, texts):
    tokenizer, *encode_fns = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encode in encode_fns:
        assert encode(pa.array(texts)).to_pylist() == expected


def test_latin_character_tokenization_matches_library(encoders):
    tokenizer, *encode_fns = encoders
    texts = [f"a{c}b {c}{c} '{c} 1{c}2 !{c}'s" for c in map(chr, range(0x260))]
    for encode in encode_fns:
        assert encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(t).ids for t in texts
        ]


def test_trie_stores_each_prefix_once():
    trie = Trie(["tea", "ten", "t", "inn", "tent", "to"])
    nodes = [
        word[: end + 1]
        for depth, word in trie.branches
        for end in range(depth, len(word))
    ]
    assert nodes == ["i", "in", "inn", "t", "te", "tea", "ten", "tent", "to"]


def test_other_tokenizer_types_fall_back_to_library():
    tokenizer = Tokenizer(WordLevel({"?": 0, "two words": 1}, unk_token="?"))
    assert library_encoder(tokenizer)(pa.array(["two words", "two"])).to_pylist() == [
        [1],
        [0],
    ]


def test_encoding_is_correct_after_chunk_cache_reset(monkeypatch, tokenizer):
    monkeypatch.setattr("shopwright.llm.tokenizing._REMEMBERED_BYTES", 1)
    encode = library_encoder(tokenizer)
    for text in ("first words", "more words"):
        assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_encodes_and_decodes_edge_case_rows_without_truncation(
    spark, definition, tokenizer
):
    encoded = encode_documents(make_documents_df(spark, EDGE_CASE_ROWS), definition)
    actual = collect_rows(
        encoded.withColumn("text", decode_ids("token_ids", definition))
    )
    ids = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == [
        (*row, tokenizer.decode(row[1], skip_special_tokens=False)) for row in ids
    ]
    assert encode_documents(make_documents_df(spark), definition).isEmpty()


def test_byte_level_decoder_restores_original_text(spark):
    definition = read_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = "Two  spaces,\n\tÜmlauts and 🙂 "
    encoded = encode_documents(make_documents_df(spark, [(1, text)]), definition)
    assert encoded.select(decode_ids("token_ids", definition)).first()[0] == text


def test_decoder_skips_unknown_and_null_ids(spark, definition):
    ids_df = spark.sql(
        "VALUES (array(0, NULL, 999999, -1, 1)), (NULL), (array())"
    ).toDF("ids")
    assert collect_rows(ids_df.select(decode_ids("ids", definition))) == [
        ('! "',),
        ("",),
        ("",),
    ]


def test_rejects_out_of_order_merge_rules(definition):
    config = json.loads(definition)
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="two earlier ones"):
        MergeRules(json.dumps(config))


def test_job_digests_match_library(spark, sample, corpus, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
        return len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in corpus.text.items()
    ]
    assert to_multiset(jobs.encode_and_decode(spark, sample)) == to_multiset(expected)
