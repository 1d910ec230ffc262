"""Tests for perfect hashing and byte-level BPE, checked against tiktoken on synthetic text."""

from __future__ import annotations

import random
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.llm import jobs
from shopwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_documents,
)
from shopwright.llm.byte_merges import MergeTable
from shopwright.llm.perfect_hash import ABSENT, PerfectHash
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import to_multiset, executed_plan, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return make_tiktoken_encoding(vocabulary)


@settings(deadline=None)
@given(st.sets(st.binary(max_size=4), min_size=1), st.lists(st.binary(max_size=4)))
def test_perfect_hash_is_minimal_and_reports_absent_keys(keys, extra_keys):
    mapping = {key: index for index, key in enumerate(keys)}
    table = PerfectHash.build(mapping)
    queries = [*keys, *extra_keys]
    assert sorted(table.slots(pa.array(list(keys)))) == list(range(len(keys)))
    assert table.get(pa.array(queries)).tolist() == [
        mapping.get(key, ABSENT) for key in queries
    ]


def test_every_token_hashes_to_its_own_id(vocabulary):
    assert vocabulary.whole.get(vocabulary.tokens).tolist() == list(range(50_256))


def test_merges_only_distinct_out_of_vocabulary_pre_tokens(encoder):
    with patch.object(
        MergeTable, "apply", autospec=True, side_effect=MergeTable.apply
    ) as spy:
        encoder(pa.array(["the snarfle and the snarfle", "a snarfle"]))
    assert [call.args[-1].to_pylist() for call in spy.call_args_list] == [[b" snarfle"]]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0'stlre1٣a.é漢🙂")))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, encoder, library, texts):
    ids = encoder(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tokenization_matches_tiktoken_across_unicode_versions(encoder, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x34000, 13),
    ]
    texts = [f"a{chr(cp)}'s 1{chr(cp)} {chr(cp)}" for cp in code_points]
    assert encoder(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(t) for t in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    vocabulary = Vocabulary.of(
        BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), 25)))
    )
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(300), *[7] * 100]
    ]
    expected = make_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        texts, num_threads=1
    )
    assert Encoder(vocabulary)(pa.array(texts)).to_pylist() == expected


def test_rejects_invalid_vocabularies_and_unknown_ids():
    for ranks in ({b"a": 0}, BYTE_RANKS | {b"ab": 7}):
        with pytest.raises(ValueError, match="ranks must"):
            Vocabulary.of(ranks)
    for unknown_id in (-1, 256, 301):
        with pytest.raises(IndexError):
            Vocabulary.of(BYTE_RANKS | {b"ab": 300}).decode(
                pa.array([[97, unknown_id]])
            )


def test_edge_case_rows_round_trip_through_parquet(spark, vocabulary, library, target):
    encode_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), vocabulary
    ).write.parquet(str(target))
    stored = spark.read.parquet(str(target))
    actual = stored.withColumn("decoded", decode_ids("token_ids", vocabulary))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, *library.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert to_multiset(
        (doc_id, *ids, bytes(text)) for doc_id, ids, text in collect_rows(actual)
    ) == to_multiset(expected)
    assert encode_documents(make_documents_df(spark), vocabulary).isEmpty()


def test_job_digests_match_tiktoken_in_single_pass(spark, sample, corpus, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        payloads = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(sha256(payload.encode()).hexdigest() for payload in payloads),
        )

    actual = jobs.encode_and_decode_bytes(spark, sample)
    assert to_multiset(actual) == to_multiset(
        build_expected_row(*row) for row in corpus.text.items()
    )
    assert executed_plan(actual).count("ArrowEvalPython") == 1


def test_job_hashes_null_text_as_empty_string(spark, tmp_path):
    make_documents_df(spark, [(1, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest = sha256().hexdigest()
    assert collect_rows(jobs.encode_and_decode_bytes(spark, tmp_path)) == [
        (1, 0, empty_digest, empty_digest)
    ]
