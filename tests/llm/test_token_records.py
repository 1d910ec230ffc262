"""Tests for token records: binary format, round trips, shuffled reads and corruption detection."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from shopwright.llm import jobs
from shopwright.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import as_if_large, to_multiset, collect_rows


def expected_sequences(tokenizer, rows, eos_id: int) -> list[tuple]:
    """Return (document id, start offset, token ids) for each row, in storage order."""
    sequences, offset = [], 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        sequences.append((doc_id, offset, token_ids))
        offset += len(token_ids)
    return sequences


def masked_crc(data: bytes) -> bytes:
    bits = f"{zlib.crc32(data):032b}"
    return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, definition, tokenizer, target
):
    with as_if_large(spark):
        write_token_records(
            make_documents_df(spark, EDGE_CASE_ROWS), definition, 70_000, target
        )
    assert len(list(target.glob("*.rec"))) > 3
    actual = collect_rows(read_token_records(spark, target))
    assert sorted(actual, key=lambda row: row[1]) == expected_sequences(
        tokenizer, EDGE_CASE_ROWS, 70_000
    )


def test_null_ids_do_not_skew_shards(spark, definition, tokenizer, target):
    rows = [(None if n % 4 else n, generate_text(n, 20)) for n in range(200)]
    with as_if_large(spark):
        write_token_records(make_documents_df(spark, rows), definition, 1, target)
    index_sizes = [path.stat().st_size for path in target.glob("*.idx")]
    assert max(index_sizes) < sum(index_sizes) / 4
    actual = collect_rows(read_token_records(spark, target))
    assert sorted(actual, key=lambda row: row[1]) == expected_sequences(
        tokenizer, rows, 1
    )


def test_files_match_documented_binary_format(spark, definition, target):
    write_token_records(
        make_documents_df(spark, [(9, None), (7, "the")]), definition, 1, target
    )
    payloads = struct.pack("<q?BHH", 7, True, 2, 518, 1), struct.pack(
        "<q?BH", 9, True, 2, 1
    )
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    records = [
        n + masked_crc(n) + payload + masked_crc(payload)
        for n, payload in zip(lengths, payloads)
    ]
    assert next(target.glob("*.rec")).read_bytes() == b"".join(records)
    assert next(target.glob("*.idx")).read_bytes() == struct.pack(
        "<4Q", 0, 0, len(records[0]), 2
    )


def test_shuffled_read_is_a_deterministic_permutation(
    spark, definition, tokenizer, target
):
    rows = [(n, generate_text(n, 5)) for n in range(40)]
    with as_if_large(spark):
        write_token_records(make_documents_df(spark, rows), definition, 1, target)
    first, same_seed, other_seed = (
        collect_rows(read_shuffled(spark, target, seed)) for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert (
        first
        != sorted(first)
        == sorted(other_seed)
        == expected_sequences(tokenizer, rows, 1)
    )


def test_corrupt_records_raise(spark, definition, target):
    write_token_records(
        make_documents_df(spark, [(1, generate_text(1))]), definition, 1, target
    )
    (path,) = target.glob("*.rec")
    data = path.read_bytes()
    # Deliberately corrupt the length, corrupt a token id, and truncate the file.
    for corrupted in (
        b"\xff" + data[1:],
        data[:30] + b"\xff\xff" + data[32:],
        data[:-9],
    ):
        path.write_bytes(corrupted)
        with pytest.raises(Exception, match="CorruptRecord"):
            read_token_records(spark, target).collect()


def test_empty_input_writes_readable_empty_dataset(spark, definition):
    output_dir = write_token_records(make_documents_df(spark), definition, 1)
    assert (
        read_token_records(spark, output_dir).isEmpty()
        and read_shuffled(spark, output_dir, 0).isEmpty()
    )


def test_job_checksums_match_reference_tokenizer(spark, sample, corpus, tokenizer):
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, offset, token_ids in expected_sequences(
            tokenizer, corpus.text.items(), 1
        )
    ]
    assert to_multiset(jobs.export_token_records(spark, sample)) == to_multiset(
        expected
    )
