"""Tests for reading and writing WARC archives. All pages are synthetic."""

from __future__ import annotations

import gzip
import io
import random
from base64 import b32encode
from hashlib import sha1

import pytest

from shopwright.llm import jobs
from shopwright.llm.warc import CorruptArchive, read_warc, records_in_range, write_warc
from shopwright.runtime import inline_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import as_if_large, to_multiset

PAGES = [
    (1, "http://example.org/a", "<p>same</p>"),
    (2, "http://example.org/ü b\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://example.org/c", "<p>same</p>"),
    (4, "http://example.org/d", None),
    (5, "", ""),
    (6, "http://example.org/e", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "http://example.org/f", generate_text(7, 400_000)),
    (None, "http://example.org/g", "nameless"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        inline_table(spark, rows, "page_id long, url string, html string")
    )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    splits = (
        records_in_range(io.BytesIO(archive), start, start + split_bytes)
        for start in range(0, len(archive), split_bytes)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 4096, 10**6])
def test_records_are_read_exactly_once_despite_gzip_magic_in_payloads(size):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        make_gzip_member(b"inner") * 3,
        gzip.compress(b"text"),
        b"x" * 9000,
    ]
    archive = b"".join(
        make_gzip_member(block, level) for level in (0, 9) for block in blocks
    )
    assert read_in_ranges(archive, size) == blocks * 2


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(70)),
        b"last",
    ]
    assert (
        read_in_ranges(b"".join(make_gzip_member(block, 0) for block in blocks), 20_000)
        == blocks
    )


@pytest.mark.parametrize("size", [1, 50, 10**6])
def test_corrupt_archive_raises_for_any_split_size(size):
    member = make_gzip_member(b"some text")
    # Deliberately corrupt inputs: a truncated member, garbage bytes, and two records in one member.
    for corrupted in (
        member[:-3],
        b"junk" + member,
        gzip.compress(gzip.decompress(member) * 2),
    ):
        with pytest.raises(CorruptArchive):
            read_in_ranges(member * 2 + corrupted, size)


def test_edge_case_pages_round_trip_with_one_response_per_payload(
    spark, tmp_path, target
):
    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    with as_if_large(spark):
        actual = to_multiset(jobs.archive_pages(spark, tmp_path, target))
    original_ids = [3, 3, None, None, 3, 5, None, None, None, None]
    expected = []
    for (page_id, _, html), original_id in zip(PAGES, original_ids, strict=True):
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        digest = b32encode(sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, record_type, original_id))
    assert actual == to_multiset(expected)

    records = read_warc(spark, target, split_bytes=50_000).collect()
    payloads = [
        (html or "").encode() * (not original_id)
        for (*_, html), original_id in zip(PAGES, original_ids)
    ]
    assert sorted(record.payload for record in records) == sorted(payloads)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in target.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    output_dir = write_warc(make_pages_df(spark, PAGES[:7]), min_revisit_bytes=1)
    revisits_df = read_warc(spark, output_dir).filter(
        "headers['warc-type'] = 'revisit'"
    )
    assert to_multiset(
        revisits_df.selectExpr("headers['warc-page-id']")
    ) == to_multiset([("1",), ("2",), (None,)])


def test_empty_input_writes_no_records(spark):
    assert read_warc(spark, write_warc(make_pages_df(spark, []))).isEmpty()
