"""Write web pages as WARC archives and read archives in parallel by byte range.

Each record is a separate gzip member, as ISO 28500 recommends. A read task scans its split for the
gzip magic bytes, validates that a candidate offset decodes to a record, and reads every record that
starts inside the split, even if it extends past the end.
"""

from __future__ import annotations

import hashlib
import io
import os
import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from shopwright.functions.sql import aliased_columns
from shopwright.llm.files import create_file, create_output_folder, open_file
from shopwright.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    iter_rows,
    batch_by_size,
    sanitize_text,
)
from shopwright.operators.skew import lookup
from shopwright.runtime import materialize
from shopwright.sources.folder import Location

PAGE_ID_FIELD = "WARC-Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 4096
_READ_BUFFER_BYTES = 1 << 20


class CorruptArchive(ValueError):
    """Raised when a record offset does not point to a gzip member with exactly one record."""


class Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame,
    target: Location | None = None,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> str:
    """Write one record per ``page_id``, ``url`` and ``html`` row and return the output folder.

    The payload is the full HTML in UTF-8, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets the response record and the
    others get revisit records. Null IDs sort lowest, duplicate rows are written again with the same
    record ID, and a missing URL becomes ``about:blank``. Other columns are ignored. ``target`` must
    be new or empty. A ``_SUCCESS`` marker is written on completion, even for empty input.
    """
    folder = create_output_folder(pages.sparkSession, target, "warc")
    payloads = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("body"),
    ).withColumn("content", unhex(sha2("body", 256)))
    hashes = payloads.where(length("body") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    hashes = materialize(hashes, "contents")
    originals = hashes.groupBy("content").agg(
        *aliased_columns(original="max(page_id)", n="count(*)")
    )
    originals = materialize(originals.where("n > 1").drop("n"), "originals")
    records = lookup(
        payloads, originals, "content", spread_by="page_id", keys_from=hashes
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, folder.uri, date)
    map_batches(records.drop("content"), write_partition, "file string").collect()
    folder.write_text("_SUCCESS")
    return folder.path


def read_warc(
    spark: SparkSession, source: Location, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``source`` into a DataFrame with one row per record.

    ``file``, ``offset`` and ``length`` locate the record, and ``headers`` maps lowercase field
    names to values. HTTP messages are split into ``http_headers`` and ``payload``; any other block
    goes entirely into ``payload``. ``split_bytes`` defaults to Spark's file split size.
    Corrupt data raises :class:`CorruptArchive` rather than silently dropping records.
    """
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    split_size = split_bytes or max_partition_bytes
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = reader.load(os.fspath(source)).where("length > 0")
    splits = files.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_size}L)) AS start"
    )
    total_bytes = files.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_partitions = max(
        total_bytes // max_partition_bytes, spark.sparkContext.defaultParallelism
    )

    def read_splits(batches: Batches) -> Batches:
        for split in iter_rows(batches):
            with io.BufferedReader(
                open_file(split["path"]), _READ_BUFFER_BYTES
            ) as stream:
                records = records_in_range(
                    stream, split["start"], split["start"] + split_size
                )
                for batch in batch_by_size(
                    records, lambda r: len(r.block) + r.end - r.offset, SLICE_BYTES
                ):
                    rows = [_record_to_row(split["path"], record) for record in batch]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return map_batches(
        splits.repartition(num_partitions),
        read_splits,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def records_in_range(stream: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, stop)``."""
    file_size = stream.seek(0, io.SEEK_END)
    stop = min(stop, file_size)
    candidates = _find_magic_offsets(stream, start, stop)
    position = (
        next(
            (pos for pos in candidates if _is_record_boundary(stream, pos, file_size)),
            None,
        )
        if start
        else 0
    )
    if position is None:
        return
    while position < stop:
        record = _read_record(stream, position)
        yield record
        position = record.end
    if not _is_record_boundary(stream, position, file_size):
        raise CorruptArchive(f"the records from byte {position} on are damaged")


def _find_magic_offsets(stream: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        stream.seek(chunk_start)
        chunk = stream.read(
            min(_CHUNK_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        index = -1
        while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
            yield chunk_start + index


def _is_record_boundary(stream: BinaryIO, offset: int, file_size: int) -> bool:
    """Return whether ``offset`` is the start of a top-level record or the end of the archive.

    A payload can itself be an archive, whose members deflate stores uncompressed. To rule out these
    false positives, read consecutive members: only top-level ones continue beyond the maximum
    stored block size or reach EOF.
    """
    position = offset
    try:
        while position < file_size and position - offset <= _MAX_STORED_BLOCK_BYTES:
            position = _read_record(stream, position).end
    except CorruptArchive:
        return False
    return True


def _read_record(stream: BinaryIO, offset: int) -> Record:
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while not decompressor.eof and _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            if not (chunk := stream.read(_CHUNK_BYTES)):
                break
            content += decompressor.decompress(chunk)
    except zlib.error as error:
        raise CorruptArchive(f"no gzip member at byte {offset}") from error

    raw_headers, _, rest = bytes(content).partition(_BLANK_LINE)
    headers = _parse_fields(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    content_length = headers.get("content-length", "")
    is_complete = (
        decompressor.eof
        and content_length.isdecimal()
        and int(content_length) == len(block)
    )
    if not (is_complete and raw_headers.startswith(_VERSION_PREFIX)):
        raise CorruptArchive(
            f"the gzip member at byte {offset} is not one whole record"
        )
    return Record(offset, stream.tell() - len(decompressor.unused_data), headers, block)


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse headers by lowercase name, unfolding lines and joining values of repeated fields."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _record_to_row(file: str, record: Record) -> dict:
    http_headers, payload = None, record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = record.block.partition(_BLANK_LINE)
        http_headers = raw_headers.decode("latin-1")
    values = (
        file,
        record.offset,
        record.end - record.offset,
        record.headers,
        http_headers,
        payload,
    )
    return dict(zip(_RECORD_SCHEMA.names, values))


def _write_archive(uri: str, date: str, batches: Batches) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file = f"{uri}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
    with create_file(file) as archive:
        for page in iter_rows(chain([first_batch], batches)):
            archive.write(
                zlib.compress(_serialize_record(date, **page), wbits=_GZIP_WBITS)
            )
    yield pa.record_batch({"file": [file]})


def _serialize_record(
    date: str, page_id: int | None, url: str, body: bytes, original: int | None
) -> bytes:
    digest = b32encode(hashlib.sha1(body).digest()).decode()
    is_revisit = original not in (None, page_id)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else body
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
