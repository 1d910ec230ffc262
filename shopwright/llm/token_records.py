"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder holds ``shard-N.rec`` and ``shard-N.idx`` for each range of document ids, and a manifest
that is written last. All numbers are little-endian.

=========  ==============================================================================
record     uint64 length, uint32 length checksum, sequence, uint32 sequence checksum
sequence   int64 document id, uint8 non-null flag, uint8 bytes per token id, token ids
checksum   CRC-32, masked: rotated right by 15 bits, plus 0xA282EAD8
index      per record: uint64 byte offset, uint64 token offset within the shard
=========  ==============================================================================
"""

from __future__ import annotations

import io
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, xxhash64

from shopwright.llm.arrays import lengths_to_offsets
from shopwright.llm.files import create_file, create_output_folder, open_file
from shopwright.llm.tasks import (
    Batches,
    map_batches,
    iter_rows,
    batch_by_size,
    text_slices,
    sanitize_text,
)
from shopwright.llm.tokenizing import library_encoder, load_tokenizer, pack_ids
from shopwright.runtime import inline_table
from shopwright.sources.folder import Folder, Location

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_SEQUENCE_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<QQ")
_CRC_MASK_DELTA = 0xA282EAD8

_SHARD_SCHEMA = "shard string, n_records long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"
_INDEX_SCHEMA = "shard string, offset long, start long"
_IDS_PER_BATCH = 1 << 20
_ENTRIES_PER_BATCH = 1 << 16
_BOUNDARY_CHARS = 64

Record = tuple[int | None, int, np.ndarray]


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def write_token_records(
    docs: DataFrame, definition: str, eos_id: int, target: Location | None = None
) -> str:
    """Tokenize each row into one record terminated by ``eos_id``, and return the output folder.

    ``definition`` is the tokenizer JSON, and ``target`` must be new or empty. Records are sorted by
    ``doc_id`` (nulls first), then by text. Null or empty text produces only the EOS id, and long
    text is never truncated. Duplicate rows are kept, other columns are ignored, and empty input
    produces a folder with no shards. Token ids take two bytes each if the vocabulary fits, and four
    otherwise.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, target, "token-records")
    max_token_id = max(eos_id, *load_tokenizer(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Rows with the same id may span shards. Short keys keep the range boundary sample small.
    partitioned_df = texts.repartitionByRange(
        "doc_id", left("text", lit(_BOUNDARY_CHARS))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_shard, folder.uri, definition, np.array([eos_id], id_type)
    )
    shards = sorted(map_batches(sorted_df, write_partition, _SHARD_SCHEMA).collect())

    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest = [(*shard, start) for shard, start in zip(shards, starts)]
    folder.write_summary("manifest", inline_table(spark, manifest, _MANIFEST_SCHEMA))
    return folder.path


def read_token_records(
    spark: SparkSession, source: Location, packed: bool = False
) -> DataFrame:
    """Read the ``doc_id``, ``token_ids`` and ``start`` (global token offset) of every record.

    If ``packed`` is set, ids are returned as little-endian 32-bit integers in a binary column. Each
    task reads one shard sequentially. Corrupt data raises :class:`CorruptRecord`.
    """
    uri, shards = _open_manifest(spark, source)

    def iter_records(batches: Batches) -> Iterator[Record]:
        for shard in iter_rows(batches):
            start = shard["start"]
            with io.BufferedReader(
                open_file(f"{uri}/{shard['shard']}.rec"), 1 << 20
            ) as stream:
                for _ in range(shard["n_records"]):
                    doc_id, ids = _read_record(stream)
                    yield doc_id, start, ids
                    start += len(ids)

    return _read_sequences(shards, iter_records, packed)


def read_shuffled(
    spark: SparkSession, source: Location, seed: int, packed: bool = False
) -> DataFrame:
    """Read the same rows as :func:`read_token_records`, in a random order determined by ``seed``.

    Only index entries are shuffled. Tasks then seek to each record.
    """
    uri, shards = _open_manifest(spark, source)

    def iter_records(batches: Batches) -> Iterator[Record]:
        for shard, entries in groupby(iter_rows(batches), lambda entry: entry["shard"]):
            with open_file(f"{uri}/{shard}.rec") as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    doc_id, ids = _read_record(stream)
                    yield doc_id, entry["start"], ids

    index_df = map_batches(shards, partial(_read_indexes, uri), _INDEX_SCHEMA)
    shuffled_df = index_df.orderBy(xxhash64(lit(seed), "start"))
    return _read_sequences(shuffled_df, iter_records, packed)


def _write_shard(
    uri: str, definition: str, end: np.ndarray, batches: Batches
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    encode = library_encoder(load_tokenizer(definition))
    shard = f"shard-{TaskContext.get().partitionId():08d}"
    n_records = n_tokens = offset = 0
    with create_file(f"{uri}/{shard}.idx") as index_file, create_file(
        f"{uri}/{shard}.rec"
    ) as record_file:
        for batch in chain([first_batch], batches):
            sequences = chain.from_iterable(map(encode, text_slices([batch["text"]])))
            for doc_id, sequence in zip(batch["doc_id"].to_pylist(), sequences):
                ids = np.append(sequence.values.to_numpy().astype(end.dtype), end)
                index_file.write(_INDEX_ENTRY.pack(offset, n_tokens))
                offset += record_file.write(_serialize_record(doc_id, ids))
                n_records += 1
                n_tokens += len(ids)
    yield pa.record_batch(
        {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
    )


def _read_indexes(uri: str, batches: Batches) -> Batches:
    for shard in iter_rows(batches):
        with open_file(f"{uri}/{shard['shard']}.idx") as stream:
            while content := stream.read(_ENTRIES_PER_BATCH * _INDEX_ENTRY.size):
                byte_offsets, token_offsets = (
                    np.frombuffer(content, "<i8").reshape(-1, 2).T
                )
                names, starts = (
                    pa.repeat(shard["shard"], len(byte_offsets)),
                    token_offsets + shard["start"],
                )
                yield pa.record_batch(
                    {"shard": names, "offset": byte_offsets, "start": starts}
                )


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    sequence = (
        _SEQUENCE_HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = _LENGTH.pack(len(sequence))
    return b"".join((length, _masked_crc(length), sequence, _masked_crc(sequence)))


def _read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    sequence = _read_and_verify(stream, length)
    doc_id, has_doc_id, bytes_per_id = _SEQUENCE_HEADER.unpack_from(sequence)
    ids = np.frombuffer(sequence, f"<u{bytes_per_id}", offset=_SEQUENCE_HEADER.size)
    return doc_id if has_doc_id else None, ids


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if stream.read(_CHECKSUM.size) != _masked_crc(content):
        raise CorruptRecord(f"damaged record before byte {stream.tell()}")
    return content


def _masked_crc(content: bytes) -> bytes:
    """Return the CRC-32, masked because data followed by its own CRC has a constant CRC."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def _open_manifest(spark: SparkSession, source: Location) -> tuple[str, DataFrame]:
    folder = Folder(spark, os.fspath(source))
    shards = folder.read("manifest", _MANIFEST_SCHEMA)
    return folder.uri, shards.repartition(max(shards.count(), 1))


def _read_sequences(
    locations: DataFrame,
    iter_records: Callable[[Batches], Iterator[Record]],
    packed: bool,
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for records in batch_by_size(
            iter_records(batches), lambda record: len(record[2]), _IDS_PER_BATCH
        ):
            doc_ids, starts, sequences = zip(*records)
            offsets = lengths_to_offsets([len(ids) for ids in sequences])
            ids = pa.ListArray.from_arrays(
                offsets, np.concatenate(sequences).astype(np.int32)
            )
            columns = (
                pa.array(doc_ids, pa.int64()),
                starts,
                pack_ids(ids) if packed else ids,
            )
            yield pa.record_batch(list(columns), ["doc_id", "start", "token_ids"])

    id_type = "binary" if packed else "array<int>"
    return map_batches(
        locations, read_partition, f"doc_id long, start long, token_ids {id_type}"
    )
