"""Store token IDs as length-delimited binary records, with an offset index for shuffled reads.

A dataset folder has three subdirectories:

* ``records/``: files of frames. A frame consists of the payload length (8 bytes), the masked CRC-32 of that
  length (4), the payload, and its masked CRC-32 (4). A payload consists of the document ID (8), a flag for a
  non-null ID (1), the bytes per token (1) and the token IDs. All numbers are little-endian.
* ``index/``: one Parquet row per document with its ``file``, byte ``offset`` and frame ``length``.
* ``manifest/``: one Parquet row per file with its record count, token count and global token offset. It is written
  last and lists only files from successful tasks, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.llm.documents import select_keyed_texts
from wagewright.llm.tasks import (
    Batches,
    buffer_to_binary_array,
    map_batches,
    counts_to_offsets,
    slice_text_batches,
)
from wagewright.llm.tokenizer_files import load_encoder
from wagewright.llm.word_cache import limit_threads, unpack_ids
from wagewright.operators.joins import broadcast_if_small
from wagewright.operators.running import running_total
from wagewright.sources.folders import create_folder, get_folder_uri, join_path
from wagewright.sources.task_files import resolve_filesystem

MAX_FILE_BYTES = 256 * 1024 * 1024

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_MASK_DELTA = 0xA282EAD8
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_RECORDS = 10_000
_OPEN_FILES = 256

_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, length bigint, start_in_file bigint, n_tokens bigint"
_INDEX_TYPES = [pa.int64(), pa.string(), *[pa.int64()] * 4]

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(OSError):
    """Raised when a record file is truncated or fails checksum verification."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_file_bytes: int = MAX_FILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode each text with a ``tokenizers`` JSON file, append ``end_id``, and write the records to a new ``folder``.

    Records are sorted by ID (ascending, nulls first), then by text hash. Every row produces a record, including
    duplicates. The record for a null or empty text contains only ``end_id``. No special tokens are added, and the
    tokenizer's truncation and padding settings are ignored. Empty input produces a folder with no records.
    """
    spark = docs.sparkSession
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    uri = create_folder(spark, join_path(folder, "records"))
    run = uuid.uuid4()

    def write_partition(batches: Batches) -> Batches:
        limit_threads(TaskContext.get().cpus())
        records = _tokenize(
            batches, _get_cached_encoder(broadcast_definition.value, run), end_id
        )
        for file_index, first_record in enumerate(records):
            file_name = f"{TaskContext.get().partitionId():09d}-{file_index:06d}-{uuid.uuid4().hex}.rec"
            yield from _write_file(
                uri, file_name, chain([first_record], records), max_file_bytes
            )

    # Break ties by source partition ID so that heavily duplicated rows span several range partitions, avoiding skew.
    texts_df = select_keyed_texts(docs, id_column, text_column)
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        texts_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        join_path(folder, "index")
    )

    aggregations = [F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")]
    file_stats_df = read_index(spark, folder).groupBy("file").agg(*aggregations)
    offsets_df = running_total(
        file_stats_df.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["file"],
        F.col("tokens"),
    )
    offsets_df.selectExpr(
        "file", "records", "tokens", "total_before AS start"
    ).write.parquet(join_path(folder, "manifest"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, byte ``offset`` and ``length``, ``start_in_file`` and ``n_tokens``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(join_path(folder, "index"))


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Scan one file per task, returning ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or binary little-endian unsigned 32-bit integers if ``packed`` is set. All checksums
    are verified; a corrupt or truncated file raises ``CorruptRecordError``.
    """
    uri = get_folder_uri(spark, join_path(folder, "records"))

    def scan_files(batches: Batches) -> Iterator[tuple[int, Record]]:
        file_system, root = resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with io.BufferedReader(
                file_system.open_input_file(f"{root}/{entry['file']}"), 1024 * 1024
            ) as stream:
                start = entry["start"]
                for _ in range(entry["records"]):
                    doc_id, ids = read_frame(stream)
                    yield start, (doc_id, ids)
                    start += len(ids)

    manifest_df = spark.read.parquet(join_path(folder, "manifest"))
    return _read_in_batches(
        scan_files, manifest_df.repartition(max(manifest_df.count(), 1)), packed
    )


def read_shuffled(
    spark: SparkSession, folder: str, seed: int, packed: bool = False
) -> DataFrame:
    """Return the same rows as ``read_token_records`` in a random order determined by ``seed``.

    Only the index is shuffled. Each record is then fetched by its offset.
    """
    uri = get_folder_uri(spark, join_path(folder, "records"))

    def fetch_records(batches: Batches) -> Iterator[tuple[int, Record]]:
        file_system, root = resolve_filesystem(uri)
        open_file = lru_cache(_OPEN_FILES)(file_system.open_input_file)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            frame = open_file(f"{root}/{entry['file']}").read_at(
                entry["length"], entry["offset"]
            )
            yield entry["start"], read_frame(io.BytesIO(frame))

    manifest_df = broadcast_if_small(spark.read.parquet(join_path(folder, "manifest")))
    index_df = read_index(spark, folder).join(manifest_df, "file")
    index_df = index_df.selectExpr(
        "file", "offset", "length", "start + start_in_file AS start"
    )
    return _read_in_batches(
        fetch_records, index_df.orderBy(F.xxhash64(F.lit(seed), "start")), packed
    )


def encode_frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a document as a frame, using two bytes per token if all its token IDs fit and four otherwise."""
    bytes_per_token = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_token)
        + ids.astype(f"<u{bytes_per_token}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> Record:
    """Read the next frame's document ID and token IDs. The length prefix is verified before it is used."""
    (length,) = _LENGTH.unpack(_read_verified(stream, _LENGTH.size))
    payload = _read_verified(stream, length)
    doc_id, has_id, bytes_per_token = _PAYLOAD_HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=_PAYLOAD_HEADER.size
    )


def masked_checksum(data: bytes) -> bytes:
    """Compute a masked (rotated and offset) CRC-32, which remains reliable for data with embedded CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _read_verified(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError(
            f"The {size} bytes before offset {stream.tell()} are missing or fail their checksum"
        )
    return data


def _tokenize(
    batches: Batches, encode: Callable[[pa.Array], pa.Array], end_id: int
) -> Iterator[Record]:
    end_token = np.array([end_id], np.int32)
    for batch in slice_text_batches(batches, _BATCH_BYTES):
        ids, offsets = unpack_ids(encode(batch["text"]))
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield doc_id, np.concatenate([ids[start:stop], end_token])


def _write_file(
    uri: str, file_name: str, records: Iterable[Record], max_bytes: int
) -> Batches:
    """Write records until the input is exhausted or the file reaches ``max_bytes``, and yield their index rows."""
    file_system, root = resolve_filesystem(uri)
    entries, offset, token_offset = [], 0, 0
    with file_system.open_output_stream(
        f"{root}/{file_name}", buffer_size=1024 * 1024
    ) as stream:
        for doc_id, ids in records:
            if len(entries) == _BATCH_RECORDS:
                yield _build_index_batch(entries)
                entries = []
            length = stream.write(encode_frame(doc_id, ids))
            entries.append((doc_id, file_name, offset, length, token_offset, len(ids)))
            offset, token_offset = offset + length, token_offset + len(ids)
            if offset >= max_bytes:
                break
    yield _build_index_batch(entries)


def _build_index_batch(entries: list[tuple]) -> pa.RecordBatch:
    column_names = [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
    return pa.record_batch(
        list(map(pa.array, zip(*entries), _INDEX_TYPES)), column_names
    )


def _read_in_batches(
    read_records: Callable[[Batches], Iterator[tuple[int, Record]]],
    entries_df: DataFrame,
    packed: bool,
) -> DataFrame:
    """Apply ``read_records`` to ``entries_df`` and group the ``(start, record)`` pairs into size-bounded batches."""

    def read_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for start, (doc_id, ids) in read_records(batches):
            rows.append((doc_id, start, ids))
            batch_bytes += 4 * len(ids)
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
                yield _build_record_batch(rows, packed)
                rows, batch_bytes = [], 0
        if rows:
            yield _build_record_batch(rows, packed)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(entries_df, read_batches, schema)


def _build_record_batch(rows: list[tuple], packed: bool) -> pa.RecordBatch:
    doc_ids, starts, sequences = zip(*rows)
    counts = np.array([len(ids) for ids in sequences])
    ids = np.concatenate(sequences).astype("<i4")
    offsets = counts_to_offsets(counts)
    token_ids = (
        buffer_to_binary_array(ids, 4 * offsets).cast(pa.binary())
        if packed
        else pa.ListArray.from_arrays(offsets, ids)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": starts,
            "n_tokens": counts,
            "token_ids": token_ids,
        }
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(
    definition: str, run: uuid.UUID
) -> Callable[[pa.Array], pa.Array]:
    """Return an encoder from texts to packed IDs. Each worker reuses it and its word cache for the whole ``run``."""
    return load_encoder(definition)
