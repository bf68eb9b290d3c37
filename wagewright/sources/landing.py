"""Readers and writers for the landing zone, which stores each incoming CSV export as ``<file_id>.csv``."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.functions import csv_text
from wagewright.sources.folders import create_folder
from wagewright.sources.tables import create_dataframe
from wagewright.sources.task_files import resolve_filesystem

# Larger files are split into chunks. This is also the maximum size of a single record.
MAX_UNSPLIT_FILE_BYTES = 128 * 1024 * 1024
LANDED_FILE_SCHEMA = (
    "file_id bigint, file_name string, records_before bigint, csv_text string"
)

_CHUNKS_PER_MAX_FILE = 16


def write_landing_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` to a UTF-8 file named ``<file_id>.csv``, from the executors.

    Spark's writers would need a subfolder per file and would append a newline, so tasks write through
    Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure). Each file is written to a temporary path
    and renamed once complete, and task retries and reruns are idempotent.
    """
    uri = create_folder(files_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for file_id, text in zip(batch["file_id"].to_pylist(), batch["csv_text"]):
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{root}/{file_id}.csv")
            yield batch.select(["file_id"])

    contents_df = files_df.selectExpr(
        "bigint(file_id) AS file_id", "coalesce(csv_text, '') AS csv_text"
    )
    contents_df.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def read_landed_files(
    spark: SparkSession, folder: str, max_whole_bytes: int = MAX_UNSPLIT_FILE_BYTES
) -> DataFrame:
    """Read every file in ``folder``, regardless of size or extension, into ``LANDED_FILE_SCHEMA``.

    ``file_id`` is null unless the file is named ``<file_id>.csv``. Names starting with '.' or '_' mark in-progress
    files, which are skipped. A file larger than ``max_whole_bytes`` is split into several rows, each with the
    header, a chunk of complete records, and the chunk's record offset in ``records_before``.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    return _texts(files_df, files_df, max_whole_bytes).unionByName(
        _find_empty_files(files_df)
    )


def stream_landed_files(
    spark: SparkSession,
    folder: str,
    max_batch_bytes: int,
    max_whole_bytes: int = MAX_UNSPLIT_FILE_BYTES,
) -> DataFrame:
    """Streaming version of ``read_landed_files``. Omits zero-byte files; see ``empty_files``."""
    existing_files_df = spark.read.format("binaryFile").load(folder)
    stream_df = spark.readStream.load(
        folder,
        "binaryFile",
        existing_files_df.schema,
        maxBytesPerTrigger=max_batch_bytes,
    )
    return _texts(stream_df, existing_files_df, max_whole_bytes)


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files in ``folder`` as rows of ``LANDED_FILE_SCHEMA``."""
    return _find_empty_files(spark.read.format("binaryFile").load(folder))


def _texts(
    files_df: DataFrame, existing_files_df: DataFrame, max_whole_bytes: int
) -> DataFrame:
    """Read each file's text whole in the JVM, but chunk oversized files if ``existing_files_df`` contains any."""

    def read_unsplit(small_files_df: DataFrame) -> DataFrame:
        return _to_landed_schema(
            small_files_df.selectExpr(
                "_metadata.file_path", "0L AS records_before", "content"
            )
        )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            for record_offset, content in _read_file_chunks(uri, max_whole_bytes):
                yield pa.record_batch(
                    {
                        "file_path": [uri],
                        "records_before": [record_offset],
                        "content": [content],
                    }
                )

    is_oversized = F.col("length") > max_whole_bytes
    if existing_files_df.filter(is_oversized).isEmpty():
        return read_unsplit(files_df)
    oversized_df = files_df.filter(is_oversized).select("_metadata.file_path")
    chunks_df = oversized_df.mapInArrow(
        split_into_chunks, "file_path string, records_before bigint, content binary"
    )
    return read_unsplit(files_df.filter(~is_oversized)).union(
        _to_landed_schema(chunks_df.repartition("file_path", "records_before"))
    )


def _read_file_chunks(uri: str, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield (record offset, chunk) pairs. Multiline CSV is not splittable, so one task streams the whole file."""
    file_system, path = resolve_filesystem(uri)
    with io.BufferedReader(file_system.open_input_file(path), 1024 * 1024) as file:
        records = csv_text.read_records(file, max_bytes)
        # Restore the BOM that the reader stripped, so that a second BOM is not stripped in its place downstream.
        header = "\ufeff".encode() + next(records, b"")
        chunk, chunk_bytes, record_offset = [], 0, 0
        for record in records:
            if chunk_bytes > max_bytes / _CHUNKS_PER_MAX_FILE:
                yield record_offset, b"".join([header, *chunk])
                chunk, chunk_bytes, record_offset = [], 0, record_offset + len(chunk)
            chunk.append(record)
            chunk_bytes += len(record)
        yield record_offset, b"".join([header, *chunk])


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Find zero-byte files, which Spark lists as input files but returns no rows for."""
    input_files_df = create_dataframe(
        files_df.sparkSession, zip(files_df.inputFiles()), "file_path string"
    )
    candidates_df = _to_landed_schema(
        input_files_df.selectExpr("file_path", "0L AS records_before", "'' AS content")
    )
    return candidates_df.join(
        files_df.select(_extract_file_name("_metadata.file_path")),
        "file_name",
        "left_anti",
    )


def _to_landed_schema(contents_df: DataFrame) -> DataFrame:
    file_name = _extract_file_name("file_path")
    file_id = (
        F.regexp_extract(file_name, r"(?i)\A(-?\d+)\.csv\z", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
    return contents_df.select(
        file_id,
        file_name,
        "records_before",
        F.col("content").cast("string").alias("csv_text"),
    )


def _extract_file_name(uri_column: str) -> Column:
    return F.substring_index(uri_column, "/", -1).alias("file_name")
