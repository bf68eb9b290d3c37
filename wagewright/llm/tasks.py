"""Utilities for running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

import io
import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wagewright.sources.folders import (
    join_path,
    new_work_folder,
    qualify_path,
    write_small_file,
)

Batches = Iterator[pa.RecordBatch]
Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)

SLICE_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_FAN_IN = 16
_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_library = weakref.WeakSet()
_distribution_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Configure a Spark session to run this package's Python tasks.

    Arrow batches are capped at a few megabytes unless the session already sets a limit. The JVM and the Python
    worker each hold two off-heap copies of a batch, and a batch of 10,000 documents can be large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)
    _distribute_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors first."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def tree_sum_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_partition`` to each partition and sum the resulting arrays.

    The function must always return the same shape, even for empty input. Partial sums are compressed and merged
    by tree aggregation, so neither the driver nor any task receives more than a few of them.
    """
    zero_value = aggregate_partition(iter(()))

    def merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        buffers = (
            pa.decompress(value.as_buffer(), zero_value.nbytes)
            for batch in batches
            for value in batch["total"]
        )
        return sum(
            (np.frombuffer(buffer, zero_value.dtype) for buffer in buffers),
            zero_value.ravel(),
        )

    def to_batch_mapper(
        func: Callable[[Batches], np.ndarray],
    ) -> Callable[[Batches], Batches]:
        return lambda batches: iter(
            [pa.record_batch({"total": [_compress_array(func(batches))]})]
        )

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.rdd.getNumPartitions() // _FAN_IN,
    )
    partial_sums_df = map_batches(
        df.coalesce(num_partitions),
        to_batch_mapper(aggregate_partition),
        "total binary",
    )
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partial_sums_df = map_batches(
            partial_sums_df.repartition(num_partitions),
            to_batch_mapper(merge_partial_sums),
            "total binary",
        )
    return merge_partial_sums(partial_sums_df.toArrow().to_batches()).reshape(
        zero_value.shape
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``max_bytes`` of ``text`` each, to bound memory usage.

    Unused pool memory is released at the end; otherwise a reused worker would hold its peak allocation indefinitely.
    """
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(rows: Rows, sizes: np.ndarray, max_size: int) -> Iterator[Rows]:
    """Split a batch or array into slices whose ``sizes`` sum to about ``max_size``. Rows are never split."""
    _, starts, counts = np.unique(
        counts_to_offsets(sizes)[:-1] // max_size, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield rows.slice(start, count)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offset of each text in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffer_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between ``offsets``. Inverse of ``texts_to_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _compress_array(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), asbytes=True)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per Spark context.

    Skipped if the library was imported from an archive, since ``--py-files`` has then already distributed it.
    """
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = join_path(
            new_work_folder(spark, "code"), f"wagewright-{uuid.uuid4().hex}.zip"
        )
        write_small_file(spark, archive_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, archive_path))
        _contexts_with_library.add(spark.sparkContext)
