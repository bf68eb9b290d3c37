"""Parquet folders bucketed by one column, so that joins and windows on that column avoid a shuffle.

Spark only gets bucketing metadata from the catalog, so each read or write registers an external table and
then drops it, which leaves the data files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagewright.schema import literal
from wagewright.sources.exports import OVERWRITE_WITH_SUCCESS_MARKER_OPTIONS
from wagewright.sources.folders import (
    join_path,
    qualify_path,
    require_safe_to_overwrite,
)

_BUCKETED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # A task only falls back to sorting by bucket once it has this many files open.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, since buckets and partitions are sized for the same data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(
    df: DataFrame, folder: str, bucket_column: str, num_buckets: int
) -> None:
    """Overwrite ``folder`` with ``df``, writing one file per bucket. ``bucket_column`` must not be skewed."""
    spark = df.sparkSession
    require_safe_to_overwrite(spark, folder)
    writer = (
        df.repartition(num_buckets, bucket_column)
        .write.options(**OVERWRITE_WITH_SUCCESS_MARKER_OPTIONS)
        .bucketBy(num_buckets, bucket_column)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=qualify_path(spark, folder)
        )


@contextmanager
def one_bucket_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for writing data that is already partitioned by the bucket column.

    Spark eliminates the shuffle in ``write_bucketed`` for such data. Without these settings, it would coalesce
    buckets into larger tasks that each sort their rows a second time, holding both copies at once.
    """
    original_conf = {key: spark.conf.get(key) for key in _BUCKETED_WRITE_CONF}
    try:
        for key, value in _BUCKETED_WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_bucketed(
    spark: SparkSession,
    parent: str,
    subfolders: Sequence[str],
    schema: StructType,
    bucket_column: str,
    num_buckets: int,
) -> DataFrame:
    """Read ``subfolders`` of ``parent`` in one scan. All must share the same ``bucket_column`` and ``num_buckets``."""
    path_glob = join_path(qualify_path(spark, parent), "{" + ",".join(subfolders) + "}")
    storage_ddl = f"USING parquet CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION {literal(path_glob)}"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_ddl}"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"wagewright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
