"""Local Spark session setup. On a cluster, pass your own session to the library instead."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "8",
    # Spread small-file reads across all cores, and avoid zeroing large memory pages for small tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "4m",
    # Jobs share most of their generated code, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Renames are atomic on local disk, and the default manager spawns a subprocess for each one.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session; ``settings`` extend and override the default config."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("wagewright")
    return builder.config(map={**_LOCAL_SPARK_CONF, **(settings or {})}).getOrCreate()
