"""File system helpers, and checkpointing and staging of intermediate results so they survive executor loss.

Intermediate data is written under ``spark.checkpoint.dir``. The library never deletes from it, because the
DataFrames it returns are lazy and may still read from there; configure a retention policy for that folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def join_path(folder: str | PathLike, *parts: str) -> str:
    """Append path segments to a local path or a file system URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str | PathLike) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, create a temporary one in local mode and raise otherwise."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wagewright-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join_path(
        get_checkpoint_dir(spark), "wagewright", f"{label}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage. Intended for aggregates."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def stage(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a work folder as Parquet and read it back.

    Intended for row-level data with multiple consumers, which benefits from compression and column pruning.
    ``compression`` overrides the session's codec.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, which resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_folder_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute, percent-encoded URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist, and return its URI."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return get_folder_uri(spark, folder)


def write_small_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a single file on any file system available to the session."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, location: str) -> bytes | None:
    """Return the contents of a file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def move_to_backup(spark: SparkSession, folder: str) -> str:
    """Rename ``folder`` to a unique sibling path, preserving its files, and return the new path."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    backup_path = path.suffix(f".replaced-{uuid.uuid4().hex}")
    if not file_system.rename(path, backup_path):
        raise OSError(f"Could not rename {folder}")
    return backup_path.toString()


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of ``folder`` that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), "*", "_SUCCESS")
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    )


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError unless ``folder`` is missing, empty, or the output of a previous Spark write."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path) or file_system.exists(path.suffix("/_SUCCESS")):
        return
    for name in (entry.getPath().getName() for entry in file_system.listStatus(path)):
        if not re.fullmatch(
            r"\.?part-.*|_temporary|\.spark-staging-.*|\._SUCCESS\.crc|[^=]+=.*", name
        ):
            raise FileExistsError(
                f"Not replacing {folder}: it holds {name}, which no Spark write put there"
            )


def _resolve_hadoop_path(
    spark: SparkSession, location: str | PathLike
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
