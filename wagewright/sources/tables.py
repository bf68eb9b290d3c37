"""Helpers for reading and writing tables in a data directory or the catalog."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagewright.schema import literal, quote
from wagewright.sources.folders import (
    join_path,
    new_work_folder,
    path_exists,
    qualify_path,
    read_small_file,
    move_to_backup,
    write_small_file,
)

log = logging.getLogger(__name__)

_TABLE_MARKER = "_wagewright_table"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by its qualified or unqualified name."""
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet data in the catalog as the external table ``name``."""
    spark.catalog.createTable(name, qualify_path(spark, path), "parquet")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. The schema is required so that ``rows`` can be empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Passing an Arrow table embeds the rows in the plan, so reading them does not start a Python worker.
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema)


def save_table(df: DataFrame, name: str, compression: str | None = None) -> None:
    """Create or overwrite the managed table ``name``, replacing any existing schema.

    Data is written to a staging table, which is renamed only once the write completes. A failure before
    then leaves the existing data intact. A table that ``df`` reads from cannot be overwritten.
    ``compression`` overrides the session's codec.
    """
    spark = df.sparkSession
    database_prefix, unqualified_name = re.fullmatch(
        r"(.*?)(`(?:[^`]|``)+`|[^.`]+)", name
    ).groups()
    normalized_name = unqualified_name.strip("`").lower()
    staging_table = database_prefix + quote(
        f"{normalized_name}_draft_{uuid.uuid4().hex}"
    )
    empty_table_writer = df.where("false").write.mode("overwrite")
    if compression:
        empty_table_writer = empty_table_writer.option("compression", compression)
    empty_table_writer.saveAsTable(staging_table)
    try:
        staging_folder = _get_table_location(spark, staging_table)
        target_folder = join_path(staging_folder.rpartition("/")[0], normalized_name)
        is_orphaned = _is_orphaned_table(spark, name, target_folder)
        df.write.insertInto(staging_table, overwrite=True)
        write_small_file(
            spark, join_path(staging_folder, _TABLE_MARKER), normalized_name.encode()
        )
        if is_orphaned:
            log.warning(
                "The catalog has lost %s. Its old files are now in %s",
                name,
                move_to_backup(spark, target_folder),
            )
        elif spark.catalog.tableExists(name):
            # Spark's own overwrite validates that the target is a table and that df does not read from it.
            empty_table_writer.saveAsTable(name)
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {unqualified_name}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")


@contextmanager
def catalog_view(df: DataFrame) -> Iterator[str]:
    """Register ``df`` as a uniquely named temp view within the context, for jobs that take a table name as input."""
    view_name = f"wagewright_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        yield view_name
    finally:
        df.sparkSession.catalog.dropTempView(view_name)


def create_work_database(spark: SparkSession) -> str:
    """Create a database that stores its managed tables in a new work folder, and return its name."""
    name = f"wagewright_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {literal(new_work_folder(spark, 'database'))}"
    )
    return name


def _get_table_location(spark: SparkSession, name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def _is_orphaned_table(spark: SparkSession, name: str, folder: str) -> bool:
    """Return whether ``folder`` holds this table's files, orphaned by an earlier session without a metastore.

    Raises FileExistsError if the table is not in the catalog and its folder holds unrelated data.
    """
    if spark.catalog.tableExists(name) or not path_exists(spark, folder):
        return False
    if (
        read_small_file(spark, join_path(folder, _TABLE_MARKER))
        != folder.rpartition("/")[2].encode()
    ):
        raise FileExistsError(
            f"Cannot save {name}: {folder} exists, and this library did not write it for that table"
        )
    return True
