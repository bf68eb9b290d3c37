"""Parquet and CSV exports that overwrite the previous output and round-trip losslessly.

Writes fail if the target folder holds anything but a previous export, so a mistyped path cannot delete other files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagewright.sources.folders import join_path, require_safe_to_overwrite
from wagewright.together import run_concurrently

# RFC 4180 quoting. An explicit lineSep stops the reader from normalizing CRLF inside values, and an explicit
# charToEscapeQuoteEscaping stops the writer from dropping NUL, which is that option's default.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Overwrite the whole folder and write a _SUCCESS marker, regardless of the session config.
OVERWRITE_WITH_SUCCESS_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite ``folder`` with ``df`` as Parquet, partitioned by the ``partition_by`` columns.

    The data is not repartitioned by those columns, since that would send a skewed value to a single task.
    ``compression`` overrides the session's codec.
    """
    require_safe_to_overwrite(df.sparkSession, folder)
    df.write.options(**OVERWRITE_WITH_SUCCESS_MARKER_OPTIONS).parquet(
        folder, "overwrite", list(partition_by) or None, compression
    )


def write_results(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the results concurrently as Parquet, each to a subfolder named after its key."""
    run_concurrently(
        spark,
        *[
            partial(write_parquet, df, join_path(folder, name))
            for name, df in results.items()
        ],
    )


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet export with the types and column order of ``schema``, even if it is empty."""
    return spark.read.schema(schema).parquet(folder).to(schema.toNullable())


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files, each with a header.

    Null is written as an empty field and an empty string as ``""``, so no null sentinel is needed.
    Multiline CSV files are not splittable, so each is capped at one million rows.
    """
    require_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.options(
        **_CSV_DIALECT,
        **OVERWRITE_WITH_SUCCESS_MARKER_OPTIONS,
        maxRecordsPerFile=1_000_000,
    )
    writer.csv(folder, "overwrite", nullValue="", emptyValue='""')


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in the ``write_csv`` dialect, failing on a mismatched header or a malformed record.

    For files from external sources, see ``wagewright.plans.csv_load``.
    """
    # The reader substitutes this sentinel for an unquoted empty field and then parses it as null.
    # A random sentinel cannot collide with real data, so '', 'NULL' and '\N' are preserved.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        folder,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
