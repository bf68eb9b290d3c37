"""Ingest a directory of CSV exports: validate records, quarantine the invalid ones and store the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagewright.operators.csv_records import (
    validate_records,
    good_records,
    get_rejected_records,
)
from wagewright.operators.processing import process_postings
from wagewright.schema import POSTING_SCHEMA
from wagewright.sources.exports import read_parquet, write_parquet
from wagewright.sources.folders import stage
from wagewright.sources.landing import MAX_UNSPLIT_FILE_BYTES, read_landed_files


def read_csv_postings(
    spark: SparkSession,
    landing_path: str,
    quarantine_path: str,
    schema: StructType = POSTING_SCHEMA,
    max_whole_bytes: int = MAX_UNSPLIT_FILE_BYTES,
) -> DataFrame:
    """Return the valid records from the files in ``landing_path``, cast to ``schema``, with their ``file_id``.

    Overwrites ``quarantine_path`` with rejected files and records, each with its source file and rejection reason.
    Every file is accounted for, including empty ones, and files larger than ``max_whole_bytes`` are read in chunks.
    Files are read and parsed only once, into a staging table in the shared folder that feeds both outputs.
    """
    validated_df = stage(
        validate_records(
            read_landed_files(spark, landing_path, max_whole_bytes), schema
        ),
        "csv-records",
    )
    write_parquet(get_rejected_records(validated_df), quarantine_path)
    return good_records(validated_df)


def csv_to_processed_store(
    spark: SparkSession, landing_path: str, store_path: str, quarantine_path: str
) -> DataFrame:
    """Clean and enrich the valid records of all files as one batch, write them to Parquet and read them back.

    Both outputs are rebuilt from ``landing_path``, so reruns are idempotent, even after an interrupted run.
    """
    processed_df = process_postings(
        read_csv_postings(spark, landing_path, quarantine_path).drop("file_id")
    )
    write_parquet(processed_df, store_path)
    return read_parquet(spark, store_path, processed_df.schema)
