"""Queries that load and audit incoming CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import csv_records
from wagewright.plans import csv_load
from wagewright.schema import SALARY_MIDPOINT, POSTING_SCHEMA
from wagewright.sources.folders import join_path, new_work_folder
from wagewright.sources.landing import write_landing_files
from wagewright.sources.tables import read_table
from wagewright.streaming.csv_files import CsvIngestor


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized column names of each CSV file and flag name collisions."""
    return csv_records.parse_header_names(_files(spark, data_dir))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's load status and its valid and malformed record counts."""
    return csv_records.build_load_audit(
        csv_records.validate_records(_files(spark, data_dir))
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected files and records with their rejection reasons, for reporting to the data producer."""
    return csv_records.get_rejected_records(
        csv_records.validate_records(_files(spark, data_dir))
    )


def read_csv_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV files to a landing directory and read them as typed raw postings, quarantining invalid data."""
    work_dir = new_work_folder(spark, "csv-read")
    landing_dir = join_path(work_dir, "landing")
    quarantine_dir = join_path(work_dir, "quarantine")
    write_landing_files(_files(spark, data_dir), landing_dir)
    return csv_load.read_csv_postings(spark, landing_dir, quarantine_dir)


def csv_to_processed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, validate, clean, enrich and store the CSV files, and return the stored rows."""
    work_dir = new_work_folder(spark, "csv-load")
    landing_dir = join_path(work_dir, "landing")
    write_landing_files(_files(spark, data_dir), landing_dir)
    return csv_load.csv_to_processed_store(
        spark,
        landing_dir,
        join_path(work_dir, "store"),
        join_path(work_dir, "quarantine"),
    )


def stream_load_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into a processed store, matching columns by name, and return the stored rows."""
    work_dir = new_work_folder(spark, "csv-stream")
    landing_dir = join_path(work_dir, "landing")
    ingestor = CsvIngestor(spark, join_path(work_dir, "store"))
    write_landing_files(_files(spark, data_dir), landing_dir)
    ingestor.catch_up(landing_dir)
    return ingestor.postings().select(*POSTING_SCHEMA.names, SALARY_MIDPOINT)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_files").select("file_id", "csv_text")
