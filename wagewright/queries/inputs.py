"""Helpers that read query input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wagewright.operators.cleaning import standardize_names
from wagewright.operators.processing import select_processed_columns
from wagewright.sources.tables import read_table


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job board extract, standardizing column names and leaving values unchanged."""
    return standardize_names(read_table(spark, data_dir, "job_postings"))


def processed(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """Return the given columns of the cleaned and enriched extract."""
    return select_processed_columns(raw_postings(spark, data_dir), *columns)


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed of postings received after the extract, with ``record_id`` and ``arrived_at``."""
    return standardize_names(read_table(spark, data_dir, "posting_feed"))
