"""Cleaning and enrichment of raw postings into the processed postings used by every report.

Deduplication compares whole rows, so a naive approach shuffles every description even for a two-column
report. ``select_processed_columns`` and ``distinct_rows`` compare fingerprints instead and shuffle only
the requested columns, about a tenth of the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.operators.cleaning import (
    clean_postings,
    filter_valid_salary,
    normalize_values,
)
from wagewright.operators.features import FEATURES, add_features
from wagewright.schema import quote

COPY_COUNT = "_copies"


def process_postings(raw_df: DataFrame) -> DataFrame:
    """Clean raw postings and add all features, keeping every column."""
    return add_features(clean_postings(raw_df))


def select_processed_columns(raw_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the same rows as ``process_postings(raw_df).select(*columns)`` without shuffling the other columns.

    Features must be requested by name. Expressions are evaluated on the cleaned values, before the shuffle.
    """
    # distinct() uses hash aggregation; deduplicating on the key alone with string columns would force a sort.
    return (
        select_fingerprinted_columns(raw_df, *columns)
        .distinct()
        .drop(FINGERPRINT_COLUMN)
    )


def select_fingerprinted_columns(
    raw_df: DataFrame, *columns: str | Column
) -> DataFrame:
    """Like ``select_processed_columns``, but keep duplicates and include the fingerprint that identifies them."""
    features = [
        column for column in columns if isinstance(column, str) and column in FEATURES
    ]
    return add_features(
        normalize_values(fingerprint_valid_salary_rows(raw_df)), features
    ).select(FINGERPRINT_COLUMN, *columns)


def process_with_duplicates(
    raw_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Process postings without deduplicating, for duplicate-insensitive aggregates such as max.

    This requires no shuffle and allows column pruning.
    """
    return add_features(normalize_values(filter_valid_salary(raw_df)), features)


def distinct_rows(
    df: DataFrame, *columns: str | Column, compare: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate ``df``, returning the fingerprint, ``columns`` and ``COPY_COUNT`` of each distinct row.

    Rows are compared on ``compare`` (by default every column) and on ``columns``.
    """
    projected_df = df.select(
        fingerprint(df, compare).alias(FINGERPRINT_COLUMN), *columns
    )
    return count_copies(projected_df)


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's number of occurrences in ``COPY_COUNT``."""
    return df.groupBy(*map(quote, df.columns)).agg(F.count("*").alias(COPY_COUNT))


def fingerprint_valid_salary_rows(raw_df: DataFrame) -> DataFrame:
    """Filter to rows with a valid salary and add a fingerprint of their raw values. Duplicates are kept."""
    return filter_valid_salary(raw_df).withColumn(
        FINGERPRINT_COLUMN, fingerprint(raw_df)
    )
