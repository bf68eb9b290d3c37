"""Incrementally clean, enrich and store incoming postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagewright.functions.identity import FINGERPRINT_COLUMN
from wagewright.operators.cleaning import standardize_names, normalize_values
from wagewright.operators.features import add_features
from wagewright.operators.processing import fingerprint_valid_salary_rows
from wagewright.sources.batches import BatchStore
from wagewright.sources.folders import join_path
from wagewright.sources.tables import create_dataframe
from wagewright.sources.versioned import VersionedTable
from wagewright.streaming.runner import for_each_batch, drop_arrival_columns


class ProcessedStore:
    """Stores processed postings under ``<folder>/postings``, appending only previously unseen raw rows.

    Each batch is deduplicated map-side before the shuffle, so a heavily duplicated posting causes no skew. Duplicates
    from earlier batches, however old, are detected by stored fingerprints, which are bucketed and never reshuffled.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._postings = BatchStore(spark, join_path(folder, "postings"))
        self._seen = VersionedTable(
            spark, join_path(folder, "seen"), [FINGERPRINT_COLUMN]
        )

    def add(self, raw_df: DataFrame, batch: int) -> None:
        """Process and append one batch. Replaying the latest batch after a failure at any point is idempotent."""
        new_df = self._seen.absent(
            fingerprint_valid_salary_rows(raw_df).distinct(), batch - 1
        )
        appended_df = self._postings.append(
            add_features(normalize_values(new_df)), batch
        )
        self._seen.upsert(appended_df.select(FINGERPRINT_COLUMN), batch)

    def read(self, raw_schema: StructType) -> DataFrame:
        """Return the stored rows with the columns of ``raw_schema`` plus the derived features."""
        return self._postings.read(
            add_features(create_dataframe(self._spark, [], raw_schema)).schema
        )


def incremental_refresh(feed: DataFrame, folder: str) -> DataFrame:
    """Process new postings, append them to a store with standardized column names, and return all stored rows.

    Duplicates are dropped no matter how late they arrive, at the cost of one stored fingerprint per distinct posting.
    For bounded state, see ``wagewright.streaming.late_rows``.
    """
    raw_df = drop_arrival_columns(standardize_names(feed))
    store = ProcessedStore(feed.sparkSession, folder)
    for_each_batch(raw_df, store.add, join_path(folder, "checkpoint"))
    return store.read(raw_df.schema)
