"""Ingest incoming CSV files whose columns vary in naming, order or count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators.csv_records import (
    validate_records,
    get_file_statuses,
    good_records,
    get_rejected_records,
)
from wagewright.schema import POSTING_SCHEMA
from wagewright.sources.batches import BatchStore
from wagewright.sources.folders import join_path, stage
from wagewright.sources.landing import (
    LANDED_FILE_SCHEMA,
    empty_files,
    stream_landed_files,
)
from wagewright.sources.tables import create_dataframe
from wagewright.streaming.refresh import ProcessedStore
from wagewright.streaming.runner import MAX_BATCH_BYTES, for_each_batch
from wagewright.together import run_concurrently


class CsvIngestor:
    """Maps each file's columns to the posting schema by name, then cleans, enriches and stores its records.

    Unknown columns are ignored and missing ones are null. A file is rejected if it is empty, has colliding column
    names, or lacks a salary bound column. ``folder`` holds the ``postings``, the ``files`` status log and the
    ``quarantine``. Writes to each are idempotent per batch, so an interrupted run can be resumed safely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = join_path(folder, "checkpoint")
        self._postings = ProcessedStore(spark, folder)
        self._files = BatchStore(spark, join_path(folder, "files"))
        self._quarantine = BatchStore(spark, join_path(folder, "quarantine"))
        self._no_records = validate_records(
            create_dataframe(spark, [], LANDED_FILE_SCHEMA), by_name=True
        )

    def catch_up(
        self, landing_path: str, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> None:
        """Ingest all unprocessed files in ``landing_path``, then stop."""
        for_each_batch(
            stream_landed_files(self._spark, landing_path, max_batch_bytes),
            self._load,
            self._checkpoint,
        )

        # Spark sources skip zero-byte files, so record those from the directory listing.
        empty_files_df = stage(
            empty_files(self._spark, landing_path).join(
                self.files(), "file_name", "left_anti"
            ),
            "empty-files",
        )
        file_count, checksum = empty_files_df.selectExpr(
            "count(*)", "hex(bit_xor(xxhash64(file_name)))"
        ).first()
        if file_count:
            self._record(
                validate_records(empty_files_df, by_name=True), f"empty-{checksum}"
            )

    def postings(self) -> DataFrame:
        """Return the cleaned records from all loaded files, with their features."""
        return self._postings.read(POSTING_SCHEMA)

    def files(self) -> DataFrame:
        """Return each file's status ('loaded' or 'refused'), any ``problem``, and its unknown and missing columns."""
        return self._files.read(get_file_statuses(self._no_records).schema)

    def quarantined(self) -> DataFrame:
        """Return the rejected files and invalid records, each with its source file and ``problem``."""
        return self._quarantine.read(
            get_rejected_records(self._no_records).schema
        ).distinct()

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        validated_df = stage(validate_records(files_df, by_name=True), "csv-records")
        run_concurrently(
            self._spark,
            lambda: self._postings.add(
                good_records(validated_df).drop("file_id"), batch_id
            ),
            lambda: self._record(validated_df, batch_id),
        )

    def _record(self, validated_df: DataFrame, batch_id: int | str) -> None:
        self._quarantine.append(get_rejected_records(validated_df), batch_id)
        self._files.append(get_file_statuses(validated_df), batch_id)
