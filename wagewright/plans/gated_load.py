"""Incremental load of daily deliveries with a quality gate that publishes valid ones and quarantines the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagewright.functions.dates import delivery_date
from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.operators.cleaning import filter_valid_salary, normalize_values
from wagewright.operators.deliveries import MAX_INVALID_PCT, validate_deliveries
from wagewright.operators.features import add_features
from wagewright.schema import get_posting_columns, quote
from wagewright.sources.bucketed import (
    get_default_num_buckets,
    read_bucketed,
    write_bucketed,
)
from wagewright.sources.exports import read_parquet, write_parquet
from wagewright.sources.folders import (
    checkpoint,
    list_committed_subfolders,
    join_path,
    read_small_file,
    write_small_file,
)
from wagewright.together import run_concurrently

_VERDICT = ("delivery_date", "row_count", "invalid_rows", "accepted", "published_rows")
# Every output row records its delivery date and the load that validated it. Only the latest load per date applies.
_JUDGEMENT = ["delivery_date", "load"]


class ValidatedStore:
    """An append-only store of processed postings, with a quarantine and a log of validation results per delivery.

    Each load writes a numbered subfolder under ``received`` (new raw rows), ``published``, ``fingerprints``,
    ``quarantine`` and finally ``verdicts``. Writing the verdicts commits the load. An interrupted load is
    retried under the same number, so nothing is published twice.

    Late-arriving rows cause their whole day to be reprocessed, along with all later days, because a row's first
    occurrence may have changed. The new outputs supersede the old, so the store always matches a single load of
    all rows received.

    Validation results are safe to broadcast because they have one row per calendar day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_invalid_pct: float = MAX_INVALID_PCT
    ):
        self._spark = spark
        self._folder = folder
        self._max_invalid_pct = max_invalid_pct

    def load(self, feed: DataFrame, through: date | None = None) -> None:
        """Validate the deliveries with new rows in ``feed``, up to ``through``, then publish or quarantine each.

        ``feed`` may be the full feed or any subset of it. Rows are identified by ``record_id``.
        """
        load_id = len(self._loads())
        batch_df = feed.select("*", delivery_date())
        batch_df = self._unreceived(
            batch_df.filter(F.col("delivery_date") <= through) if through else batch_df
        )
        if load_id and batch_df.isEmpty():
            return
        batch_df = self._store(batch_df, "received", load_id)
        needs_reprocessing = F.col("delivery_date") >= (
            batch_df.selectExpr("min(delivery_date)").first()[0] if load_id else None
        )
        if load_id:
            batch_df = batch_df.unionByName(
                self._read("received").filter(needs_reprocessing)
            )

        validation_df = checkpoint(
            validate_deliveries(batch_df, self._max_invalid_pct).withColumn(
                "load", F.lit(load_id)
            )
        )
        flagged_df = batch_df.join(F.broadcast(validation_df), "delivery_date")
        new_df = _deduplicate_by_first_delivery(
            filter_valid_salary(flagged_df.filter("accepted")),
            get_posting_columns(feed),
        )
        if load_id:
            new_df = new_df.join(
                self._fingerprints(new_df).filter(~needs_reprocessing),
                FINGERPRINT_COLUMN,
                "left_anti",
            )
        reason = F.format_string(
            "%d of %d rows have no positive salary bound", "invalid_rows", "row_count"
        )
        rejected_df = flagged_df.filter("NOT accepted").select(
            *map(quote, batch_df.columns), "load", reason.alias("reason")
        )

        published_df, _ = run_concurrently(
            self._spark,
            lambda: self._store(
                add_features(normalize_values(new_df)), "published", load_id
            ),
            lambda: self._store(rejected_df, "quarantine", load_id),
        )
        fingerprints_df = published_df.select(FINGERPRINT_COLUMN, *_JUDGEMENT)
        write_bucketed(
            fingerprints_df,
            self._path("fingerprints", load_id),
            FINGERPRINT_COLUMN,
            self._buckets(),
        )
        self._store(
            _with_published_row_counts(validation_df, published_df), "verdicts", load_id
        )

    def verdicts(self) -> DataFrame:
        """Return one row per delivery with its total, invalid and published row counts and whether it was accepted."""
        return self._ledger().select(*_VERDICT)

    def published(self) -> DataFrame:
        """Return the processed postings, each with its earliest accepted ``delivery_date``."""
        return self._in_force(self._read("published")).drop(FINGERPRINT_COLUMN)

    def quarantined(self) -> DataFrame:
        """Return all raw rows of rejected deliveries, with the rejection ``reason``."""
        return self._in_force(self._read("quarantine"))

    def _unreceived(self, df: DataFrame) -> DataFrame:
        """Return the rows not yet ingested. Days whose row count and checksum are unchanged skip the anti join."""
        if not self._loads():
            return df
        changed_days_df = validate_deliveries(df).join(
            self._ledger(), ["delivery_date", "row_count", "checksum"], "left_anti"
        )
        is_changed_day = F.col("delivery_date").isin(
            [row.delivery_date for row in changed_days_df.collect()]
        )
        return df.filter(is_changed_day).join(
            self._read("received").filter(is_changed_day), "record_id", "left_anti"
        )

    def _fingerprints(self, template_df: DataFrame) -> DataFrame:
        """Read the fingerprints of all published rows. They are bucketed, so a join shuffles only the other side."""
        schema = template_df.select(FINGERPRINT_COLUMN, *_JUDGEMENT).schema
        folder = join_path(self._folder, "fingerprints")
        return self._in_force(
            read_bucketed(
                self._spark,
                folder,
                self._loads(),
                schema,
                FINGERPRINT_COLUMN,
                self._buckets(),
            )
        )

    def _buckets(self) -> int:
        """Return the number of buckets, which is set and persisted by the first load."""
        metadata_path = join_path(self._folder, "buckets")
        if not self._loads():
            write_small_file(
                self._spark,
                metadata_path,
                str(get_default_num_buckets(self._spark)).encode(),
            )
        return int(read_small_file(self._spark, metadata_path))

    def _ledger(self) -> DataFrame:
        latest_load = F.max("load").over(Window.partitionBy("delivery_date"))
        return (
            self._read("verdicts")
            .withColumn("latest", latest_load)
            .filter("load = latest")
        )

    def _in_force(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self._ledger().select(*_JUDGEMENT)), _JUDGEMENT, "left_semi"
        ).drop("load")

    def _loads(self) -> list[str]:
        return list_committed_subfolders(
            self._spark, join_path(self._folder, "verdicts")
        )

    def _store(self, df: DataFrame, output: str, load_id: int) -> DataFrame:
        write_parquet(df, self._path(output, load_id))
        return read_parquet(self._spark, self._path(output, load_id), df.schema)

    def _read(self, output: str) -> DataFrame:
        load_ids = range(len(self._loads()))
        if not load_ids:
            raise FileNotFoundError(f"No complete load in {self._folder}")
        return self._spark.read.parquet(
            *[self._path(output, load_id) for load_id in load_ids]
        )

    def _path(self, output: str, load_id: int) -> str:
        return join_path(self._folder, output, f"load-{load_id:08d}")


def _deduplicate_by_first_delivery(df: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate on ``columns``, keeping the earliest delivery date, and add each row's fingerprint."""
    deduplicated_df = df.groupBy(*map(quote, columns), "load").agg(
        F.min("delivery_date").alias("delivery_date")
    )
    return deduplicated_df.withColumn(FINGERPRINT_COLUMN, fingerprint(df, columns))


def _with_published_row_counts(
    validation_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    counts_df = published_df.groupBy("delivery_date").agg(
        F.count("*").alias("published_rows")
    )
    return validation_df.join(F.broadcast(counts_df), "delivery_date", "left").fillna(
        {"published_rows": 0}
    )
