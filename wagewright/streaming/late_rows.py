"""Deduplicate an unbounded stream of postings using bounded state."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.schema import FEED_SCHEMA, POSTING_SCHEMA
from wagewright.sources.batches import BatchStore
from wagewright.sources.folders import join_path, read_small_file, write_small_file
from wagewright.sources.versioned import VersionedTable
from wagewright.streaming.runner import for_each_batch, drop_arrival_columns
from wagewright.together import run_concurrently

MAX_DELAY_DAYS = 14

_DEDUP_STATE_COLUMNS = (FINGERPRINT_COLUMN, "process_date")


class BoundedDeduplicator:
    """Deduplicates on-time postings and routes late rows, including duplicates, to a separate store.

    A row is late if it has no ``process_date``, or arrives more than ``max_delay_days`` calendar days after
    it. All duplicates of a posting share that deadline, so its state is evicted once arrival times pass it.
    The watermark is driven by arrival time, so a mistyped future ``process_date`` cannot advance it.

    Files may be read out of arrival order. An on-time row that is read after its date was evicted from state is
    checked against the stored output for that period instead. Out-of-order input is slower but never loses rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_days: int = MAX_DELAY_DAYS
    ):
        self._spark = spark
        self._folder = folder
        self._max_delay_days = max_delay_days
        self._kept = BatchStore(spark, join_path(folder, "kept"))
        self._late = BatchStore(spark, join_path(folder, "late"))
        self._memory = VersionedTable(
            spark, join_path(folder, "remembered"), [FINGERPRINT_COLUMN]
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all new files in the streaming ``feed``."""
        for_each_batch(feed, self._handle_batch, join_path(self._folder, "checkpoint"))

    def kept(self, schema: StructType = POSTING_SCHEMA) -> DataFrame:
        """Return the deduplicated on-time postings with their values unchanged."""
        return self._kept.read(schema)

    def late(self, schema: StructType = FEED_SCHEMA) -> DataFrame:
        """Return the late rows with their arrival metadata."""
        return self._late.read(schema)

    def remembered(self) -> DataFrame:
        """Return the state: the fingerprint and ``process_date`` of postings that may still get on-time duplicates."""
        return self._memory.read()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = (
            F.datediff("arrived_at", "process_date") <= self._max_delay_days
        ).eqNullSafe(True)
        watermark = self._horizon_after(batch_id - 1)
        deduplicated_df, _, (max_arrival_date,) = run_concurrently(
            self._spark,
            lambda: self._kept.append(
                self._unseen(
                    drop_arrival_columns(batch_df.filter(is_on_time)),
                    watermark,
                    batch_id,
                ),
                batch_id,
            ),
            lambda: self._late.append(batch_df.filter(~is_on_time), batch_id),
            batch_df.selectExpr("max(date(arrived_at))").first,
        )
        if max_arrival_date:
            watermark = max(
                watermark, max_arrival_date - timedelta(self._max_delay_days)
            )
        state_df = deduplicated_df.select(*_DEDUP_STATE_COLUMNS)
        if batch_id:
            state_df = state_df.unionByName(self._memory.read(batch_id - 1))
        self._memory.replace(
            state_df.filter(f"process_date >= DATE '{watermark}'"), batch_id
        )
        write_small_file(
            self._spark, self._horizon_file(batch_id), watermark.isoformat().encode()
        )

    def _unseen(
        self, postings_df: DataFrame, watermark: date, batch_id: int
    ) -> DataFrame:
        """Return distinct postings not written by an earlier batch. Duplicates are dropped before the shuffle."""
        new_df = self._memory.absent(
            postings_df.distinct().withColumn(
                FINGERPRINT_COLUMN, fingerprint(postings_df)
            ),
            batch_id - 1,
        )
        is_before_watermark = f"process_date < DATE '{watermark}'"
        min_expired_date = (
            batch_id
            and postings_df.filter(is_before_watermark)
            .selectExpr("min(process_date)")
            .first()[0]
        )
        if not min_expired_date:
            return new_df
        evicted_df = self._kept.read(
            new_df.select(*_DEDUP_STATE_COLUMNS).schema
        ).filter(is_before_watermark)
        return new_df.join(
            evicted_df.filter(f"process_date >= DATE '{min_expired_date}'"),
            FINGERPRINT_COLUMN,
            "left_anti",
        )

    def _horizon_after(self, batch_id: int) -> date:
        """Return the watermark after ``batch_id``: the earliest ``process_date`` still retained in state."""
        if batch_id < 0:
            return date.min
        return date.fromisoformat(
            read_small_file(self._spark, self._horizon_file(batch_id)).decode()
        )

    def _horizon_file(self, batch_id: int) -> str:
        return join_path(self._folder, "horizons", str(batch_id))
