"""Daily data quality metrics for incoming postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.functions.dates import delivery_date
from wagewright.functions.defects import ROW_QUALITY_CHECKS, build_defect_flags
from wagewright.functions.identity import FINGERPRINT_COLUMN, fingerprint
from wagewright.operators.processing import COPY_COUNT, count_copies
from wagewright.schema import get_posting_columns
from wagewright.sources.folders import join_path
from wagewright.sources.versioned import VersionedTable
from wagewright.streaming.runner import for_each_batch
from wagewright.together import run_concurrently

METRICS = ("row_count", *ROW_QUALITY_CHECKS, "resent_rows")


def quality_metrics(feed: DataFrame, folder: str) -> DataFrame:
    """Update and return the stored defect counts per delivery date.

    Every occurrence of a posting after its first arrival counts as resent. Files may be read in any
    order, so a later batch can reveal an earlier arrival and must then correct another day's count. Spark's
    streaming aggregations do not support retractions, so each posting's first-seen date is tracked in a
    separate table. Both tables are read as of the previous batch, so a batch can be replayed safely.
    """
    spark = feed.sparkSession
    metrics_table = VersionedTable(
        spark, join_path(folder, "result"), ["delivery_date"], bucketed=False
    )
    first_seen_table = VersionedTable(
        spark, join_path(folder, "first_seen"), [FINGERPRINT_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = count_copies(batch_df).persist()
        try:
            first_arrivals_df = _get_first_arrival_updates(
                arrivals_df, first_seen_table, batch_id
            )
            deltas_df = _compute_metric_deltas(arrivals_df, first_arrivals_df)
            if batch_id:
                deltas_df = deltas_df.unionByName(metrics_table.read(batch_id - 1))
            totals_df = deltas_df.groupBy("delivery_date").agg(
                *[F.sum(name).alias(name) for name in METRICS]
            )
            run_concurrently(
                spark,
                lambda: first_seen_table.upsert(
                    first_arrivals_df.drop("former_day"), batch_id
                ),
                lambda: metrics_table.replace(totals_df, batch_id),
            )
        finally:
            arrivals_df.unpersist()

    fingerprint_col = fingerprint(feed, get_posting_columns(feed)).alias(
        FINGERPRINT_COLUMN
    )
    for_each_batch(
        feed.select(fingerprint_col, delivery_date(), *build_defect_flags(feed)),
        process_batch,
        join_path(folder, "checkpoint"),
    )
    if metrics_table.latest_version() < 0:
        return spark.createDataFrame(
            [],
            ", ".join(["delivery_date date", *(f"{name} bigint" for name in METRICS)]),
        )
    return metrics_table.read()


def _get_first_arrival_updates(
    arrivals_df: DataFrame, first_seen_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Return postings that are new, or whose ``first_day`` in this batch precedes the stored ``former_day``."""
    first_arrivals_df = arrivals_df.groupBy(FINGERPRINT_COLUMN).agg(
        F.min("delivery_date").alias("first_day")
    )
    if not batch_id:
        return first_arrivals_df.withColumn("former_day", F.lit(None).cast("date"))
    joined_df = first_seen_table.look_up(
        first_arrivals_df, F.col("first_day").alias("former_day"), batch_id - 1
    )
    return joined_df.filter("former_day IS NULL OR first_day < former_day")


def _compute_metric_deltas(
    arrivals_df: DataFrame, first_arrivals_df: DataFrame
) -> DataFrame:
    """Return deltas for the daily metrics: count every arrival as resent, then subtract one per first arrival."""
    counts_df = arrivals_df.selectExpr(
        "delivery_date",
        f"{COPY_COUNT} AS row_count",
        *[
            f"if({defect}, {COPY_COUNT}, 0) AS {defect}"
            for defect in ROW_QUALITY_CHECKS
        ],
        f"{COPY_COUNT} AS resent_rows",
    )
    corrections_df = first_arrivals_df.selectExpr(
        "stack(2, first_day, -1L, former_day, 1L) AS (delivery_date, resent_rows)"
    )
    return counts_df.unionByName(
        corrections_df.filter("delivery_date IS NOT NULL"), allowMissingColumns=True
    )
