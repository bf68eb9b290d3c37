"""Select the latest version of each posting and classify the upsert outcome of each incoming row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagewright.functions.dates import delivery_date
from wagewright.operators.cleaning import filter_valid_salary, normalize_values
from wagewright.operators.running import MAX_GROUP_ROWS, running_max, slices_needed
from wagewright.schema import (
    ARRIVAL_SCHEMA,
    POSTING_KEY,
    SALARY_FROM,
    SALARY_TO,
    find_column,
)

# Versions are compared on these columns in order, and the greater value is newer. Nulls sort lowest, so
# an extract row, which has no arrival metadata, is superseded by a feed row with the same date.
PRECEDENCE_COLUMNS = (
    "posting_updated",
    "arrived_at",
    "record_id",
    SALARY_TO,
    SALARY_FROM,
    "job_category",
)

OUTCOMES = ("inserted", "stale", "updated")


def get_valid_versions(raw_df: DataFrame) -> DataFrame:
    """Return normalized rows with a ``job_id`` and a valid salary. Missing arrival columns are added as nulls."""
    missing_fields = [
        field for field in ARRIVAL_SCHEMA if not find_column(raw_df, field.name)
    ]
    with_arrival_df = raw_df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    return normalize_values(
        filter_valid_salary(with_arrival_df.filter(F.col("job_id").isNotNull()))
    )


def get_latest_versions(
    versions_df: DataFrame, key: Sequence[str] = POSTING_KEY
) -> DataFrame:
    """Return the latest version of each posting. Each task shuffles only its own latest row per key."""
    # Any of the tied versions is acceptable; these columns only make the choice deterministic.
    tie_breakers = [
        F.desc(name)
        for name in ("agency", "business_title")
        if find_column(versions_df, name)
    ]
    latest_first_window = Window.partitionBy(*key).orderBy(
        *map(F.desc, PRECEDENCE_COLUMNS), *tie_breakers
    )
    return (
        versions_df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def precedence_key() -> Column:
    """Return a struct sort key that is greater for the newer of two versions."""
    return F.struct(*PRECEDENCE_COLUMNS)


def refresh_change_report(
    extract_df: DataFrame, feed_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Count the rejected, inserted, stale and updated rows per delivery.

    Feed rows are classified in arrival order, after all of ``extract_df``. A row is stale if an earlier row
    with the same key has a later ``posting_updated``. Redelivering the stored version counts as an update.
    """
    # Undated versions get a sentinel below every real date, so that null only means 'no earlier row'.
    version_day = F.expr(
        "coalesce(bigint(unix_date(posting_updated)), -9999999999) AS version_day"
    )
    incoming_df = get_valid_versions(feed_df).select(
        *POSTING_KEY, *ARRIVAL_SCHEMA.names, version_day
    )
    existing_df = (
        get_valid_versions(extract_df)
        .groupBy(*POSTING_KEY)
        .agg(F.max(version_day).alias("version_day"))
    )
    matched_df = existing_df.join(
        incoming_df.select(*POSTING_KEY).distinct(), list(POSTING_KEY)
    )
    history_df = incoming_df.unionByName(matched_df, allowMissingColumns=True)

    # The extract adds at most one row per posting, so only the feed can cause skew.
    slices = slices_needed(incoming_df, POSTING_KEY, max_group_rows)
    running_max_df = running_max(
        history_df,
        POSTING_KEY,
        ["arrived_at", "record_id"],
        F.col("version_day"),
        slices,
    )
    outcome = F.expr(
        "CASE WHEN max_before IS NULL THEN 'inserted' WHEN max_before > version_day THEN 'stale' END"
    )
    outcomes_df = running_max_df.select(
        delivery_date(), F.coalesce(outcome, F.lit("updated")).alias("outcome")
    )
    received_df = feed_df.select(delivery_date(), F.lit("received").alias("outcome"))
    counts_df = (
        received_df.unionByName(outcomes_df)
        .filter(F.col("delivery_date").isNotNull())
        .groupBy("delivery_date")
        .agg(
            *[
                F.expr(f"count_if(outcome = '{name}') AS {name}")
                for name in ("received", *OUTCOMES)
            ]
        )
    )
    rejected_sql = f"received - {' - '.join(OUTCOMES)} AS rejected"
    return counts_df.selectExpr(
        "delivery_date", "received AS row_count", rejected_sql, *OUTCOMES
    )
