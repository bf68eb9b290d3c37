"""Scheduled refreshes that upsert deliveries into a store holding each posting's current version."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewright.operators.features import add_features
from wagewright.operators.versions import (
    PRECEDENCE_COLUMNS,
    get_latest_versions,
    precedence_key,
    get_valid_versions,
)
from wagewright.schema import POSTING_KEY, SALARY_FROM, SALARY_TO
from wagewright.sources.bucketed import one_bucket_per_task
from wagewright.sources.exports import write_parquet
from wagewright.sources.folders import join_path
from wagewright.sources.versioned import VersionedTable
from wagewright.together import run_concurrently


class PostingStore:
    """Stores the current version of every posting, with all its columns and features.

    Merge the initial extract first, then each delivery as it arrives. A refresh scans the store's keys and dates,
    shuffles only the delivery, once, and writes only changed rows. Merges are idempotent and order-independent.
    An interrupted refresh leaves the last committed version readable and is safe to rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._postings = VersionedTable(
            spark, join_path(folder, "postings"), POSTING_KEY
        )
        self._quarantine = join_path(folder, "quarantine")

    def merge(self, raw_df: DataFrame, refresh_id: str) -> None:
        """Upsert postings, inserting new ones and replacing older versions.

        Rows without a ``job_id`` are quarantined in a partition named after ``refresh_id``; reuse the ID for a rerun.
        """
        if not re.fullmatch(r"[\w-]+", refresh_id):
            raise ValueError(
                f"A refresh is named with letters, digits, '_' and '-', not {refresh_id!r}"
            )
        changes_df = add_features(
            filter_newer_versions(get_valid_versions(raw_df), self._postings).drop(
                "replaced"
            )
        )
        missing_id_df = raw_df.filter(F.col("job_id").isNull())
        with one_bucket_per_task(raw_df.sparkSession):
            run_concurrently(
                self._spark,
                lambda: write_parquet(
                    missing_id_df, join_path(self._quarantine, f"refresh={refresh_id}")
                ),
                lambda: self._postings.upsert(changes_df),
            )

    def current(self) -> DataFrame:
        """Return the current version of each posting."""
        return self._postings.read()

    def quarantined(self) -> DataFrame:
        """Return the raw rows without a ``job_id``, with the refresh ID in the ``refresh`` column."""
        return self._spark.read.option("mergeSchema", True).parquet(self._quarantine)


class CategoryPayStore:
    """Incrementally maintains pay aggregates per job category over the current versions of all postings.

    A replaced version cannot be retracted exactly from a sum, minimum or maximum, but it can from a count. The
    store therefore keeps a count of postings per category and salary amount. A refresh updates the counts for
    the changed postings and derives the KPI from them, so replaced versions are fully retracted and a repeated
    refresh never double-counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._postings = VersionedTable(
            spark, join_path(folder, "posting_pay"), POSTING_KEY
        )
        self._counts = VersionedTable(
            spark, join_path(folder, "pay_counts"), ["job_category", "amount"]
        )
        self._kpi = VersionedTable(
            spark, join_path(folder, "category_pay"), ["job_category"], bucketed=False
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Merge the initial extract or a delivery, and write the updated KPI table."""
        changes_df = filter_newer_versions(
            get_valid_versions(raw_df).select(*POSTING_KEY, *PRECEDENCE_COLUMNS),
            self._postings,
        )
        with one_bucket_per_task(raw_df.sparkSession):
            self._postings.upsert(changes_df)
        # Multiple versions are pending only after an interrupted refresh.
        for version in range(
            self._counts.latest_version() + 1, self._postings.latest_version() + 1
        ):
            self._counts.upsert(self._counts_after(version), version)
        by_category = (
            self._counts.read()
            .filter("as_lower + as_upper > 0")
            .groupBy("job_category")
        )
        agg_exprs = [
            "sum(as_lower) AS job_count",
            "sum(amount * (as_lower + as_upper)) / sum(as_lower + as_upper) AS avg_salary",
            "min(amount) FILTER (WHERE as_lower > 0) AS min_salary",
            "max(amount) FILTER (WHERE as_upper > 0) AS max_salary",
        ]
        self._kpi.replace(by_category.agg(*map(F.expr, agg_exprs)))

    def current(self) -> DataFrame:
        """Return the KPI table as of the last completed refresh."""
        return self._kpi.read()

    def _counts_after(self, version: int) -> DataFrame:
        """Return the updated lower- and upper-bound counts for each amount affected by ``version`` of the postings."""
        stack_args = ", ".join(
            f"{prefix}job_category, double({prefix}{bound}), {sign * (bound == SALARY_FROM)}, {sign * (bound == SALARY_TO)}"
            for prefix, sign in (("", 1), ("replaced.", -1))
            for bound in (SALARY_FROM, SALARY_TO)
        )
        deltas_df = (
            self._postings.written_as(version)
            .selectExpr(
                f"stack(4, {stack_args}) AS (job_category, amount, as_lower, as_upper)"
            )
            .filter("amount IS NOT NULL")
            .groupBy("job_category", "amount")
            .agg(
                F.sum("as_lower").alias("as_lower"), F.sum("as_upper").alias("as_upper")
            )
        )
        if version == 0:
            return deltas_df
        joined_df = self._counts.look_up(
            deltas_df, F.struct("as_lower", "as_upper").alias("before")
        )
        total_exprs = [
            f"{name} + coalesce(before.{name}, 0) AS {name}"
            for name in ("as_lower", "as_upper")
        ]
        return joined_df.selectExpr("job_category", "amount", *total_exprs)


def filter_newer_versions(incoming_df: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the incoming versions that are new or supersede the stored one, whose precedence key is added as ``replaced``.

    Rows are ranked by the table's own key column and retain it, so ranking, lookup and write share one shuffle.
    """
    latest_df = get_latest_versions(table.keyed(incoming_df), [table.KEY])
    if table.latest_version() < 0:
        return latest_df.withColumn("replaced", F.when(F.lit(False), precedence_key()))
    candidates_df = table.look_up(latest_df, precedence_key().alias("replaced"))
    return candidates_df.filter(
        F.col("replaced").isNull() | (precedence_key() > F.col("replaced"))
    )
