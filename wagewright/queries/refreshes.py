"""Incremental refreshes of stored postings from feed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import versions
from wagewright.operators.deliveries import split_by_arrival_period
from wagewright.operators.kpis import TOP_JOB_COLUMNS
from wagewright.plans.gated_load import ValidatedStore
from wagewright.plans.refresh import CategoryPayStore, PostingStore
from wagewright.queries.inputs import raw_feed, raw_postings
from wagewright.queries.sql_parts import (
    POSTING_COLUMNS_SQL,
    COUNT_AND_AVG_SALARY_SQL,
    HAS_SALARY_SQL,
    MIN_MAX_SALARY_SQL,
    CLEANED_COLUMNS_SQL,
)
from wagewright.schema import POSTING_KEY
from wagewright.sources.folders import new_work_folder

# Number of incremental batches the stored feed is split into.
NUM_REFRESHES = 2

_WITH_VALID_POSTINGS = f"""
WITH usable AS (
    SELECT {CLEANED_COLUMNS_SQL} FROM (SELECT * FROM posting_feed UNION ALL BY NAME SELECT * FROM job_postings)
    WHERE job_id IS NOT NULL AND {HAS_SALARY_SQL})"""


def upsert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the extract, upsert the feed, and return the latest version of each posting."""
    store = PostingStore(spark, new_work_folder(spark, "posting-store"))
    store.merge(raw_postings(spark, data_dir), "extract")
    for period_start, batch_df in split_by_arrival_period(
        raw_feed(spark, data_dir), NUM_REFRESHES
    ).items():
        store.merge(batch_df, period_start)
    return store.current().select(
        *POSTING_KEY, "record_id", "posting_updated", "agency", *TOP_JOB_COLUMNS
    )


UPSERT_REFRESH_SQL = f"""{_WITH_VALID_POSTINGS}
SELECT job_id, posting_type, record_id, posting_updated, agency, business_title, job_category,
       salary_range_from, salary_range_to, (salary_range_from + salary_range_to) / 2 AS salary_midpoint
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY job_id, posting_type
    ORDER BY posting_updated DESC NULLS LAST, arrived_at DESC NULLS LAST, record_id DESC,
             salary_range_to DESC, salary_range_from DESC, job_category DESC, agency DESC, business_title DESC) = 1"""


def refresh_category_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by category over the latest posting versions, loading the extract and then the feed."""
    store = CategoryPayStore(spark, new_work_folder(spark, "category-pay"))
    store.merge(raw_postings(spark, data_dir))
    for batch_df in split_by_arrival_period(
        raw_feed(spark, data_dir), NUM_REFRESHES
    ).values():
        store.merge(batch_df)
    return store.current()


REFRESH_CATEGORY_KPI_SQL = f"SELECT job_category, {COUNT_AND_AVG_SALARY_SQL}, {MIN_MAX_SALARY_SQL} FROM ({UPSERT_REFRESH_SQL}) GROUP BY 1"


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, stale and updated rows in each daily batch."""
    return versions.refresh_change_report(
        raw_postings(spark, data_dir), raw_feed(spark, data_dir)
    )


REFRESH_CHANGE_REPORT_SQL = f"""{_WITH_VALID_POSTINGS},
outcomes AS (
    SELECT record_id,
           CASE WHEN count(*) OVER earlier = 0 THEN 'inserted'
                WHEN max(posting_updated) OVER earlier > coalesce(posting_updated, '-infinity'::DATE) THEN 'stale'
                ELSE 'updated' END AS outcome
    FROM usable
    WINDOW earlier AS (PARTITION BY job_id, posting_type ORDER BY arrived_at NULLS FIRST, record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT arrived_at::DATE AS delivery_date, count(*) AS row_count, count(*) FILTER (outcome IS NULL) AS rejected,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'stale') AS stale,
       count(*) FILTER (outcome = 'updated') AS updated
FROM posting_feed LEFT JOIN outcomes USING (record_id) GROUP BY 1"""


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the feed, and return each daily batch's validation result and published row count."""
    store = ValidatedStore(spark, new_work_folder(spark, "gated-store"))
    store.load(raw_feed(spark, data_dir))
    return store.verdicts()


QUALITY_GATED_LOAD_SQL = f"""
WITH dated AS (SELECT *, arrived_at::DATE AS delivery_date FROM posting_feed),
verdicts AS (
    SELECT delivery_date, count(*) AS row_count, count(*) FILTER (NOT {HAS_SALARY_SQL}) AS invalid_rows,
           2 * invalid_rows <= row_count AS accepted
    FROM dated GROUP BY 1),
published AS (
    SELECT min(delivery_date) AS first_day FROM dated JOIN verdicts USING (delivery_date)
    WHERE accepted AND {HAS_SALARY_SQL} GROUP BY {POSTING_COLUMNS_SQL})
SELECT *, (SELECT count(*) FROM published WHERE first_day = delivery_date) AS published_rows FROM verdicts"""
