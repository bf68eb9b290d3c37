"""Streaming queries that process all available data in the feed table and return the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.queries.kpis import SELECT_CATEGORY_PAY, SELECT_TOP_JOBS
from wagewright.queries.skills import SELECT_SALARY_BY_SKILL
from wagewright.queries.sql_parts import (
    POSTING_COLUMNS_SQL,
    COUNT_AND_AVG_SALARY_SQL,
    DEFECT_PREDICATES,
    PARSE_ISO_DATE_SQL,
    WITH_PROCESSED_FEED,
)
from wagewright.sources.folders import new_work_folder
from wagewright.sources.tables import get_table_path
from wagewright.streaming import kpis, quality, refresh
from wagewright.streaming.late_rows import BoundedDeduplicator
from wagewright.streaming.runner import read_feed


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, enrich and store postings as they arrive."""
    return refresh.incremental_refresh(
        _read_posting_feed(spark, data_dir),
        new_work_folder(spark, "incremental-refresh"),
    )


INCREMENTAL_REFRESH_SQL = f"{WITH_PROCESSED_FEED} SELECT * FROM processed"


def stream_salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the posting count and salary distribution per category."""
    return kpis.salary_by_category(
        _read_posting_feed(spark, data_dir),
        new_work_folder(spark, "stream-category-pay"),
    )


STREAM_SALARY_BY_CATEGORY_SQL = WITH_PROCESSED_FEED + SELECT_CATEGORY_PAY


def stream_top_job_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the highest-paid posting per agency."""
    return kpis.top_job_per_agency(
        _read_posting_feed(spark, data_dir), new_work_folder(spark, "stream-top-jobs")
    )


STREAM_TOP_JOB_PER_AGENCY_SQL = WITH_PROCESSED_FEED + SELECT_TOP_JOBS


def stream_salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update demand and salary metrics per skill."""
    return kpis.salary_by_skill(
        _read_posting_feed(spark, data_dir), new_work_folder(spark, "stream-skill-pay")
    )


STREAM_SALARY_BY_SKILL_SQL = WITH_PROCESSED_FEED + SELECT_SALARY_BY_SKILL


def stream_weekly_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting count and average salary by agency and posting week, updating past weeks with late data."""
    return kpis.weekly_hiring(
        _read_posting_feed(spark, data_dir),
        new_work_folder(spark, "stream-weekly-hiring"),
    )


STREAM_WEEKLY_HIRING_SQL = f"""{WITH_PROCESSED_FEED}
SELECT date_trunc('week', {PARSE_ISO_DATE_SQL})::DATE AS week_start, agency, {COUNT_AND_AVG_SALARY_SQL}
FROM processed WHERE posting_year IS NOT NULL GROUP BY 1, 2"""


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of missing salaries, zero salaries, untrimmed strings and duplicate rows."""
    return quality.quality_metrics(
        _read_posting_feed(spark, data_dir), new_work_folder(spark, "stream-quality")
    )


_DEFECT_COUNTS_SQL = ", ".join(
    f"count(*) FILTER ({predicate}) AS {name}"
    for name, predicate in DEFECT_PREDICATES.items()
)
STREAM_QUALITY_METRICS_SQL = f"""
SELECT arrived_at::DATE AS delivery_date, count(*) AS row_count, {_DEFECT_COUNTS_SQL},
       count(*) FILTER (sending > 1) AS resent_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {POSTING_COLUMNS_SQL} ORDER BY arrived_at, record_id) AS sending FROM posting_feed)
GROUP BY 1"""


def stream_dedup_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings within the allowed lateness, keeping state only for those that could still be resent."""
    deduplicator = BoundedDeduplicator(spark, new_work_folder(spark, "stream-dedup"))
    deduplicator.catch_up(_read_posting_feed(spark, data_dir))
    return deduplicator.kept()


STREAM_DEDUP_WITH_LATE_ROWS_SQL = f"""
SELECT DISTINCT {POSTING_COLUMNS_SQL} FROM posting_feed WHERE arrived_at::DATE - process_date <= 14"""


def _read_posting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, get_table_path(data_dir, "posting_feed"))
