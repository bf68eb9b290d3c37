"""Hiring and salary trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import trends
from wagewright.operators.processing import select_processed_columns
from wagewright.queries.inputs import processed, raw_postings
from wagewright.queries.sql_parts import (
    COUNT_AND_AVG_SALARY_SQL,
    PARSE_ISO_DATE_SQL,
    PARSE_US_DATE_SQL,
    WITH_PROCESSED,
)
from wagewright.schema import SALARY_MIDPOINT


def salary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in average salary for the last two years."""
    return trends.salary_growth(
        processed(spark, data_dir, "posting_year", SALARY_MIDPOINT)
    )


SALARY_GROWTH_SQL = f"""{WITH_PROCESSED},
yearly AS (SELECT posting_year, {COUNT_AND_AVG_SALARY_SQL} FROM processed GROUP BY 1)
SELECT this.*, 100 * (this.avg_salary / nullif(earlier.avg_salary, 0) - 1) AS growth_pct
FROM yearly this LEFT JOIN yearly earlier ON earlier.posting_year = this.posting_year - 1
WHERE this.posting_year IN (2023, 2024) ORDER BY 1"""


def recent_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by posting count over the last two years, with their average salary."""
    return trends.recent_hiring(
        processed(spark, data_dir, "posting_year", "agency", SALARY_MIDPOINT)
    )


RECENT_HIRING_SQL = f"""{WITH_PROCESSED}
SELECT agency, {COUNT_AND_AVG_SALARY_SQL} FROM processed WHERE posting_year IN (2023, 2024) GROUP BY 1 ORDER BY 2 DESC, 1"""


def monthly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly posting count and average salary, with a 12-month rolling average and year-over-year growth."""
    raw_df = raw_postings(spark, data_dir)
    return trends.monthly_salary_trend(
        select_processed_columns(raw_df, trends.listed_on(raw_df), SALARY_MIDPOINT)
    )


MONTHLY_SALARY_TREND_SQL = f"""{WITH_PROCESSED},
monthly AS (
    SELECT date_trunc('month', coalesce({PARSE_ISO_DATE_SQL}, {PARSE_US_DATE_SQL})) AS start, {COUNT_AND_AVG_SALARY_SQL},
           sum(salary_midpoint) AS pay
    FROM processed GROUP BY 1)
SELECT year(this.start)::INT AS posting_year, month(this.start)::INT AS posting_month,
       this.job_count, this.avg_salary,
       (SELECT sum(pay) / sum(job_count) FROM monthly
        WHERE date_diff('month', monthly.start, this.start) BETWEEN 0 AND 11) AS rolling_avg_salary,
       100 * (this.avg_salary / nullif(earlier.avg_salary, 0) - 1) AS growth_pct
FROM monthly this LEFT JOIN monthly earlier ON date_diff('month', earlier.start, this.start) = 12
WHERE this.start IS NOT NULL"""


def category_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job category's share of postings per year, alongside its share in the previous year."""
    return trends.category_share_trend(
        processed(spark, data_dir, "posting_year", "job_category")
    )


CATEGORY_SHARE_TREND_SQL = f"""{WITH_PROCESSED},
shares AS (
    SELECT posting_year, job_category, count(*) AS job_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY posting_year) AS share_pct
    FROM processed WHERE posting_year IS NOT NULL GROUP BY 1, 2)
SELECT this.*,
       CASE WHEN this.posting_year - 1 IN (SELECT posting_year FROM shares) THEN coalesce(earlier.share_pct, 0) END
           AS previous_share_pct
FROM shares this LEFT JOIN shares earlier
    ON earlier.posting_year = this.posting_year - 1 AND earlier.job_category = this.job_category"""


def salary_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's salary per category from its linear trend."""
    return trends.salary_trend_forecast(
        processed(spark, data_dir, "posting_year", "job_category", SALARY_MIDPOINT)
    )


SALARY_TREND_FORECAST_SQL = f"""{WITH_PROCESSED}
SELECT job_category, count(*) AS job_count,
       CASE WHEN count(DISTINCT posting_year) > 1 THEN regr_slope(salary_midpoint, posting_year - 2025) END
           AS yearly_change,
       avg(salary_midpoint) + yearly_change * avg(2025 - posting_year) AS forecast_salary
FROM processed WHERE posting_year <= 2024 GROUP BY 1"""
