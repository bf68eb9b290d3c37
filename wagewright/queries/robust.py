"""Robust salary statistics and outlier detection per job category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import clipping, robust
from wagewright.queries.inputs import processed
from wagewright.queries.sql_parts import WITH_PROCESSED
from wagewright.schema import SALARY_MIDPOINT
from wagewright.sources.folders import stage

_WITH_SALARY_RANKS = f"""{WITH_PROCESSED},
positioned AS (
    SELECT job_category, salary_midpoint, count(*) OVER (PARTITION BY job_category) AS n,
           row_number() OVER (PARTITION BY job_category ORDER BY salary_midpoint) AS place
    FROM processed)"""


def median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median salary per category."""
    return robust.median_salary(
        processed(spark, data_dir, "job_category", SALARY_MIDPOINT)
    )


MEDIAN_SALARY_SQL = f"""{WITH_PROCESSED}
SELECT job_category, count(*) AS job_count, median(salary_midpoint) AS median_salary FROM processed GROUP BY 1"""


def trimmed_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per category, excluding the lowest and highest 10%."""
    return robust.trimmed_mean_salary(
        processed(spark, data_dir, "job_category", SALARY_MIDPOINT)
    )


TRIMMED_MEAN_SALARY_SQL = f"""{_WITH_SALARY_RANKS}
SELECT job_category, max(n) AS job_count, count(*) AS kept_count, avg(salary_midpoint) AS trimmed_mean
FROM positioned WHERE place > n // 10 AND place <= n - n // 10 GROUP BY 1"""


def clipped_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per category after iterative sigma clipping at three standard deviations."""
    return clipping.clipped_mean_salary(
        processed(spark, data_dir, "job_category", SALARY_MIDPOINT)
    )


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 25th, 50th, 75th and 90th salary percentiles per category."""
    return robust.approx_salary_quantiles(
        processed(spark, data_dir, "job_category", SALARY_MIDPOINT)
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with a salary more than 1.5 * IQR below Q1 or above Q3 for their category."""
    postings_df = processed(
        spark,
        data_dir,
        "job_id",
        "agency",
        "business_title",
        "job_category",
        SALARY_MIDPOINT,
    )
    return robust.salary_outliers(stage(postings_df, "outlier-postings"))


SALARY_OUTLIERS_SQL = f"""{_WITH_SALARY_RANKS},
quartiles AS (
    SELECT job_category, max(salary_midpoint) FILTER (place = ceil(n / 4)) AS q1,
           max(salary_midpoint) FILTER (place = ceil(3 * n / 4)) AS q3
    FROM positioned GROUP BY 1)
SELECT job_id, agency, business_title, job_category, salary_midpoint, q1, q3,
       if(salary_midpoint < q1, 'low', 'high') AS side
FROM processed JOIN quartiles USING (job_category)
WHERE salary_midpoint < q1 - 1.5 * (q3 - q1) OR salary_midpoint > q3 + 1.5 * (q3 - q1)"""
