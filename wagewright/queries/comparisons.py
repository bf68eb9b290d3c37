"""Queries that compare pay across degrees, categories, salary levels and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import comparisons
from wagewright.operators.processing import select_processed_columns
from wagewright.queries.inputs import processed, raw_postings
from wagewright.queries.sql_parts import (
    COUNT_AND_AVG_SALARY_SQL,
    DEFECT_PREDICATES,
    HAS_SALARY_SQL,
    CLEANED_COLUMNS_SQL,
    WITH_PROCESSED,
)
from wagewright.schema import SALARY_MIDPOINT

_WITH_DEGREE_RANKS = f"""{WITH_PROCESSED},
ranked AS (
    SELECT salary_midpoint,
           CASE WHEN regexp_matches(text, 'phd|doctora') THEN 5 WHEN contains(text, 'master') THEN 4
                WHEN regexp_matches(text, 'bachelor|baccalaureate') THEN 3
                WHEN contains(text, 'associate') THEN 2 WHEN contains(text, 'high school') THEN 1
           END AS degree_rank
    FROM (SELECT salary_midpoint, lower(minimum_qual_requirements) AS text FROM processed))"""


def degree_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary premium of each required degree relative to a bachelor's."""
    return comparisons.degree_premium(_load_degrees_and_pay(spark, data_dir))


DEGREE_PREMIUM_SQL = f"""{_WITH_DEGREE_RANKS}
SELECT coalesce(['High school', 'Associate', 'Bachelor', 'Master', 'Doctorate'][degree_rank], 'None') AS degree,
       degree_rank, {COUNT_AND_AVG_SALARY_SQL},
       100 * (avg_salary / (SELECT nullif(avg(salary_midpoint), 0) FROM ranked WHERE degree_rank = 3) - 1)
           AS premium_pct
FROM ranked GROUP BY degree_rank"""


def degree_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation between required degree rank and salary midpoint."""
    return comparisons.degree_correlation(_load_degrees_and_pay(spark, data_dir))


DEGREE_CORRELATION_SQL = f"""{_WITH_DEGREE_RANKS}
SELECT count(*) AS n, nullif(corr(degree_rank, salary_midpoint), 'NaN'::DOUBLE) AS pearson_r
FROM ranked WHERE degree_rank IS NOT NULL"""


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of postings and its mean salary relative to the lowest-paid category."""
    return comparisons.category_comparison(
        processed(spark, data_dir, "job_category", SALARY_MIDPOINT)
    )


CATEGORY_COMPARISON_SQL = f"""{WITH_PROCESSED}
SELECT *, 100 * job_count / sum(job_count) OVER () AS share_pct,
       CASE WHEN min(avg_salary) OVER () > 0 THEN avg_salary / min(avg_salary) OVER () END AS ratio_to_lowest
FROM (SELECT job_category, {COUNT_AND_AVG_SALARY_SQL} FROM processed GROUP BY 1)"""


def annualized_salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's mean salary before and after annualizing hourly and daily rates."""
    postings = processed(
        spark, data_dir, "job_category", "salary_frequency", SALARY_MIDPOINT
    )
    return comparisons.annualized_salary_by_category(postings)


ANNUALIZED_SALARY_BY_CATEGORY_SQL = f"""{WITH_PROCESSED}
SELECT job_category, count(*) AS job_count,
       count(*) FILTER (salary_frequency IN ('Hourly', 'Daily')) AS converted_count,
       avg(salary_midpoint) AS avg_salary,
       avg(salary_midpoint * CASE salary_frequency WHEN 'Hourly' THEN 2080 WHEN 'Daily' THEN 260 ELSE 1 END)
           AS avg_annual_salary
FROM processed GROUP BY 1"""


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bias in each category's mean salary caused by filling missing salary bounds with 0."""
    return comparisons.zero_fill_bias(raw_postings(spark, data_dir))


ZERO_FILL_BIAS_SQL = f"""
WITH flagged AS (SELECT DISTINCT *, {DEFECT_PREDICATES["missing_salary"]} AS one_bound FROM job_postings WHERE {HAS_SALARY_SQL}),
summed AS (SELECT *, salary_range_from + salary_range_to AS both_bounds FROM (SELECT {CLEANED_COLUMNS_SQL} FROM flagged))
SELECT job_category, count(*) AS job_count, avg(both_bounds / 2) AS avg_salary,
       count(*) FILTER (one_bound) AS one_bound_count,
       avg(CASE WHEN one_bound THEN both_bounds ELSE both_bounds / 2 END) AS avg_stated_salary,
       100 * (avg_salary / nullif(avg_stated_salary, 0) - 1) AS bias_pct
FROM summed GROUP BY 1"""


def salary_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of salary levels within each category."""
    columns = ("job_category", "salary_level", "is_high_salary", "salary_range_width")
    return comparisons.salary_level_mix(processed(spark, data_dir, *columns))


SALARY_LEVEL_MIX_SQL = f"""{WITH_PROCESSED}
SELECT job_category, salary_level, count(*) AS job_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY job_category) AS share_pct,
       sum(is_high_salary)::BIGINT AS high_salary_count, avg(salary_range_width) AS avg_range_width
FROM processed GROUP BY 1, 2"""


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, salary statistics and most frequent category for each work location."""
    postings = processed(
        spark, data_dir, "work_location", "agency", "job_category", SALARY_MIDPOINT
    )
    return comparisons.salary_by_location(postings)


SALARY_BY_LOCATION_SQL = f"""{WITH_PROCESSED}
SELECT work_location, count(*) AS job_count, count(DISTINCT agency) AS agency_count,
       avg(salary_midpoint) AS avg_salary, median(salary_midpoint) AS median_salary,
       first(job_category ORDER BY peers DESC, job_category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY work_location, job_category) AS peers FROM processed)
GROUP BY 1"""


def _load_degrees_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = raw_postings(spark, data_dir)
    return select_processed_columns(
        raw_df, comparisons.required_degree(raw_df), SALARY_MIDPOINT
    )
