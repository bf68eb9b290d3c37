"""Data quality checks for the raw table and the daily feed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import audits, quality
from wagewright.queries.inputs import raw_feed, raw_postings
from wagewright.queries.sql_parts import (
    POSTING_COLUMNS_SQL,
    DEFECT_PREDICATES,
    HAS_SALARY_SQL,
    KEY_CATEGORICAL_COLUMNS,
    CLEANED_COLUMNS_SQL,
    union_all,
)

_FAILED_ROW_COUNT_EXPRS = {
    rule: f"count(*) FILTER ({predicate})"
    for rule, predicate in DEFECT_PREDICATES.items()
} | {"duplicate_row": f"count(*) - count(DISTINCT row({POSTING_COLUMNS_SQL}))"}


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table against thresholds for missing salaries, zero salaries, untrimmed text and duplicates."""
    return quality.quality_checks(raw_postings(spark, data_dir))


QUALITY_CHECKS_SQL = union_all(
    f"""SELECT '{rule}' AS rule_name, {count_expr} AS failed_rows,
        coalesce(100 * failed_rows / nullif(count(*), 0), 0) AS failed_pct,
        {20 if rule == "missing_salary" else 5}::DOUBLE AS limit_pct, failed_pct <= limit_pct AS passed
        FROM job_postings""" for rule, count_expr in _FAILED_ROW_COUNT_EXPRS.items()
)


def quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule failure rates per daily batch, flagging those well above the previous seven days' baseline."""
    return quality.quality_anomalies(raw_feed(spark, data_dir))


_DAILY_FAILURES_SQL = union_all(
    f"""SELECT arrived_at::DATE AS delivery_date, '{rule}' AS rule_name, count(*) AS row_count, {count_expr} AS failed_rows
        FROM posting_feed GROUP BY 1"""
    for rule, count_expr in _FAILED_ROW_COUNT_EXPRS.items()
)
QUALITY_ANOMALIES_SQL = f"""
WITH daily AS ({_DAILY_FAILURES_SQL}),
compared AS (
    SELECT this.*, sum(earlier.failed_rows) AS week_failed, sum(earlier.row_count) AS week_rows
    FROM daily this LEFT JOIN daily earlier
        ON earlier.rule_name = this.rule_name AND this.delivery_date - earlier.delivery_date BETWEEN 1 AND 7
    GROUP BY ALL)
SELECT delivery_date, rule_name, row_count, failed_rows, 100 * failed_rows / row_count AS failed_pct,
       100 * week_failed / week_rows AS baseline_pct,
       coalesce(5 * (failed_rows * week_rows - week_failed * row_count) > row_count * week_rows, false) AS is_anomaly
FROM compared"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per agency, the rows dropped as duplicates, dropped for having no valid salary, and retained."""
    return audits.cleaning_audit(raw_postings(spark, data_dir))


CLEANING_AUDIT_SQL = f"""
SELECT trim(coalesce(agency, 'Unknown'), ' ') AS agency, sum(copies)::BIGINT AS input_rows,
       sum(copies - 1)::BIGINT AS duplicates_removed,
       count(*) FILTER (NOT {HAS_SALARY_SQL}) AS invalid_removed, count(*) FILTER ({HAS_SALARY_SQL}) AS output_rows
FROM (SELECT *, count(*) AS copies FROM job_postings GROUP BY ALL) GROUP BY 1"""


def repeated_posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting keys that repeat as exact duplicates, whitespace variants or conflicting versions."""
    return audits.repeated_posting_keys(raw_postings(spark, data_dir))


REPEATED_POSTING_KEYS_SQL = f"""
SELECT job_id, posting_type, sum(copies)::BIGINT AS row_count, count(*) AS raw_versions,
       count(DISTINCT row({POSTING_COLUMNS_SQL})) AS clean_versions
FROM (SELECT {CLEANED_COLUMNS_SQL} FROM (SELECT *, count(*) AS copies FROM job_postings WHERE job_id IS NOT NULL GROUP BY ALL))
GROUP BY 1, 2 HAVING row_count > 1"""


def missing_salary_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected missing-salary counts per category value to check if they are missing at random."""
    return audits.missing_salary_pattern(raw_postings(spark, data_dir))


MISSING_SALARY_PATTERN_SQL = union_all(
    f"""SELECT *, 100 * missing_rows / row_count AS missing_pct,
        row_count * sum(missing_rows) OVER () / sum(row_count) OVER () AS expected_rows
        FROM (SELECT '{name}' AS column_name, trim(coalesce({name}, 'Unknown'), ' ') AS column_value,
              count(*) AS row_count, {_FAILED_ROW_COUNT_EXPRS["missing_salary"]} AS missing_rows FROM job_postings GROUP BY 2)"""
    for name in KEY_CATEGORICAL_COLUMNS
)


def missing_salary_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing salaries depend on each key categorical column, using a job-level chi-square test."""
    return audits.missing_salary_association(raw_postings(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job categories with multiple spellings, to check naming consistency across agencies."""
    return audits.category_spelling_variants(raw_postings(spark, data_dir))


CATEGORY_SPELLING_VARIANTS_SQL = r"""
WITH spellings AS (
    SELECT job_category,
           trim(regexp_replace(replace(lower(job_category), '&', 'and'), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ')
               AS normal_form,
           count(*) AS row_count, count(DISTINCT agency) AS agency_count
    FROM job_postings GROUP BY 1)
SELECT *, first(job_category) OVER (PARTITION BY normal_form ORDER BY row_count DESC, job_category) AS usual_spelling
FROM spellings WHERE normal_form <> '' QUALIFY count(*) OVER (PARTITION BY normal_form) > 1"""
