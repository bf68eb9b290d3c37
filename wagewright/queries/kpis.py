"""Core KPI queries for categories, qualifications, agencies and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewright.operators import kpis
from wagewright.operators.processing import (
    process_postings,
    select_processed_columns,
    process_with_duplicates,
)
from wagewright.plans import dashboard
from wagewright.plans.kpi_report import report_from_table, run_kpi_job
from wagewright.queries.inputs import processed, raw_postings
from wagewright.queries.sql_parts import (
    COUNT_AND_AVG_SALARY_SQL,
    MIN_MAX_SALARY_SQL,
    SKILL_MENTIONS_SQL,
    WITH_PROCESSED,
)
from wagewright.queries.trends import RECENT_HIRING_SQL, SALARY_GROWTH_SQL
from wagewright.schema import SALARY_MIDPOINT
from wagewright.sources.folders import new_work_folder
from wagewright.sources.tables import create_work_database, save_table


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job categories with the most postings."""
    return kpis.top_categories(processed(spark, data_dir, "job_category"))


TOP_CATEGORIES_SQL = f"""{WITH_PROCESSED}
SELECT job_category, count(*) AS number_of_postings FROM processed GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary mean, range and standard deviation per job category, sorted by mean descending."""
    return kpis.salary_by_category(
        processed(spark, data_dir, "job_category", *kpis.PAY_COLUMNS)
    )


SELECT_CATEGORY_PAY = f"""
SELECT job_category, avg(salary_midpoint) AS avg_salary, {MIN_MAX_SALARY_SQL},
       stddev_samp(salary_midpoint) AS salary_std_dev, count(*) AS job_count
FROM processed GROUP BY 1 ORDER BY round(avg_salary, 7) DESC, 1"""
SALARY_BY_CATEGORY_SQL = WITH_PROCESSED + SELECT_CATEGORY_PAY


def top_paying_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paying categories with their salary ranges, sorted by mean ascending."""
    return kpis.top_paying_categories(
        processed(spark, data_dir, "job_category", *kpis.PAY_COLUMNS)
    )


TOP_PAYING_CATEGORIES_SQL = f"""
SELECT * EXCLUDE (salary_std_dev) FROM ({SALARY_BY_CATEGORY_SQL} LIMIT 10) ORDER BY round(avg_salary, 7), 1"""


def salary_by_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 qualification requirements with the highest mean salary."""
    return kpis.salary_by_qualification(_load_qualifications_and_pay(spark, data_dir))


SALARY_BY_QUALIFICATION_SQL = f"""{WITH_PROCESSED}
SELECT minimum_qual_requirements, avg(salary_midpoint) AS avg_salary, count(*) AS job_count, {MIN_MAX_SALARY_SQL}
FROM processed GROUP BY 1 ORDER BY round(avg_salary, 7) DESC, 1 LIMIT 15"""


def qualification_salary_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall salary range across the 15 highest-paying qualification requirements."""
    return kpis.qualification_salary_span(_load_qualifications_and_pay(spark, data_dir))


QUALIFICATION_SALARY_SPAN_SQL = f"""
SELECT min(min_salary) AS min_salary, max(max_salary) AS max_salary FROM ({SALARY_BY_QUALIFICATION_SQL})"""


def top_job_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paying posting for each agency."""
    return kpis.top_job_per_agency(
        process_with_duplicates(raw_postings(spark, data_dir), [SALARY_MIDPOINT])
    )


SELECT_TOP_JOBS = """
SELECT agency, business_title, job_category, salary_range_from, salary_range_to, salary_midpoint
FROM processed
QUALIFY row_number() OVER (
    PARTITION BY agency ORDER BY salary_range_to DESC, salary_range_from DESC, business_title, job_category) = 1
ORDER BY salary_range_to DESC, agency"""
TOP_JOB_PER_AGENCY_SQL = WITH_PROCESSED + SELECT_TOP_JOBS


def top_paying_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 agencies by maximum salary, each with its highest-paying posting."""
    return kpis.top_paying_agencies(
        process_with_duplicates(raw_postings(spark, data_dir), [SALARY_MIDPOINT])
    )


TOP_PAYING_AGENCIES_SQL = f"{TOP_JOB_PER_AGENCY_SQL} LIMIT 15"


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job, writing each of the five KPIs as a separate sorted result, and return one ranked table."""
    return run_kpi_job(raw_postings(spark, data_dir), new_work_folder(spark, "kpis"))


KPI_REPORT_SQL = f"""{WITH_PROCESSED},
entries (kpi, label, job_count, salary) AS (
    SELECT 'category_count', job_category, {COUNT_AND_AVG_SALARY_SQL} FROM processed GROUP BY 2
    UNION ALL SELECT 'category_pay', job_category, {COUNT_AND_AVG_SALARY_SQL} FROM processed GROUP BY 2
    UNION ALL SELECT 'qualification_pay', minimum_qual_requirements, {COUNT_AND_AVG_SALARY_SQL} FROM processed GROUP BY 2
    UNION ALL SELECT 'agency_top_pay', agency, count(*), max(salary_range_to) FROM processed GROUP BY 2
    UNION ALL SELECT 'skill_pay', skill, {COUNT_AND_AVG_SALARY_SQL} FROM {SKILL_MENTIONS_SQL}
              GROUP BY 2 HAVING job_count > 5 AND avg_salary <> 0)
SELECT kpi, label,
       row_number() OVER (
           PARTITION BY kpi ORDER BY if(kpi = 'category_count', job_count, round(salary, 7)) DESC, label
       )::INT AS kpi_rank,
       job_count, salary
FROM entries
QUALIFY CASE kpi WHEN 'category_count' THEN kpi_rank <= 10 WHEN 'qualification_pay' THEN kpi_rank <= 15 ELSE true END"""


def report_from_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the processed postings as a table, then compute all six KPIs using only that table."""
    table_name = f"{create_work_database(spark)}.processed_postings"
    save_table(process_postings(raw_postings(spark, data_dir)), table_name)
    return report_from_table(spark, table_name, new_work_folder(spark, "report"))


REPORT_FROM_PROCESSED_TABLE_SQL = f"""
SELECT kpi, label, job_count, salary, NULL::DOUBLE AS growth_pct FROM ({KPI_REPORT_SQL})
UNION ALL SELECT 'recent_hiring', agency, job_count, avg_salary, NULL FROM ({RECENT_HIRING_SQL})
UNION ALL SELECT 'salary_growth', posting_year::VARCHAR, job_count, avg_salary, growth_pct FROM ({SALARY_GROWTH_SQL})"""


def publish_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of posting counts and salaries by year, agency, category and salary level as one table."""
    return dashboard.publish_dashboard_table(
        raw_postings(spark, data_dir), f"{create_work_database(spark)}.dashboard"
    )


_GROUPED_NAMES = ", ".join(
    f"CASE WHEN grouping(p.{name}) = 0 THEN '{name}' END"
    for name in dashboard.DIMENSIONS
)
_VALUES_OR_ALL = ", ".join(
    f"coalesce(p.{name}, 'All') AS {name}" for name in dashboard.DIMENSIONS
)
PUBLISH_DASHBOARD_TABLE_SQL = f"""{WITH_PROCESSED}
SELECT concat_ws(',', {_GROUPED_NAMES}) AS grouped_by, {_VALUES_OR_ALL}, count(*) AS job_count,
       count(DISTINCT job_id) AS distinct_jobs, avg(salary_midpoint) AS avg_salary,
       median(salary_midpoint) AS median_salary
FROM (SELECT * REPLACE (coalesce(lpad(posting_year::VARCHAR, 4, '0'), 'Unknown') AS posting_year) FROM processed) p
GROUP BY CUBE (p.posting_year, p.agency, p.job_category, p.salary_level) HAVING count(*) > 0"""


def _load_qualifications_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = raw_postings(spark, data_dir)
    return select_processed_columns(
        raw_df, kpis.find_qualification_column(raw_df), *kpis.PAY_COLUMNS
    )
