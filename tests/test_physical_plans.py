"""Test the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from tests.comparing import get_final_plan
from wagewright.cli import named_queries
from wagewright.operators import kpis, skills
from wagewright.operators.processing import process_postings
from wagewright.queries.inputs import raw_postings

QUERIES = named_queries()
SINGLE_SCAN_REPORTS = [
    "top_categories",
    "salary_by_category",
    "salary_by_qualification",
    "salary_by_skill",
    "skill_premium",
    "skill_demand_trend",
    "salary_by_listed_skill",
    "category_comparison",
    "category_share_trend",
    "degree_premium",
    "monthly_salary_trend",
    "quality_checks",
    "cleaning_audit",
    "repeated_posting_keys",
    "category_spelling_variants",
]


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    return session


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_report_scans_once_and_does_not_shuffle_descriptions(verbose, small_data, name):
    plan = get_final_plan(QUERIES[name](verbose, small_data))
    assert len(re.findall(r"FileScan.*job_postings", plan)) == 1
    assert not re.search(r"Exchange.*(job_description|\btext#)", plan)
    assert not re.search(r"Filter .*lower\(.*job_description", plan)
    assert not re.search(r"EvalPython|Cartesian|NestedLoop", plan)


def test_top_job_per_agency_prunes_columns_and_pushes_down_salary_filter(
    verbose, small_data
):
    plan = get_final_plan(QUERIES["top_job_per_agency"](verbose, small_data))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert re.search(r"PushedFilters: \[.*GreaterThan\(salary_range_to,0\.0\)", plan)


def test_cleaning_features_and_kpis_trigger_no_spark_jobs(spark, small_data):
    raw_df = raw_postings(spark, small_data)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building plans")
    postings_df = process_postings(raw_df)
    for build_report in (
        kpis.salary_by_category,
        kpis.top_job_per_agency,
        skills.salary_by_skill,
    ):
        build_report(postings_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("building") == []


@pytest.mark.parametrize("name", ["csv_load_audit", "csv_quarantine"])
def test_csv_files_are_scanned_once(verbose, small_data, name):
    assert get_final_plan(QUERIES[name](verbose, small_data)).count("FileScan") == 1
