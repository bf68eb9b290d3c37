"""Check that the profile and KPIs the full run derives from shared aggregates match those computed separately."""

import math

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.operators import kpis, skills, trends
from wagewright.operators.features import add_features
from wagewright.operators.processing import count_copies
from wagewright.plans.explore import explore_table
from wagewright.plans.full_run import run_full_analysis
from wagewright.plans.kpi_report import KpiJob
from wagewright.sources.tables import (
    catalog_view,
    create_dataframe,
    create_work_database,
    save_table,
)


def test_full_run_scans_source_once_and_profiles_all_rows(spark, tmp_path):
    database = create_work_database(spark)
    read_count = spark.sparkContext.accumulator(0)
    raw_df = made_up.table(
        spark, made_up.generate_edge_case_postings(90, seed=6)
    ).withColumnRenamed("job_category", "Job Category")
    save_table(raw_df.coalesce(1), f"{database}.raw")

    @F.udf
    def count_reads(text):
        read_count.add(1)
        return text

    with catalog_view(
        spark.table(f"{database}.raw").withColumn("agency", count_reads("agency"))
    ) as source:
        run_full_analysis(spark, source, f"{database}.processed", str(tmp_path))
    assert read_count.value == 90
    for name, expected in explore_table(spark, f"{database}.raw")._asdict().items():
        actual = spark.read.parquet(str(tmp_path / "profile" / name))
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("rows", "schema"),
    [
        ([], "agency string"),
        ([(0.0,), (-0.0,), (None,)], "career_level double"),
        ([(True,), (True,)], "open boolean"),
    ],
)
def test_shared_profile_matches_standalone_profile_on_edge_cases(spark, rows, schema):
    raw_df = create_dataframe(spark, rows, schema)
    with catalog_view(raw_df) as table:
        shared = explore_table(spark, table, count_copies(raw_df), True)
        standalone = explore_table(spark, table)
    for actual, expected in zip(shared, standalone):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("count", [0, 300])
def test_preaggregated_kpis_match_row_level_kpis_with_nulls_and_duplicates(
    spark, count
):
    # Replace NaN salaries with null: they would make every mean NaN and mask incorrect results.
    postings = add_features(
        made_up.table(
            spark, made_up.generate_edge_case_postings(count, seed=3)
        ).replace(math.nan, None)
    )
    results = KpiJob.from_processed(postings).all_results()
    kpi_functions = {
        "category_count": kpis.top_categories,
        "category_pay": kpis.salary_by_category,
        "skill_pay": skills.salary_by_skill,
        "recent_hiring": trends.recent_hiring,
        "salary_growth": trends.salary_growth,
    }
    for name, compute_kpi in kpi_functions.items():
        assert results[name].inputFiles() == []
        assert results[name].dtypes == compute_kpi(postings).dtypes
        assert_same_rows(results[name], compute_kpi(postings), ordered=True)
