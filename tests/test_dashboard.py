import re

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, get_final_plan
from wagewright.operators import running
from wagewright.plans import dashboard
from wagewright.queries.inputs import raw_postings
from wagewright.queries.kpis import PUBLISH_DASHBOARD_TABLE_SQL
from wagewright.sources.folders import stage


@pytest.fixture
def staged(monkeypatch):
    """Capture the intermediate DataFrames staged by the dashboard build, keyed by label."""
    tables = {}
    monkeypatch.setattr(
        dashboard, "stage", lambda df, label: stage(tables.setdefault(label, df), label)
    )
    return tables


def test_postings_are_not_materialized_per_grouping_set(spark, staged):
    rows = [
        made_up.make_posting(job_id=job_id, salary_range_to=100.0 + job_id)
        for job_id in range(50)
    ]
    dashboard_df = dashboard.build_dashboard_table(made_up.table(spark, rows))
    assert staged["dashboard-histogram"].count() == 8 * 50
    assert staged["dashboard-jobs"].count() == 1
    assert_same_rows(
        dashboard_df.select("job_count", "distinct_jobs", "median_salary"),
        [(50, 50, 67.25)] * 16,
    )
    assert not re.search(
        r"BroadcastHashJoin \[grouped_by", get_final_plan(dashboard_df)
    )


def test_partition_count_scales_with_row_count(spark, staged, monkeypatch):
    monkeypatch.setattr(dashboard, "_TASK_ROWS", 80)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    dashboard.build_dashboard_table(
        made_up.table(
            spark,
            [
                made_up.make_posting(job_id=job_id)
                for job_id in range(10 * num_partitions)
            ],
        )
    )
    assert re.search(
        rf"rangepartitioning\(salary_midpoint.*, {num_partitions}\)",
        get_final_plan(staged["dashboard-histogram"]),
    )


def test_handles_null_and_duplicate_job_ids_and_agency_named_all(spark):
    rows = [
        made_up.make_posting(agency=agency)
        for agency in ("Parks", "Parks", " Parks", "All")
    ]
    rows += [
        made_up.make_posting(job_id=2),
        made_up.make_posting(job_id=None, agency=None),
    ]
    dashboard_df = dashboard.build_dashboard_table(made_up.table(spark, rows)).filter(
        "grouped_by IN ('', 'agency')"
    )
    expected = [
        ("", "All", 5, 2),
        ("agency", "All", 1, 1),
        ("agency", "Parks", 3, 2),
        ("agency", "Unknown", 1, 0),
    ]
    assert_same_rows(
        dashboard_df.select("grouped_by", "agency", "job_count", "distinct_jobs"),
        expected,
    )


def test_only_skewed_groups_are_split(spark, awkward_data, staged, monkeypatch):
    split_row_counts = []
    monkeypatch.setattr(dashboard, "MAX_GROUP_ROWS", 20)
    monkeypatch.setattr(
        running,
        "slices_needed",
        lambda df, keys: split_row_counts.append(df.count()) or 7,
    )
    dashboard_df = dashboard.build_dashboard_table(raw_postings(spark, awkward_data))
    assert_matches_sql(dashboard_df, PUBLISH_DASHBOARD_TABLE_SQL, awkward_data)
    assert 0 < sum(split_row_counts) < staged["dashboard-histogram"].count()
