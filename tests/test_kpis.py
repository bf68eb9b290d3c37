import statistics

import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.operators import comparisons, kpis, skills, terms, trends
from wagewright.operators.features import add_features, matched_skills
from wagewright.operators.processing import process_postings
from wagewright.plans.kpi_report import KpiJob
from wagewright.queries import skills as skill_queries
from wagewright.sources.tables import create_dataframe, read_table

SCHEMA = "Job_Category string, Business_Title string, Salary_Range_From long, Salary_Range_To long, Agency string"


def processed(spark, rows):
    return process_postings(
        made_up.table(
            spark, [made_up.make_posting(job_id=i, **row) for i, row in enumerate(rows)]
        )
    )


def make_salary_fields(amount: float, **overrides) -> dict:
    return {
        "salary_range_from": float(amount),
        "salary_range_to": float(amount),
        **overrides,
    }


def test_kpis_match_expected_values(spark):
    rows = [
        ("Law", "Clerk", 40, 60, "Courts"),
        ("Law", "Counsel", 90, 110, "Courts"),
        ("Trades", "Welder", 50, 55, "Docks"),
    ]
    postings_df = add_features(create_dataframe(spark, rows, SCHEMA))
    assert_same_rows(
        kpis.top_categories(postings_df), [("Law", 2), ("Trades", 1)], ordered=True
    )
    assert_same_rows(
        kpis.salary_by_category(postings_df),
        [
            ("Law", 75.0, 40, 110, statistics.stdev([50, 100]), 2),
            ("Trades", 52.5, 50, 55, None, 1),
        ],
        ordered=True,
    )
    assert_same_rows(
        kpis.top_job_per_agency(postings_df),
        [
            ("Courts", "Counsel", "Law", 90, 110, 100.0),
            ("Docks", "Welder", "Trades", 50, 55, 52.5),
        ],
        ordered=True,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_tie_breaking_is_deterministic_under_any_partitioning(spark, partitions):
    rows = [
        (category, title, 1, 9, "Docks")
        for category in "kjihgfedcba"
        for title in ("b", "a", None)
    ]
    rows.append((None, "a", 1, None, "Docks"))
    postings_df = add_features(create_dataframe(spark, rows, SCHEMA)).repartition(
        partitions
    )
    assert [row[0] for row in kpis.top_categories(postings_df).collect()] == list(
        "abcdefghij"
    )
    assert_same_rows(
        kpis.top_job_per_agency(postings_df), [("Docks", "a", "a", 1, 9, 5.0)]
    )


def test_means_differing_only_by_floating_point_error_are_tied(spark):
    postings_df = processed(
        spark,
        [make_salary_fields(0.1, job_category="b")] * 3
        + [make_salary_fields(0.1, job_category="a")],
    )
    assert [
        row.job_category for row in kpis.salary_by_category(postings_df).collect()
    ] == ["a", "b"]


def test_qualifications_fall_back_to_preferred_skills(spark):
    postings_df = processed(
        spark, [make_salary_fields(5, preferred_skills="Welding")]
    ).drop("minimum_qual_requirements")
    assert (
        kpis.salary_by_qualification(postings_df).first().preferred_skills == "Welding"
    )
    with pytest.raises(ValueError, match="preferred_skills"):
        kpis.salary_by_qualification(postings_df.drop("preferred_skills"))


def test_salary_by_skill_requires_more_than_five_postings_and_nonzero_mean(spark):
    zero_midpoint_row = {
        "salary_range_from": -5.0,
        "salary_range_to": 5.0,
        "job_description": "Docker",
    }
    rows = (
        [make_salary_fields(7, job_description="Hadoop")] * 5
        + [make_salary_fields(9, job_description="react, React")] * 6
        + [zero_midpoint_row] * 6
    )
    assert_same_rows(
        skills.salary_by_skill(processed(spark, rows)), [("React", 9.0, 6)]
    )


def test_skills_can_be_matched_in_custom_text_column(spark):
    postings_df = processed(
        spark,
        [make_salary_fields(9, job_description="Docker", preferred_skills="Tableau")]
        * 6,
    )
    matched_df = postings_df.select(
        "*", matched_skills(postings_df, text_column="preferred_skills")
    )
    assert_same_rows(skills.salary_by_skill(matched_df), [("Tableau", 9.0, 6)])


def test_individual_kpis_match_ranked_report(spark, small_data):
    job = KpiJob.from_raw(read_table(spark, small_data, "job_postings"))
    report_rows = job.report().orderBy("kpi_rank").collect()
    for name, result_df in job.results().items():
        assert (
            [row[0] for row in result_df.collect()]
            == [row.label for row in report_rows if row.kpi == name]
            != []
        )


def test_term_shuffle_join_matches_broadcast_join(spark, awkward_data):
    raw_df = read_table(spark, awkward_data, "job_postings")
    terms_df = read_table(spark, awkward_data, "skill_terms")
    shuffle_join_df = terms.salary_by_listed_skill(
        raw_df, terms_df, max_broadcast_bytes=0
    )
    assert_same_rows(
        shuffle_join_df, skill_queries.salary_by_listed_skill(spark, awkward_data)
    )


def test_terms_match_only_at_non_alphanumeric_boundaries(spark):
    expected = {
        "JavaScript, éjava, java8, ASP.NET, axi.": set(),
        "\U0001d400java and \U0001d400c#": set(),
        "java_ (c++) .NET": {"Java", "C++", "C#"},
        "in Spark SQL": {"Spark", "SQL"},
        "spark  sql, a ++ b": {"SQL", "Plus"},
        "x" * 60000 + ", A.I.": {"AI"},
    }
    texts_df = create_dataframe(spark, enumerate(expected), "id int, text string")
    matches_df = terms.match_terms(
        texts_df, create_dataframe(spark, made_up.TERMS, "term string, skill string")
    )
    assert_same_rows(
        matches_df,
        [
            (i, skill)
            for i, skill_names in enumerate(expected.values())
            for skill in skill_names
        ],
    )


@pytest.mark.parametrize(
    ("pay_by_degree", "expected"),
    [
        ([("PhD", 0.1), ("Master", 0.1), ("Bachelor", 0.1)], (3, None)),
        ([("PhD", 1), ("PhD", 2), ("none needed", 3)], (2, None)),
        ([("PhD", 0.1), ("Master", 0.2), ("Bachelor", 0.3)], (3, -1.0)),
    ],
)
def test_correlation_is_null_when_either_variable_is_constant(
    spark, pay_by_degree, expected
):
    postings_df = processed(
        spark,
        [
            make_salary_fields(salary, minimum_qual_requirements=text)
            for text, salary in pay_by_degree
        ],
    )
    assert_same_rows(comparisons.degree_correlation(postings_df), [expected])


def test_salary_growth_requires_previous_calendar_year(spark):
    salary_by_year = {2016: 50, 2018: 100, 2019: 125, 2020: 999}
    postings_df = processed(
        spark,
        [
            make_salary_fields(salary, posting_date=f"{year}-05-05")
            for year, salary in salary_by_year.items()
        ],
    )
    growth_df = trends.salary_growth(postings_df, current_year=2019, years=3)
    assert_same_rows(
        growth_df, [(2018, 1, 100.0, None), (2019, 1, 125.0, 25.0)], ordered=True
    )
