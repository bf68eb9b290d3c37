"""Test the audits against hand-computed expected values. All postings are synthetic."""

import math
import random
from datetime import date

import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.operators.audits import missing_salary_association
from wagewright.operators.comparisons import zero_fill_bias
from wagewright.operators.skills import skill_match_audit
from wagewright.queries import quality


def test_association_distinguishes_random_from_dependent_missingness_despite_duplicates(
    spark,
):
    rng, rows = random.Random(1), []
    for job_id in range(3000):
        level = rng.choice(["Trainee", "Executive"])
        salary = None if rng.random() < (0.3 if level == "Trainee" else 0.1) else 10.0
        agency = f"Agency {int(rng.paretovariate(0.4))}"
        rows += [
            made_up.make_posting(
                job_id=job_id,
                agency=agency,
                career_level=level,
                salary_range_from=salary,
            )
        ] * (1 + job_id % 7)
    results = missing_salary_association(
        made_up.table(spark, rows), ["agency", "career_level", "job_category"]
    ).collect()
    assert [row.verdict for row in results] == [
        "no dependence",
        "dependence",
        "untestable",
    ]
    assert results[0].cramers_v < 0.07 < 0.2 < results[1].cramers_v


@pytest.mark.parametrize(
    ("missing", "chi_square", "p_value"),
    [((10, 30), 20, math.erfc(10**0.5)), ((15, 20, 25), 5, math.exp(-2.5))],
)
def test_association_uses_latest_version_of_each_job(
    spark, missing, chi_square, p_value
):
    rows = [made_up.make_posting(job_id=None)]
    for agency, missing_count in enumerate(missing):
        for i in range(40):
            old_version = made_up.make_posting(
                job_id=40 * agency + i, agency=str(agency)
            )
            rows += [
                old_version,
                old_version
                | {
                    "posting_updated": date.max,
                    "salary_range_to": math.nan if i < missing_count else 5.0,
                },
            ]
    num_jobs = 40 * len(missing)
    degrees_of_freedom = len(missing) - 1
    cramers_v = math.sqrt(
        (chi_square / num_jobs - degrees_of_freedom / (num_jobs - 1))
        / (1 - 1 / (num_jobs - 1))
    )
    (result,) = missing_salary_association(
        made_up.table(spark, rows), ["agency"]
    ).collect()
    assert result[1:6] == pytest.approx(
        (num_jobs, chi_square, degrees_of_freedom, p_value, cramers_v)
    )


def test_association_query_handles_edge_case_and_empty_tables(
    spark, awkward_data, empty_data
):
    assert (
        quality.missing_salary_association(spark, awkward_data)
        .filter("verdict != 'dependence'")
        .count()
        == 4
    )
    assert quality.missing_salary_association(spark, empty_data).collect() == []


def test_zero_fill_bias_counts_only_imputed_bounds(spark):
    bounds = [
        (None, 100.0),
        (None, 100.0),
        (60.0, math.nan),
        (0.0, 40.0),
        (-20.0, 60.0),
    ]
    rows = [
        made_up.make_posting(salary_range_from=low, salary_range_to=high)
        for low, high in [*bounds, (None, None)]
    ]
    assert_same_rows(
        zero_fill_bias(made_up.table(spark, rows)), [("Law", 4, 30.0, 2, 50.0, -40.0)]
    )


def test_skill_match_audit_distinguishes_substring_from_whole_word_matches(spark):
    salary_by_description = {
        "Maintain roads": 10.0,
        "Use AI daily": 50.0,
        "Explain the laws": 30.0,
        "Nothing": 90.0,
    }
    rows = [
        made_up.make_posting(job_description=text, salary_range_to=high)
        for text, high in salary_by_description.items()
    ]
    expected = [("AI", 3, 20.0, 1, 30.0, 200 / 3), ("AWS", 1, 20.0, 0, None, 100.0)]
    assert_same_rows(skill_match_audit(made_up.table(spark, rows * 2)), expected)
