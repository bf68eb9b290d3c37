import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows
from wagewright.operators import clipping, robust
from wagewright.queries import robust as robust_queries
from wagewright.queries.inputs import processed
from wagewright.sources.tables import create_dataframe


def make_salary_df(spark, groups):
    rows = [
        (category, float(salary))
        for category, salaries in groups.items()
        for salary in salaries
    ]
    return create_dataframe(spark, rows, "job_category string, salary_midpoint double")


def midpoints_by_category(spark, data_dir):
    groups = defaultdict(list)
    for category, midpoint in processed(
        spark, data_dir, "job_category", "salary_midpoint"
    ).collect():
        groups[category].append(midpoint)
    return groups


def reference_clipped_stats(category, values):
    retained, iterations = [Fraction(value) for value in values], 0
    while len(retained) > 1:
        mean, variance = statistics.mean(retained), statistics.variance(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        category,
        len(values),
        len(retained),
        iterations,
        float(statistics.mean(retained)),
    )


@pytest.mark.parametrize("max_task_values", [2, 10_000])
def test_sigma_clipping_matches_exact_arithmetic_within_and_across_tasks(
    spark, max_task_values
):
    rng = random.Random(1)
    groups = {
        "single": [5],
        "equal": [0.1] * 30,
        "two values": [1] * 30 + [2],
        "on the limit": [1000] * 17 + [993, 1007],
        "one by one": [rng.randrange(1, 9) for _ in range(60)] + [10**3, 10**8, 10**18],
        None: [1e9 + rng.randrange(5) for _ in range(80)] + [1e9 - 50],
    }
    clipped_df = clipping.clipped_mean_salary(
        make_salary_df(spark, groups), max_task_values=max_task_values
    )
    assert clipped_df.columns == [
        "job_category",
        "job_count",
        "kept_count",
        "rounds",
        "clipped_mean",
    ]
    assert_same_rows(
        clipped_df, [reference_clipped_stats(*group) for group in groups.items()]
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_clipped_mean_query_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        reference_clipped_stats(*group)
        for group in midpoints_by_category(spark, data_dir).items()
    ]
    assert_same_rows(robust_queries.clipped_mean_salary(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_quantiles_are_observed_midpoints_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = midpoints_by_category(spark, data_dir)
    actual = robust_queries.approx_salary_quantiles(spark, data_dir).collect()
    assert {row.job_category: row.job_count for row in actual} == {
        name: len(values) for name, values in groups.items()
    }
    for category, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True
        ):
            ranks = [
                rank
                for rank, value in enumerate(sorted(groups[category]), start=1)
                if value == quantile
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.01 * n + 1


def test_median_and_trimmed_mean_without_grouping(spark):
    values = [i**2 // 50 for i in range(100)]
    postings = make_salary_df(spark, {"any": values})
    assert_same_rows(
        robust.median_salary(postings, by=()), [(100, statistics.median(values))]
    )
    trimmed_df = robust.trimmed_mean_salary(postings, by=(), fraction=0.29)
    assert_same_rows(trimmed_df, [(100, 42, statistics.fmean(values[29:71]))])


def test_trimmed_mean_handles_ties_and_infinity(spark):
    postings = make_salary_df(spark, {"a": [1] * 5 + [3] * 4 + [float("inf")]})
    assert_same_rows(robust.trimmed_mean_salary(postings), [("a", 10, 8, 2.0)])
