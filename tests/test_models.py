"""Test the models against exact solutions and held-out data. All job descriptions are synthetic."""

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.functions.skills import SKILLS
from wagewright.models.salary_model import estimate_salaries
from wagewright.models.skill_discovery import discover_skills
from wagewright.models.skill_tagger import tag_skills
from wagewright.operators import joins
from wagewright.queries import models, skills
from wagewright.queries.inputs import processed, raw_postings
from wagewright.sources.tables import create_dataframe, read_table
from wagewright.together import run_concurrently

DESCRIPTION_SCHEMA = "job_id long, job_description string"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_route(request, spark, monkeypatch):
    """Run a test twice: with the default join strategy, and with lookup broadcasts disabled to force shuffle joins."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_skill_premiums_match_full_least_squares_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = processed(
        spark, data_dir, "job_description", "job_category", "salary_midpoint"
    ).collect()
    categories = sorted({row.job_category for row in rows})
    design_matrix = [
        [skill.lower() in text.lower() for skill in SKILLS]
        + [category == name for name in categories]
        for text, category, _ in rows
    ]
    ridge_penalty = np.eye(len(SKILLS), len(SKILLS) + len(categories)).tolist()
    coefficients = np.linalg.lstsq(
        np.array(design_matrix + ridge_penalty),
        [row[2] for row in rows] + [0] * len(SKILLS),
    )[0]

    actual = skills.adjusted_skill_premium(spark, data_dir).collect()
    mention_counts = [
        (skill, sum(flags[i] for flags in design_matrix))
        for i, skill in enumerate(SKILLS)
    ]
    assert [row[:2] for row in actual] == mention_counts
    assert [row.premium for row in actual] == pytest.approx(
        coefficients[: len(SKILLS)], rel=1e-7, abs=1e-5
    )


def test_salary_model_beats_median_baseline_on_held_out_postings(spark, medium_data):
    raw_df = raw_postings(spark, medium_data)
    estimates = estimate_salaries(raw_df)
    rows = estimates.predictions.collect()
    assert len(rows) == raw_df.distinct().count()
    labelled_rows = [row for row in rows if row.actual_salary is not None]
    median = statistics.median(
        row.actual_salary for row in labelled_rows if not row.held_out
    )
    model_error = statistics.fmean(
        abs(row.predicted_salary - row.actual_salary)
        for row in labelled_rows
        if row.held_out
    )
    baseline_error = statistics.fmean(
        abs(median - row.actual_salary) for row in labelled_rows if row.held_out
    )
    assert model_error < 0.5 * baseline_error
    assert estimates.errors.first()[2:] == pytest.approx(
        (model_error, baseline_error), rel=1e-3
    )


def test_salary_model_scores_every_row_without_id_or_holdout_leakage(
    spark, awkward_data
):
    raw_df = raw_postings(spark, awkward_data).distinct()
    predictions_df = estimate_salaries(raw_df).predictions
    assert all(0 < row.predicted_salary < math.inf for row in predictions_df.collect())
    assert all(
        row.held_out == (row.job_id is not None and row.job_id % 5 == 0)
        for row in predictions_df.collect()
    )

    perturbed_salary = F.expr(
        "if(job_id % 5 = 0, salary_range_to * 3, salary_range_to)"
    )
    perturbed_df = raw_df.withColumns(
        {"salary_range_to": perturbed_salary, "job_id": F.col("job_id") + 500}
    )
    perturbed_predictions_df = estimate_salaries(perturbed_df).predictions
    assert sorted(
        row.predicted_salary for row in perturbed_predictions_df.collect()
    ) == pytest.approx(sorted(row.predicted_salary for row in predictions_df.collect()))


def test_rare_agency_affects_prediction_despite_high_cardinality(spark):
    common_rows = [
        made_up.make_posting(job_id=5 * i + 1, agency=f"Agency {i % 700}")
        for i in range(700 * 6)
    ]
    high_salary_fields = {
        "agency": "Rare",
        "salary_range_from": 40.0,
        "salary_range_to": 80.0,
    }
    rare_rows = [
        made_up.make_posting(job_id=job_id, **high_salary_fields)
        for job_id in (2, 7, 12, 17, 22, 5)
    ]
    predictions_df = estimate_salaries(
        made_up.table(
            spark, [*common_rows, *rare_rows, made_up.make_posting(job_id=10)]
        )
    ).predictions
    prediction_by_job = {
        row.job_id: row.predicted_salary
        for row in predictions_df.filter("held_out").collect()
    }
    assert prediction_by_job[5] > 35 and prediction_by_job[10] == pytest.approx(
        15, rel=0.05
    )


@pytest.mark.parametrize(("trained_on", "expected"), [([], None), ([1], 15.0)])
def test_salary_model_handles_empty_or_single_row_training_set(
    spark, trained_on, expected
):
    rows = [made_up.make_posting(job_id=job_id) for job_id in [*trained_on, 5]] + [
        made_up.make_posting(salary_range_to=math.inf)
    ]
    predictions_df = estimate_salaries(made_up.table(spark, rows)).predictions
    assert {row.predicted_salary for row in predictions_df.collect()} == {expected}


def test_tagger_is_accurate_on_held_out_jobs(spark, medium_data):
    raw_df = raw_postings(spark, medium_data)
    labels_df = read_table(spark, medium_data, "skill_labels")
    result = tag_skills(raw_df, labels_df)
    ids_with_text = {
        row.job_id
        for row in raw_df.filter("job_description IS NOT NULL")
        .select("job_id")
        .collect()
    }
    held_out = {
        job_id: labels
        for job_id, labels in labels_df.collect()
        if job_id % 5 == 0 and job_id in ids_with_text
    }
    true_pairs = {
        (job_id, skill) for job_id, labels in held_out.items() for skill in labels
    }
    tags = result.tags.collect()
    predicted_pairs = {
        (job_id, skill) for job_id, skill, _ in tags if job_id in held_out
    }
    f1 = (
        2 * len(predicted_pairs & true_pairs) / (len(predicted_pairs) + len(true_pairs))
    )
    assert f1 > 0.85
    assert result.accuracy.first().f1 == pytest.approx(f1)
    assert all(0 <= row.score <= 1 for row in tags)


def test_tagger_stays_accurate_when_every_description_is_long(spark, medium_data):
    padding = ". " + " " * 10_000 + "The office is open on weekdays. " * 320
    padded_df = raw_postings(spark, medium_data).withColumn(
        "job_description", F.concat("job_description", F.lit(padding))
    )
    assert (
        tag_skills(padded_df, read_table(spark, medium_data, "skill_labels"))
        .accuracy.first()
        .f1
        > 0.85
    )


def test_model_queries_are_consistent_with_accuracy_reports(spark, small_data):
    queries = (
        models.skill_tagger,
        models.skill_tagger_accuracy,
        models.salary_prediction_error,
    )
    tags, (accuracy,), (errors,) = run_concurrently(
        spark, *[lambda q=q: q(spark, small_data).collect() for q in queries]
    )
    labelled_ids = {
        row.job_id for row in read_table(spark, small_data, "skill_labels").collect()
    }
    assert (
        accuracy.tagged_pairs
        == sum(row.job_id % 5 == 0 and row.job_id in labelled_ids for row in tags)
        > 0
    )
    assert errors.model_error < errors.baseline_error


def test_tagger_learns_paraphrases_and_negation_from_training_jobs_only(
    spark, either_route
):
    examples = [
        ("Routine work. You will tend pod fleets.", ["Kubernetes", None, "Kubernetes"]),
        ("Routine work. You will tend pod fleets!", ["Kubernetes"]),
        ("Daily tasks: pod fleets", ["Kubernetes"]),
        ("Routine work. You will tend ledgers.", ["Bookkeeping"]),
        ("Routine work. Nobody needs pod fleets.", []),
        *[("Routine work. You will tend gardens.\nDaily tasks: weeding", [])] * 4,
    ]
    train_rows = [(5 * i + 1, *examples[i % len(examples)]) for i in range(180)]
    held_out_rows = [
        (5, "Pod fleets, mostly.", ["Held out"]),
        (
            10,
            "Nobody needs ledgers. " + "Filler. " * 9000 + "Pod fleets.",
            ["Held out"],
        ),
        (15, "Ledgers", []),
        (20, None, ["Held out"]),
    ]
    texts = [row[:2] for row in train_rows + held_out_rows] + [
        (15, "pod fleets"),
        (15, "Ledgers"),
        (None, "Ledgers"),
        (25, ""),
    ]
    label_rows = [(job_id, labels) for job_id, _, labels in train_rows + held_out_rows]
    labels_df = create_dataframe(spark, label_rows, "job_id long, skills array<string>")
    predicted_skills = defaultdict(set)
    for job_id, skill, _ in tag_skills(
        create_dataframe(spark, texts, DESCRIPTION_SCHEMA), labels_df
    ).tags.collect():
        if job_id % 5 == 0:
            predicted_skills[job_id].add(skill)
    assert predicted_skills == {
        5: {"Kubernetes"},
        10: {"Kubernetes"},
        15: {"Bookkeeping", "Kubernetes"},
    }


def test_discovery_recovers_terms_removed_from_seed_list(spark, medium_data):
    terms_df = read_table(spark, medium_data, "skill_terms")
    removed_terms = {
        "python",
        "power bi",
        "c++",
        "project management",
        "computer-aided design",
        "翻訳",
    }
    is_removed = F.lower("term").isin(*removed_terms)
    discovered = {
        row.phrase
        for row in discover_skills(
            raw_postings(spark, medium_data), terms_df.filter(~is_removed)
        ).collect()
    }
    assert removed_terms <= discovered
    assert not discovered & {
        row.term.lower() for row in terms_df.filter(~is_removed).collect()
    }
    assert len(discovered) < 60


def test_discovery_requires_multiple_reliable_context_patterns(spark, either_route):
    templates = ["Skill with {} is a plus.", "We train you in {}.", "{} helps a lot."]
    texts = [
        template.format(term)
        for template in templates
        for term in ("SQL", "C#", "Java", "arc welding")
    ]
    texts += ["Skill with people is a plus."] * 50 + [
        "We like SQL here.",
        "We like lunch here.",
        None,
        "",
        "...",
    ]
    terms_df = create_dataframe(spark, made_up.TERMS, "term string, skill string")
    discovered_df = discover_skills(
        create_dataframe(spark, enumerate(texts), DESCRIPTION_SCHEMA), terms_df
    )
    assert_same_rows(
        discovered_df.select("phrase", "wording_count", "mention_count"),
        [("arc welding", 3, 3)],
    )


def test_long_terms_work_as_seeds_and_can_be_discovered(spark):
    seed_term, new_term = (
        " ".join(f"{prefix}{i}" for i in range(12)) for prefix in ("known", "new")
    )
    templates = ["Skill with {} is a plus.", "We train you in {}."]
    texts = [
        template.format(term)
        for template in templates
        for term in ("SQL", "Java", seed_term, new_term)
    ]
    terms_df = create_dataframe(
        spark,
        [("SQL", "SQL"), ("Java", "Java"), (seed_term, "Long")],
        "term string, skill string",
    )
    discovered_df = discover_skills(
        create_dataframe(spark, enumerate(texts), DESCRIPTION_SCHEMA), terms_df
    )
    assert_same_rows(
        discovered_df.select("phrase", "example"), [(new_term, f"you in {new_term}")]
    )


def test_discovery_and_prediction_return_no_rows_for_empty_input(spark, empty_data):
    assert models.discover_skills(spark, empty_data).collect() == []
    assert models.salary_prediction(spark, empty_data).collect() == []
