"""Queries that train models on the postings and return their predictions and metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wagewright.models import skill_discovery
from wagewright.models.salary_model import estimate_salaries
from wagewright.models.skill_tagger import SkillTags, tag_skills
from wagewright.queries.inputs import raw_postings
from wagewright.sources.tables import read_table

log = logging.getLogger(__name__)


def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every distinct posting, including those without one, and log the held-out error."""
    estimates = estimate_salaries(raw_postings(spark, data_dir))
    log.info(
        "Mean absolute error on held-out postings: %s",
        estimates.errors.first().asDict(),
    )
    return estimates.predictions


def salary_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of the salary model and of a median baseline on held-out postings."""
    return estimate_salaries(raw_postings(spark, data_dir)).errors


def skill_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's required skills with a tagger trained on labelled jobs, and log precision and recall."""
    result = _run_skill_tagger(spark, data_dir)
    log.info("Accuracy on held-out jobs: %s", result.accuracy.first().asDict())
    return result.tags


def skill_tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagger's precision, recall and F1 on held-out labelled jobs."""
    return _run_skill_tagger(spark, data_dir).accuracy


def discover_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate skill phrases from job descriptions that are not in the term list, for manual review."""
    return skill_discovery.discover_skills(
        raw_postings(spark, data_dir), read_table(spark, data_dir, "skill_terms")
    )


def _run_skill_tagger(spark: SparkSession, data_dir: str) -> SkillTags:
    return tag_skills(
        raw_postings(spark, data_dir), read_table(spark, data_dir, "skill_labels")
    )
