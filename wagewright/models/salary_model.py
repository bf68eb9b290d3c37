"""Predict a posting's salary from its other fields, including postings with no stated salary.

Salary effects are multiplicative: a senior role pays a certain percentage more, and an hourly rate is a fixed
fraction of an annual one. The model is therefore a ridge regression of log salary on features such as career
level, year, required degree and title tokens.

Every feature gets a coefficient. Common features are highly correlated, so they are fitted jointly. The long
tail of rare features (small agencies, unusual words) is then fitted to the residuals, with no cardinality limit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.dates import parse_mixed_date
from wagewright.functions.text import words
from wagewright.models.holdout import is_held_out
from wagewright.operators.comparisons import required_degree
from wagewright.operators.features import matched_skills
from wagewright.operators.joins import lookup_join
from wagewright.operators.processing import distinct_rows
from wagewright.schema import (
    SALARY_FROM,
    SALARY_TO,
    find_column,
    literal,
    require_salary_bounds,
)
from wagewright.sources.folders import checkpoint, stage

# Columns that are one-hot encoded without tokenization.
CATEGORICAL_FEATURES = (
    "salary_frequency",
    "career_level",
    "title_level",
    "title_classification",
    "full_time_part_time_indicator",
    "job_category",
    "agency",
)

_PASSTHROUGH_COLUMNS = ("job_id", "business_title", "actual_salary", "held_out")
_IS_TRAINING = "actual_salary IS NOT NULL AND NOT held_out"


class SalaryEstimates(NamedTuple):
    """Per-posting ``predictions`` and one row of holdout ``errors`` for the model and a baseline."""

    predictions: DataFrame
    errors: DataFrame


def estimate_salaries(
    raw_df: DataFrame, max_common_features: int = 600, reg_param: float = 1.0
) -> SalaryEstimates:
    """Deduplicate raw postings, train on non-holdout rows with a stated salary, and predict for all rows.

    The ``max_common_features`` most frequent features are fitted in one pass over the training set, and the
    rest in a second. Predictions are clamped to the training salary range, and are null only if the training
    set is empty. The baseline always predicts the approximate training median.
    """
    require_salary_bounds(raw_df)
    columns = (
        "job_id",
        "business_title",
        _actual_salary(),
        is_held_out().alias("held_out"),
        _extract_features(raw_df),
    )
    indexed_df = distinct_rows(raw_df, *columns).select(
        *_PASSTHROUGH_COLUMNS, "traits", F.monotonically_increasing_id().alias("row")
    )
    postings = stage(indexed_df, "salary-traits")
    train_df = postings.filter(_IS_TRAINING)
    train_count, min_salary, max_salary, median_salary = train_df.selectExpr(
        "count(*)",
        "min(actual_salary)",
        "max(actual_salary)",
        "percentile_approx(actual_salary, 0.5)",
    ).first()

    if train_count and min_salary < max_salary:
        common_features = _most_common_features(train_df, max_common_features)
        encoder = CountVectorizerModel.from_vocabulary(
            common_features, inputCol="traits", outputCol="features", binary=True
        )
        regression = LinearRegression(
            solver="normal", regParam=reg_param / train_count, standardization=False
        )
        model = regression.fit(
            encoder.transform(train_df).withColumn("label", F.log("actual_salary"))
        )
        rare_features_sql = f"filter(traits, trait -> trait NOT IN ({', '.join(map(literal, common_features))})) AS rare_traits"
        base_predictions = model.transform(encoder.transform(postings)).selectExpr(
            *_PASSTHROUGH_COLUMNS, "row", "prediction", rare_features_sql
        )
        adjusted_predictions = _add_rare_effects(
            stage(base_predictions, "rough-salaries"), reg_param
        )
        log_salary = F.greatest(
            F.least("prediction", F.lit(math.log(max_salary))),
            F.lit(math.log(min_salary)),
        )
        predicted_df = adjusted_predictions.withColumn(
            "predicted_salary", F.exp(log_salary)
        )
    else:
        predicted_df = postings.withColumn(
            "predicted_salary", F.lit(min_salary).cast("double")
        )

    predictions = predicted_df.select(*_PASSTHROUGH_COLUMNS, "predicted_salary")
    return SalaryEstimates(
        predictions, _evaluate_holdout(predictions, train_count, median_salary)
    )


def _actual_salary() -> Column:
    valid_bounds_sql = " AND ".join(
        f"{bound} > 0 AND {bound} < double('Infinity')"
        for bound in (SALARY_FROM, SALARY_TO)
    )
    return F.expr(
        f"if({valid_bounds_sql}, double({SALARY_FROM}) / 2 + double({SALARY_TO}) / 2, NULL) AS actual_salary"
    )


def _extract_features(raw_df: DataFrame) -> Column:
    """Build an array of feature strings such as 'career_level=trainee'. A missing value is its own category."""
    available_columns = [
        name for name in CATEGORICAL_FEATURES if find_column(raw_df, name)
    ]
    features = [
        F.expr(f"concat_ws('', '{name}=', lower(trim({name})))")
        for name in available_columns
    ]
    features.append(F.concat_ws("", F.lit("degree="), required_degree(raw_df)))
    features.append(
        F.concat_ws("", F.lit("year="), F.year(parse_mixed_date(F.col("posting_date"))))
    )
    title_words = words(F.expr("lower(coalesce(business_title, ''))"))
    return F.concat(
        F.array(*features), F.array_distinct(title_words), matched_skills(raw_df)
    ).alias("traits")


def _most_common_features(train_df: DataFrame, limit: int) -> list[str]:
    counts = (
        train_df.select(F.explode("traits").alias("trait")).groupBy("trait").count()
    )
    return [row.trait for row in counts.orderBy(F.desc("count"), "trait").take(limit)]


def _add_rare_effects(base_predictions: DataFrame, reg_param: float) -> DataFrame:
    """Adjust each ``prediction`` by the smoothed mean residual of each feature in its ``rare_traits``.

    A posting's residual is split among its rare features, so co-occurring features do not double-count it.
    """
    exploded_df = base_predictions.selectExpr("*", "explode(rare_traits) AS trait")
    effect = F.sum(F.log("actual_salary") - F.col("prediction")) / (
        F.sum(F.size("rare_traits")) + reg_param
    )
    effects = checkpoint(
        exploded_df.filter(_IS_TRAINING).groupBy("trait").agg(effect.alias("effect"))
    )
    row_effects = lookup_join(exploded_df.select("row", "trait"), effects, ["trait"])
    joined_df = base_predictions.join(
        row_effects.groupBy("row").agg(F.sum("effect").alias("shift")), "row", "left"
    )
    return joined_df.withColumn("prediction", F.expr("prediction + coalesce(shift, 0)"))


def _evaluate_holdout(
    predictions: DataFrame, train_count: int, median_salary: float | None
) -> DataFrame:
    actual = F.col("actual_salary")
    return predictions.filter("held_out AND actual_salary IS NOT NULL").agg(
        F.lit(train_count).cast("bigint").alias("training_rows"),
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col("predicted_salary") - actual)).alias("model_error"),
        F.avg(F.abs(actual - median_salary)).alias("baseline_error"),
    )
