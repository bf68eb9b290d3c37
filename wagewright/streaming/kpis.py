"""Incrementally maintained KPIs over the postings stream.

Each job takes the streaming feed and a folder for its checkpoint and result table, processes all available data, and
returns the result. Duplicates are dropped no matter how late they arrive; a revision counts as a new posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.dates import parse_iso_date
from wagewright.functions.identity import FINGERPRINT_COLUMN
from wagewright.operators import kpis, skills
from wagewright.operators.features import MATCHED_SKILLS, matched_skills
from wagewright.operators.processing import (
    select_fingerprinted_columns,
    process_with_duplicates,
)
from wagewright.schema import SALARY_MIDPOINT
from wagewright.sources.folders import join_path
from wagewright.sources.tables import create_dataframe
from wagewright.sources.versioned import VersionedTable
from wagewright.streaming.runner import (
    for_each_batch,
    maintain_table,
    drop_arrival_columns,
)

# SQL to merge each batch aggregate with its stored value. Squared deviations from the mean are combined with
# Chan, Golub and LeVeque's pairwise formula, which avoids the catastrophic cancellation of a naive sum of squares.
_MERGE_EXPRS = {
    "job_count": "job_count + stored.job_count",
    "total_pay": "total_pay + stored.total_pay",
    "min_salary": "least(min_salary, stored.min_salary)",
    "max_salary": "greatest(max_salary, stored.max_salary)",
    "deviations": """deviations + stored.deviations
        + pow(total_pay / job_count - stored.total_pay / stored.job_count, 2)
        / (1 / job_count + 1 / stored.job_count)""",
}


def salary_by_category(feed: DataFrame, folder: str) -> DataFrame:
    """Return the posting count and salary distribution per job category."""
    salary_stats_df = _maintain_salary_aggregates(
        feed, folder, ["job_category"], {"job_category": F.col("job_category")}
    )
    stddev_expr = "sqrt(try_divide(deviations, job_count - 1)) AS salary_std_dev"
    return salary_stats_df.selectExpr(
        "job_category",
        "avg_salary",
        "min_salary",
        "max_salary",
        stddev_expr,
        "job_count",
    )


def top_job_per_agency(feed: DataFrame, folder: str) -> DataFrame:
    """Return each agency's highest-paid posting. Duplicates cannot affect it, so the state is one row per agency."""
    top_jobs_df = kpis.agency_top_jobs(process_with_duplicates(feed, [SALARY_MIDPOINT]))
    table = VersionedTable(
        feed.sparkSession, join_path(folder, "result"), ["agency"], bucketed=False
    )
    return maintain_table(top_jobs_df, table, join_path(folder, "checkpoint"))


def salary_by_skill(feed: DataFrame, folder: str) -> DataFrame:
    """Return the posting count and average salary per skill. Rare skills are stored but omitted until common enough."""
    salary_stats_df = _maintain_salary_aggregates(
        feed, folder, [matched_skills(feed)], {"skill": F.explode(MATCHED_SKILLS)}
    )
    return skills.filter_reportable_skills(
        salary_stats_df.select("skill", "avg_salary", "job_count")
    )


def weekly_hiring(feed: DataFrame, folder: str) -> DataFrame:
    """Return the posting count and average salary per agency and week of first listing, with weeks starting Monday.

    A revision can arrive years after that week, so there is no watermark and no week is ever finalized.
    """
    group_keys = {
        "week_start": F.trunc(parse_iso_date(F.col("posting_date")), "week"),
        "agency": F.col("agency"),
    }
    salary_stats_df = _maintain_salary_aggregates(
        feed, folder, ["posting_date", "agency"], group_keys
    )
    return salary_stats_df.filter(F.col("week_start").isNotNull()).select(
        *group_keys, "job_count", "avg_salary"
    )


def _maintain_salary_aggregates(
    feed: DataFrame,
    folder: str,
    columns: list[str | Column],
    group_keys: dict[str, Column],
) -> DataFrame:
    """Incrementally update salary aggregates by ``group_keys``, which are derived from the processed ``columns``.

    Each batch is deduplicated map-side before the shuffle, then checked against the bucketed table of postings
    already counted. Both tables are read as of the previous batch, so a batch can be replayed after a failure.
    """
    spark = feed.sparkSession
    postings_df = select_fingerprinted_columns(
        drop_arrival_columns(feed), *columns, *kpis.PAY_COLUMNS
    )
    counted_table = VersionedTable(
        spark, join_path(folder, "counted"), [FINGERPRINT_COLUMN]
    )
    result_table = VersionedTable(
        spark, join_path(folder, "result"), list(group_keys), bucketed=False
    )

    def aggregate_salaries(df: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum({SALARY_MIDPOINT}) AS total_pay",
            f"var_pop({SALARY_MIDPOINT}) * count(*) AS deviations",
        ]
        grouped = df.withColumns(group_keys).groupBy(*group_keys)
        return grouped.agg(
            *kpis.get_measures("job_count", "min_salary", "max_salary"),
            *map(F.expr, sum_exprs),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counted_table.upsert(
            counted_table.absent(batch_df.distinct(), batch_id - 1), batch_id
        )
        aggregates_df = aggregate_salaries(counted_table.written_as(batch_id))
        if batch_id:
            joined_df = result_table.look_up(
                aggregates_df, F.struct(*_MERGE_EXPRS).alias("stored"), batch_id - 1
            )
            aggregates_df = joined_df.selectExpr(
                *group_keys,
                *[
                    f"nvl2(stored, {sql}, {name}) AS {name}"
                    for name, sql in _MERGE_EXPRS.items()
                ],
            )
        result_table.upsert(aggregates_df, batch_id)

    for_each_batch(postings_df, process_batch, join_path(folder, "checkpoint"))
    result_df = (
        result_table.read()
        if result_table.latest_version() >= 0
        else aggregate_salaries(create_dataframe(spark, [], postings_df.schema))
    )
    return result_df.withColumn("avg_salary", F.col("total_pay") / F.col("job_count"))
