"""Build the dashboard cube: posting counts and salaries by year, agency, category and level, with all subtotals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.operators.cleaning import UNKNOWN
from wagewright.operators.joins import broadcast_if_small, null_safe_join
from wagewright.operators.processing import select_processed_columns
from wagewright.operators.robust import FREQUENCY, histogram_median
from wagewright.operators.running import MAX_GROUP_ROWS
from wagewright.schema import SALARY_MIDPOINT
from wagewright.sources.folders import stage
from wagewright.sources.tables import save_table, scan_table

DIMENSIONS = ("posting_year", "agency", "job_category", "salary_level")
# Label for rolled-up dimensions in subtotal rows.
ALL = "All"

_CELL = ["grouped_by", *DIMENSIONS]
_LEVEL = "salary_level"
_BESIDE_LEVEL = [name for name in DIMENSIONS if name != _LEVEL]
# Target number of rows for a task to group or sort, counted after grouping set expansion.
_TASK_ROWS = MAX_GROUP_ROWS


def publish_dashboard_table(raw_df: DataFrame, target_table: str) -> DataFrame:
    """Create or overwrite the managed ``target_table`` with the ``build_dashboard_table`` result and read it back."""
    save_table(build_dashboard_table(raw_df), target_table)
    return scan_table(raw_df.sparkSession, target_table)


def build_dashboard_table(raw_df: DataFrame) -> DataFrame:
    """Compute posting count, distinct jobs, and mean and exact median salary for every subset of the dimensions.

    ``grouped_by`` identifies the grouping set. Medians come from histograms and jobs are deduplicated before
    counting, so not even the grand total pulls all of its rows into one task.
    """
    postings = select_processed_columns(raw_df, *DIMENSIONS, "job_id", SALARY_MIDPOINT)
    year_label = F.coalesce(
        F.lpad(F.col("posting_year").cast("string"), 4, "0"), F.lit(UNKNOWN)
    )
    postings = stage(
        postings.withColumn("posting_year", year_label), "dashboard-postings"
    )

    # Force a sort-merge join: Spark's size estimate ignores the subtotals, so it would broadcast a row for every cell.
    cube_df = _pay_per_cell(postings).join(
        _distinct_jobs_per_cell(postings).hint("merge"), _CELL, "left"
    )
    distinct_jobs = F.expr("coalesce(distinct_jobs, 0) AS distinct_jobs")
    return cube_df.select(
        *_CELL, "job_count", distinct_jobs, "avg_salary", "median_salary"
    )


def _pay_per_cell(postings: DataFrame) -> DataFrame:
    """Compute the posting count and the mean and median salary of each cube cell."""
    # Each midpoint maps to one level, so rolling up levels merges no histogram rows and can be deferred until the sort.
    midpoints_df = postings.select(
        *DIMENSIONS, SALARY_MIDPOINT, F.lit(1).alias(FREQUENCY)
    )
    histogram_df = stage(
        _subtotal_frequencies(midpoints_df, SALARY_MIDPOINT, _BESIDE_LEVEL),
        "dashboard-histogram",
    )

    # Isolate the few skewed cells that are too large for one task, so that only they need slicing.
    cell_sizes_df = histogram_df.groupBy(*_BESIDE_LEVEL).count()
    skewed_keys_df = broadcast_if_small(
        stage(
            cell_sizes_df.filter(F.col("count") > MAX_GROUP_ROWS),
            "dashboard-crowded-cells",
        )
    )
    small_df, large_df = (
        null_safe_join(histogram_df, skewed_keys_df, _BESIDE_LEVEL, how)
        for how in ("left_anti", "left_semi")
    )
    small_df = small_df.repartition(
        _estimate_num_partitions(histogram_df, [_LEVEL]), *_BESIDE_LEVEL
    )

    avg_salary = F.expr(
        f"sum({SALARY_MIDPOINT} * {FREQUENCY}) / sum({FREQUENCY}) AS avg_salary"
    )
    small_stats_df = histogram_median(
        _expand_grouping_sets(small_df, [_LEVEL]), DIMENSIONS, avg_salary, slices=1
    )
    return _label_subtotals(
        small_stats_df.union(
            histogram_median(
                _expand_grouping_sets(large_df, [_LEVEL]), DIMENSIONS, avg_salary
            )
        )
    )


def _distinct_jobs_per_cell(postings: DataFrame) -> DataFrame:
    """Compute ``distinct_jobs`` for each cube cell with at least one job.

    A job whose postings share all dimension values cannot be double-counted in a subtotal, so such jobs are
    simply summed. Only jobs spanning several cells keep their id, as ``spread_job``, to be deduplicated per cell.
    """
    job_cells_df = _repartition_by_value_range(
        postings.drop(SALARY_MIDPOINT).filter(F.col("job_id").isNotNull()), "job_id"
    ).distinct()
    multi_cell_jobs_df = (
        job_cells_df.groupBy(F.col("job_id").alias("spread_job"))
        .count()
        .filter("count > 1")
    )
    flagged_df = job_cells_df.join(
        multi_cell_jobs_df, F.col("job_id") == F.col("spread_job"), "left"
    )
    base_counts_df = stage(
        flagged_df.groupBy(*DIMENSIONS, "spread_job").agg(
            F.count("*").alias(FREQUENCY)
        ),
        "dashboard-jobs",
    )

    distinct_jobs = F.expr(
        f"sum(if(spread_job IS NULL, {FREQUENCY}, 1)) AS distinct_jobs"
    )
    return (
        _label_subtotals(
            _subtotal_frequencies(base_counts_df, "spread_job", DIMENSIONS)
        )
        .groupBy(*_CELL)
        .agg(distinct_jobs)
    )


def _subtotal_frequencies(
    staged_df: DataFrame, value_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Sum the frequency of each value of ``value_col`` in every grouping set of ``dimensions``."""
    expanded_df = _expand_grouping_sets(
        _repartition_by_value_range(staged_df, value_col, dimensions), dimensions
    )
    return expanded_df.groupBy(*DIMENSIONS, value_col).agg(
        F.sum(FREQUENCY).alias(FREQUENCY)
    )


def _repartition_by_value_range(
    staged_df: DataFrame, value_col: str, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Range-partition by ``value_col`` so that rows that aggregate together are colocated in one task."""
    # Salt with the source partition id to spread heavily duplicated rows across several partitions.
    salted_df = staged_df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(
        _estimate_num_partitions(staged_df, dimensions),
        value_col,
        *DIMENSIONS,
        "_origin",
    ).drop("_origin")


def _estimate_num_partitions(staged_df: DataFrame, dimensions: Sequence[str]) -> int:
    """Estimate the partitions needed after grouping set expansion. Spark would size them by the unexpanded rows."""
    expanded_row_count = staged_df.count() * 2 ** len(dimensions)
    return max(
        math.ceil(expanded_row_count / _TASK_ROWS),
        staged_df.sparkSession.sparkContext.defaultParallelism,
    )


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Repeat each row per subset of ``dimensions``, with rolled-up ones set to null. Cleaned values are never null."""
    grouping_sets = [
        ", ".join(values)
        for values in product(*[(name, "NULL") for name in dimensions])
    ]
    other_cols = df.drop(*dimensions).columns
    return df.selectExpr(
        f"stack({len(grouping_sets)}, {', '.join(grouping_sets)}) AS ({', '.join(dimensions)})",
        *other_cols,
    )


def _label_subtotals(subtotals_df: DataFrame) -> DataFrame:
    """Add ``grouped_by`` and label rolled-up dimensions as ``ALL``."""
    grouped_dimensions = [F.when(F.col(name).isNotNull(), name) for name in DIMENSIONS]
    labeled_dimensions = {name: F.coalesce(name, F.lit(ALL)) for name in DIMENSIONS}
    return subtotals_df.withColumns(
        {"grouped_by": F.concat_ws(",", *grouped_dimensions), **labeled_dimensions}
    )
