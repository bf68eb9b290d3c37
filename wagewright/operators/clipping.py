"""Sigma clipping: compute each group's mean salary after iteratively removing outliers until convergence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagewright.operators.joins import lookup_join
from wagewright.operators.robust import BY_CATEGORY, FREQUENCY, pay_histogram
from wagewright.operators.running import slices_needed
from wagewright.schema import SALARY_MIDPOINT, quote
from wagewright.sources.folders import checkpoint

# Groups with at most this many distinct midpoints (tens of megabytes) are clipped within a single task.
MAX_TASK_VALUES = 1_000_000
_VALUES_PER_BATCH = 20_000

# Prevents floating-point error from removing a value that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_mean_salary(
    postings: DataFrame,
    by: Sequence[str] = BY_CATEGORY,
    num_stddevs: float = 3.0,
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Return each group's mean midpoint after clipping values beyond ``num_stddevs`` sample standard deviations.

    Each iteration removes all current outliers, until none remain. The result has the posting counts before
    and after clipping, the number of iterations that removed values, and the ``clipped_mean``. Group sizes are
    checked first: groups too large for one task are clipped with one Spark aggregation per iteration.
    """
    if not by or num_stddevs < 1:
        raise ValueError(
            "Clipping needs a grouping column and a limit of at least one deviation"
        )
    z_threshold = num_stddevs * _TOLERANCE_FACTOR
    histogram = pay_histogram(postings, by)
    if slices_needed(histogram, by, max_task_values) == 1:
        return _clip_local(histogram, by, z_threshold)

    group_stats = checkpoint(_spreads(histogram, by))
    is_small = F.col("distinct_values") <= max_task_values
    small_group_histogram = lookup_join(
        histogram, group_stats.where(is_small).select(*map(quote, by)), by
    )
    large_group_results = _clip_distributed(
        histogram, group_stats.where(~is_small), by, z_threshold
    )
    return _clip_local(small_group_histogram, by, z_threshold).unionByName(
        large_group_results
    )


def _clip_local(
    histogram: DataFrame, by: Sequence[str], z_threshold: float
) -> DataFrame:
    """Clip groups in an Arrow UDF, batching them because most are tiny and each call costs milliseconds."""
    key_schema = histogram.select(*map(quote, by)).schema.toNullable()
    stats_schema = StructType.fromDDL(
        "job_count bigint, kept_count bigint, rounds int, clipped_mean double"
    )
    arrow_types = to_arrow_schema(stats_schema).types

    def clip_group(
        values: np.ndarray, counts: np.ndarray
    ) -> tuple[int, int, int, float]:
        job_count = counts.sum()
        for iteration in count():
            mean = np.average(values, weights=counts)
            squared_deviations = (values - mean) ** 2
            is_outlier = (
                squared_deviations * (counts.sum() - 1)
                > z_threshold**2 * (squared_deviations * counts).sum()
            )
            if not is_outlier.any():
                return job_count, counts.sum(), iteration, mean
            values = values[~is_outlier]
            counts = counts[~is_outlier]

    def clip_batch(batch: pa.Table) -> pa.Table:
        groups = batch.group_by(list(by), use_threads=False).aggregate(
            [(SALARY_MIDPOINT, "list"), (FREQUENCY, "list")]
        )
        group_histograms = zip(
            groups[f"{SALARY_MIDPOINT}_list"], groups[f"{FREQUENCY}_list"]
        )
        results = [
            clip_group(values.values.to_numpy(), counts.values.to_numpy())
            for values, counts in group_histograms
        ]
        columns = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(zip(*results), arrow_types)
        ]
        return pa.table(
            [groups[name] for name in by] + columns,
            names=key_schema.names + stats_schema.names,
        )

    num_batches = histogram.count() // _VALUES_PER_BATCH + 1
    batches = histogram.groupBy(
        F.pmod(F.xxhash64(*map(quote, by)), F.lit(num_batches)).alias("_bundle")
    )
    return batches.applyInArrow(
        clip_batch, StructType(key_schema.fields + stats_schema.fields)
    )


def _clip_distributed(
    histogram: DataFrame, group_stats: DataFrame, by: Sequence[str], z_threshold: float
) -> DataFrame:
    """Clip large groups. Retained values always form an interval, so each iteration only narrows its bounds."""
    keys = [*map(quote, by), "job_count"]
    mean = F.col("clipped_mean")
    margin = F.col("deviation") * z_threshold
    has_outliers = F.coalesce(
        (mean - F.col("lowest") > margin) | (F.col("highest") - mean > margin),
        F.lit(False),
    )

    group_stats = group_stats.withColumn("job_count", F.col("kept_count"))
    converged_dfs = []
    for iteration in count():
        converged_dfs.append(
            group_stats.where(~has_outliers).select(
                *keys, "kept_count", F.lit(iteration).alias("rounds"), mean
            )
        )
        bounds = group_stats.where(has_outliers).select(
            *keys,
            F.greatest("lowest", mean - margin).alias("low"),
            F.least("highest", mean + margin).alias("high"),
        )
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)
        inliers = lookup_join(histogram, bounds, by).where(
            f"{SALARY_MIDPOINT} BETWEEN low AND high"
        )
        group_stats = checkpoint(_spreads(inliers, [*by, "job_count"]))


def _spreads(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each group in a histogram.

    Spark's numerically stable variance does not support weights, so it is computed per frequency and the
    partial results are pooled. There are few of these: n postings have fewer than sqrt(2n) distinct frequencies.
    """
    keys = [quote(name) for name in by]
    partial_stats = histogram.groupBy(*keys, FREQUENCY).agg(
        F.count("*").alias("distinct_values"),
        F.sum(FREQUENCY).alias("postings"),
        F.avg(SALARY_MIDPOINT).alias("mean"),
        F.var_pop(SALARY_MIDPOINT).alias("variance"),
        F.min(SALARY_MIDPOINT).alias("lowest"),
        F.max(SALARY_MIDPOINT).alias("highest"),
    )
    window = Window.partitionBy(*keys)
    pooled_mean = F.expr("sum(postings * mean)").over(window) / F.sum("postings").over(
        window
    )
    sum_of_squares_sql = "sum(postings * (variance + pow(mean - pooled_mean, 2)))"
    return (
        partial_stats.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum("distinct_values").alias("distinct_values"),
            F.sum("postings").alias("kept_count"),
            F.max("pooled_mean").alias("clipped_mean"),
            F.expr(
                f"sqrt(try_divide({sum_of_squares_sql}, sum(postings) - 1)) AS deviation"
            ),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
