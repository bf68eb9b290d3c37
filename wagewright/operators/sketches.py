"""Approximate profiling that shuffles fixed-size sketches instead of raw values.

A large table has hundreds of thousands of input partitions, too many sketches for one task to merge.
A two-stage aggregation first reduces them to a few hundred, then to one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewright.functions.identity import hash_input_sql
from wagewright.operators.profiling import stack_columns
from wagewright.schema import literal, quote, require_columns

# Columns that tend to be dominated by a few values.
HEAVY_HITTER_COLUMNS = ("agency", "business_title", "job_category", "work_location")

_MERGE_GROUPS = 256


def approx_distinct_counts(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, with null as a distinct value.

    Uses HyperLogLog with ``2 ** precision_bits`` registers; the default has a standard error of 0.6%.
    """
    # Hash first so that one sketch type supports every data type and null counts as a distinct value.
    hashed_df = df.selectExpr(
        *[
            f"xxhash64({hash_input_sql(field)}) AS hash_{i}"
            for i, field in enumerate(df.schema)
        ],
        *[
            f"isnotnull({quote(name)}) AS filled_{i}"
            for i, name in enumerate(df.columns)
        ],
    )
    counts_sql = ", ".join(f"count_if(filled_{i})" for i in range(len(df.columns)))
    sketches_sql = ", ".join(
        f"hll_sketch_agg(hash_{i}, {precision_bits})" for i in range(len(df.columns))
    )
    partial_df = hashed_df.groupBy(_merge_group()).agg(
        F.expr(f"array({counts_sql}) AS counts"),
        F.expr(f"array({sketches_sql}) AS sketches"),
    )
    stats_sql = ", ".join(
        f"struct({literal(name)} AS column_name, coalesce(sum(counts[{i}]), 0) AS value_count,"
        f" hll_sketch_estimate(hll_union_agg(sketches[{i}])) AS approx_unique)"
        for i, name in enumerate(df.columns)
    )
    return partial_df.selectExpr(f"array({stats_sql}) AS figures").select(
        F.inline_outer("figures")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] = HEAVY_HITTER_COLUMNS, support: float = 0.01
) -> DataFrame:
    """Return the non-null values with a relative frequency of at least ``support``, with estimated counts.

    Values below half of ``support`` are never returned. Regardless of row order, the frequent-items
    sketch guarantees a count error below ``support / 10`` of the total row count.
    """
    if not 0.0001 <= support <= 1:
        raise ValueError("The support must lie between 0.0001 and 1")
    max_tracked = math.ceil(50 / support)
    top_k = math.ceil(2 / support)
    return (
        stack_columns(df, require_columns(df, *columns))
        .groupBy("column_name", _merge_group())
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"approx_top_k_accumulate(column_value, {max_tracked}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (column_value, approx_count)",
        )
        .filter(
            F.col("column_value").isNotNull()
            & (F.col("approx_count") >= F.col("row_count") * support * 0.75)
        )
        .select("column_name", "column_value", "approx_count")
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
