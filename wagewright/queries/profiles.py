"""Data profiling queries for the raw postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wagewright.operators import profiling, sketches
from wagewright.plans.explore import explore_table
from wagewright.queries.inputs import raw_postings
from wagewright.queries.sql_parts import (
    POSTING_COLUMNS_SQL,
    KEY_CATEGORICAL_COLUMNS,
    POSTING_COLUMNS,
    STRING_COLUMNS,
    union_all,
)
from wagewright.schema import POSTING_SCHEMA
from wagewright.sources.exports import read_parquet, write_results
from wagewright.sources.folders import join_path, new_work_folder
from wagewright.sources.tables import catalog_view, read_table


def explore_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job, write its four outputs, and return the summary of columns, nulls and duplicates."""
    with catalog_view(read_table(spark, data_dir, "job_postings")) as view_name:
        exploration = explore_table(spark, view_name)
    output_dir = new_work_folder(spark, "exploration")
    write_results(spark, exploration._asdict(), output_dir)
    return read_parquet(
        spark, join_path(output_dir, "columns"), exploration.columns.schema
    )


_COLUMN_KINDS = {
    "string": "categorical",
    "int": "numerical",
    "bigint": "numerical",
    "double": "numerical",
    "date": "other",
}
_DISTINCT_COUNT_TEMPLATE = (
    "(SELECT count(*) FROM (SELECT DISTINCT {} FROM job_postings))"
)
_COLUMN_STATS = union_all(
    f"""SELECT '{field.name}' AS column_name, {position} AS column_position,
        '{field.dataType.simpleString()}' AS data_type, '{_COLUMN_KINDS[field.dataType.simpleString()]}' AS kind,
        count(*) - count({field.name}) AS null_count, coalesce(100 * null_count / nullif(count(*), 0), 0) AS null_pct,
        {_DISTINCT_COUNT_TEMPLATE.format(field.name) if field.name in KEY_CATEGORICAL_COLUMNS else "NULL::BIGINT"} AS unique_count,
        count(*) AS row_count FROM job_postings"""
    for position, field in enumerate(POSTING_SCHEMA, start=1)
)
EXPLORE_POSTINGS_SQL = f"""
SELECT *, {len(POSTING_COLUMNS)} AS column_count, row_count - {_DISTINCT_COUNT_TEMPLATE.format(POSTING_COLUMNS_SQL)} AS duplicate_rows
FROM ({_COLUMN_STATS})"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts."""
    return profiling.table_shape(raw_postings(spark, data_dir))


TABLE_SHAPE_SQL = f"SELECT count(*) AS row_count, {len(POSTING_COLUMNS)} AS column_count FROM job_postings"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selected columns of the ten most recently updated postings."""
    columns = [
        "posting_updated",
        "job_id",
        "agency",
        "business_title",
        "salary_range_from",
        "salary_range_to",
    ]
    return profiling.preview_rows(
        raw_postings(spark, data_dir),
        columns,
        order_by=[F.desc(name) for name in columns],
    )


PREVIEW_ROWS_SQL = """
SELECT posting_updated, job_id, agency, business_title, salary_range_from, salary_range_to
FROM job_postings ORDER BY ALL DESC NULLS LAST LIMIT 10"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of every column."""
    return profiling.null_counts(raw_postings(spark, data_dir))


NULL_COUNTS_SQL = f"SELECT {', '.join(f'count(*) - count({name}) AS {name}' for name in POSTING_COLUMNS)} FROM job_postings"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage, one row per column."""
    return profiling.null_profile(raw_postings(spark, data_dir))


NULL_PROFILE_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(*) AS row_count,
        coalesce(100 * null_count / nullif(row_count, 0), 0) AS null_pct FROM job_postings"""
    for name in POSTING_COLUMNS
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each."""
    return profiling.duplicate_count(raw_postings(spark, data_dir))


DUPLICATE_COUNT_SQL = f"""
SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (SELECT count(*) AS total_rows, {_DISTINCT_COUNT_TEMPLATE.format(POSTING_COLUMNS_SQL)} AS distinct_rows FROM job_postings)"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every numeric and string column."""
    return profiling.describe_columns(raw_postings(spark, data_dir))


DESCRIBE_COLUMNS_SQL = union_all(
    [
        f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
            if(isnan(mean_value) AND value_count > 1, mean_value, stddev_samp({name}) FILTER (isfinite({name}::DOUBLE)))
                AS std_dev,
            min({name})::DOUBLE AS min_number, max({name} + 0)::DOUBLE AS max_number,
            NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM job_postings"""
        for name in POSTING_COLUMNS
        if isinstance(POSTING_SCHEMA[name].dataType, NumericType)
    ]
    + [
        f"SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name}) FROM job_postings"
        for name in STRING_COLUMNS
    ]
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count per column, to help identify key, categorical and constant columns."""
    return profiling.distinct_counts(raw_postings(spark, data_dir))


DISTINCT_COUNTS_SQL = union_all(
    f"SELECT '{name}' AS column_name, {_DISTINCT_COUNT_TEMPLATE.format(name)} AS unique_count"
    for name in POSTING_COLUMNS
)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each key categorical column."""
    return profiling.value_frequencies(raw_postings(spark, data_dir))


VALUE_FREQUENCIES_SQL = union_all(
    f"""SELECT '{name}' AS column_name,
        row_number() OVER (ORDER BY count(*) DESC, {name} NULLS LAST)::INT AS value_rank,
        {name} AS column_value, count(*) AS row_count
        FROM job_postings GROUP BY {name} QUALIFY value_rank <= 10"""
    for name in KEY_CATEGORICAL_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count per column, for tables too large to count exactly."""
    return sketches.approx_distinct_counts(raw_postings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agencies, titles, categories and locations that appear in at least 1% of rows."""
    return sketches.approx_frequent_values(raw_postings(spark, data_dir))
