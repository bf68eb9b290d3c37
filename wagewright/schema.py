"""Posting schemas and helpers for column lookup and schema validation.

Operators use lowercase column names and resolve them case-insensitively, as Spark does, so a table with
``Salary_Range_From`` works like one with ``salary_range_from``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALARY_FROM = "salary_range_from"
SALARY_TO = "salary_range_to"
SALARY_MIDPOINT = "salary_midpoint"

# Composite key, because the same job is advertised both internally and externally.
POSTING_KEY = ("job_id", "posting_type")

POSTING_SCHEMA = StructType(
    [
        StructField("job_id", LongType()),
        StructField("agency", StringType()),
        StructField("posting_type", StringType()),
        StructField("number_of_positions", IntegerType()),
        StructField("business_title", StringType()),
        StructField("civil_service_title", StringType()),
        StructField("title_classification", StringType()),
        StructField("title_code_no", StringType()),
        StructField("title_level", StringType()),
        StructField("job_category", StringType()),
        StructField("full_time_part_time_indicator", StringType()),
        StructField("career_level", StringType()),
        StructField(SALARY_FROM, DoubleType()),
        StructField(SALARY_TO, DoubleType()),
        StructField("salary_frequency", StringType()),
        StructField("work_location", StringType()),
        StructField("division_work_unit", StringType()),
        StructField("job_description", StringType()),
        StructField("minimum_qual_requirements", StringType()),
        StructField("preferred_skills", StringType()),
        StructField("additional_information", StringType()),
        StructField("to_apply", StringType()),
        StructField("hours_shift", StringType()),
        StructField("work_location_1", StringType()),
        StructField("recruitment_contact", StringType()),
        StructField("residency_requirement", StringType()),
        StructField("posting_date", StringType()),
        StructField("post_until", DateType()),
        StructField("posting_updated", DateType()),
        StructField("process_date", DateType()),
    ]
)

# Ingestion metadata that the landing zone adds to each posting.
ARRIVAL_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)
ARRIVAL_COLUMNS = tuple(ARRIVAL_SCHEMA.names)
FEED_SCHEMA = StructType(ARRIVAL_SCHEMA.fields + POSTING_SCHEMA.fields)


def quote(name: str) -> str:
    """Quote a column name with backticks so that dots, dashes and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format ``text`` as a Spark SQL string literal.

    Per-column expressions on wide tables are built as SQL strings, which takes one JVM call
    where the Column API takes hundreds.
    """
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name in ``df`` that matches ``name`` case-insensitively, or None if there is no match."""
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )


def require_columns(df: DataFrame, *names: str) -> list[str]:
    """Resolve ``names`` case-insensitively to column names in ``df``. Raises ValueError listing any missing ones."""
    resolved = [find_column(df, name) for name in names]
    missing = [name for name, column in zip(names, resolved) if column is None]
    if missing:
        raise ValueError(
            f"The table lacks the required column(s): {', '.join(missing)}"
        )
    return resolved


def require_salary_bounds(df: DataFrame) -> list[str]:
    """Return the lower and upper salary bound column names. Raises ValueError unless both exist and are numeric."""
    bound_columns = require_columns(df, SALARY_FROM, SALARY_TO)
    for name in bound_columns:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise ValueError(
                f"Salary column {name} must be numeric, not {data_type.simpleString()}"
            )
    return bound_columns


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_posting_columns(feed_df: DataFrame) -> list[str]:
    """Return the feed's column names, excluding ingestion metadata."""
    return [name for name in feed_df.columns if name.lower() not in ARRIVAL_COLUMNS]
