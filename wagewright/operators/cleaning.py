"""Cleaning transformations for raw postings. Every step is lazy and supports streaming DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from wagewright.functions.salary import has_salary
from wagewright.operators.copies import (
    repeated_hashes,
    split_duplicate_candidates,
    with_row_hash,
)
from wagewright.schema import (
    SALARY_FROM,
    SALARY_TO,
    find_column,
    literal,
    quote,
    require_salary_bounds,
    get_string_columns,
)

# Default fill value for null strings.
UNKNOWN = "Unknown"


def standardize_names(df: DataFrame) -> DataFrame:
    """Strip column names and replace their inner spaces with underscores.

    Raises ValueError if the resulting names collide. The comparison is case-insensitive, as in Spark.
    """
    names = ["_".join(name.strip().split(" ")) for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        old for old, new in zip(df.columns, names) if name_counts[new.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"Column names collide once standardized: {collisions}")
    return df if names == df.columns else df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns.

    Only rows with a possibly duplicated hash are shuffled and compared, so no task buffers its entire input.
    This scans a batch input three times, so materialize nondeterministic or expensive inputs first.
    """
    if df.isStreaming:
        return df.distinct()
    hashed_df = with_row_hash(df)
    unique_df, candidates_df = split_duplicate_candidates(
        hashed_df, repeated_hashes(hashed_df)
    )
    return unique_df.union(candidates_df.distinct())


def fill_salaries(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace null and NaN salary bounds with ``value``. Return ``df`` unchanged if either column is missing.

    With the default value, a posting with only one bound gets a midpoint of half that bound.
    """
    if not (find_column(df, SALARY_FROM) and find_column(df, SALARY_TO)):
        return df
    return _replace_columns(df, _fill_bounds_sql(df, value))


def filter_valid_salary(df: DataFrame) -> DataFrame:
    """Keep the rows in which at least one salary bound is a positive number."""
    require_salary_bounds(df)
    return df.filter(has_salary())


def fill_strings(df: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls with ``value`` in every string column. Empty strings are left unchanged."""
    expressions = {
        name: f"coalesce({quote(name)}, {literal(value)})"
        for name in get_string_columns(df)
    }
    return _replace_columns(df, expressions)


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from every string column. Tabs, line breaks and non-breaking spaces are preserved."""
    return _replace_columns(
        df, {name: f"trim({quote(name)})" for name in get_string_columns(df)}
    )


def tidy_text(name: str) -> Column:
    """Return a string column trimmed and with nulls filled, as in ``clean_postings``."""
    return F.expr(_clean_text_sql(name)).alias(name)


def normalize_values(df: DataFrame) -> DataFrame:
    """Fill missing salaries, and fill and trim all string columns, in one projection that drops no rows."""
    string_expressions = {
        name: _clean_text_sql(name) for name in get_string_columns(df)
    }
    return _replace_columns(df, string_expressions | _fill_bounds_sql(df, 0))


def clean_postings(df: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows without a salary, then fill nulls and trim strings.

    Deduplication compares raw values, so rows that become equal only after filling or trimming are all kept.
    Rows without a salary are filtered out first, which gives the same result and shuffles less data.
    """
    return normalize_values(drop_duplicate_rows(filter_valid_salary(df)))


def _clean_text_sql(name: str) -> str:
    return f"coalesce(trim({quote(name)}), {literal(UNKNOWN)})"


def _fill_bounds_sql(df: DataFrame, value: float) -> dict[str, str]:
    expressions = {}
    for name in require_salary_bounds(df):
        data_type = df.schema[name].dataType
        fill_value_sql = f"CAST({value} AS {data_type.simpleString()})"
        expressions[name] = f"coalesce({quote(name)}, {fill_value_sql})"
        if isinstance(data_type, (FloatType, DoubleType)):
            expressions[name] = f"nanvl({expressions[name]}, {fill_value_sql})"
    return expressions


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column names and order."""
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quote(name)}"
                if name in expressions
                else quote(name)
            )
            for name in df.columns
        ]
    )
