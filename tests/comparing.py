"""Assertion helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "job_postings",
    "posting_feed",
    "posting_files",
    "skill_labels",
    "skill_terms",
)
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same schema and rows as ``sql`` run in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            if name in sql:
                # Load into a table, because Parquet statistics ignore NaN and DuckDB uses them for filter pushdown.
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(path)]
                )
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(df, relation.fetchall(), ordered)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, comparing floats with a tolerance."""
    actual = _as_tuples(actual)
    expected = _as_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan, without the initial plans that AQE also prints."""
    df.collect()
    plan_lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if skip_depth is not None and depth <= skip_depth:
            skip_depth = None
        if skip_depth is None and "== Initial Plan ==" in line:
            skip_depth = depth
        if skip_depth is None:
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _as_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: Sequence) -> tuple:
    float_values = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    exact_values = [
        "" if isinstance(value, float) and not math.isnan(value) else repr(value)
        for value in row
    ]
    return exact_values, float_values


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
