"""Test that every query with a reference SQL statement returns the same result as that statement in DuckDB."""

import inspect
from functools import partial

import pytest

from tests.comparing import assert_matches_sql
from wagewright.cli import named_queries
from wagewright.queries import stores
from wagewright.together import run_concurrently

QUERIES = named_queries()
SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    for name, query in QUERIES.items()
    if hasattr(inspect.getmodule(query), f"{name.upper()}_SQL")
} | {
    "export_processed_parquet": stores.PROCESSED_POSTINGS_SQL,
    "export_processed_csv": stores.PROCESSED_POSTINGS_SQL,
    "scan_table": stores.RAW_POSTINGS_SQL,
    "save_table": stores.RAW_POSTINGS_SQL,
}
ORDERED_QUERIES = {
    "top_categories",
    "salary_by_category",
    "top_paying_categories",
    "salary_by_qualification",
    "top_job_per_agency",
    "top_paying_agencies",
    "salary_by_skill",
    "salary_growth",
    "recent_hiring",
    "preview_rows",
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, name, small_data, awkward_data, empty_data):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir),
            SQL_BY_QUERY[name],
            data_dir,
            ordered=name in ORDERED_QUERIES,
        )

    run_concurrently(
        spark,
        *[
            partial(check_dataset, data_dir)
            for data_dir in (small_data, awkward_data, empty_data)
        ],
    )
