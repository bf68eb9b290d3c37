import math
import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows, get_final_plan
from wagewright.functions.identity import fingerprint
from wagewright.operators import audits, cleaning, copies
from wagewright.operators.processing import process_postings, select_processed_columns
from wagewright.sources.tables import create_dataframe

SALARY_RANGE_SCHEMA = "salary_range_from double, salary_range_to double"


def test_cleaning_deduplicates_fills_nulls_and_preserves_schema(spark):
    rows = [("Law", "Clerk", 41000, 52000)] * 2 + [
        ("Parks", "Ranger", None, 48000),
        ("Water", None, 90000, None),
    ]
    schema = "Job_Category string, `Title.1` string, Salary_Range_From long, Salary_Range_To long"
    raw_df = create_dataframe(spark, rows, schema)
    cleaned_df = cleaning.clean_postings(raw_df)
    assert cleaned_df.dtypes == raw_df.dtypes
    expected = [
        ("Law", "Clerk", 41000, 52000),
        ("Parks", "Ranger", 0, 48000),
        ("Water", "Unknown", 90000, 0),
    ]
    assert_same_rows(cleaned_df, expected)


def test_keeps_rows_that_become_duplicates_after_fill_or_trim(spark):
    rows = [
        ("a", 1.0, 2.0),
        (" a ", 1.0, 2.0),
        (None, None, 2.0),
        ("Unknown", math.nan, 2.0),
    ]
    cleaned_df = cleaning.clean_postings(
        create_dataframe(spark, rows, f"title string, {SALARY_RANGE_SCHEMA}")
    )
    assert_same_rows(cleaned_df, [("a", 1.0, 2.0)] * 2 + [("Unknown", 0.0, 2.0)] * 2)


def test_requires_at_least_one_positive_non_nan_salary_bound(spark):
    rows = [
        (None, None),
        (0.0, 0.0),
        (-1.0, 0.0),
        (math.nan, math.nan),
        (-1.0, 5.0),
        (9.0, 3.0),
        (math.inf, None),
    ]
    cleaned_df = cleaning.clean_postings(
        create_dataframe(spark, rows, SALARY_RANGE_SCHEMA)
    )
    assert_same_rows(cleaned_df, [(-1.0, 5.0), (9.0, 3.0), (math.inf, 0.0)])


def test_trims_only_ascii_spaces_and_does_not_fill_blank_strings(spark):
    expected_by_input = {
        None: "Unknown",
        "  ": "",
        " \ta ": "\ta",
        "a\xa0": "a\xa0",
        "a\n ": "a\n",
    }
    raw_df = create_dataframe(
        spark,
        [(text, 1.0, 1.0) for text in expected_by_input],
        f"text string, {SALARY_RANGE_SCHEMA}",
    )
    assert_same_rows(
        cleaning.clean_postings(raw_df).select("text"),
        [(text,) for text in expected_by_input.values()],
    )


def test_preserves_decimal_salary_type(spark):
    raw_df = create_dataframe(
        spark,
        [(None, Decimal("10.50"))],
        SALARY_RANGE_SCHEMA.replace("double", "decimal(9,2)"),
    )
    assert_same_rows(cleaning.clean_postings(raw_df), [(Decimal(0), Decimal("10.50"))])


def test_chained_steps_match_clean_postings(spark):
    raw_df = made_up.table(spark, made_up.generate_edge_case_postings(150, seed=3))
    valid_df = cleaning.filter_valid_salary(
        cleaning.fill_salaries(cleaning.drop_duplicate_rows(raw_df))
    )
    assert_same_rows(
        cleaning.trim_strings(cleaning.fill_strings(valid_df)),
        cleaning.clean_postings(raw_df),
    )


def test_error_names_missing_or_non_numeric_salary_column(spark):
    with pytest.raises(ValueError, match="salary_range_to"):
        cleaning.clean_postings(create_dataframe(spark, [], "salary_range_from double"))
    with pytest.raises(ValueError, match="salary_range_from must be numeric"):
        cleaning.clean_postings(
            create_dataframe(
                spark, [], "salary_range_from string, salary_range_to double"
            )
        )


def test_fill_salaries_is_noop_when_a_salary_column_is_missing(spark):
    assert_same_rows(
        cleaning.fill_salaries(
            create_dataframe(spark, [(None,)], "salary_range_from double")
        ),
        [(None,)],
    )


def test_standardizes_column_names_and_rejects_collisions(spark):
    raw_df = create_dataframe(
        spark, [], "` Job  Category\t` int, `a.b` int, `Full-Time/Part-Time x` int"
    )
    assert cleaning.standardize_names(raw_df).columns == [
        "Job__Category",
        "a.b",
        "Full-Time/Part-Time_x",
    ]
    with pytest.raises(ValueError, match=r"\['a b', 'A_b'\]"):
        cleaning.standardize_names(
            create_dataframe(spark, [], "`a b` int, A_b int, c int")
        )


def test_select_processed_columns_matches_full_processing(spark):
    raw_df = made_up.table(spark, made_up.generate_edge_case_postings(300, seed=4))
    columns = [
        "agency",
        "salary_level",
        "posting_year",
        F.upper("business_title").alias("title"),
    ]
    assert_same_rows(
        select_processed_columns(raw_df, *columns),
        process_postings(raw_df).select(*columns),
    )


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "a string, b string",
            list(product([None, "", "x", "xy", "yz", "z"], repeat=2)),
        ),
        (
            "a double, b int",
            [
                (0.0, 0),
                (-0.0, 0),
                (math.nan, None),
                (-math.nan, None),
                (None, 0),
                (0.0, None),
            ],
        ),
        (
            "a array<int>, b struct<x:int,y:int>",
            [([1, None], None), ([None, 1], None), ([], {"x": 1}), ([], {"y": 1})],
        ),
        (
            ", ".join(f"c{i} int" for i in range(70)),
            [[None] * i + [1] + [None] * (69 - i) for i in range(70)],
        ),
    ],
    ids=["texts", "numbers", "nested", "wide"],
)
def test_distinct_fingerprint_count_matches_distinct_row_count(spark, schema, rows):
    df = create_dataframe(spark, rows * 2, schema)
    assert df.select(fingerprint(df)).distinct().count() == df.distinct().count()


def test_scan_stages_aggregate_only_on_hashes(spark):
    raw_df = spark.range(3000, numPartitions=3).selectExpr(
        "repeat(string(id % 2900), 200) AS text"
    )
    deduplicated_df = cleaning.drop_duplicate_rows(raw_df)
    stages = re.split("Exchange|Union", get_final_plan(deduplicated_df))
    scan_stages = [
        stage.partition("Range (")[0] for stage in stages if "Range (" in stage
    ]
    assert 1 <= len(scan_stages) <= 3 and not any(
        re.search(r"Aggregate\(keys?=\[text", stage) for stage in scan_stages
    )
    assert deduplicated_df.count() == 2900


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "a string, `b.c` string",
            list(product([None, "", "x", "X", "x ", "\xe9", "e\u0301"], repeat=2)),
        ),
        (
            "a double, b int",
            [
                (0.0, 0),
                (-0.0, 0),
                (math.nan, None),
                (-math.nan, None),
                (None, 0),
                (0.0, None),
            ],
        ),
        (
            "a array<double>",
            [([0.0],), ([-0.0],), ([1.0, None],), ([None, 1.0],), (None,)],
        ),
        ("a int", []),
    ],
    ids=["texts", "numbers", "nested", "empty"],
)
def test_deduplicates_by_value_regardless_of_hash(spark, schema, rows):
    raw_df = create_dataframe(spark, rows + rows[-1:] * 50, schema)
    assert_same_rows(cleaning.drop_duplicate_rows(raw_df), raw_df.distinct())


def test_deduplication_respects_column_collation(spark):
    raw_df = create_dataframe(spark, [("a",), ("A",), ("b",)], "text string")
    assert (
        cleaning.drop_duplicate_rows(
            raw_df.select(F.collate("text", "UTF8_LCASE"))
        ).count()
        == 2
    )


def test_saturated_duplicate_hash_filter_loses_no_rows(spark, monkeypatch):
    monkeypatch.setattr(copies, "_FILTER_WORDS", 1)
    assert_same_rows(
        cleaning.drop_duplicate_rows(spark.range(900).union(spark.range(500))),
        spark.range(900),
    )


def test_ungrouped_audit_row_counts_reconcile(spark):
    raw_df = made_up.table(spark, made_up.generate_edge_case_postings(150, seed=5))
    audit = audits.cleaning_audit(raw_df, by=()).first()
    assert (
        audit.input_rows
        == 150
        == audit.duplicates_removed + audit.invalid_removed + audit.output_rows
    )
    assert audit.output_rows == cleaning.clean_postings(raw_df).count()
