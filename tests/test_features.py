import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wagewright.functions import dates, salary
from wagewright.operators import features
from wagewright.sources.tables import create_dataframe


def test_skips_features_with_missing_source_column(spark):
    schema = "Business_Title string, Salary_Range_From long, Salary_Range_To long"
    raw_df = create_dataframe(spark, [("Gardener", 56000, 74000)], schema)
    features_df = features.add_features(raw_df).drop(*raw_df.columns)
    assert features_df.dtypes == [
        ("salary_midpoint", "double"),
        ("salary_range_width", "bigint"),
        ("salary_level", "string"),
        ("is_high_salary", "int"),
        ("title_length", "int"),
    ]
    assert_same_rows(features_df, [(65000.0, 18000, "Mid-Level", 0, 8)])
    assert (
        "title_length"
        not in features.add_features(raw_df.drop("Business_Title")).columns
    )


def test_salary_level_and_high_salary_flag_at_boundaries(spark):
    expected = [
        (49999.5, "Entry-Level", 0),
        (50000.0, "Mid-Level", 0),
        (80000.0, "Senior-Level", 0),
        (99999.5, "Senior-Level", 0),
        (100000.0, "Senior-Level", 1),
        (120000.0, "Executive-Level", 1),
        (math.nan, "Executive-Level", 1),
        (None, "Executive-Level", 0),
    ]
    df = create_dataframe(spark, [row[:1] for row in expected], "pay double")
    assert_same_rows(
        df.select("pay", salary.salary_level(df.pay), salary.is_high_salary(df.pay)),
        expected,
    )
    custom_level = salary.salary_level(
        df.pay, [60000], ["low", "high"], missing_label="none"
    )
    assert_same_rows(
        df.groupBy(custom_level).count(), [("low", 2), ("high", 5), ("none", 1)]
    )


def test_midpoint_of_large_integers_does_not_overflow(spark):
    raw_df = create_dataframe(
        spark, [(2**31 - 1, 2**31 - 1)], "salary_range_from int, salary_range_to int"
    )
    assert features.add_features(raw_df).first().salary_midpoint == 2**31 - 1


def test_dates_are_parsed_strictly_in_any_time_zone(spark):
    expected = [
        (" 2020-03-15 ", date(2020, 3, 15), "iso"),
        ("2020-03-15T23:30:00-11:00", date(2020, 3, 15), "iso"),
        ("2020-02-29 or so", date(2020, 2, 29), "iso"),
        ("03/15/2020", date(2020, 3, 15), "month_first"),
        # This date does not exist in the Pacific/Apia (Samoa) time zone.
        ("12/30/2011", date(2011, 12, 30), "month_first"),
        ("7-Apr-2023", date(2023, 4, 7), "named"),
        *[(text, None, "missing") for text in (None, "", "  ")],
        *[
            (text, None, "unparsed")
            for text in ("2020-02-30", "02/30/2020", "0000-01-01", "07-ABC-2023")
        ],
        *[
            (text, None, "unparsed")
            for text in ("3/5/2020", "2020", "2020-3-5", "٢٠٢٠-03-15")
        ],
        *[
            (text, None, "unparsed")
            for text in ("2020-03-15\n", "2020-03-150", "03/15/2020 ?")
        ],
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    raw_df = create_dataframe(
        session, [row[:1] for row in expected], "posting_date string"
    )
    formats = {**dates.EXTRA_DATE_FORMATS, "named": "d-MMM-yyyy"}
    assert_same_rows(features.parse_mixed_dates(raw_df, formats=formats), expected)


@pytest.mark.parametrize(
    ("kind", "value"),
    [("date", date(2021, 7, 4)), ("timestamp_ntz", datetime(2021, 7, 4, 23))],
)
def test_posting_date_accepts_date_and_timestamp_types(spark, kind, value):
    raw_df = create_dataframe(
        spark,
        [(1, 2, value)],
        f"salary_range_from int, salary_range_to int, posting_date {kind}",
    )
    assert_same_rows(
        features.add_features(raw_df).select("posting_year", "posting_month"),
        [(2021, 7)],
    )


@pytest.mark.parametrize("date_format", ["MM/dd/yy", "yyyy-MM", "dd dd MM yyyy"])
def test_unsupported_date_format_raises(spark, date_format):
    with pytest.raises(ValueError, match="Unsupported date format"):
        dates.parse_date_with_format(F.col("text"), date_format)


def test_selects_first_string_column_matching_name_hint(spark):
    raw_df = create_dataframe(
        spark,
        [],
        "skill_count int, title string, Preferred_Skills string, job_description string",
    )
    assert features.select_text_column(raw_df) == "Preferred_Skills"
    with pytest.raises(ValueError, match="No text to search"):
        features.add_skill_flags(raw_df.select("title"))


@pytest.mark.parametrize(("whole_words", "inside_words"), [(False, 1), (True, 0)])
def test_skill_flags_match_substrings_or_whole_words(spark, whole_words, inside_words):
    raw_df = create_dataframe(
        spark,
        [("Maintain JavaScript laws",), ("AI, java (AWS), c++",), (None,)],
        "description string",
    )
    flagged_df = features.add_skill_flags(
        raw_df, ["AI", "Java", "AWS", "C++", "O'Caml"], whole_words=whole_words
    )
    assert flagged_df.columns == [
        "description",
        "has_ai",
        "has_java",
        "has_aws",
        "has_c++",
        "has_o'caml",
    ]
    assert_same_rows(
        flagged_df.drop("description"),
        [(inside_words,) * 3 + (0, 0), (1, 1, 1, 1, 0), (0, 0, 0, 0, 0)],
    )
