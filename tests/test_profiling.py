import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows
from wagewright.operators import profiling, pruning, quality, sketches
from wagewright.plans.explore import explore_table
from wagewright.queries import profiles
from wagewright.schema import FEED_SCHEMA
from wagewright.sources.tables import catalog_view, create_dataframe


def test_explore_table_handles_arbitrary_schema(spark):
    schema = "`Job Category` string, `it's.odd` decimal(10,2), tags array<string>, day date, ratio float, count int"
    rows = [("a", Decimal(1), ["x"], None, math.nan, 1)] * 2 + [
        (None, Decimal(4), None, date(2020, 1, 1), 1.0, 1)
    ]
    with catalog_view(create_dataframe(spark, rows, schema)) as view_name:
        profile = explore_table(spark, view_name)
    assert_same_rows(
        profile.columns.select(
            "column_name",
            "kind",
            "null_count",
            "unique_count",
            "row_count",
            "duplicate_rows",
        ),
        [
            ("Job Category", "categorical", 1, 2, 3, 1),
            ("it's.odd", "other", 0, None, 3, 1),
            ("tags", "other", 1, None, 3, 1),
            ("day", "other", 2, None, 3, 1),
            ("ratio", "numerical", 0, None, 3, 1),
            ("count", "numerical", 0, None, 3, 1),
        ],
    )
    assert profile.preview.count() == 3
    assert_same_rows(
        profile.frequent_values,
        [("Job Category", 1, "a", 2), ("Job Category", 2, None, 1)],
    )
    assert_same_rows(
        profile.statistics,
        [
            ("Job Category", 2, None, None, None, None, "a", "a"),
            ("it's.odd", 3, 2.0, math.sqrt(3), 1.0, 4.0, None, None),
            ("ratio", 3, math.nan, math.nan, 1.0, math.nan, None, None),
            ("count", 3, 1.0, 0.0, 1.0, 1.0, None, None),
        ],
    )


def test_explore_table_without_key_numeric_or_string_columns(spark):
    with catalog_view(create_dataframe(spark, [(True,)], "flag boolean")) as view_name:
        assert [df.count() for df in explore_table(spark, view_name)] == [1, 1, 0, 0]


def test_column_catalog_and_distinct_counts_for_selected_columns(spark):
    df = create_dataframe(
        spark, [("a", 0.0), ("a", -0.0), (None, math.nan)], "agency string, pay double"
    )
    expected = [
        (1, "agency", "string", True, "categorical"),
        (2, "pay", "double", True, "numerical"),
    ]
    assert_same_rows(profiling.column_catalog(df), expected)
    assert_same_rows(
        profiling.distinct_counts(df, ["pay", "agency", "absent"]),
        [("agency", 2), ("pay", 2)],
    )
    assert_same_rows(profiling.distinct_counts(df, ["absent"]), [])


def test_drop_sparse_columns_keeps_column_exactly_at_null_threshold(spark):
    rows = [
        (1, "a", math.nan),
        (2, None, math.nan),
        (None, None, math.nan),
        (None, None, None),
    ]
    pruned = pruning.drop_sparse_columns(
        create_dataframe(spark, rows, "`a.half` int, most string, nan double")
    )
    assert pruned.table.columns == ["a.half", "nan"]
    assert pruned.table.count() == 4


def test_drops_only_constant_and_exact_duplicate_columns(spark):
    columns = {
        "a int": [1, 2, None],
        "shuffled int": [2, None, 1],
        "wider long": [1, 2, None],
        "copy int": [1, 2, None],
        "again int": [1, 2, None],
        "nearly int": [7, 7, None],
        "nan double": [math.nan] * 3,
        "nan_too double": [math.nan] * 3,
        "nothing string": [None] * 3,
    }
    pruned = pruning.drop_redundant_columns(
        create_dataframe(spark, zip(*columns.values()), ", ".join(columns))
    )
    assert pruned.table.columns == ["a", "shuffled", "wider", "nearly"]
    assert_same_rows(
        pruned.decisions.filter("verdict != 'kept'"),
        [(name, "copy", "a") for name in ("copy", "again")]
        + [(name, "constant", None) for name in ("nan", "nan_too", "nothing")],
    )


def test_quality_thresholds_are_inclusive_and_configurable(spark):
    rows = [
        made_up.make_posting(job_id=i, salary_range_to=None if i < 29 else 1.0)
        for i in range(100)
    ]
    raw_df = made_up.table(spark, rows)
    for threshold, passed in ((29, True), (28.99, False)):
        checks_df = quality.quality_checks(raw_df, {"missing_salary": threshold})
        assert_same_rows(
            checks_df.filter("failed_rows > 0"),
            [("missing_salary", 29, 29.0, float(threshold), passed)],
        )
    with pytest.raises(ValueError, match="typo"):
        quality.quality_checks(raw_df, {"typo": 1})


def test_anomaly_is_flagged_only_when_strictly_above_tolerance(spark):
    zero_counts_by_day = {0: 1, 7: 4, 20: 1, 21: 5, 29: 15}
    rows = [
        made_up.make_feed_row(
            15 * day + i, day, job_id=i, salary_range_from=float(i >= zero_count)
        )
        for day, zero_count in zero_counts_by_day.items()
        for i in range(15)
    ]
    anomalies_df = quality.quality_anomalies(
        made_up.table(spark, rows, FEED_SCHEMA)
    ).filter("is_anomaly")
    assert_same_rows(
        anomalies_df.select("delivery_date", "rule_name"),
        [(date(2024, 11, 22), "zero_salary")],
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = dict(profiles.distinct_counts(spark, data_dir).collect())
    null_stats = profiles.null_profile(spark, data_dir).collect()
    non_null_counts = {
        row.column_name: row.row_count - row.null_count for row in null_stats
    }
    estimates = profiles.approx_distinct_counts(spark, data_dir).collect()
    assert {name: value_count for name, value_count, _ in estimates} == non_null_counts
    for name, _, estimate in estimates:
        assert abs(estimate - exact_counts[name]) <= max(2, 0.05 * exact_counts[name])


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    value_expr = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 30 = 1 THEN NULL WHEN id % 300 IN (2, 5, 8) THEN ''"
        " WHEN id % 300 = 11 THEN 'rare' ELSE string(id) END"
    )
    frequent_df = sketches.approx_frequent_values(
        spark.range(num_rows, numPartitions=5).select(value_expr.alias("v")), ["v"]
    )
    counts = {row.column_value: row.approx_count for row in frequent_df.collect()}
    assert counts == pytest.approx(
        {"third": num_rows / 3, "": num_rows / 100}, abs=0.001 * num_rows
    )


def test_empty_table_has_no_frequent_values(spark, empty_data):
    assert profiles.approx_frequent_values(spark, empty_data).collect() == []
