from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, get_final_plan
from wagewright.operators.deliveries import split_by_arrival_period
from wagewright.operators.features import FEATURES
from wagewright.operators.versions import get_valid_versions
from wagewright.plans import gated_load
from wagewright.plans.gated_load import ValidatedStore
from wagewright.plans.refresh import (
    CategoryPayStore,
    PostingStore,
    filter_newer_versions,
)
from wagewright.queries import refreshes
from wagewright.queries.inputs import raw_feed, raw_postings
from wagewright.schema import FEED_SCHEMA, POSTING_KEY
from wagewright.sources import versioned


def inject_write_failure(monkeypatch, module, path_fragment: str):
    """Patch ``module.write_parquet`` to raise when the output path contains ``path_fragment``."""
    original_write = module.write_parquet

    def write_or_raise(df, folder):
        if path_fragment in folder:
            raise InterruptedError
        original_write(df, folder)

    monkeypatch.setattr(module, "write_parquet", write_or_raise)


def test_arrival_periods_cover_each_feed_row_once(spark, awkward_data):
    feed = raw_feed(spark, awkward_data)
    periods = split_by_arrival_period(feed, 3)
    assert list(periods) == ["2024-11-01", "2024-11-05", "2024-11-17"]
    assert sum(df.count() for df in periods.values()) == feed.count()
    assert len(split_by_arrival_period(feed, 2, max_deliveries=3)) == 4
    assert len(split_by_arrival_period(feed, 99)) == 11


def test_merge_is_order_independent_and_idempotent(spark, awkward_data, tmp_path):
    extract = raw_postings(spark, awkward_data)
    feed = raw_feed(spark, awkward_data)
    early_df, late_df = split_by_arrival_period(feed, 2).values()
    for name, df in [
        ("late", late_df),
        ("extract", extract),
        ("early", early_df),
        ("late", late_df),
    ]:
        store = PostingStore(spark, str(tmp_path))
        store.merge(df, name)

    expected = refreshes.upsert_refresh(spark, awkward_data)
    assert_same_rows(store.current().select(expected.columns), expected)
    assert set(store.current().columns) == {*FEED_SCHEMA.names, *FEATURES}
    assert (
        versioned.VersionedTable(spark, str(tmp_path / "postings"), POSTING_KEY)
        .written_as(3)
        .isEmpty()
    )
    assert (
        store.quarantined().count()
        == sum(df.filter("job_id IS NULL").count() for df in (extract, feed))
        > 0
    )


def test_interrupted_refresh_leaves_last_committed_version_readable(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path))
    store.merge(made_up.table(spark, [made_up.make_posting(agency="Old")]), "extract")
    update_df = made_up.table(
        spark, [made_up.make_feed_row(7, 0, agency="New")], FEED_SCHEMA
    )
    store.merge(update_df, "monday")
    next(tmp_path.glob("postings/0000000001-changes-*/_SUCCESS")).unlink()
    assert_same_rows(store.current().select("record_id", "agency"), [(None, "Old")])
    store.merge(update_df, "monday")
    assert_same_rows(store.current().select("record_id", "agency"), [(7, "New")])


def test_kpi_excludes_superseded_versions_after_failed_merge_is_retried(
    spark, tmp_path, monkeypatch
):
    extract = [
        made_up.make_posting(job_id=1, job_category="Gone"),
        made_up.make_posting(job_id=2, salary_range_to=1e18),
    ]
    updates_df = made_up.table(
        spark, [made_up.make_feed_row(i, 0, job_id=i) for i in (1, 2)], FEED_SCHEMA
    )
    store = CategoryPayStore(spark, str(tmp_path))
    store.merge(made_up.table(spark, extract))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, versioned, "/category_pay/")
        store.merge(updates_df)
    assert store.current().count() == 2
    store.merge(updates_df)
    assert_same_rows(store.current(), [("Law", 2, 15.0, 10.0, 20.0)])


def test_validated_load_publishes_no_duplicates_across_reruns_and_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    feed = raw_feed(spark, awkward_data)
    store = ValidatedStore(spark, str(tmp_path))
    store.load(feed, through=date(2024, 11, 15))
    initial_count = store.published().count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, gated_load, "/verdicts/")
        store.load(feed)
    assert store.published().count() == initial_count
    store.load(feed)
    store.load(feed)

    assert_matches_sql(store.verdicts(), refreshes.QUALITY_GATED_LOAD_SQL, awkward_data)
    results = store.verdicts().collect()
    assert (
        store.published().count()
        == sum(row.published_rows for row in results)
        > initial_count
    )
    assert set(FEATURES) < set(store.published().columns)
    rejected = [
        (row.delivery_date, row.row_count) for row in results if not row.accepted
    ]
    assert rejected
    assert_same_rows(
        store.quarantined()
        .filter("reason LIKE '%no positive%'")
        .groupBy("delivery_date")
        .count(),
        rejected,
    )


def test_half_invalid_delivery_is_accepted_and_rejected_rows_can_be_resent(
    spark, tmp_path
):
    no_salary = {"salary_range_from": None, "salary_range_to": 0.0}
    rows = [
        made_up.make_feed_row(1, 0),
        made_up.make_feed_row(2, 0, **no_salary),
        made_up.make_feed_row(3, 0, **no_salary),
    ]
    rows += [made_up.make_feed_row(4, 1), made_up.make_feed_row(5, 1, **no_salary)]
    store = ValidatedStore(spark, str(tmp_path))
    store.load(made_up.table(spark, rows, FEED_SCHEMA))
    assert_same_rows(
        store.verdicts(),
        [(date(2024, 11, 1), 3, 2, False, 0), (date(2024, 11, 2), 2, 1, True, 1)],
    )


@pytest.mark.parametrize("resends_earlier_rows", [False, True])
def test_incremental_loads_match_single_load(spark, tmp_path, resends_earlier_rows):
    no_salary = {"salary_range_from": None, "salary_range_to": None}
    first_batch = [
        (0, {"job_id": 9}),
        (1, {}),
        (2, no_salary),
        (3, {}),
        (3, {"job_id": 2}),
        (4, {"job_id": 3}),
    ]
    # Day 1 now fails validation and day 2 passes, which changes what day 3 publishes. Day 4 only gains rows.
    second_batch = [
        (1, no_salary),
        (1, no_salary),
        (2, {"job_id": 2}),
        (4, {"job_id": 4}),
        (4, {"job_id": 9}),
    ]
    rows = [
        made_up.make_feed_row(i, day, **overrides)
        for i, (day, overrides) in enumerate(first_batch + second_batch)
    ]
    store = ValidatedStore(spark, str(tmp_path))
    store.load(made_up.table(spark, rows[: len(first_batch)], FEED_SCHEMA))
    store.load(
        made_up.table(
            spark,
            rows if resends_earlier_rows else rows[len(first_batch) :],
            FEED_SCHEMA,
        )
    )

    day_offset = F.datediff("delivery_date", F.lit(made_up.FIRST_DAY))
    expected = [
        (0, 1, 0, True, 1),
        (1, 3, 2, False, 0),
        (2, 2, 1, True, 1),
        (3, 2, 0, True, 1),
        (4, 3, 0, True, 2),
    ]
    assert_same_rows(store.verdicts().withColumn("delivery_date", day_offset), expected)
    assert_same_rows(
        store.published().select(day_offset, "job_id"),
        [(0, 9), (2, 2), (3, 1), (4, 3), (4, 4)],
    )
    assert_same_rows(store.quarantined().select("record_id"), [(1,), (6,), (7,)])


def test_stored_postings_are_not_shuffled_on_merge_or_read(spark, tmp_path):
    def iter_scans_and_ancestors(plan):
        path = []
        for line in plan.splitlines():
            depth = len(line) - len(line.lstrip(" :+-"))
            path = [*(entry for entry in path if entry[0] < depth), (depth, line)]
            if "FileScan" in line:
                yield from (node for _, node in path)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = PostingStore(session, str(tmp_path))
    for day in range(3):
        rows = [made_up.make_feed_row(i, day, job_id=i + day) for i in range(9)]
        delivery_df = made_up.table(session, rows, FEED_SCHEMA)
        store.merge(delivery_df, f"day-{day}")
        session.conf.set("spark.sql.shuffle.partitions", 5)
    table = versioned.VersionedTable(session, str(tmp_path / "postings"), POSTING_KEY)
    for df in (
        store.current(),
        filter_newer_versions(get_valid_versions(delivery_df), table),
    ):
        nodes = list(iter_scans_and_ancestors(get_final_plan(df)))
        assert nodes and not any("Exchange" in node for node in nodes), "\n".join(nodes)


def test_merge_shuffles_once_and_restores_session_config(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = PostingStore(session, str(tmp_path))
    for day in range(3):
        delivery_df = made_up.table(
            session,
            [made_up.make_feed_row(i, day, job_id=i % 9) for i in range(30)],
            FEED_SCHEMA,
        )
        sc.setJobGroup(f"merging-{day}", "merging a delivery")
        store.merge(delivery_df, f"day-{day}")
        sc.setLocalProperty("spark.jobGroup.id", None)
        # Expect one Spark job for the quarantine write, one for the store write and one per shuffle.
        assert len(sc.statusTracker().getJobIdsForGroup(f"merging-{day}")) == 3
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_hot_key_versions_are_deduplicated_before_shuffle(spark, tmp_path):
    hot_key_df = made_up.table(
        spark, [made_up.make_feed_row(i, 0) for i in range(50)], FEED_SCHEMA
    )
    latest_df = filter_newer_versions(
        get_valid_versions(hot_key_df),
        versioned.VersionedTable(spark, str(tmp_path), POSTING_KEY),
    )
    assert "WindowGroupLimit" in get_final_plan(latest_df).partition("Exchange")[2]
    assert_same_rows(latest_df.select("record_id"), [(49,)])


def test_merge_handles_null_keys_duplicates_and_empty_delivery(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path))
    extract = [
        made_up.make_posting(),
        made_up.make_posting(posting_type=None),
        made_up.make_posting(job_id=None),
    ] * 2
    store.merge(made_up.table(spark, extract), "extract")
    store.merge(made_up.table(spark, [], FEED_SCHEMA), "sunday")
    store.merge(
        made_up.table(
            spark,
            [made_up.make_feed_row(7, 0, posting_type=" Unknown")] * 2,
            FEED_SCHEMA,
        ),
        "monday",
    )
    current_df = store.current().select(*POSTING_KEY, "record_id", "salary_midpoint")
    assert_same_rows(current_df, [(1, "External", None, 15.0), (1, "Unknown", 7, 15.0)])
    assert store.quarantined().count() == 2
