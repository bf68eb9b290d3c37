"""Streams give their batch result whatever the batch boundaries, the order of files and the restarts."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructField, StructType

from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import delete_last_commit
from wagewright.queries import streams
from wagewright.queries.inputs import raw_feed
from wagewright.schema import FEED_SCHEMA
from wagewright.streaming import kpis, quality, refresh
from wagewright.streaming.late_rows import BoundedDeduplicator
from wagewright.streaming.runner import read_feed

JOBS = {
    refresh.incremental_refresh: streams.INCREMENTAL_REFRESH_SQL,
    kpis.salary_by_category: streams.STREAM_SALARY_BY_CATEGORY_SQL,
    kpis.top_job_per_agency: streams.STREAM_TOP_JOB_PER_AGENCY_SQL,
    kpis.salary_by_skill: streams.STREAM_SALARY_BY_SKILL_SQL,
    kpis.weekly_hiring: streams.STREAM_WEEKLY_HIRING_SQL,
    quality.quality_metrics: streams.STREAM_QUALITY_METRICS_SQL,
}


@pytest.fixture(scope="module")
def spark(spark):
    """Every restart opens one state store per shuffle partition, so these tests use few."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_survives_unordered_batches_and_a_stop(
    spark, awkward_data, tmp_path, job
):
    rows = made_up.generate_edge_case_feed(900, seed=2)
    inbox = tmp_path / "inbox"
    folder = tmp_path / "job"

    def run():
        return job(read_feed(spark, str(inbox), max_batch_bytes=1), str(folder))

    made_up.write_rows(inbox / "a.parquet", rows[:10])
    made_up.write_rows(inbox / "b.parquet", rows[10:500])
    run()
    delete_last_commit(folder / "checkpoint")
    made_up.write_rows(inbox / "c.parquet", rows[500:])
    run()
    written = set(folder.rglob("*.parquet"))
    assert_matches_sql(run(), JOBS[job], awkward_data)
    assert set(folder.rglob("*.parquet")) == written


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_empty_before_any_file_arrives(spark, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    assert (
        job(read_feed(spark, str(tmp_path / "inbox")), str(tmp_path / "job")).collect()
        == []
    )


def test_session_settings_are_left_as_they_were(spark, empty_data):
    before = spark.conf.getAll
    streams.stream_top_job_per_agency(spark, empty_data)
    assert spark.conf.getAll == before


@pytest.mark.parametrize(
    "query", [streams.incremental_refresh, streams.stream_dedup_with_late_rows]
)
def test_flood_of_wide_rows_collapses_without_python(
    spark, tmp_path, monkeypatch, query
):
    made_up.write_rows(
        tmp_path / "posting_feed.parquet",
        [made_up.make_feed_row(at, 0) for at in range(20_000)],
    )
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    assert query(spark, str(tmp_path)).count() == 1


def test_posting_is_remembered_until_its_deadline_and_then_forgotten(spark, tmp_path):
    far = date(2042, 1, 1)
    deliveries = [
        [
            made_up.make_feed_row(1, 0),
            made_up.make_feed_row(2, 0, job_id=2, process_date=far),
            made_up.make_feed_row(3, 0, process_date=None),
        ],
        [made_up.make_feed_row(4, 3, job_id=3)],
        [
            made_up.make_feed_row(5, 3),
            made_up.make_feed_row(6, 4),
            made_up.make_feed_row(7, 4, job_id=4),
        ],
        [
            made_up.make_feed_row(
                8, 30, job_id=5, process_date=made_up.FIRST_DAY + timedelta(30)
            )
        ],
        [made_up.make_feed_row(9, 60, job_id=2, process_date=far)],
    ]
    deduplicator = BoundedDeduplicator(spark, str(tmp_path / "job"), max_delay_days=3)
    remembered = []
    for at, rows in enumerate(deliveries):
        made_up.write_rows(tmp_path / "inbox" / f"{at}.parquet", rows)
        deduplicator.catch_up(read_feed(spark, str(tmp_path / "inbox")))
        remembered.append(deduplicator.remembered().count())
        delete_last_commit(tmp_path / "job" / "checkpoint")

    assert remembered == [2, 3, 1, 2, 1]
    assert_same_rows(deduplicator.kept().select("job_id"), [(1,), (2,), (3,), (5,)])
    assert_same_rows(deduplicator.late().select("record_id"), [(3,), (6,), (7,)])


def test_feed_read_backwards_loses_and_repeats_nothing_and_keeps_its_state_bounded(
    spark, awkward_data, tmp_path
):
    rows = sorted(
        made_up.generate_edge_case_feed(900, seed=2),
        key=lambda row: row["arrived_at"],
        reverse=True,
    )
    deduplicator = BoundedDeduplicator(spark, str(tmp_path / "job"))
    inbox = tmp_path / "inbox"
    for start in (0, 300, 600):
        made_up.write_rows(inbox / f"{start}.parquet", rows[start : start + 300])
        deduplicator.catch_up(read_feed(spark, str(inbox)))

    assert_matches_sql(
        deduplicator.kept(), streams.STREAM_DEDUP_WITH_LATE_ROWS_SQL, awkward_data
    )
    late = raw_feed(spark, awkward_data).filter(
        "process_date IS NULL OR datediff(arrived_at, process_date) > 14"
    )
    assert_same_rows(deduplicator.late(), late)
    still_open = deduplicator.kept().filter(
        f"datediff('{rows[0]['arrived_at']}', process_date) <= 14"
    )
    assert (
        deduplicator.remembered().count()
        == still_open.count()
        < deduplicator.kept().count() / 2
    )


def test_feed_with_spaced_names_gives_the_same_store(spark, awkward_data, tmp_path):
    spaced = StructType(
        [
            StructField(field.name.replace("_", " ").title(), field.dataType)
            for field in FEED_SCHEMA
        ]
    )
    rows = made_up.generate_edge_case_feed(900, seed=2)
    inbox = tmp_path / "inbox"
    made_up.write_rows(
        inbox / "a.parquet",
        [dict(zip(spaced.names, row.values())) for row in rows[:500]],
        spaced,
    )
    made_up.write_rows(inbox / "b.parquet", rows[500:])
    stored = refresh.incremental_refresh(
        read_feed(spark, str(inbox)), str(tmp_path / "job")
    )
    assert_matches_sql(stored, streams.INCREMENTAL_REFRESH_SQL, awkward_data)


def test_file_without_a_salary_column_stops_the_run(spark, tmp_path):
    unpaid = StructType(
        [field for field in FEED_SCHEMA if field.name != "salary_range_to"]
    )
    made_up.write_rows(
        tmp_path / "inbox" / "unpaid.parquet", [made_up.make_feed_row(1, 0)], unpaid
    )
    with pytest.raises(
        Exception, match="unpaid.parquet lacks the required column salary_range_to"
    ):
        refresh.incremental_refresh(
            read_feed(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
        )
