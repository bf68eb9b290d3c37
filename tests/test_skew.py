"""Test the skew-handling code paths for groups too large for one task, triggered here by low thresholds."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_same_rows, get_final_plan
from wagewright.operators import joins, running, versions
from wagewright.queries.inputs import raw_feed, raw_postings
from wagewright.queries.refreshes import REFRESH_CHANGE_REPORT_SQL
from wagewright.sources.batches import BatchStore
from wagewright.sources.tables import create_dataframe
from wagewright.streaming.refresh import ProcessedStore


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", "z", str(i)]),
            i,
            rng.randrange(100),
        )
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def skewed(spark, rows):
    return create_dataframe(
        spark, rows, "key string, position int, value int"
    ).repartition(5)


@pytest.mark.parametrize("slices", [1, 20])
def test_running_total_and_running_max(skewed, rows, slices):
    values_by_key, preceding = defaultdict(list), {}
    for key, position, value in rows:
        preceding[position] = list(values_by_key[key])
        values_by_key[key].append(value)
    totals_df = running.running_total(
        skewed, ["key"], ["position"], F.col("value"), slices
    )
    assert_same_rows(
        totals_df,
        [(*row, sum(preceding[row[1]]), sum(values_by_key[row[0]])) for row in rows],
    )
    max_df = running.running_max(skewed, ["key"], ["position"], F.col("value"), slices)
    assert_same_rows(
        max_df, [(*row, max(preceding[row[1]], default=None)) for row in rows]
    )


def test_global_ranking_across_slices(skewed, rows):
    ranked_df = running.rank_rows(
        skewed, [], [F.desc("value"), F.asc("position")], "place", slices=14
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_same_rows(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, start=1)]
    )


def test_slice_count_depends_on_group_size_not_table_size(skewed):
    assert running.slices_needed(skewed, ["position"], max_group_rows=1) == 1
    assert running.slices_needed(skewed, ["key"], max_group_rows=100) > 1


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_lookup_join_with_and_without_broadcast(
    spark, skewed, rows, max_broadcast_bytes
):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("z", 4), ("unused", 5)]
    lookup_df = create_dataframe(spark, lookup_rows, "key string, found int")
    joined_df = joins.lookup_join(skewed, lookup_df, ["key"], max_broadcast_bytes)
    assert_same_rows(
        joined_df,
        [(*row, value) for row in rows for key, value in lookup_rows if key == row[0]],
    )


def test_large_lookup_join_scans_input_once_and_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    skewed_df = session.range(60_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    plan = get_final_plan(
        joins.lookup_join(
            skewed_df, session.range(50).toDF("key"), ["key"], max_broadcast_bytes=0
        )
    )
    assert (
        plan.count("Range (0, 60000") == 1
        and "skew=true" in plan
        and "Broadcast" not in plan
    )


def test_change_report_with_posting_split_across_tasks(spark, awkward_data):
    report = versions.refresh_change_report(
        raw_postings(spark, awkward_data), raw_feed(spark, awkward_data), 25
    )
    assert_matches_sql(report, REFRESH_CHANGE_REPORT_SQL, awkward_data)


def test_batch_is_partially_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    plans, original_append = [], BatchStore.append
    monkeypatch.setattr(
        BatchStore,
        "append",
        lambda *args: plans.append(get_final_plan(args[1])) or original_append(*args),
    )
    duplicates_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id % 3 + 1 AS salary_range_from", "9 AS salary_range_to"
    )
    store = ProcessedStore(spark, str(tmp_path))
    store.add(duplicates_df, batch=0)
    assert store.read(duplicates_df.schema).count() == 3
    assert "HashAggregate" in plans[0].rpartition("Exchange")[2]
