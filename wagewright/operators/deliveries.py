"""Validation and batching of deliveries. A delivery is the set of feed rows with the same arrival date."""

from __future__ import annotations

import math
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.functions.dates import delivery_date
from wagewright.functions.salary import is_salary_missing
from wagewright.schema import require_salary_bounds

# A delivery is rejected if more than this percentage of its rows have no salary.
MAX_INVALID_PCT = 50


def validate_deliveries(
    feed_df: DataFrame, max_invalid_pct: float = MAX_INVALID_PCT
) -> DataFrame:
    """Return each delivery's row count, missing-salary count, record ID ``checksum`` and ``accepted`` flag."""
    require_salary_bounds(feed_df)
    counts_df = feed_df.groupBy(delivery_date()).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_salary_missing()).alias("invalid_rows"),
        F.bit_xor(F.xxhash64("record_id")).alias("checksum"),
    )
    return counts_df.withColumn(
        "accepted", F.col("invalid_rows") * 100 <= F.col("row_count") * max_invalid_pct
    )


def split_by_arrival_period(
    feed_df: DataFrame, num_periods: int, max_deliveries: int = 31
) -> dict[str, DataFrame]:
    """Split the feed into ``num_periods`` batches of consecutive deliveries, keyed by start date, oldest first.

    Used to process a backlog over several refreshes. Returns more batches if one would exceed
    ``max_deliveries``, and fewer if there are not enough deliveries. Each batch is a range filter on
    ``arrived_at``, so predicate pushdown lets Parquet readers skip the files of other batches.
    """
    days = sorted(
        day for (day,) in feed_df.select(delivery_date()).distinct().collect()
    )
    num_periods = min(
        len(days), max(num_periods, math.ceil(len(days) / max_deliveries))
    )
    start_dates = [
        days[len(days) * period // num_periods].isoformat()
        for period in range(num_periods)
    ]

    periods = {}
    for start, next_start in zip_longest(start_dates, start_dates[1:]):
        filtered_df = feed_df.filter(F.col("arrived_at") >= start)
        periods[start] = (
            filtered_df.filter(F.col("arrived_at") < next_start)
            if next_start
            else filtered_df
        )
    return periods
