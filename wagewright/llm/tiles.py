"""Skew-tolerant pairwise comparison of rows that share a hash index bucket.

Every row probes its bucket, and rows with ``home`` set are also the bucket's index entries. A skewed bucket
is split into a grid of tiles, each with a bounded share of the probes and entries. Every probe-entry pair is
compared in exactly one tile, and the tiles are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.llm.tasks import Batches, map_batches, find_run_starts
from wagewright.operators.joins import broadcast_if_small
from wagewright.sources.folders import stage

TILE_ROWS = 1024

# Takes a tile's rows and the indices of its probes and entries; returns a batch of results, or None if there are none.
Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch | None]


def compare_in_tiles(
    df: DataFrame, compare: Comparison, schema: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Apply ``compare`` to every tile with an entry and at least one other row, and return the combined results.

    ``df`` must have ``bucket``, ``node`` (unique within a bucket), ``home`` and any columns ``compare`` needs.
    It is evaluated twice, so derive it from a materialized table.
    """

    def compare_tiles(batches: Batches) -> Batches:
        for batch, starts in _align_batches_to_tiles(batches):
            is_probe, is_entry = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("probing", "entry")
            )
            ends = np.append(starts[1:], len(batch))
            has_candidates = (ends - starts > 1) & np.logical_or.reduceat(
                is_entry, starts
            )
            results = [
                compare(
                    batch[start:end],
                    np.flatnonzero(is_probe[start:end]),
                    np.flatnonzero(is_entry[start:end]),
                )
                for start, end in zip(starts[has_candidates], ends[has_candidates])
            ]
            if results := [result for result in results if result is not None]:
                yield pa.concat_batches(results)

    tiled_df = _assign_tiles(df, tile_rows).repartition("bucket", "tile")
    # Sort by node as well so that the output is deterministic when a task is retried after executor loss.
    return map_batches(
        tiled_df.sortWithinPartitions("bucket", "tile", "node"), compare_tiles, schema
    )


def _assign_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each probe across one row of its bucket's tile grid, and each entry across one column."""
    grid_sizes_df = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("height"),
        F.ceil(F.count_if("home") / tile_rows).alias("width"),
    )
    skewed_buckets_df = broadcast_if_small(
        stage(grid_sizes_df.filter("height > 1"), "crowded-buckets")
    )
    replicated_df = (
        df.join(skewed_buckets_df, "bucket", "left")
        .fillna(1, ["height", "width"])
        .filter("width > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), height) AS own_row",
            "pmod(xxhash64(node, 1), width) AS own_column",
        )
        .selectExpr(
            "*", "explode(sequence(0L, width - 1 + if(home, height - 1, 0))) AS step"
        )
    )
    return replicated_df.selectExpr(
        *[name for name in df.columns if name != "home"],
        "if(step < width, own_row * width + step, (own_row + 1 + step - width) % height * width + own_column) AS tile",
        "step < width AS probing",
        "home AND (step >= width OR step = own_column) AS entry",
    )


def _align_batches_to_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk sorted batches on tile boundaries, yielding each batch with the start indices of its tiles."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = find_run_starts(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
        pending = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
    for batch in pending:
        yield batch, np.array([0])
