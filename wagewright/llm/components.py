"""Distributed connected components using randomised contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.llm.tasks import Batches, map_batches
from wagewright.sources.folders import stage

MAX_EDGES_PER_TASK = 200_000


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``first_id`` in each node's connected component.

    ``nodes`` has a unique ``node`` and a ``first_id``; ``edges`` has the endpoints ``a`` and ``b``. Both sides of
    the final join are materialized so that adaptive query execution can split the skew from a giant component.
    """
    labelled = stage(
        nodes.join(label_connected_components(edges, task_edges), "node", "left"),
        "labelled-nodes",
    )
    connected = labelled.filter("label IS NOT NULL")
    isolated = labelled.filter("label IS NULL")
    min_ids = stage(
        connected.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "smallest-ids",
    )
    result = connected.join(min_ids, "label").unionByName(
        isolated.withColumn("component_id", F.col("first_id"))
    )
    return result.drop("label")


def label_connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``label`` for every node with an edge to another node. Connected nodes share a label.

    Each round contracts every node into the neighbour that ranks first in a new random ordering. This
    removes a constant fraction of the nodes for any topology, so even a chain takes O(log n) rounds,
    and the edges of a high-degree node are only ever aggregated or joined. Once at most ``task_edges`` edges
    remain, a single task labels the rest.
    """
    edges = _deduplicate_edges(edges)
    leaders_by_round = []
    while edges.count() > task_edges:
        leaders = _elect_leaders(edges, seed=len(leaders_by_round))
        leaders_by_round.append(leaders)
        for end_col in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(end_col, "leader"), end_col)
                .drop(end_col)
                .withColumnRenamed("leader", end_col)
            )
        edges = _deduplicate_edges(edges)

    labels = map_batches(
        edges.coalesce(1), _label_remaining_components, "node bigint, label bigint"
    )
    for leaders in reversed(leaders_by_round):
        joined = leaders.join(labels.toDF("leader", "label"), "leader", "left")
        labels = stage(
            joined.select("node", F.coalesce("label", "leader").alias("label")),
            "labels",
        )
    return labels


def find_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph of nodes 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    pairs = edges.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS c"
    )
    return stage(
        pairs.groupBy("node").agg(
            F.min_by("c", F.xxhash64(F.lit(seed), "c")).alias("leader")
        ),
        "leaders",
    )


def _label_remaining_components(batches: Batches) -> Batches:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {"node": nodes, "label": nodes[find_local_components(len(nodes), a, b)]}
        )
