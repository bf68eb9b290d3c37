"""Near-duplicate detection for embeddings: E8 lattice hashing generates candidates, cosine similarity verifies them."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewright.llm.components import MAX_EDGES_PER_TASK, assign_component_ids
from wagewright.llm.cosine_links import (
    CLUSTER_MEMBER_SCHEMA,
    LINK_RESULT_SCHEMA,
    VISIT_SCHEMA,
    to_scaled_matrix,
    find_dense_clusters,
    link_across,
    link_in_cell,
    screen_cell,
)
from wagewright.llm.lattice import LatticeHash
from wagewright.llm.tasks import Batches, map_batches, find_run_starts
from wagewright.llm.tiles import compare_in_tiles
from wagewright.llm.vector_codes import encode
from wagewright.operators.joins import broadcast_if_small
from wagewright.schema import quote
from wagewright.sources.folders import stage

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.99
CELL_ROWS = 128
NUM_PROBES = 3
TILE_ROWS = 4096


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    probes: int = NUM_PROBES,
    tile_rows: int = TILE_ROWS,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if they collide in a lattice cell and their double-precision cosine similarity is at least
    ``threshold``. A pair at the threshold collides with probability ``recall`` at any table size, closer pairs with
    higher probability, and identical vectors always. ``n_links`` counts a vector's direct links, ``component_id`` is
    the smallest id in its connected component, and ``kept`` flags the vector with that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, have no links, and
    vectors of different dimensions are never linked. Duplicate rows link to each other and get the same result. A
    null id is used as the ``component_id`` only if the component has no other id.

    Identical vectors are deduplicated before the search. A dense cluster of near-duplicates is searched once through
    its leader, and its members are compared individually only with vectors near the threshold. Candidates are first
    screened using quantized codes, and the full vector is shuffled only to cells where its code cannot rule out a
    link. Pairs never leave the verifying task, which emits a link count and one spanning edge per vector. Leaders can
    be further apart than their linked members, so the hash tables are sized for the threshold angle plus the two
    largest cluster radii.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    hashed_df = _hash_vectors(vectors, id_column, vector_column)
    distinct = hashed_df.filter("identity IS NOT NULL").groupBy("identity", "vector")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    (approx_count,) = hashed_df.selectExpr(
        "approx_count_distinct(identity.high)"
    ).first()
    lattice = LatticeHash.sized_for(approx_count, threshold, recall, cell_rows, probes)
    nodes = stage(
        _locate(distinct.withColumn("node", F.monotonically_increasing_id()), lattice),
        "vector-cells",
    )

    members = stage(
        _find_cluster_members(nodes, threshold, crowded_rows=4 * cell_rows),
        "crowd-members",
    )
    representatives = _select_representatives(nodes, members)
    leader_lattice = LatticeHash.sized_for(
        approx_count, _min_leader_cosine(members, threshold), recall, cell_rows, probes
    )
    if leader_lattice.tables > lattice.tables:
        lattice = leader_lattice
        representatives = stage(
            _locate(representatives.drop("cells", "code", "blur"), leader_lattice),
            "leader-cells",
        )
    visits = _find_candidate_visits(representatives, lattice, threshold, tile_rows)
    verify = partial(link_in_cell, lattice, threshold)
    link_results = stage(
        compare_in_tiles(visits, verify, LINK_RESULT_SCHEMA, tile_rows), "vector-links"
    )
    leader_links = link_results.filter("links IS NOT NULL")
    undecided = link_results.filter("links IS NULL")
    member_links = _resolve_undecided_pairs(
        undecided,
        _with_leaders(nodes.select("node", "copies", "vector"), members),
        threshold,
        tile_rows,
    )

    edges = (
        leader_links.union(member_links)
        .select("node", "root")
        .union(members.select("node", "leader"))
        .toDF("a", "b")
    )
    components = assign_component_ids(
        _count_links(nodes, members, leader_links, member_links),
        edges,
        max_edges_per_task,
    )
    valid_df = hashed_df.join(components, "identity").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = hashed_df.filter("identity IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _hash_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return ``vec_id``, ``vector`` and a 128-bit ``identity`` hash, which is null if the vector cannot be normalized."""
    vector = vectors[quote(vector_column)]
    if vectors.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    # Spark orders NaN above all other values, and array_contains returns null if there is a null element and no match.
    is_valid_expr = """array_contains(vector, float('inf')) <=> false
        AND greatest(array_max(vector), -array_min(vector)) BETWEEN 4.9E-324D AND 1.7976931348623157E308D"""
    identity_expr = f"if({is_valid_expr}, struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low), NULL) AS identity"
    selected = vectors.select(
        vectors[quote(id_column)].cast("bigint").alias("vec_id"), vector.alias("vector")
    )
    return selected.selectExpr("*", identity_expr)


def _locate(nodes: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Add each vector's lattice ``cells``, its quantized ``code`` and the angular quantization error ``blur``.

    For each hash table in order, ``cells`` lists the vector's home cell followed by the cells it probes.
    """

    def add_cells(batches: Batches) -> Batches:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims):
                dim_batch = batch.filter(pc.equal(dims, dim))
                matrix, norms = to_scaled_matrix(dim_batch["vector"])
                unit_vectors = matrix / norms[:, None]
                cells = np.hstack(
                    [
                        lattice.cells(unit_vectors, table)
                        for table in range(lattice.tables)
                    ]
                )
                offsets = np.arange(len(cells) + 1) * cells.shape[1]
                new_columns = [
                    pa.ListArray.from_arrays(offsets, cells.ravel()),
                    *encode(unit_vectors),
                ]
                yield pa.record_batch(
                    [*dim_batch.columns, *new_columns],
                    [*dim_batch.column_names, "cells", "code", "blur"],
                )

    return map_batches(
        nodes,
        add_cells,
        f"{nodes.schema.toDDL()}, cells array<bigint>, code binary, blur double",
    )


def _find_cluster_members(
    nodes: DataFrame, threshold: float, crowded_rows: int
) -> DataFrame:
    """Find dense clusters in the first table's cells with over ``crowded_rows`` rows. Very large clusters are split."""

    def cluster_cells(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(
                [*find_run_starts(batch["cell"].to_numpy()), len(batch)]
            ):
                yield from find_dense_clusters(threshold, batch[start:end])

    home_cells = nodes.selectExpr("cells[0] AS cell", "node", "copies", "vector")
    dense_cells = (
        home_cells.groupBy("cell")
        .count()
        .filter(F.col("count") > crowded_rows)
        .select("cell")
    )
    dense_df = home_cells.join(broadcast_if_small(dense_cells), "cell", "left_semi")
    sort_keys = ["cell", F.xxhash64("vector")]
    return map_batches(
        dense_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        cluster_cells,
        CLUSTER_MEMBER_SCHEMA,
    )


def _select_representatives(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Keep unclustered vectors and cluster leaders. Each leader carries its cluster's ``copies`` and ``radius``."""
    cluster_stats = (
        members.groupBy("leader")
        .agg(F.sum("copies"), F.max("angle"))
        .toDF("node", "crowd", "widest")
    )
    return (
        nodes.join(
            broadcast_if_small(members.filter("node != leader").select("node")),
            "node",
            "left_anti",
        )
        .join(broadcast_if_small(cluster_stats), "node", "left")
        .withColumns(
            {
                "copies": F.coalesce("crowd", "copies"),
                "radius": F.coalesce("widest", F.lit(0)),
            }
        )
    )


def _min_leader_cosine(members: DataFrame, threshold: float) -> float:
    """Return the lowest possible cosine similarity between the representatives of a linked pair."""
    widest_clusters = (
        members.groupBy("leader")
        .agg(F.max("angle").alias("radius"))
        .orderBy(F.desc("radius"))
        .take(2)
    )
    return math.cos(
        math.acos(threshold) + sum(cluster.radius for cluster in widest_clusters)
    )


def _find_candidate_visits(
    representatives: DataFrame, lattice: LatticeHash, threshold: float, tile_rows: int
) -> DataFrame:
    """Return one row per vector and home or probed cell where the quantized codes cannot rule out a link."""
    cells_per_table = lattice.probes + 1
    table_expr = f"int(position div {cells_per_table}) AS table"
    home_expr = f"position % {cells_per_table} = 0 AS home"
    codes_df = representatives.selectExpr(
        "node",
        "code",
        "float(radius + blur) AS radius",
        "posexplode(cells) AS (position, bucket)",
    )
    candidates = compare_in_tiles(
        codes_df.selectExpr("*", home_expr),
        partial(screen_cell, threshold),
        VISIT_SCHEMA,
        tile_rows,
    )
    positions = stage(
        candidates.groupBy("node").agg(F.collect_set("position").alias("positions")),
        "promising-visits",
    )
    visits = representatives.join(broadcast_if_small(positions), "node").withColumn(
        "position", F.explode("positions")
    )
    return visits.selectExpr(
        "node",
        "vector",
        "copies",
        "radius",
        "cells[position] AS bucket",
        table_expr,
        home_expr,
    )


def _resolve_undecided_pairs(
    undecided: DataFrame, vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Compare the member ``vectors`` of each ``undecided`` pair of leaders and return the link results."""
    if undecided.isEmpty():
        return undecided
    pairs = stage(
        undecided.withColumn("bucket", F.monotonically_increasing_id()),
        "undecided-pairs",
    )
    pair_sides = pairs.selectExpr(
        "bucket", "stack(2, node, true, root, false) AS (leader, visiting)"
    )
    pair_members = (
        pair_sides.join(vectors, "leader")
        .withColumn("home", ~F.col("visiting"))
        .drop("leader")
    )
    return stage(
        compare_in_tiles(
            pair_members, partial(link_across, threshold), LINK_RESULT_SCHEMA, tile_rows
        ),
        "settled-links",
    )


def _count_links(
    nodes: DataFrame,
    members: DataFrame,
    leader_links: DataFrame,
    member_links: DataFrame,
) -> DataFrame:
    """Compute each node's ``n_links`` from its exact duplicates, its cluster, ``leader_links`` and ``member_links``."""
    leader_counts = (
        leader_links.select("node", "links")
        .union(members.select("leader", "copies"))
        .toDF("leader", "links")
    )
    # Subtract each member's own copies, which are already included in its cluster's total.
    node_counts = member_links.select("node", "links").union(
        members.selectExpr("node", "-copies")
    )
    return (
        _with_leaders(nodes, members)
        .join(
            node_counts.groupBy("node").agg(F.sum("links").alias("own")), "node", "left"
        )
        .join(
            leader_counts.groupBy("leader").agg(F.sum("links").alias("shared")),
            "leader",
            "left",
        )
        .selectExpr(
            "node",
            "first_id",
            "identity",
            "copies - 1 + coalesce(own, 0) + coalesce(shared, 0) AS n_links",
        )
    )


def _with_leaders(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Add each node's cluster ``leader``. An unclustered node is its own leader."""
    joined = nodes.join(members.select("node", "leader"), "node", "left")
    return joined.withColumn("leader", F.coalesce("leader", "node"))
