"""Verify cosine similarity links within a task, without shuffling the individual vector pairs.

Each row represents ``copies`` vectors within an angular ``radius`` of its own vector. Results have one row per
``node`` with new ``links``, along with a ``root`` that it is connected to. Null ``links`` mark an ambiguous pair,
whose radii are too large to determine which of their vectors are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wagewright.llm.components import find_local_components
from wagewright.llm.lattice import LatticeHash, probes_home_cell
from wagewright.llm.vector_codes import ANGLE_TOLERANCE, decode

VISIT_SCHEMA = "node bigint, position int"
LINK_RESULT_SCHEMA = "node bigint, root bigint, links bigint"
CLUSTER_MEMBER_SCHEMA = "node bigint, copies bigint, leader bigint, angle double"

Pairs = tuple[np.ndarray, np.ndarray]

_PROBE_BATCH_SIZE = 128
_MAX_CLUSTER_ATTEMPTS = 16
_MIN_CLUSTER_SIZE = 16


def screen_cell(
    threshold: float, tile: pa.RecordBatch, probes: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch | None:
    """Prefilter one tile of a lattice cell to the rows that may link to another row, based on their ``code``."""
    _, possible = _compare_vectors(
        threshold, *decode(tile["code"]), tile["radius"].to_numpy(), probes, entries
    )
    if not possible.any():
        return None
    return tile.select(["node", "position"]).take(
        _get_matched_rows(possible, probes, entries)
    )


def link_in_cell(
    lattice: LatticeHash,
    threshold: float,
    tile: pa.RecordBatch,
    probes: np.ndarray,
    entries: np.ndarray,
) -> pa.RecordBatch | None:
    """Compute the links in one tile of a lattice cell. A pair that collides in several cells is counted once."""
    nodes = tile["node"].to_numpy()
    radii = tile["radius"].to_numpy()
    table = tile["table"][0].as_py()
    matrix, norms = to_scaled_matrix(tile["vector"])
    definite, possible = _compare_vectors(
        threshold, matrix, norms, radii, probes, entries
    )
    if not possible.any():
        return None

    matched = _get_matched_rows(possible, probes, entries)
    cells = np.zeros((table + 1, len(nodes), lattice.probes + 1), np.int64)
    cells[:, matched] = [
        lattice.cells(matrix[matched] / norms[matched, None], index)
        for index in range(table + 1)
    ]

    def iter_unique_pairs(match_mask: np.ndarray) -> Iterator[Pairs]:
        return (
            _deduplicate_pairs(cells, nodes, a, b)
            for a, b in _iter_pairs(match_mask, probes, entries)
        )

    ambiguous_batches = [
        pa.record_batch(
            {"node": nodes[a], "root": nodes[b], "links": pa.nulls(len(a), pa.int64())}
        )
        for a, b in iter_unique_pairs(possible & ~definite)
    ]
    return pa.concat_batches(
        [_aggregate_links(tile, iter_unique_pairs(definite)), *ambiguous_batches]
    )


def link_across(
    threshold: float, tile: pa.RecordBatch, probes: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Compute the links between the individual vectors of an ambiguous pair. ``visiting`` marks the probe side."""
    probes = probes[tile["visiting"].to_numpy(zero_copy_only=False)[probes]]
    match_mask, _ = _compare_vectors(
        threshold,
        *to_scaled_matrix(tile["vector"]),
        np.zeros(len(tile)),
        probes,
        entries,
    )
    return _aggregate_links(tile, _iter_pairs(match_mask, probes, entries))


def find_dense_clusters(
    threshold: float, cell: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the members of large clusters in a cell, each within a quarter of the threshold angle of its ``leader``."""
    matrix, norms = to_scaled_matrix(cell["vector"])
    unit_vectors = matrix / norms[:, None]
    unassigned = np.arange(len(cell))
    for _ in range(_MAX_CLUSTER_ATTEMPTS):
        if len(unassigned) < _MIN_CLUSTER_SIZE:
            return
        angles = (
            np.arccos(
                np.clip(unit_vectors[unassigned] @ unit_vectors[unassigned[0]], -1, 1)
            )
            + ANGLE_TOLERANCE
        )
        in_cluster = angles <= math.acos(threshold) / 4
        if in_cluster.sum() >= _MIN_CLUSTER_SIZE:
            members = cell.select(["node", "copies"]).take(unassigned[in_cluster])
            leader = pa.repeat(members["node"][0], len(members))
            yield members.append_column("leader", leader).append_column(
                "angle", pa.array(angles[in_cluster])
            )
        unassigned = unassigned[~in_cluster]


def to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosines, so that its squares neither overflow nor underflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)


def _compare_vectors(
    threshold: float,
    matrix: np.ndarray,
    norms: np.ndarray,
    radii: np.ndarray,
    probes: np.ndarray,
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two probe-by-entry masks, excluding self-pairs: whether all represented vectors link, and if any may."""
    entry_matrix = matrix[entries].T
    has_radius = radii.any()
    definite, possible = np.zeros((2, len(probes), len(entries)), bool)
    for batch in _batch_slices(len(probes)):
        cosines = (
            matrix[probes[batch]]
            @ entry_matrix
            / np.outer(norms[probes[batch]], norms[entries])
        )
        cosines[probes[batch, None] == entries] = -1
        definite[batch] = possible[batch] = cosines >= threshold
        if has_radius:
            # Angular distance satisfies the triangle inequality, so the sum of the radii bounds the error.
            margin = math.acos(threshold) - np.arccos(np.clip(cosines, -1, 1))
            ambiguous = np.abs(margin) < radii[probes[batch], None] + radii[entries]
            definite[batch] &= ~ambiguous
            possible[batch] |= ambiguous
    return definite, possible


def _get_matched_rows(
    match_mask: np.ndarray, probes: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    return np.union1d(probes[match_mask.any(axis=1)], entries[match_mask.any(axis=0)])


def _iter_pairs(
    match_mask: np.ndarray, probes: np.ndarray, entries: np.ndarray
) -> Iterator[Pairs]:
    for batch in _batch_slices(len(probes)):
        probe_indices, entry_indices = np.nonzero(match_mask[batch])
        if len(probe_indices):
            yield probes[batch][probe_indices], entries[entry_indices]


def _deduplicate_pairs(
    cells: np.ndarray, nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Pairs:
    """Deduplicate the pairs in which ``a`` probed the cell of ``b`` in the last hash table of ``cells``.

    A pair is kept only in the first table where it collides. If each probes the other there, the smaller node keeps it.
    """
    for table_cells in cells[:-1]:
        a_cells, b_cells = table_cells[a], table_cells[b]
        no_collision = ~(
            probes_home_cell(a_cells, b_cells) | probes_home_cell(b_cells, a_cells)
        )
        a, b = a[no_collision], b[no_collision]
    keep_mask = (nodes[a] < nodes[b]) | ~probes_home_cell(cells[-1][b], cells[-1][a])
    return a[keep_mask], b[keep_mask]


def _aggregate_links(
    tile: pa.RecordBatch, linked_pairs: Iterable[Pairs]
) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in linked_pairs:
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots = find_local_components(len(nodes), roots[a], roots[b])[roots]
    has_links = links > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": links[has_links],
        }
    )


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _PROBE_BATCH_SIZE)
        for start in range(0, count, _PROBE_BATCH_SIZE)
    ]
