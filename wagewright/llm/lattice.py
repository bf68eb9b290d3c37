"""Locality-sensitive hashing of unit vectors with the E8 lattice (Conway and Sloane, 1982; Jegou et al., 2008).

Each hash table projects a vector onto a few blocks of eight random directions and quantizes each block to its
nearest E8 point. Together, those points identify the vector's cell. E8 is the best known lattice quantizer in
eight dimensions, so its cell boundaries separate nearby vectors less often than those of a cubic grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

# The 240 shortest vectors of E8. Each is the offset from a cell to a neighbor that shares a facet with it.
ROOTS = np.array(
    [vector for vector in product((-1, 0, 1), repeat=8) if sum(map(abs, vector)) == 2]
    + [vector for vector in product((-0.5, 0.5), repeat=8) if sum(vector) % 2 == 0]
)

# Per-coordinate variance of a point distributed uniformly over a cell.
_CELL_VARIANCE = 929 / 12960
# A block is most discriminative when the collision probability of unrelated vectors is in this range.
_BLOCK_COLLISION_PROBS = (1e-4, 0.02)
_CALIBRATION_PAIRS = 8192


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash tables of ``blocks`` lattices each.

    Each vector also probes ``probes`` neighboring cells. A larger ``scale`` makes the cells smaller.
    """

    tables: int
    blocks: int
    scale: float
    probes: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        cell_rows: int,
        probes: int,
    ) -> LatticeHash:
        """Choose parameters so that about ``cell_rows`` unrelated vectors share a cell, for any ``num_vectors``.

        Uses enough tables to find a pair with cosine similarity exactly ``threshold`` with probability ``recall``.
        """
        collision_prob = min(cell_rows / max(num_vectors, 1), _BLOCK_COLLISION_PROBS[1])
        blocks = math.ceil(
            math.log(collision_prob) / math.log(_BLOCK_COLLISION_PROBS[0])
        )
        # Two independent Gaussian points with quantization noise collide with probability (4 pi variance) ** -4.
        variance = collision_prob ** (-1 / (4 * blocks)) / (4 * math.pi)
        single_table = cls(1, blocks, math.sqrt(variance - _CELL_VARIANCE), probes)
        miss_rate = np.clip(
            1 - single_table._meeting_rate(threshold), 1e-3, 1 - 1 / _CALIBRATION_PAIRS
        )
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell key in ``table``, followed by the nearest neighboring cells' keys."""
        directions, shift, multipliers, salt = _generate_table_params(
            self.seed, table, unit_vectors.shape[1], self.blocks
        )
        return (
            self._keys(unit_vectors @ directions * self.scale + shift, multipliers)
            + salt
        )

    def _keys(self, points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        points = points.reshape(len(points), self.blocks, 8)
        centers = nearest_e8_point(points)
        # Keys are linear in the doubled coordinates, so a neighbor's key is the home key plus a constant.
        home_keys = ((2 * centers).astype(np.int64) * multipliers).sum(axis=(1, 2))
        key_offsets = (multipliers @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - centers).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), len(key_offsets)
        )
        keys = [home_keys]
        for _ in range(self.probes):
            nearest_facet = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), nearest_facet] = -np.inf
            keys.append(home_keys + key_offsets[nearest_facet])
        return np.stack(keys, axis=1)

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision rate at this cosine by sampling projections as correlated Gaussians."""
        rng = np.random.default_rng(self.seed)
        first, noise = rng.normal(
            scale=self.scale, size=(2, _CALIBRATION_PAIRS, 8 * self.blocks)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        shift = rng.uniform(0, 2, first.shape)
        multipliers = rng.integers(2**62, size=(self.blocks, 8))
        first = self._keys(first + shift, multipliers)
        second = self._keys(second + shift, multipliers)
        return float(
            np.mean(probes_home_cell(first, second) | probes_home_cell(second, first))
        )


def probes_home_cell(query_keys: np.ndarray, indexed_keys: np.ndarray) -> np.ndarray:
    """For paired rows from ``LatticeHash.cells``, return whether the first vector probes the second's home cell."""
    return (query_keys == indexed_keys[:, :1]).any(axis=1)


def nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each of ``points``, whose last axis has eight coordinates.

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by 0.5 in every coordinate.
    """
    integer = _nearest_d8_point(points)
    half_integer = _nearest_d8_point(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(integer_is_nearer[..., None], integer, half_integer)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_odd * is_max_error * np.where(errors < 0, -1, 1)


@lru_cache(maxsize=256)
def _generate_table_params(
    seed: int, table: int, dimensions: int, blocks: int
) -> tuple[np.ndarray, ...]:
    """Generate a table's directions, shift, key multipliers and key salt. Seeding keeps them identical across tasks."""
    rng = np.random.default_rng([seed, table, dimensions])
    directions = rng.normal(size=(dimensions, 8 * blocks))
    shift = rng.uniform(0, 2, 8 * blocks)
    return (
        directions,
        shift,
        rng.integers(2**62, size=(blocks, 8)),
        rng.integers(2**62, size=1),
    )
