import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, reference_component_ids
from wagewright.llm import queries
from wagewright.llm.cosine_links import screen_cell
from wagewright.llm.embedding_dedup import find_embedding_groups
from wagewright.llm.lattice import (
    ROOTS,
    LatticeHash,
    nearest_e8_point,
    probes_home_cell,
)
from wagewright.llm.vector_codes import decode, encode
from wagewright.sources.tables import read_table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_embedding_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (2000, 8))
    nearest = nearest_e8_point(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("vectors", [1000, 10**6, 10**8])
def test_lsh_tables_maintain_recall_and_cell_size_as_input_grows(vectors):
    rng = np.random.default_rng(2)
    lattice = LatticeHash.sized_for(vectors, 0.9, 0.99, 128, 3)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    neighbours = rotate_to_cosine(originals, 0.9, rng)
    is_candidate = False
    collision_rates = []
    for table in range(lattice.tables):
        a = lattice.cells(originals, table)
        b = lattice.cells(neighbours, table)
        is_candidate |= probes_home_cell(a, b) | probes_home_cell(b, a)
        cell_sizes = np.unique_counts(a[:, 0]).counts
        collision_rates.append(
            (cell_sizes * (cell_sizes - 1)).sum() / len(originals) ** 2
        )
    assert is_candidate.mean() > 0.97
    assert np.mean(collision_rates) * vectors < 4 * 128


@pytest.mark.parametrize("length", [1, 2, 7, 64, 768])
def test_quantization_error_bounds_hold_for_pairwise_angles(length):
    def pairwise_angles(unit_vectors):
        return np.arccos(np.clip(unit_vectors @ unit_vectors.T, -1, 1))

    rng = np.random.default_rng(length)
    gaussian = rng.normal(size=(100, length))
    heavy_tailed = rng.standard_cauchy((100, length))
    unit_vectors = normalize_vectors(
        np.vstack(
            [gaussian, -gaussian, heavy_tailed, np.eye(length)[:9], np.ones(length)]
        )
    )
    codes, error_bounds = encode(unit_vectors)
    assert {len(code) for code in codes.to_pylist()} == {(length + 1) // 2}
    assert (
        np.abs(
            pairwise_angles(normalize_vectors(decode(codes)[0]))
            - pairwise_angles(unit_vectors)
        )
        <= error_bounds[:, None] + error_bounds
    ).all()
    assert np.median(error_bounds[200:300]) < 0.12


def test_screen_cell_keeps_similar_vectors_and_drops_unrelated_ones():
    rng = np.random.default_rng(5)
    base_vectors = normalize_vectors(rng.normal(size=(400, 64)))
    codes, error_bounds = encode(
        np.vstack([base_vectors, rotate_to_cosine(base_vectors[:100], 0.9, rng)])
    )
    indices = np.arange(500)
    tile = pa.record_batch(
        {
            "node": indices,
            "position": indices,
            "code": codes,
            "radius": error_bounds.astype(np.float32),
        }
    )
    assert screen_cell(0.9, tile, indices, indices[:400])["node"].to_pylist() == [
        *range(100),
        *range(400, 500),
    ]
    assert screen_cell(0.9, tile[:400], indices[:400], indices[:400]) is None


@pytest.mark.parametrize("cell_rows", [8, 10_000], ids=["as crowds", "one by one"])
def test_near_duplicates_are_counted_exactly_across_tiles(spark, cell_rows):
    def sample_neighbours(centre, count, cosine):
        return rotate_to_cosine(np.tile(centre, (count, 1)), cosine, rng)

    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    cluster = sample_neighbours(base_vectors[0], 150, 0.999)
    chain = [base_vectors[1]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.965, rng))
    # These vectors meet the similarity threshold with either the whole dense cluster or only part of it.
    nearby = [
        sample_neighbours(base_vectors[0], 20, 0.98),
        sample_neighbours(base_vectors[0], 20, 0.901),
        sample_neighbours(rotate_to_cosine(base_vectors[0], 0.902, rng), 90, 0.999),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:40],
            3 * cluster[:5],
            *nearby,
            chain,
            rotate_to_cosine(base_vectors[2:], 0.899, rng),
        ]
    )
    vectors = rng.permutation(vectors)
    df = documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = find_embedding_groups(
        df, recall=1 - 1e-8, cell_rows=cell_rows, tile_rows=40
    )
    assert_same_rows(actual, reference_embedding_groups(vectors))


def test_recall_at_the_threshold_against_brute_force(spark):
    rng = np.random.default_rng(4)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.9001, rng)])
    actual = sorted(
        find_embedding_groups(
            documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        ).collect()
    )
    expected = reference_embedding_groups(vectors)
    assert all(
        row.n_links <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row.n_links for row in actual) >= 0.97 * sum(
        expected_row[1] for expected_row in expected
    )


def test_recall_holds_at_dense_cluster_boundaries(spark):
    rng = np.random.default_rng(6)
    threshold_angle = math.acos(0.9)
    centres = normalize_vectors(rng.normal(size=(400, 64)))
    orthogonal = rotate_to_cosine(centres, 0, rng)
    # On one great circle: a cluster of two tight halves, and an outlier at each end that matches only the nearer half.
    angles = threshold_angle * np.concatenate(
        [[-0.995, 1.235], np.linspace(0, 0.002, 10), np.linspace(0.238, 0.24, 10)]
    )
    vectors = np.vstack(
        [math.cos(angle) * centres + math.sin(angle) * orthogonal for angle in angles]
    )
    groups_df = find_embedding_groups(
        documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), cell_rows=4
    )
    link_counts = [row.n_links for row in groups_df.filter("vec_id < 800").collect()]
    assert max(link_counts) == 10 and sum(link_counts) >= 0.99 * 10 * len(link_counts)


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, -0.0]),
        (21, [1e-300, 0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (24, [1.0, -0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 22, 23]]
    expected += [(vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, None, 21, 24)]
    assert_same_rows(
        find_embedding_groups(documents(spark, rows, VECTOR_SCHEMA)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_groups(documents(spark, [], VECTOR_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, small_data):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, small_data, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert_same_rows(
        queries.embedding_near_duplicates(spark, small_data),
        reference_embedding_groups(vectors),
    )
