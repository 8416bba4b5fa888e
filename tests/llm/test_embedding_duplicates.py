import numpy as np

from matinee.llm import embedding_duplicates
from matinee.llm.embedding_duplicates import LatticeHash, find_embedding_duplicates
from matinee.llm.lattice import NEIGHBOUR_OFFSETS, decode
from matinee.llm.vectors import normalize_rows
from tests.llm.support import (
    INVALID_VECTORS,
    embeddings,
    reference_connected_components,
)


def test_decode_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    doubled_coords = decode(points)
    assert (
        len(np.unique(NEIGHBOUR_OFFSETS, axis=0)) == 240
        and (np.square(NEIGHBOUR_OFFSETS).sum(axis=1) == 8).all()
    )
    assert (doubled_coords.sum(axis=1) % 4 == 0).all() and (
        doubled_coords % 2 == doubled_coords[:, :1] % 2
    ).all()
    offsets = 2 * points - doubled_coords
    neighbour_distances = np.linalg.norm(offsets[:, None] - NEIGHBOUR_OFFSETS, axis=2)
    assert (neighbour_distances.min(axis=1) >= np.linalg.norm(offsets, axis=1)).all()


def test_lattice_hash_collides_at_threshold_but_not_for_unrelated_vectors():
    base, unrelated = (
        normalize_rows(np.random.default_rng(seed).normal(size=(1_000, 64)))
        for seed in (1, 2)
    )
    orthogonal = normalize_rows(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )

    def compute_collision_rate(others: np.ndarray) -> float:
        left, right = (
            LatticeHash().cells(unit_vectors, 0.98) for unit_vectors in (base, others)
        )
        return (left[:, :, None] == right[:, None]).any(axis=(1, 2)).mean()

    assert (
        compute_collision_rate(0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal) >= 0.998
    )
    assert compute_collision_rate(unrelated) == 0


def test_matches_brute_force_when_large_cluster_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 32))[
        np.concatenate([np.zeros(200, int), rng.integers(150, size=400)])
    ]
    points = (
        centres + rng.uniform(0.05, 0.2, (600, 1)) * rng.normal(size=(600, 32))
    ) * rng.uniform(0.1, 9, (600, 1))
    points = (
        np.concatenate([points, points[rng.integers(600, size=100)]])
        .astype(np.float32)
        .astype(float)
    )
    labels = (rng.random(700) < 0.2).astype(int)
    ids = rng.permutation(700).tolist()
    adjacency = (
        (normalize_rows(points) @ normalize_rows(points).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )

    vectors_df = embeddings(spark, list(zip(ids, points.tolist(), labels.tolist())))
    actual = find_embedding_duplicates(vectors_df, within="label").collect()
    assert sorted(actual) == sorted(
        (vec_id, row.sum(), component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, row in zip(ids, adjacency)
    )


def test_handles_edge_case_rows(spark):
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    singletons += [
        (30, [3.0, 4.0], None),
        (31, [3.0, 4.0], None),
        (32, [3.0, 4.0], 2),
        (33, [-3.0, -4.0], 1),
    ]
    duplicates = [(1, [3.0, 4.0], 1)] * 2 + [
        (2, [3e37, 4e37, 0.0], 1),
        (3, [3e-30, 4e-30], 1),
        (None, [3.0, 4.0], 1),
    ]
    actual = find_embedding_duplicates(
        embeddings(spark, singletons + duplicates), within="label"
    ).collect()
    assert sorted(actual) == [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)] + [
        (vec_id, 0, vec_id, True) for vec_id, *_ in singletons
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).isEmpty()
