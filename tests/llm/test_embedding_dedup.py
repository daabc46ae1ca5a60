from __future__ import annotations

import math

import numpy as np
import pytest

from gridloom.llm.arrays import union_components
from gridloom.llm.embedding_dedup import find_embedding_components, hadamard_transform
from tests.compare import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = union_components(np.arange(len(unit_vectors)), *np.nonzero(adjacency))
    return [
        (n, adjacency[n].sum() - 1, labels[n], labels[n] == n)
        for n in range(len(unit_vectors))
    ]


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=vectors.shape)
    noise -= unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9001, rng),
            make_vectors_at_cosine(base[1000:], 0.8999, rng),
        ]
    )
    actual = collect_sorted_rows(
        find_embedding_components(table(spark, enumerate(vectors.tolist()), SCHEMA))
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.97 * expected_degrees.sum() == 0.97 * 2000


def test_edges_are_counted_once_across_hash_tables_tiles_and_exact_duplicates(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=20) + rng.normal(size=(150, 20)) * rng.uniform(
        0.05, 0.5, (150, 1)
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:20],
            cluster[:1].repeat(50, axis=0),
            rng.normal(size=(50, 20)),
        ]
    )
    components_df = find_embedding_components(
        table(spark, enumerate(vectors.tolist()), SCHEMA),
        recall=1 - 1e-7,
        block_rows=32,
    )
    assert collect_sorted_rows(components_df) == brute_force_dedup(vectors)


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, -2.0]),
        (24, [1.0] * 3000),
        (25, [2.0] * 3000),
        (None, [1.0, 2.0]),
    ]
    components_df = find_embedding_components(
        with_conflicting_columns(
            table(spark, rows, SCHEMA), "id vector node n_links kept"
        )
    )
    assert collect_sorted_rows(components_df) == [
        *((n, 0, n, True) for n in range(12)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (23, 0, 23, True)],
        *[(24, 1, 24, True), (25, 1, 24, False)],
    ]


def test_empty_input_returns_no_components(spark):
    assert find_embedding_components(table(spark, [], SCHEMA)).isEmpty()
