"""Test near-duplicate vector search against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickmart.llm import linking
from clickmart.llm.embeddings import (
    SearchConfig,
    fit_quantiser,
    learn_rotation,
    find_near_duplicate_vectors,
    to_normalized_matrix,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import smallest_linked, with_conflicting_columns
from tests.rows import make_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_near_duplicates_match_brute_force_with_skewed_bucket(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(100, 32))[[*[0] * 80, *rng.integers(100, size=200)]]
    vectors = (centroids + rng.normal(scale=0.12, size=centroids.shape)).astype(
        np.float32
    )[[*range(280), *[0] * 40]]
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    unit_vectors = to_normalized_matrix(vectors, 32)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = smallest_linked(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    df = make_df(spark, zip(roots, vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA)
    result = find_near_duplicate_vectors(df, SearchConfig(recall=1.0))
    assert_rows_equal(
        result,
        [(n, int(adjacency[n].sum()), root, root == n) for n, root in roots.items()],
    )


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (n, vector, 1) for n, vector in enumerate([*invalid_vectors, [3.0, 4.0, 0.0]])
    ]
    rows += [
        (13, [3.0, 4.0], None),
        (14, [3.0, 4.0], None),
        (15, [3.0, 4.0], 2),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(21, [3.0, 4.0], 1), (21, [3.0, 4.0], 1), (20, [3e30, 4e30], 1)]
    expected = [
        *((n, 0, n, True) for n in [*range(16), None]),
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        find_near_duplicate_vectors(make_df(spark, [], EMBEDDING_SCHEMA)), []
    )


@pytest.mark.parametrize(("dimensions", "shift"), [(64, 0.0), (64, 2.0), (200, 0.0)])
def test_hash_tables_recall_unseen_pairs_at_similarity_threshold(dimensions, shift):
    rng = np.random.default_rng(2)
    train_vectors, test_vectors = (
        to_normalized_matrix(rng.normal(shift, size=(600, dimensions)), dimensions)
        for _ in range(2)
    )
    noise = rng.normal(size=test_vectors.shape)
    orthogonal_noise = to_normalized_matrix(
        noise - test_vectors * (noise * test_vectors).sum(axis=1, keepdims=True),
        dimensions,
    )
    quantiser = fit_quantiser(train_vectors, 14, SearchConfig())
    shares_key = quantiser.keys(test_vectors) == quantiser.keys(
        0.98 * test_vectors + math.sqrt(1 - 0.98**2) * orthogonal_noise
    )
    assert quantiser.planes.shape[2] == 14 and shares_key.any(axis=1).mean() >= 0.99


def test_rotation_is_orthogonal_and_balances_bits():
    rng = np.random.default_rng(3)
    anisotropic_vectors = rng.normal(size=(2_000, 8)) * np.array(
        [5, 3, 1, 1, 1, 1, 0.2, 0.2]
    )
    rotation = learn_rotation(anisotropic_vectors, rng)
    rotated = anisotropic_vectors @ rotation
    assert np.allclose(rotation.T @ rotation, np.eye(8)) and np.allclose(
        (rotated > 0).mean(axis=0), 0.5, atol=0.05
    )
    assert rotated.std(axis=0).max() < 1.5 * rotated.std(axis=0).min()
