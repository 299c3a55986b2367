"""Tests for sorted-projection embedding deduplication, checked against all-pairs comparison."""

import math

import numpy as np
import pytest

from cardmart.llm.embedding_dedup import find_near_duplicates, estimate_required_passes
from cardmart.llm.tables import SCHEMAS
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, settings, collect_tuples


def embeddings(spark, rows):
    return table(spark, rows, SCHEMAS["embeddings"])


def test_high_recall_with_no_false_positives(spark):
    rng = np.random.default_rng(15)
    base_vectors = rng.standard_normal((2000, 32))
    neighbors = base_vectors[:600] + 0.19 * rng.standard_normal((600, 32))
    cluster = base_vectors[-1] + rng.uniform(
        0.02, 0.17, (700, 1)
    ) * rng.standard_normal((700, 32))
    vectors = np.concatenate([base_vectors, neighbors, cluster, cluster[:50]]).astype(
        np.float32
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result = find_near_duplicates(embeddings(spark, rows), window=24, block_size=100)
    pairs = collect_tuples(result.pairs.select("left", "right"))
    groups = collect_by_id(result.groups())
    n_links = np.array([groups[n].n_links for n in range(len(vectors))])

    assert all(adjacency[pair] for pair in pairs)
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[:600].sum() >= 0.97 * adjacency[:600].sum() > 200
    assert n_links.sum() >= 0.99 * adjacency.sum()
    exact_duplicate_pairs = [(2600 + n, 3300 + n) for n in range(50)]
    components = {n: row.component_id for n, row in groups.items()}
    assert components == find_connected_components(
        groups, pairs + exact_duplicate_pairs
    )


@pytest.mark.parametrize(("mutual_cosine", "block_size"), [(0.9, 20), (0.965, 200)])
def test_finds_pairs_in_dense_cluster_below_threshold(spark, mutual_cosine, block_size):
    rng = np.random.default_rng(18)

    def rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal

    cluster = rotate_randomly(np.full((2000, 64), 1 / 8), math.sqrt(mutual_cosine))
    neighbors = rotate_randomly(cluster[:300], 0.981)
    near_duplicates = rotate_randomly(
        np.repeat([cluster[0], neighbors[0], cluster[1]], 20, axis=0), 0.99999
    )
    vectors = np.concatenate([cluster, neighbors, near_duplicates]).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = find_near_duplicates(
        embeddings(spark, rows), window=4, block_size=block_size
    )
    groups = collect_by_id(result.groups())
    n_links = np.array([groups[n].n_links for n in range(len(vectors))])
    assert (n_links <= expected).all()
    assert (n_links == expected)[:300].mean() >= 0.99
    assert (n_links == expected)[-60:].all()


def test_single_pass_connects_cluster_across_blocks(spark):
    rows = [(n, [1.0, n * 1e-4], 0) for n in range(40)]
    result = find_near_duplicates(
        embeddings(spark, rows), window=3, block_size=5, recall=0.01
    )
    assert result.pairs.count() == 39


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (n, vector, 0) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [(22, [1.0, 2.0], 1), (23, [1.0, 2.0, 0.0], 0)]
    rows += [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1.0, 2.0], 0),
        (32, [1e38, 2e38], 0),
        (32, None, 0),
    ]
    with settings(spark, LARGE_DATA_CONF):
        vectors = with_conflicting_columns(
            embeddings(spark, rows), "node", "vector", "point"
        )
        groups = collect_by_id(find_near_duplicates(vectors).groups())
    assert [groups.pop(n)[1:] for n in (30, 31, 32)] == [
        (2, 30, True),
        *[(2, 30, False)] * 2,
    ]
    assert sorted(groups) == [*range(12), 20, 21, 22, 23]
    assert all(row[1:] == (0, n, True) for n, row in groups.items())


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(embeddings(spark, [])).groups().isEmpty()


def test_required_passes_increase_with_table_size():
    passes = [
        estimate_required_passes(size, 0.98, 128, 0.99)
        for size in (0, 100, 10**4, 10**9)
    ]
    assert 1 == passes[0] == passes[1] < passes[2] < passes[3] < 64
