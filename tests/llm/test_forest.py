import math

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm.forest import Forest, find_near_duplicate_vectors
from tests.llm.samples import reference_connected_components, with_conflicting_columns
from tests.support import values


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force_when_dense_cluster_needs_tiling(spark):
    rng = np.random.default_rng(1)
    centroids = normalize_rows(rng.normal(size=(60, 32)))
    clustered = rotate_to_cosine(
        rng, centroids[[0] * 130], rng.uniform(0.93, 0.999, (130, 1))
    )
    clustered = np.vstack(
        [clustered, rotate_to_cosine(rng, centroids[[0] * 200 + [2] * 90], 0.997)]
    )
    neighbors = rotate_to_cosine(rng, centroids, 0.95)
    matrix = np.vstack(
        [
            centroids,
            clustered,
            neighbors,
            rotate_to_cosine(rng, neighbors, 0.93),
            centroids[[1] * 9],
        ]
    )
    matrix = np.vstack([matrix, rotate_to_cosine(rng, centroids, 0.8999)])
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )

    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(matrix.tolist())), 0.9, 0.99999, 30
    )
    assert values(result_df) == [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    # Pairwise comparison would require five billion cosine similarities per tree.
    cluster_df = spark.range(100_000).selectExpr(
        "id AS vec_id", "array(1e6, double(id)) AS embedding"
    )
    result_df = (
        find_near_duplicate_vectors(cluster_df)
        .select("n_links", "component_id")
        .distinct()
    )
    assert values(result_df) == [(99_999, 0)]


@pytest.mark.parametrize("size", [1_000, 1_000_000, 1_000_000_000])
def test_meets_target_recall_at_threshold_for_any_dataset_size(size):
    rng = np.random.default_rng(2)
    forest = Forest.sized_for(size, 0.9, 0.99, 512)
    base_vectors = normalize_rows(rng.normal(size=(600, 64)))
    leaves = [
        forest.leaves(pa.array(vectors.tolist())).to_pylist()
        for vectors in (base_vectors, rotate_to_cosine(rng, base_vectors, 0.9))
    ]
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(*leaves, strict=True)]) >= 0.975
    )


def test_invalid_vectors_have_no_links_and_extreme_magnitudes_link_normally(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (23, [-1.0, -1.0])]
    assert values(find_near_duplicate_vectors(embeddings(spark, rows))) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
