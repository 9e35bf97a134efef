import math

import numpy as np
import pytest

from farelake.llm.embedding_duplicates import (
    ForestSettings,
    find_embedding_duplicates,
    index_vectors,
)
from tests.comparing import multiset, collect_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_df,
    reference_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_groups(vectors: np.ndarray) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    return list(
        zip(
            (adjacency.sum(1) - 1).tolist(),
            reference_components(
                len(unit_vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
            ),
        )
    )


def _rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_counts_links_once_across_trees_tiles_dense_clusters_and_exact_duplicates(
    spark,
):
    rng = np.random.default_rng(17)
    base_vectors = rng.normal(size=(900, 32))
    dense_cluster = np.vstack(
        [
            _rotate_vectors(rng, base_vectors[[0] * size], cosine)
            for size, cosine in ((500, 0.999), (40, 0.97))
        ]
    )
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            dense_cluster[[0, 0, 520]],
            base_vectors[[5] * 30],
            3 * _rotate_vectors(rng, base_vectors[5:100], 0.98),
        ]
    )
    vectors = rng.permutation(vectors)
    settings = ForestSettings(leaf_size=64, block_rows=60, least_trees=12)
    result_df = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), settings
    )
    assert collect_sorted_by_id(
        result_df, "n_links", "component_id"
    ) == reference_groups(vectors)


def test_unsampled_clusters_become_cliques_with_correct_link_counts(spark):
    rng = np.random.default_rng(23)
    base_vectors = rng.normal(size=(600, 32))
    clusters = [
        _rotate_vectors(rng, base_vectors[[center] * 300], 0.9995)
        for center in range(3)
    ]
    vectors = np.vstack(
        [
            *clusters,
            _rotate_vectors(rng, base_vectors[[0] * 30], 0.96),
            base_vectors[3:],
        ]
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    settings = ForestSettings(
        leaf_size=32, block_rows=100, least_trees=24, most_sampled=5
    )

    cliques = collect_sorted_by_id(
        index_vectors(vectors_df.toDF("id", "vector"), settings).select("id", "clique"),
        "clique",
    )
    assert None not in cliques[:900]
    assert set(cliques[930:]) == {None}
    assert collect_sorted_by_id(
        find_embedding_duplicates(vectors_df, settings), "n_links", "component_id"
    ) == reference_groups(vectors)


@pytest.mark.parametrize("shift", [0, 1.5], ids=["all directions", "a narrow cone"])
def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(
    spark, shift
):
    rng = np.random.default_rng(18)
    base_vectors = rng.normal(shift, size=(1_500, 64))
    vectors = np.vstack(
        [
            base_vectors,
            _rotate_vectors(rng, base_vectors[:1_000], 0.9501),
            _rotate_vectors(rng, base_vectors[1_000:], 0.9499),
        ]
    )
    result_df = find_embedding_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())),
        ForestSettings(leaf_size=16, most_sampled=500),
    )
    actual_counts = np.array(collect_sorted_by_id(result_df, "n_links"))
    expected_counts = np.array(reference_groups(vectors))[:, 0]
    assert (actual_counts <= expected_counts).all()
    assert actual_counts.sum() / expected_counts.sum() > 0.98


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    rows += [
        (24, [2.0, 4.0, 0.1]),
        (25, [-1.0, 5.0]),
        (25, [-1.0, 5.0]),
        (None, [1.0, 2.0]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            make_df(spark, VECTORS_SCHEMA, rows), "vector", "n_links"
        )
    )
    assert collect_rows(result_df) == multiset(
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        (23, 1, 23, True),
        (24, 1, 23, False),
        *[(25, 1, 25, True)] * 2,
        (None, 0, None, True),
    )
