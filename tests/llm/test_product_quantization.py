"""Tests for near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import count_occurrences
from weatherloom.llm.product_quantization import (
    find_embedding_components,
    fit_quantizer,
)

NAN, INFINITY = float("nan"), float("inf")


def make_vectors_df(spark, rows, element_type="float"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(2)


@pytest.fixture(scope="module")
def cloud():
    """Return isolated vectors, a dense cluster, exact duplicates, and pairs above and below 0.95 cosine similarity."""
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((700, 30))
    dense_cluster = base_vectors[0] + 0.15 * rng.standard_normal((200, 30))
    neighbors = 7 * (base_vectors[1:301] + 0.3 * rng.standard_normal((300, 30)))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                neighbors,
                dense_cluster[:30],
                dense_cluster[:5],
            ]
        )
    ).astype(np.float32)


def test_components_and_link_counts_match_brute_force(spark_without_broadcast, cloud):
    unit_vectors = cloud / np.linalg.norm(cloud.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95).tolist()
    expected = corpus.brute_force_components(
        {vec_id: vec_id for vec_id in range(len(cloud))}, lambda a, b: adjacency[a][b]
    )
    vectors_df = corpus.with_conflicting_columns(
        make_vectors_df(spark_without_broadcast, enumerate(cloud.tolist())), "kept"
    )
    assert sorted(
        count_occurrences(
            find_embedding_components(vectors_df, block_rows=64)
        ).elements()
    ) == sorted(expected)


def test_lookup_table_distances_are_within_quantization_error(cloud):
    quantizer = fit_quantizer(cloud, lists=30, subspaces=8, threshold=0.95, recall=0.99)
    residuals = (
        cloud / np.linalg.norm(cloud, axis=1, keepdims=True) - quantizer.centroids[0]
    )
    codes, error = quantizer.encode(residuals[:100])
    approx_distances = np.sqrt(np.maximum(quantizer.table_squares(codes, residuals), 0))
    exact_distances = np.linalg.norm(residuals[:100, None] - residuals, axis=2)
    assert (np.abs(approx_distances - exact_distances) <= error[:, None] + 1e-3).all()
    assert (
        1
        < quantizer.probes
        < fit_quantizer(cloud, 30, 8, threshold=0.6, recall=0.99).probes
        < 30
    )


def test_invalid_vectors_are_isolated_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 0.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [4.0, 3.0]), (None, [1.0, 0.0])]
    rows += [(3, [1e300, 0.0, 0.0]), (4, [1e-300, 0.0, 0.0])]
    actual = count_occurrences(
        find_embedding_components(make_vectors_df(spark, rows, "double"), threshold=0.8)
    )
    expected_linked = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert sorted(actual.elements()) == [
        *expected_linked,
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 24)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    assert list(
        count_occurrences(find_embedding_components(make_vectors_df(spark, rows)))
    ) == [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
