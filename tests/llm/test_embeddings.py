import numpy as np
import pytest

from caderneta.llm.embeddings import find_near_duplicate_vectors
from caderneta.llm.stable_hashing import SignSketch, StableHash
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import (
    sort_rows,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def test_collision_rate_matches_recall_at_threshold_and_is_low_for_orthogonal_pairs():
    base, orthogonal = l2_normalize(np.random.default_rng(1).normal(size=(2, 2000, 32)))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    hashing = StableHash()

    def collision_rate(candidates):
        return (hashing.buckets(base) == hashing.buckets(candidates)).any(axis=1).mean()

    assert collision_rate(
        0.95 * base + (1 - 0.95**2) ** 0.5 * orthogonal
    ) == pytest.approx(hashing.recall(0.95), abs=0.005)
    assert hashing.recall(0.95) > 0.995 and collision_rate(orthogonal) < 0.005


@pytest.mark.parametrize("dimensions", [16, 700])
def test_sketch_filter_keeps_similar_pairs_and_rejects_most_orthogonal_pairs(
    dimensions,
):
    base, orthogonal = l2_normalize(
        np.random.default_rng(3).normal(size=(2, 5000, dimensions))
    )
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    sketch = SignSketch()

    def pass_rate(candidates, threshold):
        dot_products = (
            sketch.signs(sketch.of(base)) * sketch.signs(sketch.of(candidates))
        ).sum(axis=1)
        return (dot_products >= sketch.least_product(threshold)).mean()

    assert [
        pass_rate(cosine * base + (1 - cosine**2) ** 0.5 * orthogonal, cosine)
        for cosine in (0.5, 0.95, 1)
    ] == [1, 1, 1]
    assert pass_rate(orthogonal, 0.95) < 0.001


@pytest.mark.parametrize("part_size", [16, 512])
def test_edges_and_components_match_brute_force(spark, part_size):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(3, 16)))
    # A dense cluster with outliers, a sparse cluster, a chain with distant endpoints, duplicates and unrelated vectors.
    clusters = [
        (centres[0], 0.01, 70),
        (centres[0], 0.05, 15),
        (centres[1], 0.06, 25),
        (centres[2], 0, 10),
    ]
    chain = np.zeros((8, 16))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(8) / 4), np.sin(np.arange(8) / 4)
    matrix = np.vstack(
        [
            *(centre + rng.normal(0, noise, (n, 16)) for centre, noise, n in clusters),
            chain,
        ]
    )
    matrix = rng.permutation(np.vstack([matrix, rng.normal(size=(60, 16))]))
    adjacency = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    component_ids = reference_connected_components(
        len(matrix), zip(*np.nonzero(adjacency))
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *matrix[0, 1:]],
        [np.nan] * 16,
        [np.inf, *matrix[0, 1:]],
    ] * 2
    rows = [*enumerate(matrix.tolist()), *enumerate(invalid_vectors, 500)]
    expected += [(i, 0, i, True) for i in range(500, 512)]
    rows += [
        (600, [1.0, 2.0]),
        (600, [1.0, 2.0]),
        (601, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (602, [-1.0, -2.0]),
    ]
    expected += [
        *[(600, 3, 600, True)] * 2,
        (601, 3, 600, False),
        (None, 3, 600, False),
        (602, 0, 602, True),
    ]

    vectors_df = with_clashing_columns(create_local_table(spark, rows, SCHEMA))
    result_df = find_near_duplicate_vectors(
        vectors_df, hashing=StableHash(tables=24, projections=6), part_size=part_size
    )
    assert collect_sorted_rows(result_df.drop("component_size")) == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert (
        find_near_duplicate_vectors(create_local_table(spark, [], SCHEMA)).collect()
        == []
    )
