import math

import numpy as np
import pytest

from tickframe.llm.nn_descent import NNDescentSettings, near_duplicates
from tickframe.session import create_small_df

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [math.nan] * 16,
    [math.inf] * 16,
    [None, *[1.0] * 15],
]


def embeddings(spark, rows):
    padded_rows = [(*row, "extra", "extra") for row in rows]
    return create_small_df(
        spark,
        padded_rows,
        "vec_id long, embedding array<float>, label int, node string, weight string",
    ).repartition(3)


def brute_force_duplicate_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = np.arange(len(unit_vectors))
    while not np.array_equal(
        components,
        propagated := np.where(adjacency, components, len(unit_vectors)).min(axis=1),
    ):
        components = propagated
    return [
        (n, adjacency[n].sum() - 1, components[n], n == components[n])
        for n in range(len(unit_vectors))
    ]


def make_near_duplicate_vectors():
    rng = np.random.default_rng(0)

    def make_cluster(count, std):
        return rng.normal(size=16) + std * rng.normal(size=(count, 16))

    angles = np.radians(np.arange(0, 180, 15))
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    tight = make_cluster(300, 0.03)
    loose = make_cluster(200, 0.25)
    small = make_cluster(20, 0.1)
    duplicates = make_cluster(250, 0)
    groups = [
        rng.normal(size=(400, 16)),
        tight,
        loose,
        small,
        duplicates,
        2 * duplicates[:3],
        chain,
    ]
    vectors = rng.permutation(
        np.vstack([*groups, *(make_cluster(2, 0.25) for _ in range(60))])
    )
    return vectors.astype(np.float32).astype(float), (
        rng.random(len(vectors)) < 0.1
    ).astype(int)


def test_clusters_chains_duplicates_and_edge_cases_match_brute_force(spark):
    vectors, labels = make_near_duplicate_vectors()
    rows = [
        (n, vector.tolist(), int(label))
        for n, (vector, label) in enumerate(zip(vectors, labels, strict=True))
    ]
    singletons = [
        (5000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)
    ] + [(6000 + n, [1.0] * 16, None) for n in range(2)]
    singletons.append((7000, rows[0][1][:8], 0))

    actual = near_duplicates(
        embeddings(spark, [*rows, rows[3], *singletons, (None, *rows[0][1:])]),
        NNDescentSettings(chunk_size=128),
    )

    expected = brute_force_duplicate_groups(vectors, labels) + [
        (vec_id, 0, vec_id, True) for vec_id, *_ in singletons
    ]
    assert sorted(tuple(row)[:4] for row in actual.collect()) == expected


def test_nn_descent_recovers_from_poor_initial_neighbours(spark):
    vectors, labels = make_near_duplicate_vectors()
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    actual = near_duplicates(
        embeddings(spark, rows), NNDescentSettings(leaf_size=32, seed_miss_rate=0.5)
    ).collect()
    assert actual[0].audited_recall >= 0.995
    expected_links = sum(
        n_links for _, n_links, *_ in brute_force_duplicate_groups(vectors, 0 * labels)
    )
    assert sum(row.n_links for row in actual) == pytest.approx(
        expected_links, rel=0.002
    )


def test_high_degree_hub_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    hub = rng.normal(size=128)
    vectors = (
        np.vstack([hub + 0.39 * rng.normal(size=(900, 128)), hub])
        .astype(np.float32)
        .astype(float)
    )
    expected = brute_force_duplicate_groups(vectors, np.zeros(len(vectors)))
    assert NNDescentSettings.max_neighbours < expected[-1][1] < 900

    actual = near_duplicates(
        embeddings(spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)])
    )

    assert sorted(tuple(row)[:4] for row in actual.collect()) == expected


def test_bridge_edges_connect_two_clusters_and_an_outlier(spark):
    # The threshold is 21.57 degrees: only 0.4 and 21.8 bridge the clusters, and the outlier -21.8 links only to -0.4.
    angles = np.radians([*[0] * 2000, *[22.2] * 2000, 0.4, 21.8, -0.4, -21.8])
    noise = 0.001 * np.random.default_rng(2).normal(size=(len(angles), 14))
    vectors = (
        np.column_stack([np.cos(angles), np.sin(angles), noise])
        .astype(np.float32)
        .astype(float)
    )
    expected = brute_force_duplicate_groups(vectors, np.zeros(len(vectors)))
    assert {component for _, _, component, _ in expected} == {0} and expected[-1][
        1
    ] == 1
    base_ids = range(0, 20_000, 5000)
    rows = [
        (base_id + n, vector.tolist(), base_id)
        for base_id in base_ids
        for n, vector in enumerate(vectors)
    ]

    actual = near_duplicates(embeddings(spark, rows)).collect()

    assert sum(row.kept for row in actual) == len(base_ids)
    assert sorted(tuple(row)[:4] for row in actual) == [
        (base_id + n, n_links, base_id, is_kept)
        for base_id in base_ids
        for n, n_links, _, is_kept in expected
    ]


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + 0.03 * rng.normal(size=(1000, 64))
    originals = rng.normal(size=(150, 64))
    perturbed = originals + 0.35 * rng.normal(size=originals.shape)
    vectors = (
        np.vstack([cluster, originals, perturbed]).astype(np.float32).astype(float)
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    expected_links = sum(
        n_links
        for _, n_links, *_ in brute_force_duplicate_groups(
            vectors, np.zeros(len(vectors))
        )[len(cluster) :]
    )

    actual = near_duplicates(
        embeddings(spark, rows),
        NNDescentSettings(neighbours=1, leaf_size=16, seed_miss_rate=0.3),
    ).collect()

    recall = (
        sum(row.n_links for row in actual if row.vec_id >= len(cluster))
        / expected_links
    )
    assert (
        actual[0].audited_recall == pytest.approx(recall)
        and recall >= NNDescentSettings.target_recall
    )


def test_empty_input_produces_no_links(spark):
    assert near_duplicates(embeddings(spark, [])).isEmpty()
