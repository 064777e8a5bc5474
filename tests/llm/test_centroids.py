"""Test the vantage-point tree against brute-force search, and k-means against a NumPy reference."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelgap.llm.centroids import VantagePointTree, cluster_vectors, embedding_clusters
from reelgap.llm.vectors import quantize
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(points, centroids):
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return (
        squared_distances.argmin(axis=1).tolist(),
        squared_distances.min(axis=1).tolist(),
    )


def reference_k_means(rows, k, rounds, seed):
    points = np.array([vector for _, vector in rows])
    centroids = np.array(
        [
            vector
            for _, vector in sorted(rows, key=lambda row: sha256(f"{seed}:{row[0]}"))[
                :k
            ]
        ]
    )
    for _ in range(rounds):
        clusters = np.array(nearest(points, centroids)[0])
        for cluster in set(clusters):
            centroids[cluster] = (
                points[clusters == cluster].sum(axis=0) // (clusters == cluster).sum()
            )
    members = list(zip([vec_id for vec_id, _ in rows], *nearest(points, centroids)))
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == cluster_id)
        for cluster_id in range(k)
    ]
    return centroids.tolist(), [
        (*member, inertias[member[1]], sum(inertias)) for member in members
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([1, 2, 6, 1000]),
    st.sampled_from([1, 3, 100_003]),
)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(
    k, dimension, spread, scale
):
    rng = np.random.default_rng([k, dimension, spread])
    centroids, points = (
        rng.integers(-spread, spread + 1, (n, dimension)) * scale for n in (k, 150)
    )
    actual = VantagePointTree.over(centroids).assign(points)
    assert tuple(values.tolist() for values in actual) == nearest(points, centroids)


def test_low_dimensional_search_prunes_most_nodes():
    centroids, points = np.random.default_rng(0).integers(0, 10_000, (2, 1000, 3))
    tree = VantagePointTree.over(centroids)
    clusters, _, n_visited = tree.search(points)
    assert clusters.tolist() == nearest(points, centroids)[0]
    assert n_visited.mean() < 0.05 * len(tree.members)


def test_k_means_matches_reference_with_skewed_and_empty_clusters(table):
    rows = list(
        enumerate(
            [
                *[[-7, 3]] * 200,
                *np.random.default_rng(0).integers(-9, 9, (100, 2)).tolist(),
            ]
        )
    )
    centroids, members = cluster_vectors(
        table(VECTORS_SCHEMA, *rows).repartition(5), dimension=2, k=12, rounds=3, seed=1
    )
    expected_centroids, expected_members = reference_k_means(
        rows, k=12, rounds=3, seed=1
    )
    assert centroids.tolist() == expected_centroids
    assert len({member[1] for member in expected_members}) < 12
    assert_rows(members, expected_members)


def test_handles_invalid_and_edge_case_vectors(table):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (9, [1.0]),
        (10, []),
    ]
    valid_rows = [(1, [-0.1, 0.0]), (1, [-0.1, 0.0]), (None, [1.0, 1.0])]
    embeddings = table(
        "vec_id long, embedding array<float>", *invalid_rows, *valid_rows
    ).withColumn("vector", lit("x"))
    vectors = quantize(embeddings, scale=2).withColumns(
        dict.fromkeys(["cluster", "distance", "inertia"], lit("x"))
    )

    centroids, members = cluster_vectors(vectors, dimension=2, k=40, rounds=1)
    assert centroids.tolist() == [[-1, 0], [-1, 0], [2, 2]]
    assert_rows(members, [(1, 0, 0, 0, 0), (1, 0, 0, 0, 0), (None, 2, 0, 0, 0)])
    empty_members = cluster_vectors(vectors, dimension=3, k=2).members
    assert empty_members.collect() == [] and empty_members.dtypes == members.dtypes
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(table(VECTORS_SCHEMA, (1, [2**32])), dimension=1, k=1)


def test_corpus_clusters_match_reference(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    centroids, members = reference_k_means(rows, k=40, rounds=5, seed=2)
    expected = [
        (*member, sha256(",".join(map(str, centroids[member[1]]))))
        for member in members
    ]
    assert_rows(embedding_clusters(spark, corpus_dir), expected)
