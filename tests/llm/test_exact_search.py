"""Tests for the pivot-distance index against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelgap.llm import exact_search
from reelgap.llm.exact_search import (
    AnnulusIndex,
    build_index,
    search_index,
    find_candidate_segments,
)
from reelgap.llm.vectors import quantize
from tests.support import assert_matches_sql, assert_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return rows


def make_clustered_vectors(n_rows, n_clusters=12, dimension=6):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, dimension))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[np.arange(n_rows) % n_clusters]
        + rng.normal(0, 8, (n_rows, dimension))
    ).astype(int)


@pytest.mark.parametrize(
    "matrix",
    [
        make_clustered_vectors(1500),
        np.random.default_rng(1).integers(-2, 3, (1500, 3)),
        np.random.default_rng(2).integers(-50, 50, (900, 2))
        * np.arange(1, 901)[:, None],
        np.vstack([np.full((700, 6), 400), make_clustered_vectors(500)]),
        np.random.default_rng(3).integers(2**29, 2**29 + 3, (200, 4)),
    ],
    ids=[
        "clusters",
        "ties and zeros",
        "unequal lengths",
        "one much copied vector",
        "scores beyond doubles",
    ],
)
def test_search_matches_brute_force_across_segments_and_blocks(table, matrix):
    vectors = list(enumerate(matrix.tolist()))
    index = build_index(
        table(VECTORS_SCHEMA, *vectors), sample_rows=300, segment_rows=100
    )
    assert index.entries.count() == len(vectors)
    assert index.entries.groupBy("segment").count().agg(F.max("count")).first()[0] < 150
    result_df = search_index(
        index, table(VECTORS_SCHEMA, *vectors[::11]), k=7, block_queries=40
    )
    assert_rows(result_df, brute_force_top_k(vectors[::11], vectors, 7))


def test_bounds_prune_most_segments_and_annuli_for_clustered_vectors(table):
    vectors = list(enumerate(make_clustered_vectors(6000).tolist()))
    index = build_index(table(VECTORS_SCHEMA, *vectors), segment_rows=100)
    entries = index.entries.toArrow().sort_by("vec_id")
    null_thresholds = pa.nulls(50, pa.int64())
    queries = (
        entries[:50]
        .append_column("bar_score", null_thresholds)
        .append_column("bar_id", null_thresholds)
    )
    top_k = AnnulusIndex(index.sphere, entries).search(queries, 5)
    expected = brute_force_top_k(vectors[:50], vectors, 5)
    actual = [tuple(row.values()) for row in top_k.to_table().to_pylist()]
    assert actual == [(query_id, *match) for query_id, _, *match in expected]
    assert top_k.n_scored < 0.15 * 50 * 6000

    thresholds_df = table(
        "vec_id long, bar_score long",
        *[(query_id, score) for query_id, rank, _, score in expected if rank == 5]
    )
    candidates_df = find_candidate_segments(
        index,
        index.entries.withColumnRenamed("segment", "home").join(
            thresholds_df, "vec_id"
        ),
    )
    assert (
        0
        < candidates_df.count()
        == candidates_df.select("vec_id", "segment").distinct().count()
        < 0.25 * 50 * 60
    )


def test_handles_invalid_duplicate_and_edge_case_vectors(table):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [3.0, 3.0]),
        (3, []),
        (4, [0.0, 0.0]),
    ]
    embeddings_df = table(
        "vec_id long, embedding array<float>", *invalid_rows, *valid_rows
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "key", "rank", "score", "segment"], lit("x")
    )
    vectors_df = quantize(embeddings_df.withColumns(conflicting_columns), scale=4)
    index = build_index(vectors_df.withColumn("key", lit("x")))
    expected_vectors = [(1, [2, -1]), (2, [4]), (3, []), (4, [0, 0])]
    assert_rows(
        search_index(index, vectors_df),
        brute_force_top_k(expected_vectors, expected_vectors, 20),
    )
    assert_rows(
        search_index(index, table(VECTORS_SCHEMA, (9, [1, -5, 100])), k=1),
        [(9, 1, 1, 7)],
    )
    with pytest.raises(ValueError, match="smaller scale"):
        search_index(index, table(VECTORS_SCHEMA, (9, [2**62])))


def test_empty_input_or_self_match_returns_no_rows(table):
    empty_df = table(VECTORS_SCHEMA)
    single_row_df = table(VECTORS_SCHEMA, (1, [1]))
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_index(build_index(vectors_df), queries_df).collect() == []


def test_corpus_results_match_sql(spark, corpus_dir):
    result_df = exact_search.top_embedding_matches(spark, corpus_dir)
    assert (
        assert_matches_sql(result_df, exact_search.TOP_INNER_PRODUCTS_SQL, corpus_dir)
        > 0
    )
