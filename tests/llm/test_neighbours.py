"""Tests for multi-index hashing against brute force, in Hamming space and on the original vectors."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelgap.llm import neighbours as search
from reelgap.llm.neighbours import (
    CellHashTable,
    estimate_hamming_radius,
    embedding_neighbours,
    exact_neighbours,
    fit_binary_encoder,
    measure_recall,
    nearest_neighbours,
    iter_probed_cells,
)
from tests.support import assert_rows, data_dir

VECTORS_SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def get_probed_cells(encoder, codes, query_code, radius):
    """Yield the row indices and hash table of each cell probed by a single query."""
    cells = encoder.cells(codes)
    for _, probed_cells in iter_probed_cells(encoder, query_code[None], radius):
        for cell in probed_cells.tolist():
            indices = np.flatnonzero((cells == cell).any(axis=1))
            yield indices, CellHashTable(encoder, cell, codes[indices])


@pytest.mark.parametrize("radius", [0, 3, 8, 21, 39, 88])
def test_probing_retrieves_every_code_within_the_radius_once(radius):
    matrix = np.random.default_rng(radius).standard_normal((2000, 5))
    encoder = fit_binary_encoder(matrix, matrix, len(matrix), cell_rows=300)
    codes = encoder.vector_codes(matrix)
    for code in codes[:10]:
        matches = [
            indices[hash_table.within(code, radius)]
            for indices, hash_table in get_probed_cells(encoder, codes, code, radius)
        ]
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        assert (
            sorted(np.concatenate(matches))
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_fraction_of_codes_retrieved_decreases_with_table_size():
    rng = np.random.default_rng(0)
    retrieved_fractions = []
    for n_rows in (1000, 32_000):
        matrix = (
            rng.standard_normal((n_rows, 8))
            @ np.linalg.qr(rng.standard_normal((64, 8)))[0].T
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        neighbours = matrix[np.argsort(-matrix[:20] @ matrix.T)[:, 1:11].ravel()]
        encoder = fit_binary_encoder(matrix[:1000], neighbours, n_rows, cell_rows=4000)
        radius = estimate_hamming_radius(
            encoder, matrix[:20].repeat(10, axis=0), neighbours, 0.97
        )
        codes, query_code = (
            encoder.vector_codes(matrix),
            encoder.query_codes(matrix[:1])[0],
        )
        retrieved = [
            indices[hash_table.retrieve(query_code, radius)]
            for indices, hash_table in get_probed_cells(
                encoder, codes, query_code, radius
            )
        ]
        retrieved_fractions.append(len(set(np.concatenate(retrieved))) / n_rows)
    assert retrieved_fractions[1] < retrieved_fractions[0] / 3


def test_outlier_query_is_retried_until_it_has_k_matches(spark):
    rows = [(vec_id, [1.0, 0.0], "x", "y") for vec_id in range(60)] + [
        (60, [-1.0, 0.0], "x", "y")
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df, k=2, target_recall=0.5)
    expected = [(59, 1, 0, 1.0), (59, 2, 1, 1.0), (60, 1, 0, -1.0), (60, 2, 1, -1.0)]
    assert_rows(result_df.filter(col("query_id") >= 59), expected)


def test_recall_across_cells_with_varying_norms_and_a_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    matrix = (
        (rng.standard_normal((3000, 24)) + 0.5) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(matrix)})
    )
    matches = nearest_neighbours(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=10, cell_rows=1000
    ).collect()

    inner_products = matrix.astype(float)[::20] @ matrix.astype(float).T
    inner_products[np.arange(150), np.arange(0, 3000, 20)] = -math.inf
    kth_scores = np.sort(inner_products, axis=1)[:, -10]
    assert len(matches) == 1500
    assert all(
        row.score
        == pytest.approx(inner_products[row.query_id // 20, row.vec_id], abs=1e-10)
        for row in matches
    )
    assert (
        np.mean(
            [row.score >= kth_scores[row.query_id // 20] - 1e-10 for row in matches]
        )
        >= 0.9
    )


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    embeddings = [
        [1.0, 0.0],
        [2.0, 1.0],
        [2.0, -1.0],
        [-1.0],
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
    ]
    rows = [
        *enumerate([*embeddings, [math.inf, 1.0]]),
        (1, [2.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], VECTORS_SCHEMA
    )
    queries_df = vectors_df.filter(col("vec_id").isin(0, 6, 8))
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert_rows(nearest_neighbours(queries_df, vectors_df), expected)
    assert_rows(exact_neighbours(queries_df, vectors_df), expected)
    assert_rows(nearest_neighbours(queries_df, queries_df), [])
    assert_rows(nearest_neighbours(queries_df, vectors_df.limit(0)), [])


def test_duplicate_id_resolves_to_min_vector_regardless_of_row_order(spark):
    rows = [
        (0, [1.0, 0.0]),
        *[(1, [9.0, 0.0])] * 500,
        (1, [2.0, 5.0]),
        (1, None),
        (2, [3.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(vectors_df.filter(col("vec_id") == 0), vectors_df)
    assert_rows(result_df, [(0, 1, 2, 3.0), (0, 2, 1, 2.0)])


def test_recall_on_embeddings_dataset(spark):
    input_dir = data_dir("sf0.1")
    vectors_df = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    exact_df = exact_neighbours(vectors_df.filter(col("vec_id") % 20 == 0), vectors_df)
    assert measure_recall(embedding_neighbours(spark, input_dir), exact_df) >= 0.95


def test_per_query_and_per_probe_tables_are_not_broadcast(spark, monkeypatch):
    plans = []
    original_materialize = search.materialize

    def capture_plan_and_materialize(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, label)

    monkeypatch.setattr(search, "materialize", capture_plan_and_materialize)
    matrix = np.random.default_rng(0).standard_normal((400, 8)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(400), "embedding": list(matrix)})
    )
    result_df = nearest_neighbours(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=3, cell_rows=100
    )
    plans.append(result_df._jdf.queryExecution().executedPlan().toString())
    assert result_df.count() == 60
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {"cell"}
