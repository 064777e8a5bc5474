"""Approximate nearest neighbours by inner product, with multi-index hashing (Norouzi et al., 2012).

Vectors are encoded as binary codes using rotations learned by iterative quantisation (Gong and Lazebnik, 2011).
A code is split into ``N_HASH_TABLES`` substrings, each the key of one hash table. Two codes that differ in fewer than
``N_HASH_TABLES * (s + 1)`` bits differ in at most ``s`` bits of some substring, so probing every table within ``s``
bits retrieves all codes in that Hamming radius. These candidates are reranked on the original vectors.

A single index holds all rows. Substring length grows with the row count, targeting about one row per key. The leading
bits partition each hash table into *cells*, and a query is joined only to the cells it probes. The radius is calibrated
by measuring recall against brute force on sampled queries. It is small when neighbours are much closer than other
vectors; for uniformly distributed high-dimensional vectors, the search has to scan most of the index.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reelgap.llm.vectors import slice_rows
from reelgap.sources.scratch import materialize

N_HASH_TABLES = 8
MIN_SUBSTRING_BITS, MAX_SUBSTRING_BITS = 10, 32
# Approximate limits on the vectors and queries a task holds in memory. Larger cells are split by a hash of the id.
CELL_ROWS = 32_768
BLOCK_QUERIES = 32_768
ROTATION_ITERATIONS = 20

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class BinaryEncoder(NamedTuple):
    """Encodes vectors as binary codes. The low ``key_bits`` bits of a substring are its key within a cell."""

    centre: np.ndarray
    reach: float
    rotation: np.ndarray
    key_bits: int

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    def vector_codes(self, matrix: np.ndarray) -> np.ndarray:
        return encode(
            _project_to_sphere(matrix - self.centre, self.reach) @ self.rotation
        )

    def query_codes(self, matrix: np.ndarray) -> np.ndarray:
        return encode(matrix @ self.rotation[:-1])

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's cell id in every hash table."""
        return (codes.astype(np.int64) >> self.key_bits) * N_HASH_TABLES + np.arange(
            N_HASH_TABLES
        )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, excluding itself, of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    sample_rows: int = 4096,
    trial_queries: int = 200,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches, breaking ties by smallest id.

    Both inputs have ``vec_id, embedding``, and a query never matches its own id. The rotations are learned on at most
    ``sample_rows`` vectors and the radius is calibrated on at most ``trial_queries`` queries; all rows are indexed.
    A query with fewer than ``k`` matches in that radius is retried with a larger one. If fewer than ``k`` candidates
    exist, all of them are returned.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite component. Duplicate
    ids are deduplicated, keeping the lexicographically smallest vector. Shorter vectors are zero-padded, other
    columns are ignored, and an empty input returns no rows.
    """
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    dimension = _infer_dimension(queries, vectors)
    trials = materialize(
        queries.orderBy(xxhash64("vec_id")).limit(trial_queries), "trials"
    )
    ground_truth = materialize(
        _brute_force_search(trials, vectors, k, dimension, cell_rows),
        "trial-neighbours",
    )
    pairs = (
        vectors.join(broadcast(ground_truth), "vec_id")
        .join(trials.toDF("query_id", "query"), "query_id")
        .toArrow()
    )
    if not pairs.num_rows:
        # No trial query has a neighbour, so there are no queries or at most one vector. Skip building the index.
        return _brute_force_search(queries, vectors, k, dimension, cell_rows)

    sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    query_matrix = _to_matrix(pairs["query"], dimension)
    neighbours = _to_matrix(pairs["embedding"], dimension)
    encoder = fit_binary_encoder(
        _to_matrix(sample["embedding"], dimension),
        neighbours,
        vectors.count(),
        cell_rows,
    )
    radius = estimate_hamming_radius(encoder, query_matrix, neighbours, target_recall)
    index = _build_index(vectors, encoder)

    results = []
    while not queries.isEmpty():
        matches = materialize(
            _search_hamming_ball(index, encoder, queries, radius, k, cell_rows),
            "neighbours",
        )
        if radius >= encoder.n_bits:
            results.append(matches)
            break
        # Force a sort-merge join: ids compress so well that Spark would underestimate their size and collect them
        # on the driver for a broadcast.
        completed_ids = (
            matches.filter(col("rank") == k).select("query_id").hint("merge")
        )
        queries = materialize(
            queries.join(completed_ids, col("vec_id") == col("query_id"), "left_anti"),
            "unserved",
        )
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        radius = min(radius + max(radius // 2, N_HASH_TABLES), encoder.n_bits)
    return reduce(DataFrame.unionByName, results)


def exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return the full-recall equivalent of ``nearest_neighbours``, using brute-force search in bounded blocks."""
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    return _brute_force_search(
        queries, vectors, k, _infer_dimension(queries, vectors), cell_rows
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in ``approximate``, or None if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1.0).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id, so no id can skew a cell. Materialized, as several steps read it."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & ~isnan(x) & (F.abs(x) != math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_rows = rows.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    return materialize(
        valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
        "vectors",
    )


def _infer_dimension(queries: DataFrame, vectors: DataFrame) -> int:
    return queries.unionByName(vectors).agg(F.max(size("embedding"))).first()[0] or 0


def _build_index(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    """Return ``cell, vec_id, embedding`` per vector and hash table. Each vector is stored once and exploded on read."""

    @arrow_udf("array<long>")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        cells = encoder.cells(
            encoder.vector_codes(_to_matrix(embeddings, len(encoder.centre)))
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * N_HASH_TABLES, cells.ravel()
        )

    indexed = materialize(
        vectors.withColumn("cells", assign_cells("embedding")), "index"
    )
    return indexed.select(explode("cells").alias("cell"), "vec_id", "embedding")


def _search_hamming_ball(
    index: DataFrame,
    encoder: BinaryEncoder,
    queries: DataFrame,
    radius: int,
    k: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches among the vectors within Hamming distance ``radius`` of its code."""
    dimension = len(encoder.centre)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encoder.query_codes(_to_matrix(batch["embedding"], dimension))
            for rows, cells in iter_probed_cells(encoder, codes, radius):
                query_rows, n_cells = np.unique(rows, return_counts=True)
                cell_lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(n_cells)), cells
                )
                yield batch.take(query_rows).append_column("cells", cell_lists)

    def find_candidates(
        cell: int, query_matrix: np.ndarray, matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        table = CellHashTable(encoder, cell, encoder.vector_codes(matrix))
        return (
            table.within(code, radius) for code in encoder.query_codes(query_matrix)
        )

    # Keep the embedding on each probe row. Probes far outnumber queries, so no join should have to buffer them.
    routed_queries = queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cells array<long>"
    )
    probes = routed_queries.select(
        explode("cells").alias("cell"), "vec_id", "embedding"
    )
    return _search_cells(probes, index, find_candidates, k, dimension, cell_rows)


def _brute_force_search(
    queries: DataFrame, vectors: DataFrame, k: int, dimension: int, cell_rows: int
) -> DataFrame:
    def find_candidates(
        cell: int, query_matrix: np.ndarray, matrix: np.ndarray
    ) -> Iterator[slice]:
        return (slice(None) for _ in query_matrix)

    # Put all rows in one cell. A literal would be constant-folded, leaving the joins on it without a join key.
    probes, entries = (
        rows.withColumn("cell", col("vec_id") % 1) for rows in (queries, vectors)
    )
    return _search_cells(probes, entries, find_candidates, k, dimension, cell_rows)


def _search_cells(
    probes: DataFrame,
    entries: DataFrame,
    find_candidates: Callable[..., Iterator],
    k: int,
    dimension: int,
    cell_rows: int,
) -> DataFrame:
    """Join queries to vectors on ``cell`` and rank the candidates that ``find_candidates`` selects for each query."""
    piece_counts = entries.groupBy("cell").agg(
        ceil(count("*") / cell_rows).alias("n_pieces")
    )
    block_counts = probes.groupBy("cell").agg(
        ceil(count("*") / BLOCK_QUERIES).alias("n_blocks")
    )
    split_counts = materialize(piece_counts.join(block_counts, "cell"), "cells")
    tile_keys = ["cell", "block", "piece"]
    n_tasks = 4 * int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        # The split counts are small enough to broadcast: one row per cell, and a cell holds thousands of vectors.
        salted = rows.join(broadcast(split_counts), "cell").select(
            pmod(xxhash64("vec_id"), col(f"n_{salt_col}s")).alias(salt_col),
            explode(sequence(lit(0), col(f"n_{replica_col}s") - 1)).alias(replica_col),
            *[col(name).alias(name) for name in ("cell", "vec_id", "embedding")],
        )
        return salted.repartition(n_tasks, *tile_keys)

    def rerank(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and vector_block.num_rows):
            return _to_arrow_table([])
        vector_block = vector_block.sort_by("vec_id")
        ids = vector_block["vec_id"].to_numpy()
        matrix = _to_matrix(vector_block["embedding"], dimension)
        query_ids = query_block["vec_id"].to_numpy()
        query_matrix = _to_matrix(query_block["embedding"], dimension)
        matches = []
        for query_id, vector, rows in zip(
            query_ids,
            query_matrix,
            find_candidates(vector_block["cell"][0].as_py(), query_matrix, matrix),
        ):
            scores = (matrix[rows] * vector).sum(axis=1)
            top_k = _top_k_indices(scores, ids[rows], query_id, k)
            matches.append((query_id, ids[rows][top_k], scores[top_k]))
        return _to_arrow_table(matches)

    tiles = (
        partition_by_tile(probes, "block", "piece")
        .groupBy(*tile_keys)
        .cogroup(partition_by_tile(entries, "piece", "block").groupBy(*tile_keys))
    )
    return _top_k_matches(tiles.applyInArrow(rerank, NEIGHBOUR_SCHEMA), k)


def _top_k_matches(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert Arrow vectors to a zero-padded float64 matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _to_arrow_table(matches: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    query_ids, ids, scores = zip((0, np.zeros(0, np.int64), np.zeros(0)), *matches)
    repeated_query_ids = np.repeat(np.array(query_ids, np.int64), list(map(len, ids)))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores, excluding the query itself. Tie-breaking needs ascending ``ids``."""
    candidates = np.flatnonzero(ids != query_id)
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _project_to_sphere(centred: np.ndarray, max_norm: float) -> np.ndarray:
    """Append a coordinate that pads centred vectors to ``max_norm``, then normalise (Neyshabur and Srebro, 2015).

    This preserves their ranking by inner product with a query and makes it equivalent to ranking by angle.
    """
    return np.column_stack(
        [centred, np.sqrt(np.maximum(max_norm**2 - (centred**2).sum(axis=1), 0))]
    ) / (max_norm or 1.0)


def fit_binary_encoder(
    sample: np.ndarray, neighbours: np.ndarray, n_rows: int, cell_rows: int = CELL_ROWS
) -> BinaryEncoder:
    """Fit an encoder for ``n_rows`` vectors. Known ``neighbours`` supply the high-norm vectors a sample would miss."""
    substring_bits = min(
        max(math.ceil(math.log2(n_rows)), MIN_SUBSTRING_BITS), MAX_SUBSTRING_BITS
    )
    cell_bits = min(max(math.ceil(math.log2(n_rows / cell_rows)), 0), substring_bits)
    sample = np.unique(sample, axis=0)
    centre = sample.mean(axis=0)
    max_norm = float(
        np.linalg.norm(np.vstack([sample, neighbours]) - centre, axis=1).max()
    )
    rotation = learn_rotation(
        _project_to_sphere(sample - centre, max_norm), N_HASH_TABLES * substring_bits
    )
    return BinaryEncoder(centre, max_norm, rotation, substring_bits - cell_bits)


def estimate_hamming_radius(
    encoder: BinaryEncoder, queries: np.ndarray, neighbours: np.ndarray, share: float
) -> int:
    """Return the smallest Hamming radius that covers a fraction ``share`` of the (query, true neighbour) pairs."""
    distances = np.bitwise_count(
        encoder.query_codes(queries) ^ encoder.vector_codes(neighbours)
    ).sum(axis=1)
    return int(np.quantile(distances, share, method="higher"))


def learn_rotation(points: np.ndarray, n_bits: int) -> np.ndarray:
    """Learn a matrix that projects unit vectors to one coordinate per bit.

    The principal components are rotated to minimise the quantisation error of taking signs. If the code has more
    bits than the vectors have dimensions, rotations from several random initialisations are concatenated.
    """
    rng = np.random.default_rng(0)
    components = np.linalg.eigh(points.T @ points)[1][:, ::-1][:, :n_bits]
    projected = points @ components
    n_components = components.shape[1]
    rotations = []
    for _ in range(math.ceil(n_bits / n_components)):
        rotation = np.linalg.qr(rng.standard_normal((n_components, n_components)))[0]
        for _ in range(ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vt
        rotations.append(components @ rotation)
    return np.hstack(rotations)[:, :n_bits]


def encode(rotated: np.ndarray) -> np.ndarray:
    """Pack the sign bits of rotated vectors into ``N_HASH_TABLES`` substrings per row."""
    substring_bits = rotated.shape[1] // N_HASH_TABLES
    bits = (rotated > 0).reshape(len(rotated), N_HASH_TABLES, substring_bits)
    return (bits @ (1 << np.arange(substring_bits))).astype(np.uint32)


def probe_radius_per_table(radius: int) -> np.ndarray:
    """Return the maximum bit flips per hash table, so that the probes cover every code within ``radius``."""
    return (radius - np.arange(N_HASH_TABLES)) // N_HASH_TABLES


@cache
def _flip_masks(n_bits: int, n_flips: int) -> np.ndarray:
    """Return all ``n_bits``-bit masks with at most ``n_flips`` bits set."""
    masks = np.zeros(int(n_flips >= 0), np.int64)
    for bit in range(n_bits):
        masks = np.append(masks, masks[np.bitwise_count(masks) < n_flips] | 1 << bit)
    return masks


def iter_probed_cells(
    encoder: BinaryEncoder, codes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query row indices and the cells they probe, as parallel arrays."""
    prefixes = encoder.cells(codes) // N_HASH_TABLES
    cell_bits = encoder.n_bits // N_HASH_TABLES - encoder.key_bits
    for table, n_flips in enumerate(probe_radius_per_table(radius).tolist()):
        masks = _flip_masks(cell_bits, n_flips)
        for row_slice in slice_rows(len(codes), len(masks)):
            cells = (prefixes[row_slice, table, None] ^ masks) * N_HASH_TABLES + table
            yield np.arange(row_slice.start, row_slice.stop).repeat(
                len(masks)
            ), cells.ravel()


class CellHashTable:
    """One cell of one hash table, mapping the low bits of a substring to row indices."""

    def __init__(self, encoder: BinaryEncoder, cell: int, codes: np.ndarray):
        self._leading, self._table = divmod(cell, N_HASH_TABLES)
        self._key_bits = encoder.key_bits
        self._codes = codes
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        keys = codes[:, self._table].astype(np.int64) % (1 << encoder.key_bits)
        self._rows = np.argsort(keys)
        self._sizes = np.bincount(keys, minlength=1 << encoder.key_bits)
        self._ends = np.cumsum(self._sizes)

    def retrieve(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the rows matching a query's probes. Bits flipped in the cell prefix count against the probe radius."""
        prefix, key = divmod(int(code[self._table]), 1 << self._key_bits)
        n_flips = (
            int(probe_radius_per_table(radius)[self._table])
            - (prefix ^ self._leading).bit_count()
        )
        probes = key ^ _flip_masks(self._key_bits, n_flips)
        bucket_sizes = self._sizes[probes]
        offsets = np.repeat(self._ends[probes] - np.cumsum(bucket_sizes), bucket_sizes)
        return self._rows[offsets + np.arange(len(offsets))]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the retrieved rows within ``radius``, sorted, excluding those an earlier hash table also retrieves."""
        rows = self.retrieve(code, radius)
        word_distances = [
            np.bitwise_count(column[rows] ^ word)
            for column, word in zip(self._words, code.view(np.uint64))
        ]
        rows = np.sort(rows[np.sum(word_distances, axis=0, dtype=np.int16) <= radius])
        earlier_tables = slice(self._table)
        missed = (
            np.bitwise_count(self._codes[rows, earlier_tables] ^ code[earlier_tables])
            > probe_radius_per_table(radius)[earlier_tables]
        )
        return rows[missed.all(axis=1)]
