"""Exact top-k maximum inner product search with a pivot-distance index (Jagadish et al., 2005).

An extra coordinate projects all vectors onto a sphere, where a larger inner product with a query means a smaller angle.
Angular distance satisfies the triangle inequality: a vector at distance ``d`` from a pivot is at least ``|d - e|``
from a query at distance ``e``. Each vector is keyed by its nearest pivot and its distance to that pivot. In key order,
adjacent rows form annuli around the pivots, and consecutive annuli form the segments that tasks process.

Each query first searches its home segment, the one containing its key. The k-th score there bounds the search radius,
which gives one key range per pivot, and only segments overlapping those ranges are searched next. Within a segment,
annuli are scanned nearest first, stopping at the first one outside the radius. Bounds are used only for pruning
and scores are integers, so the result is identical to a brute-force search.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from reelgap.llm.vectors import quantize, slice_rows, to_matrix
from reelgap.sources.scratch import materialize

# key = pivot index * KEY_STRIDE + angle to the pivot, where the angle is at most pi.
KEY_STRIDE = 4
BINS_PER_RADIAN = 16
ANNULUS_ROWS = 256
SEGMENT_ROWS = 32_768
BLOCK_QUERIES = 16_384
MAX_PENDING_MATCHES = 500_000
PIVOT_ITERATIONS = 4
# Well above the floating-point error of an angle, so rounding never prunes a match or a tie.
PRUNING_TOLERANCE = 1e-5
NO_SCORE = np.iinfo(np.int64).min

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), padded AS (
    SELECT vec_id, list_resize(vector, (SELECT max(len(vector)) + 1 FROM vectors), 0) AS vector FROM vectors
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM padded q JOIN padded v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


class SphereProjection(NamedTuple):
    """The maximum norm of the indexed vectors, and the pivots as unit vectors including the extra coordinate."""

    radius: float
    pivots: np.ndarray

    @property
    def dimension(self) -> int:
        return self.pivots.shape[1] - 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors onto the unit sphere, using the extra coordinate to bring their norm to 1."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Project queries onto the unit sphere, with a zero extra coordinate so that it does not affect scores."""
        return _l2_normalize(np.column_stack([queries, np.zeros(len(queries))]))

    def angles(
        self, points: np.ndarray, pivot_idx: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.arccos(np.clip(points @ self.pivots[pivot_idx].T, -1, 1))

    def reach(self, query_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum angle at which a vector can attain the given score."""
        cosine = np.divide(
            scores,
            query_norms * self.radius,
            out=np.full(len(query_norms), -1.0),
            where=query_norms > 0,
        )
        return np.arccos(np.clip(cosine, -1, 1)) + PRUNING_TOLERANCE


class PivotIndex(NamedTuple):
    """Index entries of ``segment, key, vec_id, vector``; ``before`` holds the starting row offset of each key bin."""

    entries: DataFrame
    sphere: SphereProjection
    before: np.ndarray
    segment_rows: int


def top_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64)
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 8192,
    segment_rows: int = SEGMENT_ROWS,
) -> PivotIndex:
    """Build a reusable index over rows of ``vec_id, vector``, as returned by ``quantize``.

    Pivots are fitted on at most ``sample_rows`` vectors, but all vectors are indexed. Rows with a null id are dropped.
    Duplicate ids keep their lexicographically smallest vector. Shorter vectors are zero-padded, and other columns
    are ignored. Identical vectors are spread over as many segments as they fill.
    """
    spark = vectors.sparkSession
    vectors = _deduplicate_by_id(vectors)
    n_rows, dimension, max_norm = _compute_vector_stats(vectors)
    sphere = SphereProjection(max_norm or 1.0, np.eye(1, dimension + 1))
    if n_rows:
        sample = vectors.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
        points = sphere.lift(to_matrix(sample["vector"], dimension))
        sphere = sphere._replace(
            pivots=choose_pivots(points, min(max_pivots, math.isqrt(n_rows // 4) + 1))
        )

    # Use smaller segments if there would otherwise be fewer segments than shuffle partitions.
    rows_per_partition = max(
        math.ceil(n_rows / _get_shuffle_partitions(spark)), ANNULUS_ROWS
    )
    segment_rows = min(segment_rows, rows_per_partition)
    ranked, bin_offsets = _rank_by_key(vectors, sphere, SphereProjection.lift)
    entries = ranked.select(
        floor(col("rank") / segment_rows).alias("segment"), "key", "vec_id", "vector"
    )
    return PivotIndex(entries, sphere, bin_offsets, segment_rows)


def search_index(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 20,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches, breaking ties by smaller id.

    ``queries`` are preprocessed like the indexed vectors and never match their own id. A query with fewer than ``k``
    candidates gets all of them, and an empty index or query set returns no rows. Raises ``ValueError`` if a score
    could overflow a long. Each task holds one segment and about ``block_queries`` queries.
    """
    blocks = _build_query_blocks(index, queries, block_queries)
    null_thresholds = dict.fromkeys(["bar_score", "bar_id"], lit(None).cast("long"))
    home_probes = blocks.withColumns({"segment": col("home"), **null_thresholds})
    home_matches = materialize(
        _top_k_matches(_search_segments(index, home_probes, k), k), "nearby-matches"
    )

    thresholds = (
        home_matches.filter(col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("vec_id", "bar_score", "bar_id")
    )
    other_matches = _search_segments(
        index,
        find_candidate_segments(index, blocks.join(thresholds, "vec_id", "left")),
        k,
    )
    return _top_k_matches(other_matches.unionByName(home_matches.drop("rank")), k)


def choose_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Seed pivots from unit vectors by farthest-first traversal, then refine them with spherical k-means."""
    seed_idx, max_similarity = [0], points @ points[0]
    while len(seed_idx) < n_pivots and max_similarity.min() < 1 - PRUNING_TOLERANCE:
        seed_idx.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seed_idx[-1]])
    pivots = points[seed_idx]
    for _ in range(PIVOT_ITERATIONS):
        sums = np.zeros_like(pivots)
        for rows in slice_rows(len(points), len(pivots)):
            np.add.at(sums, (points[rows] @ pivots.T).argmax(axis=1), points[rows])
        pivots = np.where(sums.any(axis=1, keepdims=True), _l2_normalize(sums), pivots)
    return pivots


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(col("vec_id").isNotNull() & col("vector").isNotNull())
    deduped = non_null.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("vector").alias("vector")
    )
    return materialize(deduped, "vectors")


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the row count, maximum dimension and maximum L2 norm of the vectors."""
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    n_rows, dimension, max_norm = vectors.agg(
        count("*"), F.max(size("vector")), sqrt(F.max(sq_norm))
    ).first()
    return n_rows, dimension or 0, max_norm or 0.0


def _keys_to_bins(keys: np.ndarray) -> np.ndarray:
    return (keys * BINS_PER_RADIAN).astype(np.int64)


def _rank_by_key(
    vectors: DataFrame,
    sphere: SphereProjection,
    project: Callable[[SphereProjection, np.ndarray], np.ndarray],
) -> tuple[DataFrame, np.ndarray]:
    """Add each vector's ``key`` and approximate ``rank`` by key, and return the starting row offset of each key bin.

    The histogram has a fixed number of bins per pivot, regardless of the row count. Within a bin, rows are ranked by
    a hash of their id, which spreads equal keys evenly and avoids a sort.
    """
    spark = vectors.sparkSession
    sphere_bc = spark.sparkContext.broadcast(tuple(sphere))

    @arrow_udf("double")
    def compute_keys(batch: pa.Array) -> pa.Array:
        sphere = SphereProjection(*sphere_bc.value)
        keys = np.zeros(len(batch))
        for rows in slice_rows(len(batch), max(sphere.pivots.shape)):
            angles = sphere.angles(
                project(sphere, to_matrix(batch[rows], sphere.dimension))
            )
            keys[rows] = angles.argmin(axis=1) * KEY_STRIDE + angles.min(axis=1)
        return pa.array(keys)

    keyed = materialize(
        vectors.withColumn("key", compute_keys("vector")), "keyed-vectors"
    )
    keyed = keyed.withColumn("bin", floor(col("key") * BINS_PER_RADIAN))
    histogram = keyed.groupBy("bin").count().toArrow()
    bins = histogram["bin"].to_numpy()
    counts = np.zeros(len(sphere.pivots) * KEY_STRIDE * BINS_PER_RADIAN, np.int64)
    counts[bins] = histogram["count"].to_numpy()
    bin_offsets = np.append(0, np.cumsum(counts))

    offsets_df = broadcast(
        spark.createDataFrame(
            histogram.append_column("before", pa.array(bin_offsets[bins]))
        )
    )
    rank = col("before") + pmod(xxhash64("vec_id"), col("count"))
    return (
        keyed.join(offsets_df, "bin").select(
            "vec_id", "vector", "key", rank.alias("rank")
        ),
        bin_offsets,
    )


def _build_query_blocks(
    index: PivotIndex, queries: DataFrame, block_queries: int
) -> DataFrame:
    """Assign each query a ``home`` segment and a ``block`` of similar keys, which tend to probe the same segments."""
    sphere = index.sphere
    segment_rows = index.segment_rows
    # Truncate queries to the index dimension, since extra components cannot affect any score.
    queries = _deduplicate_by_id(queries).withColumn(
        "vector", F.slice("vector", 1, sphere.dimension)
    )
    if _compute_vector_stats(queries)[2] * sphere.radius >= 2**62:
        raise ValueError(
            "These inner products may not fit a long; quantize the vectors at a smaller scale"
        )
    offsets_bc = queries.sparkSession.sparkContext.broadcast(index.before)

    @arrow_udf("long")
    def find_home_segment(keys: pa.Array, id_hashes: pa.Array) -> pa.Array:
        bin_offsets = offsets_bc.value
        bins = _keys_to_bins(keys.to_numpy())
        rank = bin_offsets[bins] + id_hashes.to_numpy() % np.maximum(
            bin_offsets[bins + 1] - bin_offsets[bins], 1
        )
        return pa.array(np.minimum(rank, bin_offsets[-1] - 1) // segment_rows)

    ranked, _ = _rank_by_key(queries, sphere, SphereProjection.aim)
    block = floor(col("rank") / block_queries)
    home = find_home_segment("key", xxhash64("vec_id"))
    return materialize(
        ranked.select(
            "vec_id", "vector", "key", block.alias("block"), home.alias("home")
        ),
        "queries",
    )


def find_candidate_segments(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Return one row per query and non-``home`` ``segment`` that may contain a score of at least ``bar_score``."""
    index_bc = queries.sparkSession.sparkContext.broadcast(
        (tuple(index.sphere), index.before)
    )
    segment_rows = index.segment_rows

    @arrow_udf("array<struct<first: long, last: long>>")
    def find_segment_ranges(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
        sphere = SphereProjection(*index_bc.value[0])
        bin_offsets = index_bc.value[1]
        base_keys = np.arange(len(sphere.pivots)) * KEY_STRIDE
        chunks = []
        for rows in slice_rows(len(batch), max(sphere.pivots.shape)):
            vectors = to_matrix(batch[rows], sphere.dimension)
            angles = sphere.angles(sphere.aim(vectors))
            radii = sphere.reach(
                np.linalg.norm(vectors, axis=1),
                thresholds[rows].fill_null(NO_SCORE).to_numpy(),
            )[:, None]
            start = bin_offsets[
                _keys_to_bins(base_keys + np.maximum(angles - radii, 0))
            ]
            end = bin_offsets[
                _keys_to_bins(base_keys + np.minimum(angles + radii, np.pi)) + 1
            ]
            in_range = (start < end) & (
                _cell_distance_lower_bound(angles, angles.min(axis=1, keepdims=True))
                <= radii
            )
            # Adjacent pivots can share a segment; include it only in the first pivot's range.
            last = np.maximum.accumulate(
                np.where(in_range, (end - 1) // segment_rows, -1), axis=1
            )
            first = np.maximum(
                start // segment_rows, np.pad(last[:, :-1] + 1, [(0, 0), (1, 0)])
            )
            non_empty = first <= last
            ranges = pa.StructArray.from_arrays(
                [first[non_empty], last[non_empty]], ["first", "last"]
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(non_empty.sum(axis=1))), ranges
                )
            )
        return pa.concat_arrays(chunks)

    routed = materialize(
        queries.withColumn("runs", find_segment_ranges("vector", "bar_score")), "routes"
    )
    ranges = routed.select(*queries.columns, inline("runs"))
    probes = ranges.select(
        *queries.columns, explode(sequence("first", "last")).alias("segment")
    )
    return probes.filter(col("segment") != col("home"))


def _cell_distance_lower_bound(
    pivot_dist: np.ndarray, nearest_pivot_dist: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from a query to any vector in a pivot's Voronoi cell."""
    return (pivot_dist - nearest_pivot_dist) / 2


def _search_segments(index: PivotIndex, probes: DataFrame, k: int) -> DataFrame:
    """Cogroup each query block with the segments it probes, and keep the top ``k`` matches per query and segment."""
    spark = probes.sparkSession
    tile_keys = ["segment", "block"]
    sphere_bc = spark.sparkContext.broadcast(tuple(index.sphere))

    def search_tile(queries: pa.Table, segment: pa.Table) -> pa.Table:
        if not (queries.num_rows and segment.num_rows):
            return MATCH_SCHEMA.empty_table()
        annuli = AnnulusIndex(SphereProjection(*sphere_bc.value), segment)
        row_slices = slice_rows(queries.num_rows, max(len(annuli), ANNULUS_ROWS))
        return pa.concat_tables(
            [annuli.search(queries[rows], k).to_table() for rows in row_slices]
        )

    n_partitions = _get_shuffle_partitions(spark)
    queries = probes.select(
        *[col(name).alias(name) for name in probes.columns]
    ).repartition(n_partitions, *tile_keys)
    segments = index.entries.join(
        probes.select(*tile_keys).distinct(), "segment"
    ).repartition(n_partitions, *tile_keys)
    tiles = queries.groupBy(*tile_keys).cogroup(segments.groupBy(*tile_keys))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class TopKBuffer:
    """The running top ``k`` matches for a batch of queries, and the threshold a new match must beat for each."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = queries["vec_id"].to_numpy()
        self.k = k
        self.n_scored = 0
        self.bar_scores = queries["bar_score"].fill_null(NO_SCORE).to_numpy().copy()
        self._bar_ids = queries["bar_id"].fill_null(0).to_numpy().copy()
        self._matches = [np.zeros((3, 0), np.int64)]
        self._n_pending = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer the matches that beat the threshold. ``scores`` has one row per query index and one column per id."""
        self.n_scored += scores.size
        row, column = np.divmod(
            np.flatnonzero(scores >= self.bar_scores[query_idx, None]), len(ids)
        )
        query, vec_id, score = matches = np.stack(
            [query_idx[row], ids[column], scores[row, column].astype(np.int64)]
        )
        beats_threshold = (score > self.bar_scores[query]) | (
            vec_id < self._bar_ids[query]
        )
        self._matches.append(
            matches[:, beats_threshold & (vec_id != self.query_ids[query])]
        )
        self._n_pending += self._matches[-1].shape[1]
        if self._n_pending > MAX_PENDING_MATCHES:
            self.settle()

    def settle(self) -> None:
        """Compact the buffer to the top ``k`` matches per query, and raise each threshold to the k-th match."""
        query, vec_id, score = matches = np.hstack(self._matches)
        matches = matches[:, np.lexsort([vec_id, -score, query])]
        rank = np.arange(1, matches.shape[1] + 1) - np.searchsorted(
            matches[0], matches[0]
        )
        query, vec_id, score = matches[:, rank == self.k]
        self._bar_ids[query], self.bar_scores[query] = vec_id, score
        self._matches, self._n_pending = [matches[:, rank <= self.k]], 0

    def to_table(self) -> pa.Table:
        query, vec_id, score = np.hstack(self._matches)
        return pa.table([self.query_ids[query], vec_id, score], MATCH_SCHEMA)


class AnnulusIndex:
    """A segment sorted by key and split into annuli, each with at most ``ANNULUS_ROWS`` vectors around one pivot."""

    def __init__(self, sphere: SphereProjection, segment: pa.Table):
        segment = segment.sort_by([("key", "ascending"), ("vec_id", "ascending")])
        self._sphere = sphere
        self._ids = segment["vec_id"].to_numpy()
        self._vectors = to_matrix(segment["vector"], sphere.dimension)
        pivot, distance = np.divmod(segment["key"].to_numpy(), KEY_STRIDE)
        self._starts = np.flatnonzero(
            (np.arange(len(pivot)) - np.searchsorted(pivot, pivot)) % ANNULUS_ROWS == 0
        )
        self._ends = np.append(self._starts[1:], len(pivot))
        self._pivots = pivot[self._starts].astype(np.int64)
        self._inner, self._outer = distance[self._starts], distance[self._ends - 1]

    def __len__(self) -> int:
        return len(self._starts)

    def search(self, queries: pa.Table, k: int) -> TopKBuffer:
        """Scan each query's annuli in order of distance lower bound, until the next is outside the search radius.

        Annuli are processed in batches that double in size. Within a batch, all queries that probe the same annulus
        are scored in one matrix product. The search radius is tightened after each batch.
        """
        sphere = self._sphere
        top_k = TopKBuffer(queries, k)
        vectors = to_matrix(queries["vector"], sphere.dimension)
        norms = np.linalg.norm(vectors, axis=1)
        angles = sphere.angles(sphere.aim(vectors), self._pivots)
        cell_bounds = _cell_distance_lower_bound(
            angles, queries["key"].to_numpy()[:, None] % KEY_STRIDE
        )
        lower_bounds = np.maximum.reduce(
            [self._inner - angles, angles - self._outer, cell_bounds]
        )
        order = lower_bounds.argsort(axis=1)
        lower_bounds = np.take_along_axis(lower_bounds, order, axis=1)

        # Matrix products are much faster in float64, and remain exact as long as no sum can exceed 2 ** 53.
        dtype = np.float64 if norms.max() * sphere.radius < 2**52 else np.int64
        vectors = vectors.astype(dtype)
        indexed_vectors = self._vectors.astype(dtype)
        for batch in (
            slice(2**n - 1, 2 ** (n + 1) - 1) for n in range(len(self).bit_length())
        ):
            query_idx, batch_pos = np.nonzero(
                lower_bounds[:, batch] <= sphere.reach(norms, top_k.bar_scores)[:, None]
            )
            if not len(query_idx):
                break
            annulus_idx = order[:, batch][query_idx, batch_pos]
            by_annulus = annulus_idx.argsort()
            annuli, group_starts = np.unique(annulus_idx[by_annulus], return_index=True)
            for annulus, query_group in zip(
                annuli, np.split(query_idx[by_annulus], group_starts[1:])
            ):
                rows = slice(self._starts[annulus], self._ends[annulus])
                top_k.offer(
                    query_group,
                    self._ids[rows],
                    vectors[query_group] @ indexed_vectors[rows].T,
                )
            top_k.settle()
        return top_k
