"""K-means clustering of integer vectors, with a vantage-point tree (Yianilos, 1993) for nearest-centroid search.

Each iteration builds a tree over the centroids and broadcasts it. Tasks assign their vectors by best-first search and
compute partial sums per cluster, so vectors are never shuffled and skewed cluster sizes add no cost.
All distances, sums and centroids are integers, so results are deterministic across partitionings and machines.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    concat,
    lit,
    sha2,
    size,
)

from reelgap.llm.vectors import quantize, slice_rows, to_matrix
from reelgap.operators.reshape import create_small_dataframe
from reelgap.sources.scratch import materialize

CENTROIDS_PER_LEAF = 4
# Limit on k * dimension. Caps the centroid matrix that each iteration collects and broadcasts at 128 MB.
MAX_CENTROID_CELLS = 1 << 24
# Lower bounds are relaxed by this fraction of their terms, which far exceeds the rounding error of a square root.
PRUNING_TOLERANCE = 1e-9


class VantagePointTree(NamedTuple):
    """A vantage-point tree over the centroids, stored as arrays with one row per node; node 0 is the root.

    For a leaf, ``members`` holds its centroid indices, sorted and padded by repetition. For an internal node, it holds
    only the vantage point. The two ``children`` cover the nearer and farther halves of the remaining centroids, and
    ``nearest`` and ``farthest`` give each child's minimum and maximum distance from the vantage point.
    """

    centroids: np.ndarray
    members: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        subsets, nodes = [np.arange(len(centroids))], []
        # Build breadth-first: each internal node appends its children to the list being iterated.
        for subset in subsets:
            if len(subset) <= CENTROIDS_PER_LEAF:
                nodes.append(
                    (
                        np.resize(np.sort(subset), CENTROIDS_PER_LEAF),
                        [-1, -1],
                        [0.0, 0.0],
                        [0.0, 0.0],
                    )
                )
                continue
            # Pick an extreme point as the vantage point: distances from it vary the most, giving the best split.
            vantage_idx = _squared_norms(
                centroids[subset] - centroids[subset[0]]
            ).argmax()
            vantage = subset[vantage_idx]
            remaining = np.delete(subset, vantage_idx)
            distances = np.sqrt(
                _squared_norms(centroids[remaining] - centroids[vantage])
            )
            inner, outer = np.array_split(distances.argsort(kind="stable"), 2)
            children = [len(subsets), len(subsets) + 1]
            distance_bounds = (
                distances[[inner[0], outer[0]]],
                distances[[inner[-1], outer[-1]]],
            )
            nodes.append(([vantage] * CENTROIDS_PER_LEAF, children, *distance_bounds))
            subsets += [remaining[inner], remaining[outer]]
        return cls(centroids, *map(np.array, zip(*nodes)))

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance to it, breaking ties by lowest index."""
        clusters, distances = np.zeros((2, len(points)), np.int64)
        for rows in slice_rows(
            len(points),
            len(self.members) + CENTROIDS_PER_LEAF * points.shape[1],
            n_cells=1 << 18,
        ):
            clusters[rows], distances[rows], _ = self.search(points[rows])
        return clusters, distances

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the branch-and-bound search behind ``assign``, also returning the number of nodes visited per point.

        Each point has its own priority queue of nodes, keyed by a lower bound on the distance to their centroids. Every
        step visits the node with the smallest bound, and a point is done once that bound exceeds its best distance.
        A node whose bound equals the best distance is still visited, as it may contain a tie with a lower index.
        """
        n_points = len(points)
        n_leaves = (len(self.members) + 1) // 2
        queue = np.zeros((n_points, n_leaves), np.int64)
        lower_bounds = np.full((n_points, n_leaves), np.inf)
        lower_bounds[:, 0], n_slots, n_visited = (
            0,
            np.ones(n_points, np.int64),
            np.zeros(n_points, np.int64),
        )
        clusters = np.zeros(n_points, np.int64)
        best_sq = np.full(n_points, np.iinfo(np.int64).max)

        def update_best(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            sq_distances = _squared_norms(
                self.centroids[candidates] - points[rows, None]
            )
            min_sq = sq_distances.min(axis=1)
            candidate = candidates[np.arange(len(rows)), sq_distances.argmin(axis=1)]
            is_better = (min_sq < best_sq[rows]) | (
                (min_sq == best_sq[rows]) & (candidate < clusters[rows])
            )
            best_sq[rows[is_better]], clusters[rows[is_better]] = (
                min_sq[is_better],
                candidate[is_better],
            )
            return min_sq

        active = np.arange(n_points)
        while len(active):
            slot = lower_bounds[active, : n_slots[active].max()].argmin(axis=1)
            should_visit = lower_bounds[active, slot] <= np.sqrt(best_sq[active])
            active = active[should_visit]
            slot = slot[should_visit]
            n_visited[active] += 1
            node = queue[active, slot]
            is_leaf = self.children[node, 0] < 0
            update_best(active[is_leaf], self.members[node[is_leaf]])
            lower_bounds[active[is_leaf], slot[is_leaf]] = np.inf

            rows, slot, node = active[~is_leaf], slot[~is_leaf], node[~is_leaf]
            distance = np.sqrt(update_best(rows, self.members[node, :1]))[:, None]
            child_bounds = np.maximum(
                self.nearest[node] - distance, distance - self.farthest[node]
            )
            child_bounds = np.maximum(
                child_bounds - PRUNING_TOLERANCE * (distance + self.farthest[node]),
                lower_bounds[rows, slot][:, None],
            )
            # The first child reuses its parent's queue slot, and the second is appended.
            child_slots = rows[:, None], np.column_stack([slot, n_slots[rows]])
            queue[child_slots], lower_bounds[child_slots] = (
                self.children[node],
                child_bounds,
            )
            n_slots[rows] += 1
        return clusters, best_sq, n_visited


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


class Clustering(NamedTuple):
    """``centroids`` has one row per cluster; ``members`` has ``vec_id, cluster, distance, cluster_inertia, inertia``."""

    centroids: np.ndarray
    members: DataFrame


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every 64-dimensional embedding to one of 40 clusters, using five iterations of k-means."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=256)
    centroids, members = cluster_vectors(vectors, dimension=64, k=40, rounds=5, seed=2)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    digests_df = broadcast(
        create_small_dataframe(
            spark, list(enumerate(digests)), "cluster int, centroid_sha256 string"
        )
    )
    return members.join(digests_df, "cluster").select(
        *members.columns, "centroid_sha256"
    )


def cluster_vectors(
    vectors: DataFrame, dimension: int, k: int, rounds: int = 5, seed: int = 0
) -> Clustering:
    """Run k-means on the ``vec_id, vector`` rows from ``quantize`` that have exactly ``dimension`` components.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, in hash order. Fewer than
    ``k`` vectors produce fewer clusters, and empty input returns no rows. Each iteration sets a centroid to the floor
    of its cluster's mean; an empty cluster keeps its centroid. Distances are squared, and inertia is their sum.

    Duplicate rows and rows with a null id are included and each get a result; null ids sort last during initialization.
    Other columns are ignored. Raises ``ValueError`` if a distance could overflow a long.
    """
    if not 0 < k * dimension <= MAX_CENTROID_CELLS:
        raise ValueError(
            f"The centroids must have between 1 and {MAX_CENTROID_CELLS} components in all"
        )
    spark = vectors.sparkSession
    vectors = materialize(
        vectors.filter(size("vector") == dimension).select("vec_id", "vector"),
        "vectors",
    )
    min_value, max_value = vectors.agg(
        F.min(array_min("vector")), F.max(array_max("vector"))
    ).first()
    if min_value is None:
        empty_df = create_small_dataframe(
            spark,
            [],
            "vec_id long, cluster int, distance long, cluster_inertia long, inertia long",
        )
        return Clustering(np.zeros((0, dimension), np.int64), empty_df)
    if dimension * (max(max_value, 0) - min(min_value, 0)) ** 2 >= 2**63:
        raise ValueError(
            "These distances may not fit a long; quantize the vectors at a smaller scale"
        )

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    centroids = np.array(
        [
            row.vector
            for row in vectors.orderBy(sample_key.asc_nulls_last(), "vector").take(k)
        ],
        np.int64,
    )
    for _ in range(rounds):
        centroids = update_centroids(vectors, centroids)

    members = materialize(assign_clusters(vectors, centroids), "cluster-members")
    inertias = dict(
        members.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(38,0)")))
        .collect()
    )
    total_inertia = int(sum(inertias.values()))
    rows = [
        (cluster, int(inertia), total_inertia) for cluster, inertia in inertias.items()
    ]
    inertia_df = broadcast(
        create_small_dataframe(
            spark, rows, "cluster int, cluster_inertia long, inertia long"
        )
    )
    with_inertia = members.join(inertia_df, "cluster").select(
        *members.columns, "cluster_inertia", "inertia"
    )
    return Clustering(centroids, with_inertia)


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id, cluster, distance`` for each vector's nearest centroid, breaking ties by lowest index."""
    tree_bc = vectors.sparkSession.sparkContext.broadcast(
        tuple(VantagePointTree.over(centroids))
    )

    @arrow_udf("struct<cluster: int, distance: long>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        tree = VantagePointTree(*tree_bc.value)
        clusters, distances = tree.assign(to_matrix(batch, tree.centroids.shape[1]))
        return pa.StructArray.from_arrays(
            [clusters.astype(np.int32), distances], ["cluster", "distance"]
        )

    return vectors.select("vec_id", find_nearest("vector").alias("nearest")).select(
        "vec_id", "nearest.*"
    )


def update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits one partial sum per cluster and component, regardless of input size."""
    tree_bc = vectors.sparkSession.sparkContext.broadcast(
        tuple(VantagePointTree.over(centroids))
    )
    k, dimension = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last column holds each cluster's vector count.
        tree = VantagePointTree(*tree_bc.value)
        totals = np.zeros((k, dimension + 1), np.int64)
        for batch in batches:
            points = to_matrix(batch["vector"], dimension)
            np.add.at(
                totals,
                tree.assign(points)[0],
                np.pad(points, [(0, 0), (0, 1)], constant_values=1),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell long, total long"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    tree_bc.unpersist()
    totals = np.zeros((k, dimension + 1), np.int64)
    totals.flat[cell_sums["cell"].to_numpy()] = cell_sums["total"].to_numpy()
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
