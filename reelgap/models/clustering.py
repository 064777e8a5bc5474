"""Cluster films by their audience z-scores using deterministic k-means.

MLlib initializes k-means by sampling each partition, so its clusters depend on the file layout, and every
restart costs dozens of passes. Instead, Spark aggregates the titles into a grid of bounded size, the
restarts run on that grid, and a few Lloyd iterations over all titles refine the result.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
    struct,
    width_bucket,
)

MAX_GRID_CELLS = 50_000
GRID_Z_LIMIT = 4.0
N_RESTARTS = 10
MAX_ITERATIONS = 200
# Maximum fraction of titles that may still be closer to another cluster's centre at convergence.
CONVERGENCE_THRESHOLD = 0.005

type Centres = list[list[float]]


def cluster_titles(
    vectors: DataFrame, columns: Sequence[str], k: int = 4, seed: int = 0
) -> DataFrame:
    """Add each title's ``cluster`` and its ``distance`` to that cluster's mean.

    ``columns`` must contain z-scores. The input is scanned on every iteration, so it should be stored or materialized.
    """
    cells = _aggregate_grid_cells(vectors, columns)
    if not cells:
        return vectors.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    points = np.array([cell["mean"] for cell in cells])
    weights = np.array([cell["size"] for cell in cells], dtype=float)
    centres, means = _refine_centres(
        vectors,
        columns,
        _select_initial_centres(points, weights, k, np.random.default_rng(seed)),
        k,
    )
    assigned = vectors.withColumn("cluster", _nearest_centre(columns, centres))
    return assigned.withColumn(
        "distance", sqrt(get(_squared_distances(columns, means), col("cluster")))
    )


def cluster_centres(clustered: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the size and centre of each cluster."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("n_titles"), *[avg(c).alias(c) for c in columns]
    )


def _size_and_mean(columns: Sequence[str]) -> list[Column]:
    return [
        count("*").alias("size"),
        array(*[avg(name) for name in columns]).alias("mean"),
    ]


def _aggregate_grid_cells(vectors: DataFrame, columns: Sequence[str]) -> list:
    """Collect the size and mean of each non-empty grid cell. Outliers go into the underflow and overflow bins."""
    n_inner_bins = max(int(MAX_GRID_CELLS ** (1 / len(columns))) - 2, 1)
    bins = [
        width_bucket(name, lit(-GRID_Z_LIMIT), lit(GRID_Z_LIMIT), n_inner_bins)
        for name in columns
    ]
    return sorted(vectors.groupBy(*bins).agg(*_size_and_mean(columns)).collect())


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Centres:
    """Run weighted k-means++ on the grid several times and return the centres with the lowest inertia."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < min(k, len(points)):
            sampling_weights = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            masks = [labels == label for label in np.unique(labels)]
            previous = centres
            centres = np.array(
                [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
            )
            if np.array_equal(previous, centres):
                break
        return centres

    candidates = [run_kmeans() for _ in range(N_RESTARTS)]
    return sorted(
        min(
            candidates,
            key=lambda centres: weights @ squared_distances(centres).min(axis=1),
        ).tolist()
    )


def _squared_distances(columns: Sequence[str], centres: Centres) -> Column:
    coordinates = [col(f"`{name}`") for name in columns]

    def squared_distance(centre: list[float]) -> Column:
        diffs = [coordinate - value for coordinate, value in zip(coordinates, centre)]
        return sum(diff * diff for diff in diffs)

    return array(*map(squared_distance, centres))


def _nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    distances = _squared_distances(columns, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centres(
    vectors: DataFrame, columns: Sequence[str], centres: Centres, k: int
) -> tuple[Centres, Centres]:
    """Run Lloyd iterations over all titles. Return the centres used for assignment and the resulting cluster means."""
    previous = None
    for _ in range(MAX_ITERATIONS):
        assigned = vectors.withColumn("cluster", _nearest_centre(columns, centres))
        is_reassigned = (
            col("cluster") != _nearest_centre(columns, previous)
            if previous
            else lit(True)
        )
        cluster_stats = assigned.groupBy("cluster").agg(
            *_size_and_mean(columns), count_if(is_reassigned).alias("moved")
        )
        clusters = sorted(cluster_stats.collect())
        if sum(row["moved"] for row in clusters) <= CONVERGENCE_THRESHOLD * sum(
            row["size"] for row in clusters
        ):
            return previous, centres
        previous, centres = [centres[row["cluster"]] for row in clusters], [
            row["mean"] for row in clusters
        ]
        if len(centres) < k and (
            outlier := _find_farthest_point(vectors, columns, centres)
        ):
            previous, centres = None, [*centres, outlier]
    raise ArithmeticError(f"Clusters did not settle in {MAX_ITERATIONS} passes")


def _find_farthest_point(
    vectors: DataFrame, columns: Sequence[str], centres: Centres
) -> list[float] | None:
    """Return the point farthest from any centre to reseed an empty cluster, or None if all points are on a centre."""
    candidate = struct(
        array_min(_squared_distances(columns, centres)).alias("gap"),
        array(*columns).alias("point"),
    )
    farthest = vectors.agg(F.max(candidate)).first()[0]
    return farthest["point"] if farthest["gap"] > 1e-20 else None
