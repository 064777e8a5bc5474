"""Estimate film ratings adjusted for rater bias.

The model is ``rating = mean + user effect + film effect`` with an L2 penalty on both effects.
User effects have a closed form given the film effects, which reduces the problem to one linear system in the
film effects. It is solved with preconditioned conjugate gradients, using one pass over the ratings per iteration.
All vectors stay distributed as tables; only their dot products are collected to the driver.
"""

import itertools
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from reelgap.functions.numeric import exact_mean, sum_or_zero
from reelgap.operators.facts import aggregate_rating_totals
from reelgap.operators.skew import HotKeys
from reelgap.session import run_concurrently
from reelgap.sources.scratch import WorkingTable, materialize

L2_PENALTY = 10.0
TOLERANCE = 2e-4
MAX_ITERATIONS = 500
# Approximate upper bound on the number of ratings sorted by one task.
RATINGS_PER_TASK = 10_000_000


def rater_adjusted_ratings(
    ratings: DataFrame, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each film's raw mean and its ``adjusted_rating``, which is within ``tolerance`` of the exact solution."""
    valid_ratings = ratings.dropna(subset=["user_name", "rating"])
    id_specs = [("user_name", "user"), ("film_id", "film")]
    (users, user_id), (films, film_id) = run_concurrently(
        ratings.sparkSession,
        lambda spec: _assign_integer_ids(valid_ratings, *spec),
        id_specs,
    )
    users, films = (
        df.withColumn("weight", col("n_ratings") + penalty) for df in (users, films)
    )
    global_mean = (
        films.agg(exact_mean(F.sum("rating_tenths"), F.sum("n_ratings"))).first()[0]
        or 0.0
    )

    with closing(
        RatingGraph(
            valid_ratings.select(user_id, film_id), {"user": users, "film": films}
        )
    ) as graph:
        effects = _solve_film_effects(
            _build_linear_system(graph, users, films, global_mean, penalty),
            graph,
            users,
            tolerance,
        )
    return films.join(effects.select("film", "effect"), "film").select(
        "film_id",
        "n_ratings",
        exact_mean("rating_tenths", "n_ratings").alias("mean_rating"),
        (col("effect") + global_mean).alias("adjusted_rating"),
    )


def _assign_integer_ids(
    ratings: DataFrame, key: str, id_col: str
) -> tuple[DataFrame, Column]:
    """Return the rating totals per key with a unique integer ID, and the expression that computes the ID.

    IDs are hashes, so they can be added to the raw ratings without a join. On a collision, the next seed is tried.
    """
    totals = materialize(aggregate_rating_totals(ratings, key), id_col)
    for seed in itertools.count():
        id_expr = xxhash64(lit(seed), key).alias(id_col)
        if totals.groupBy(id_expr).count().filter(col("count") > 1).isEmpty():
            return totals.select("*", id_expr), id_expr


class RatingGraph:
    """Bipartite user-film graph with two integer IDs per rating. This is the only large table each iteration reads.

    The edges are partitioned once by user and once by film, so an iteration shuffles only the vectors. Both copies are
    cached, and partitions on a lost executor are recomputed from the ratings. Each partition emits a partial sum for
    every target vertex it contains, so the partition count is kept as low as parallelism and task memory allow.

    ``totals`` optionally provides precomputed ``n_ratings`` per vertex for each side of the graph.
    """

    def __init__(
        self, ratings: DataFrame, totals: Mapping[str, DataFrame] | None = None
    ):
        edges = ratings.select("user", "film")
        totals = totals or {
            side: edges.groupBy(side).agg(count("*").alias("n_ratings"))
            for side in edges.columns
        }
        self._hot = {
            side: HotKeys(vertices, side, "n_ratings")
            for side, vertices in totals.items()
        }
        n_ratings = totals["user"].agg(sum_or_zero("n_ratings")).first()[0]
        n_partitions = max(
            n_ratings // RATINGS_PER_TASK + 1,
            ratings.sparkSession.sparkContext.defaultParallelism,
        )

        def partition_and_cache(hot_keys: HotKeys) -> DataFrame:
            partitioned = hot_keys.deal(edges).repartition(
                n_partitions, *hot_keys.salted_key
            )
            cached = partitioned.sortWithinPartitions(*hot_keys.salted_key).persist()
            cached.count()
            return cached

        self._pairs = dict(
            zip(
                self._hot,
                run_concurrently(
                    ratings.sparkSession, partition_and_cache, self._hot.values()
                ),
            )
        )

    def carry(self, values: DataFrame, source: str, target: str) -> DataFrame:
        """Join the ``source`` vertices' values to the edges and sum each value column per ``target`` vertex."""
        sums = [F.sum(name).alias(name) for name in values.columns if name != source]
        hot_keys = self._hot[source]
        return (
            self._pairs[source]
            .join(hot_keys.copy(values), hot_keys.salted_key)
            .groupBy(target)
            .agg(*sums)
        )

    def close(self) -> None:
        for edges in self._pairs.values():
            edges.unpersist()


def _build_linear_system(
    graph: RatingGraph,
    users: DataFrame,
    films: DataFrame,
    global_mean: float,
    penalty: float,
) -> DataFrame:
    """Return each film's right-hand side as the initial ``residual`` and its matrix row sum as ``margin``."""
    centred_sum = col("rating_tenths") / 10 - col("n_ratings") * global_mean
    weight = col("weight")
    user_terms = users.select(
        "user",
        (centred_sum / weight).alias("generosity"),
        (penalty / weight).alias("shrinkage"),
    )
    residual = centred_sum - col("generosity")
    margin = col("shrinkage") + penalty
    film_terms = films.join(graph.carry(user_terms, "user", "film"), "film")
    return film_terms.select(
        "film", "weight", residual.alias("residual"), margin.alias("margin")
    )


def _with_matvec_product(
    state: DataFrame, graph: RatingGraph, users: DataFrame, user_table: WorkingTable
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``, by aggregating from films to users and back to films."""
    user_sums = graph.carry(state.select("film", "direction"), "film", "user").join(
        users, "user"
    )
    # Materialize so that Spark has size statistics and can avoid shuffling the ratings when this table is small.
    user_values = user_table.replace(
        user_sums.select("user", (col("direction") / col("weight")).alias("echo"))
    )
    product = col("weight") * col("direction") - col("echo")
    return (
        state.join(graph.carry(user_values, "user", "film"), "film")
        .withColumn("product", product)
        .drop("echo")
    )


def _solve_film_effects(
    system: DataFrame, graph: RatingGraph, users: DataFrame, tolerance: float
) -> DataFrame:
    """Run conjugate gradients until every film's ``effect`` is guaranteed to be within ``tolerance``.

    The matrix is diagonally dominant with non-positive off-diagonal entries, so the error in any effect
    is bounded by the largest ratio of an absolute residual to its row's margin.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    preconditioned_residual = residual / col("weight")
    state_table = WorkingTable("effects")
    user_table = WorkingTable("echoes")
    state = state_table.replace(
        system.withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    previous_norm = float("inf")
    for _ in range(MAX_ITERATIONS):
        norm, error_bound = state.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(residual) / col("margin")),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        next_state = state.withColumn(
            "direction", preconditioned_residual + direction * (norm / previous_norm)
        )
        state = state_table.replace(
            _with_matvec_product(next_state, graph, users, user_table)
        )
        step_size = norm / state.agg(F.sum(direction * product)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + direction * step_size,
                "residual": residual - product * step_size,
            }
        )
        previous_norm = norm
    raise ArithmeticError(
        f"Film effects did not come within {tolerance} in {MAX_ITERATIONS} steps"
    )
