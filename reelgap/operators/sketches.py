"""Approximate ranks, quantiles and distinct counts using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from reelgap.operators.skew import skew_aware_join
from reelgap.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / ACCURACY.
ACCURACY = 10_000
# 2**8 - 1 cut points estimate a rating's rank to within 0.4%.
SEARCH_DEPTH = 8
# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (25, 50, 75, 90, 99)


def approx_rating_percentiles(ratings: DataFrame) -> DataFrame:
    """Estimate each rating's percent rank within its platform to within 0.01, without a sort.

    One pass sketches evenly spaced quantiles per platform; a binary search then counts those below the rating.
    """
    n_cuts = 2**SEARCH_DEPTH - 1
    probabilities = [(i + 0.5) / n_cuts for i in range(n_cuts)]
    sketches = ratings.groupBy("platform").agg(
        percentile_approx("rating", probabilities, ACCURACY).alias("cuts"),
        count("*").alias("n"),
    )

    def bisect_step(index: Column, step: Column) -> Column:
        return when(
            get("cuts", index + step - 1) < col("rating"), index + step
        ).otherwise(index)

    cuts_below = aggregate(
        lit([2**level for level in reversed(range(SEARCH_DEPTH))]), lit(0), bisect_step
    )
    rows_below = F.round(cuts_below / n_cuts * col("n"))
    approx_rank = least(rows_below / greatest(col("n") - 1, lit(1)), lit(1.0))
    # Safe to broadcast: one 2 KB row per platform.
    joined = ratings.join(broadcast(sketches), "platform")
    return joined.select(
        "title_id", "platform", "rating", approx_rank.alias("pct_approx")
    )


def approx_volume_quantiles(
    volumes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the film count and approximate ``volume`` percentiles for each ``platform``."""
    quantiles = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], ACCURACY
    )
    per_platform = volumes.groupBy("platform").agg(
        count("*").alias("n_films"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = per_platform.select(
        "*", explode("quantiles").alias("percentile", "volume_approx")
    )
    return exploded.select("platform", "percentile", "n_films", "volume_approx")


def build_rater_sketches(
    ratings: DataFrame, rater_col: str, film_col: str, film_titles: DataFrame
) -> DataFrame:
    """Compute the exact rating count and a HyperLogLog sketch of raters for each decade and quartile.

    ``film_titles`` has one row per title, with ``film_col``, ``decade`` and ``quartile``. The lookup is materialized
    first so that Spark picks the join strategy from its actual size. Each task then shuffles one sketch per cell.
    """
    cell_key = ["decade", "quartile"]
    cell_lookup = materialize(
        film_titles.groupBy(film_col, *cell_key).agg(count("*").alias("n_titles")),
        "cells",
    )
    rater_sketch = hll_sketch_agg(
        when(col(rater_col).isNotNull(), xxhash64(rater_col)), HLL_LG_CONFIG_K
    )
    joined = skew_aware_join(ratings.select(film_col, rater_col), cell_lookup, film_col)
    return joined.groupBy(*cell_key).agg(
        F.sum("n_titles").alias("n_ratings"), rater_sketch.alias("raters")
    )


def approx_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per platform by merging sketches for each combination of decade, quartile or ``all``."""
    cells = sketches.withColumns(
        {name: col(name).cast("string") for name in ("decade", "quartile")}
    )
    grouping_sets = [
        ["platform", *dims]
        for dims in ([], ["decade"], ["quartile"], ["decade", "quartile"])
    ]
    merged = cells.groupingSets(grouping_sets, "platform", "decade", "quartile").agg(
        F.sum("n_ratings").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("n_raters_approx"),
    )
    return merged.fillna("all", ["decade", "quartile"])
