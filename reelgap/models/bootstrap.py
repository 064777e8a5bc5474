"""Poisson bootstrap confidence intervals for group means, computed without collecting any group.

Instead of sampling rows, each resample assigns every row a Poisson(1) weight (Chamandy et al.,
"Estimating Uncertainty for Massive Data Streams", 2012). Weights are derived from a hash of the row ID,
so the resamples are deterministic across reruns, task retries and partitionings.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import e, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from reelgap.operators.reshape import handle_small_cells
from reelgap.settings import DEFAULT_SETTINGS

N_RESAMPLES = 2000

# The probability of a larger weight is below 1e-12.
_MAX_WEIGHT = 14


def poisson_weight(random_bits: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson(1) count using inverse transform sampling."""
    cdf = accumulate(1 / (e * factorial(weight)) for weight in range(_MAX_WEIGHT))
    limits = [int((probability - 0.5) * 2**64) for probability in cdf]
    return coalesce(
        *[when(random_bits < limit, weight) for weight, limit in enumerate(limits)],
        lit(_MAX_WEIGHT)
    )


def bootstrap_gap_intervals(
    gaps: DataFrame,
    group_cols: Sequence[str],
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
    n_resamples: int = N_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the mean ``gap_z`` per group with its 95% percentile bootstrap confidence interval."""
    rows = gaps.filter(col("gap_z").isNotNull()).select(
        *group_cols, "gap_z", xxhash64(lit(seed), "title_id").alias("row")
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that are small only before the explode.
    rows = rows.repartition(
        int(gaps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row"
    )

    # The exploded rows are partially aggregated within each task, so they are never shuffled.
    exploded = rows.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
    hashed = exploded.withColumn("bits", xxhash64("row", "resample"))
    weighted = hashed.withColumn("weight", poisson_weight(col("bits")))
    resample_means = weighted.groupBy(*group_cols, "resample").agg(
        try_divide(F.sum(col("weight") * col("gap_z")), F.sum("weight")).alias("mean")
    )
    intervals = resample_means.groupBy(*group_cols).agg(
        percentile("mean", 0.025).alias("ci_low"),
        percentile("mean", 0.975).alias("ci_high"),
    )
    group_stats = rows.groupBy(*group_cols).agg(
        count("*").alias("n_titles"), avg("gap_z").alias("mean_gap")
    )
    return handle_small_cells(
        group_stats.join(intervals, list(group_cols), "left"),
        min_titles,
        "mask",
        ["ci_low", "ci_high"],
    )
