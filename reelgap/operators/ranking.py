"""Exact ranks, medians and z-scores for a small number of very large groups.

The study ranks titles within four platforms, six pairs or ten decades. A window over such a group
sorts it in one task, and Spark's ``median`` holds it in one buffer. Here rows are first aggregated to
counts per distinct value, so a value shared by a third of them becomes one row, and each group is
then bucketed into narrow value ranges that are ranked in parallel.

These functions scan their input more than once, so pass a stored or materialized table.
Grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    pmod,
    signum,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from reelgap.operators.reshape import join_null_safe
from reelgap.operators.skew import HotKeys, exceptions

# Ranges are about 0.2% wide: a rating scale spans about 1,000 of them, and all possible vote counts 11,000.
RANGES_PER_LOG_UNIT = 512

# Spark pushes a window rank limit below the shuffle only when the per-group limit is under this threshold.
MAP_SIDE_LIMIT = 1000
TOP_SALTS = 256


def compute_value_positions(
    rows: DataFrame, by: Sequence[str], value: str, count_col: str | None = None
) -> DataFrame:
    """For each group and distinct non-null value, count the rows below it, equal to it, and in the whole group.

    If ``rows`` is pre-aggregated, ``count_col`` names its row count column.
    """
    value_range = signum(value) * floor(
        log1p(F.abs(col(value).cast("double"))) * RANGES_PER_LOG_UNIT
    )
    bucketed = rows.filter(col(value).isNotNull()).withColumn("range", value_range)
    n_rows = F.sum(count_col) if count_col else count("*")

    range_window = Window.partitionBy(*by).orderBy("range")
    range_counts = bucketed.groupBy(*by, "range").agg(n_rows.alias("count"))
    offsets = range_counts.select(
        *by,
        "range",
        (F.sum("count").over(range_window) - col("count")).alias("n_in_lower_ranges"),
        F.sum("count").over(Window.partitionBy(*by)).alias("n_total"),
    )

    value_window = Window.partitionBy(*by, "range").orderBy(value)
    value_counts = (
        bucketed.groupBy(*by, value)
        .agg(n_rows.alias("n_equal"))
        .withColumn("range", value_range)
    )
    ranked = value_counts.withColumn(
        "n_lower_in_range", F.sum("n_equal").over(value_window) - col("n_equal")
    )
    n_below = col("n_in_lower_ranges") + col("n_lower_in_range")
    return ranked.join(offsets, [*by, "range"]).select(
        *by, value, n_below.alias("n_below"), "n_equal", "n_total"
    )


def percent_rank() -> Column:
    """Return the percent rank expression for ``compute_value_positions`` output; 0 for a single-row group."""
    return col("n_below") / greatest(col("n_total") - 1, lit(1))


def average_rank() -> Column:
    """Return the mean rank of tied rows divided by the group size, for ``compute_value_positions`` output."""
    return (col("n_below") + (col("n_equal") + 1) / 2) / col("n_total")


def with_ranks(
    rows: DataFrame,
    by: Sequence[str],
    names: Mapping[str, str],
    method: Column | None = None,
) -> DataFrame:
    """Add each value column's rank within its group under the mapped name. ``method`` defaults to percent rank."""
    ranked = rows
    rank_expr = percent_rank() if method is None else method
    for value, name in names.items():
        rank_lookup = compute_value_positions(rows, by, value).select(
            *by, value, rank_expr.alias(name)
        )
        ranked = HotKeys(rows, [*by, value]).join(ranked, rank_lookup, "left")
    return ranked.select(*rows.columns, *names.values())


def with_z_scores(
    rows: DataFrame, by: Sequence[str], names: Mapping[str, str]
) -> DataFrame:
    """Add each value column's z-score within its group under the mapped name; null for a zero-variance group."""
    moments, z_scores = [], []
    for value, name in names.items():
        # Merging partial variances can leave a constant column with a standard deviation just above zero.
        stddev = when(F.max(value) > F.min(value), stddev_samp(value))
        moments += [avg(value).alias(f"{name}_mean"), stddev.alias(f"{name}_sd")]
        z_scores.append(
            try_divide(col(value) - col(f"{name}_mean"), f"{name}_sd").alias(name)
        )
    # Safe to broadcast: one row per platform or platform pair.
    return rows.join(
        broadcast(rows.groupBy(*by).agg(*moments)), list(by), "left"
    ).select(*rows.columns, *z_scores)


def compute_group_medians(
    rows: DataFrame, by: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col`` and its non-null count as ``n_total``."""
    midpoint = col("n_total") / 2
    spans_midpoint = (col("n_below") <= midpoint) & (
        col("n_below") + col("n_equal") >= midpoint
    )
    middle_values = compute_value_positions(rows, by, value).filter(spans_midpoint)
    return middle_values.groupBy(*by).agg(
        F.max("n_total").alias("n_total"), avg(value).alias(output_col)
    )


def get_top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``place``. ``order`` should break all ties.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a large group never
    lands in a single task. If ``k`` is too large for Spark to apply that optimization, groups are salted first.
    """

    def keep_top_k(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("place", row_number).filter(col("place") <= k)

    if k >= MAP_SIDE_LIMIT:
        rows = keep_top_k(rows, *by, pmod(xxhash64(*rows.columns), lit(TOP_SALTS)))
    return keep_top_k(rows, *by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Keys are compared null-safely."""
    return get_top_k_per_group(rows, key, order, 1).drop("place")


def first_per_rare_repeat(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Like ``first_per_key``, for wide, stored tables with few duplicates. Shuffles only rows with duplicate keys."""
    duplicate_keys = exceptions(
        rows.groupBy(*key).count().filter(col("count") > 1).select(*key)
    )
    if duplicate_keys is None:
        return first_per_key(rows, key, order)
    unique_rows, duplicate_rows = (
        join_null_safe(rows, duplicate_keys, key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(first_per_key(duplicate_rows, key, order))


def get_top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows of a table without a full sort."""
    return rows.orderBy(*order).limit(k)
