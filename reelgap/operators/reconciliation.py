"""Independently recompute the normalized ratings and pair divergence, to reconcile against the stored tables.

This deliberately shares no code with the main implementation. Ranks come from positions in a global sort instead of
counts per value range, standard deviations from two-pass sums, and pairs from per-title arrays instead of a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from reelgap.sources.scratch import materialize


def implied_normalized(fact: DataFrame, min_ratings: int) -> DataFrame:
    """Recompute the expected normalized ratings from the fact table."""
    ratings = fact.filter(col("n_votes") >= min_ratings).dropna(subset="rating")
    return _with_z_and_pct(
        ratings.select("title_id", "platform", "rating", "n_votes"), ["platform"]
    )


def implied_divergence(fact: DataFrame, min_ratings: int) -> DataFrame:
    """Recompute the expected pair divergence from the fact table."""
    ratings = fact.filter(col("n_votes") >= min_ratings).dropna(subset="rating")
    # A title has one row per platform, so both its window partition and the collected array are tiny.
    with_platforms = ratings.withColumn(
        "platforms", collect_list("platform").over(Window.partitionBy("title_id"))
    )
    other_platforms = array_remove("platforms", col("platform"))
    sides = with_platforms.select(
        "title_id",
        "platform",
        explode(other_platforms).alias("other"),
        "rating",
        "n_votes",
    )
    scored = _with_z_and_pct(sides, ["platform", "other"])

    is_side = {"a": col("platform") < col("other"), "b": col("platform") > col("other")}
    pair_key = least("platform", "other").alias("platform_a"), greatest(
        "platform", "other"
    ).alias("platform_b")
    pairs = scored.groupBy("title_id", *pair_key).agg(
        *[
            F.max(when(is_side[side], col(measure))).alias(f"{measure}_{side}")
            for measure in ("rating", "n_votes", "z", "pct")
            for side in is_side
        ]
    )
    return pairs.withColumns(
        {"gap_z": col("z_b") - col("z_a"), "gap_pct": col("pct_b") - col("pct_a")}
    )


def _with_z_and_pct(ratings: DataFrame, by: list[str]) -> DataFrame:
    # Include title_id in the sort key so that a rating shared by a third of all rows is still split across partitions.
    sorted_df = ratings.orderBy(*by, "rating", "title_id")
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    sorted_df = materialize(sorted_df.withColumns(id_cols), "sorted-ratings")

    # A run is the set of tied rows within one partition. The broadcasts below are safe: ``partitions`` has one row
    # per shuffle partition and ``group_stats`` one per group.
    run_key = ["part", *by, "rating"]
    runs = materialize(
        sorted_df.groupBy(*run_key).agg(
            F.min("serial").alias("serial"), count("*").alias("n")
        ),
        "runs",
    )
    partitions = runs.groupBy("part").agg(
        F.sum("n").alias("size"), F.min("serial").alias("first_serial")
    )
    offset = (
        F.sum("size").over(Window.orderBy("part")) - col("size") - col("first_serial")
    )
    runs = runs.join(
        broadcast(partitions.select("part", offset.alias("offset"))), "part"
    )
    position = col("serial") + col("offset")

    group_stats = runs.groupBy(*by).agg(
        F.min(position).alias("group_start"),
        F.sum("n").alias("group_size"),
        (F.sum(col("n") * col("rating")) / F.sum("n")).alias("mean"),
        (F.min("rating") < F.max("rating")).alias("varies"),
    )
    runs = runs.join(broadcast(group_stats), by)
    deviation = col("rating") - col("mean")
    sum_of_squares = runs.groupBy(*by).agg(
        F.sum(col("n") * deviation * deviation).alias("squares")
    )
    n_minus_one = greatest(col("group_size") - 1, lit(1))
    scores = runs.join(broadcast(sum_of_squares), by).select(
        *run_key,
        when(
            col("varies"), try_divide(deviation, sqrt(col("squares") / n_minus_one))
        ).alias("z"),
        (
            (
                F.min(position).over(Window.partitionBy(*by, "rating"))
                - col("group_start")
            )
            / n_minus_one
        ).alias("pct"),
    )
    return sorted_df.join(scores, run_key).select(*ratings.columns, "z", "pct")
