"""Compare platforms by a film's z-score and percent rank within each platform, never by raw mean ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, sqrt, try_divide, when

from reelgap.operators.ranking import (
    average_rank,
    percent_rank,
    compute_value_positions,
    with_ranks,
    with_z_scores,
)
from reelgap.operators.reshape import pivot_wide
from reelgap.operators.skew import HotKeys
from reelgap.settings import DEFAULT_SETTINGS
from reelgap.sources.scratch import materialize

PAIR_KEY = ("platform_a", "platform_b")


def filter_reliable_ratings(
    fact: DataFrame, min_ratings: int = DEFAULT_SETTINGS.min_ratings
) -> DataFrame:
    """Return the fact rows with a non-null rating and at least ``min_ratings`` votes."""
    reliable = fact.where((col("n_votes") >= min_ratings) & col("rating").isNotNull())
    return reliable.select("title_id", "platform", "rating", "n_votes")


def standardize_ratings(
    fact: DataFrame, min_ratings: int = DEFAULT_SETTINGS.min_ratings
) -> DataFrame:
    """Compute each reliable rating's z-score within its platform."""
    return with_z_scores(
        filter_reliable_ratings(fact, min_ratings), ["platform"], {"rating": "z"}
    )


def normalize_ratings(
    fact: DataFrame, min_ratings: int = DEFAULT_SETTINGS.min_ratings
) -> DataFrame:
    """Compute each reliable rating's z-score and percent rank within its platform."""
    return with_ranks(
        standardize_ratings(fact, min_ratings), ["platform"], {"rating": "pct"}
    )


def with_average_rank_pct(ratings: DataFrame) -> DataFrame:
    """Add ``pct_average``, the percentile as computed by spreadsheets and pandas, where ties get their average rank."""
    return with_ranks(ratings, ["platform"], {"rating": "pct_average"}, average_rank())


def compare_percentile_methods(ratings: DataFrame) -> DataFrame:
    """Summarize the absolute difference between the average-rank percentile and the percent rank per platform."""
    difference = F.abs(average_rank() - percent_rank())
    positions = compute_value_positions(ratings, ["platform"], "rating")
    return positions.groupBy("platform").agg(
        F.sum("n_equal").alias("n_titles"),
        F.max(difference).alias("max_difference"),
        (F.sum(difference * col("n_equal")) / F.sum("n_equal")).alias(
            "mean_difference"
        ),
    )


def build_platform_pairs(
    fact: DataFrame, min_ratings: int = DEFAULT_SETTINGS.min_ratings
) -> DataFrame:
    """Self-join the reliable ratings into one row per title and alphabetically ordered platform pair.

    The fact table has one row per title and platform, so four platforms yield at most six rows per title.
    """
    ratings = filter_reliable_ratings(fact, min_ratings)
    left, right = (
        ratings.toDF(
            "title_id", f"platform_{side}", f"rating_{side}", f"n_votes_{side}"
        )
        for side in "ab"
    )
    pairs = left.join(right, "title_id").where(col("platform_a") < col("platform_b"))
    return pairs.select(
        "title_id", *PAIR_KEY, "rating_a", "rating_b", "n_votes_a", "n_votes_b"
    )


def with_z_gap(pairs: DataFrame) -> DataFrame:
    """Add both z-scores and ``gap_z``, which is positive when the film's z-score is higher on ``platform_b``.

    Z-scores are computed over the pair's common titles, so that unequal coverage is not mistaken for disagreement.
    """
    scored = with_z_scores(pairs, PAIR_KEY, {"rating_a": "z_a", "rating_b": "z_b"})
    return scored.withColumn("gap_z", col("z_b") - col("z_a"))


def pair_divergence(pairs: DataFrame) -> DataFrame:
    """Compute each title's z-score and percent rank on both platforms of a pair, and the gap in each measure.

    ``pairs`` is scanned twice: once to build a rating histogram, from which ranks, moments and hot keys are derived,
    and once to join the scores back.
    """
    group_cols = [*PAIR_KEY, "side"]
    n = col("count")
    rating = col("rating")
    unpivoted = pairs.unpivot(
        list(PAIR_KEY), ["rating_a", "rating_b"], "side", "rating"
    )
    histogram = materialize(
        unpivoted.groupBy(*group_cols, "rating").count(), "pair-ratings"
    )

    # Small enough to broadcast: one row per platform pair and side.
    means = broadcast(
        histogram.groupBy(*group_cols).agg((F.sum(n * rating) / F.sum(n)).alias("mean"))
    )
    variance = try_divide(F.sum(n * (rating - col("mean")) ** 2), F.sum(n) - 1)
    stddev = when(F.max(rating) > F.min(rating), sqrt(variance))
    moments = broadcast(
        histogram.join(means, group_cols)
        .groupBy(*group_cols, "mean")
        .agg(stddev.alias("sd"))
    )
    scores = compute_value_positions(histogram, group_cols, "rating", "count").join(
        moments, group_cols
    )
    z = try_divide(rating - col("mean"), "sd")
    scores = materialize(
        scores.select(
            *group_cols, rating, "n_equal", z.alias("z"), percent_rank().alias("pct")
        ),
        "scores",
    )

    scored = pairs
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in ("rating", "z", "pct")}
        lookup = scores.where(col("side") == f"rating_{side}").withColumnsRenamed(
            renames
        )
        hot_ratings = HotKeys(lookup, [*PAIR_KEY, f"rating_{side}"], "n_equal")
        scored = hot_ratings.join(scored, lookup.drop("side", "n_equal"), "left")
    gaps = [
        (col(f"{name}_b") - col(f"{name}_a")).alias(f"gap_{name}")
        for name in ("z", "pct")
    ]
    return scored.select(*pairs.columns, "z_a", "z_b", "pct_a", "pct_b", *gaps)


def filter_platform_pair(
    divergence: DataFrame, platform_a: str, platform_b: str
) -> DataFrame:
    return divergence.where(
        (col("platform_a") == platform_a) & (col("platform_b") == platform_b)
    )


def build_z_vectors(normalized: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Pivot z-scores into ``z_<platform>`` columns, with one row per title that has a z-score on every platform."""
    return pivot_wide(
        normalized, ["title_id"], "platform", platforms, {"z": "z_{}"}
    ).dropna()
