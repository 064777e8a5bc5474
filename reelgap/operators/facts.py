"""The long ratings fact: one row per title and platform, so that a new platform is only new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_samp,
)

from reelgap.functions.numeric import exact_mean, percent, sum_tenths
from reelgap.operators.ranking import compute_group_medians
from reelgap.operators.reshape import join_null_safe, row_count
from reelgap.settings import DEFAULT_SETTINGS, Platform

FACT_KEY = ("title_id", "platform")
FACT_COLUMNS = (
    *FACT_KEY,
    "rating",
    "scale_min",
    "scale_max",
    "n_votes",
    "collected_on",
    "measure_kind",
)

# Row count, non-null rating count, and the sum of the ratings in tenths. Unlike a mean, these measures are additive.
TOTAL_COLUMNS = ("n_ratings", "n_rated", "rating_tenths")


def aggregate_rating_totals(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate raw ratings into totals per key.

    Apply this before any join: with map-side partial aggregation, even the most rated film reaches the
    shuffle as one row per task.
    """
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"),
        count("rating").alias("n_rated"),
        sum_tenths("rating").alias("rating_tenths"),
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum totals that were computed at a finer grain or from separate deliveries."""
    return totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def subtract_totals(totals: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Subtract ``other`` from ``totals`` per key. Differences may be negative; keys with equal totals are dropped."""
    negated = other.select(*keys, *[(-col(name)).alias(name) for name in TOTAL_COLUMNS])
    differences = merge_totals(
        totals.select(*keys, *TOTAL_COLUMNS).unionByName(negated), *keys
    )
    return differences.filter(greatest(*map(F.abs, TOTAL_COLUMNS)) > 0)


def build_fact_from_means(
    titles: DataFrame, platform: Platform, rating_col: str, votes_col: str
) -> DataFrame:
    """Build fact rows for a platform that publishes only a mean and a vote count per title."""
    return _build_fact_rows(
        titles, platform, col(rating_col), col(votes_col), lit(None), lit(None)
    )


def build_fact_from_totals(totals: DataFrame, platform: Platform) -> DataFrame:
    """Build fact rows from per-title rating totals. The totals are retained so that later ratings can be merged in."""
    rated = totals.filter(col("n_ratings") > 0)
    return _build_fact_rows(
        rated,
        platform,
        exact_mean("rating_tenths", "n_rated"),
        *map(col, TOTAL_COLUMNS),
    )


def _build_fact_rows(
    titles: DataFrame,
    platform: Platform,
    rating: Column,
    n_votes: Column,
    n_rated: Column,
    rating_tenths: Column,
) -> DataFrame:
    return titles.select(
        "title_id",
        lit(platform.name).alias("platform"),
        rating.cast("double").alias("rating"),
        lit(float(platform.scale_min)).alias("scale_min"),
        lit(float(platform.scale_max)).alias("scale_max"),
        n_votes.cast("bigint").alias("n_votes"),
        lit(platform.collected_on.isoformat()).cast("date").alias("collected_on"),
        lit(platform.measure_kind).alias("measure_kind"),
        n_rated.cast("bigint").alias("n_rated"),
        rating_tenths.cast("bigint").alias("rating_tenths"),
    )


def apply_deltas_to_totals(
    stored: DataFrame, deltas: DataFrame, *keys: str
) -> DataFrame:
    """Return the updated totals for the keys in ``deltas``. Deltas may be negative."""
    old = stored.select(
        *keys, *[col(name).alias(f"old_{name}") for name in TOTAL_COLUMNS]
    )
    sums = [
        coalesce(col(name) + col(f"old_{name}"), name, f"old_{name}").alias(name)
        for name in TOTAL_COLUMNS
    ]
    return join_null_safe(deltas, old, keys, "left").select(*keys, *sums)


def apply_deltas_to_fact(
    fact: DataFrame, deltas: DataFrame, platform: Platform
) -> DataFrame:
    """Return a platform's updated fact rows for the titles in ``deltas``. A title with no ratings left has zero votes."""
    stored = fact.filter(col("platform") == platform.name).withColumnRenamed(
        "n_votes", "n_ratings"
    )
    totals = apply_deltas_to_totals(stored, deltas, "title_id")
    return _build_fact_rows(
        totals,
        platform,
        exact_mean("rating_tenths", "n_rated"),
        *map(col, TOTAL_COLUMNS),
    )


def platform_summary(
    fact: DataFrame,
    normalized: DataFrame,
    frame: DataFrame,
    min_ratings: int = DEFAULT_SETTINGS.min_ratings,
) -> DataFrame:
    """Summarize each platform's frame coverage, rating distribution and vote volume."""
    below_min_col = f"n_below_{min_ratings}"
    summary = fact.groupBy("platform").agg(
        count("*").alias("n_titles"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("sd_rating"),
        count_if(col("n_votes") < min_ratings).alias(below_min_col),
        F.min("scale_min").alias("scale_min"),
        F.max("scale_max").alias("scale_max"),
    )
    medians = compute_group_medians(fact, ["platform"], "n_votes", "median_votes")
    z_ranges = normalized.groupBy("platform").agg(
        F.min("z").alias("z_min"), F.max("z").alias("z_max")
    )
    joined = summary.join(medians, "platform", "left").join(
        z_ranges, "platform", "left"
    )
    return joined.select(
        "platform",
        "n_titles",
        percent("n_titles", row_count(frame)).alias("pct_frame"),
        *[
            "mean_rating",
            "sd_rating",
            "median_votes",
            below_min_col,
            "scale_min",
            "scale_max",
            "z_min",
            "z_max",
        ],
    )
