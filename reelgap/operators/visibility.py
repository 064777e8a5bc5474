"""Visibility metrics that compare a film's vote counts across platforms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, log, try_divide, when

from reelgap.functions.bands import origin_stratum
from reelgap.functions.numeric import correlation, sum_or_zero
from reelgap.operators.ranking import compute_group_medians
from reelgap.operators.reshape import explode_by_grain, alias_columns
from reelgap.settings import DEFAULT_SETTINGS


def compute_visibility_ratio(
    fact: DataFrame, platforms: Sequence[str], base: str, other: str, scale: int = 1000
) -> DataFrame:
    """Return each title's votes by platform and its ``visibility``: votes on ``other`` per ``scale`` on ``base``.

    No minimum vote threshold is applied, because the metric is meant to find films with few or no votes on ``other``.
    """
    vote_aggs = {
        f"votes_{name}": sum_or_zero(when(col("platform") == name, col("n_votes")))
        for name in platforms
    }
    pivoted = fact.groupBy("title_id").agg(
        *alias_columns(vote_aggs), count("*").alias("n_platforms")
    )
    return pivoted.withColumn(
        "visibility", try_divide(col(f"votes_{other}") * scale, f"votes_{base}")
    )


def assign_visibility_strata(visibility: DataFrame, titles: DataFrame) -> DataFrame:
    """Emit each title's visibility once for its decade-quartile cell and, if it has a country, once for its origin."""
    buckets = {
        "cell": concat_ws("-", "decade", "quartile"),
        "origin": origin_stratum(split_us=False),
    }
    return explode_by_grain(visibility.join(titles, "title_id"), buckets).select(
        "grain", "bucket", "visibility"
    )


def visibility_profile(
    strata: DataFrame, min_origin_titles: int = DEFAULT_SETTINGS.min_origin_titles
) -> DataFrame:
    """Compute the exact median visibility per cell, and per origin with at least ``min_origin_titles`` titles."""
    medians = compute_group_medians(
        strata, ["grain", "bucket"], "visibility", "median_visibility"
    )
    eligible = medians.filter(
        (col("grain") == "cell") | (col("n_total") >= min_origin_titles)
    )
    return eligible.withColumnRenamed("n_total", "n_titles")


def compute_visibility_correlation(
    visibility: DataFrame, titles: DataFrame, base: str, other: str
) -> DataFrame:
    """Compute the correlation of two platforms' log vote counts per decade, over titles with votes on both."""
    base_votes = col(f"votes_{base}")
    other_votes = col(f"votes_{other}")
    shared_titles = visibility.filter((base_votes > 0) & (other_votes > 0)).join(
        titles.select("title_id", "decade"), "title_id"
    )
    return shared_titles.groupBy("decade").agg(
        count("*").alias("n_titles"),
        correlation(log(base_votes), log(other_votes)).alias("correlation"),
    )
