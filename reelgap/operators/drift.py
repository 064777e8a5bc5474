"""Measure how each film's ratings drift over the years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, least

from reelgap.functions.bands import is_top_vote_quartile
from reelgap.functions.dates import utc_year
from reelgap.functions.numeric import rounded_mean
from reelgap.operators.facts import merge_totals, aggregate_rating_totals
from reelgap.operators.reshape import handle_small_cells
from reelgap.operators.skew import skew_aware_join
from reelgap.settings import DEFAULT_SETTINGS

PANEL_KEY = ("movie_id", "rating_year")
PANEL_COLUMNS = (*PANEL_KEY, "n_ratings", "mean_rating")

# Withdrawal kinds: all ratings by one user, or all ratings from one year.
USER, DELIVERY = "user", "delivery"


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Compute totals and the mean (to four decimals) per movie and UTC rating year. Also supports streaming input."""
    return with_yearly_mean(
        aggregate_rating_totals(
            ratings, "movie_id", utc_year("ts").alias("rating_year")
        )
    )


def with_yearly_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_rating", rounded_mean("rating_tenths", "n_rated", 4))


def aggregate_by_withdrawal_batch(
    ratings: DataFrame, withdrawals: DataFrame
) -> DataFrame:
    """Compute totals per movie and year, split by ``withdrawn_in``: the earliest batch that withdraws them, or null.

    ``withdrawals`` has one row per ``kind`` and ``target``, with the ``batch`` in which it was requested.
    """
    withdrawn_users = (
        withdrawals.filter(col("kind") == USER)
        .select("target", "batch")
        .toDF("user_id", "user_batch")
    )
    withdrawn_years = (
        withdrawals.filter(col("kind") == DELIVERY)
        .select("target", "batch")
        .toDF("rating_year", "delivery_batch")
    )
    tagged = skew_aware_join(ratings, withdrawn_users, "user_id", "left")
    totals = aggregate_rating_totals(
        tagged, "movie_id", utc_year("ts").alias("rating_year"), "user_batch"
    )
    return totals.join(withdrawn_years, "rating_year", "left").withColumn(
        "withdrawn_in", least("user_batch", "delivery_batch")
    )


def aggregate_active_ratings_by_year(
    ratings: DataFrame, withdrawals: DataFrame | None
) -> DataFrame:
    """Aggregate like ``ratings_by_year``, excluding withdrawn ratings."""
    if withdrawals is None:
        return ratings_by_year(ratings)
    active_totals = aggregate_by_withdrawal_batch(ratings, withdrawals).filter(
        col("withdrawn_in").isNull()
    )
    return with_yearly_mean(merge_totals(active_totals, *PANEL_KEY))


def rating_drift(yearly_ratings: DataFrame, movie_titles: DataFrame) -> DataFrame:
    """Return each title's yearly means and their deviation from its count-weighted mean over all years."""
    title_years = movie_titles.join(yearly_ratings, "movie_id").select(
        "title_id", *PANEL_COLUMNS
    )
    # A title has one movie id, so the window can reuse the join's partitioning. Each title has one row per year.
    title_window = Window.partitionBy("movie_id", "title_id")
    weighted_mean = F.sum(col("n_ratings") * col("mean_rating")).over(
        title_window
    ) / F.sum("n_ratings").over(title_window)
    with_title_mean = title_years.withColumn("title_mean", weighted_mean).drop(
        "movie_id"
    )
    return with_title_mean.withColumn(
        "deviation", col("mean_rating") - col("title_mean")
    )


def compute_yearly_volume(
    drift: DataFrame, thresholds: Sequence[int] = (30, 100)
) -> DataFrame:
    """Count the titles, the ratings, and the titles that meet each rating count threshold, per rating year."""
    threshold_counts = [
        count_if(col("n_ratings") >= threshold).alias(f"n_{threshold}")
        for threshold in thresholds
    ]
    return drift.groupBy("rating_year").agg(
        count("*").alias("n_titles"),
        F.sum("n_ratings").alias("n_ratings"),
        *threshold_counts,
    )


def _compute_years_since_release(
    drift: DataFrame, titles: DataFrame, min_ratings: int
) -> DataFrame:
    releases = titles.select("title_id", "year", "quartile")
    title_years = drift.filter(col("n_ratings") >= min_ratings).join(
        releases, "title_id"
    )
    years_since_release = col("rating_year") - col("year")
    return title_years.filter(years_since_release >= 0).select(
        "title_id",
        years_since_release.alias("distance"),
        is_top_vote_quartile().alias("is_canon"),
        "deviation",
    )


def _aggregate_drift_curve(title_years: DataFrame) -> DataFrame:
    grouped = title_years.groupBy("distance", "is_canon")
    return grouped.agg(
        count("*").alias("n_titles"), avg("deviation").alias("mean_deviation")
    )


def compute_drift_curve(
    drift: DataFrame,
    titles: DataFrame,
    min_ratings: int = DEFAULT_SETTINGS.min_ratings,
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
) -> DataFrame:
    """Compute the mean deviation by years since release, for the top vote quartile and for all other titles.

    The mean is null in cells with fewer than ``min_titles`` titles.
    """
    curve = _aggregate_drift_curve(
        _compute_years_since_release(drift, titles, min_ratings)
    )
    return handle_small_cells(curve, min_titles, "mask", ["mean_deviation"])


def compute_balanced_drift(
    drift: DataFrame,
    titles: DataFrame,
    min_ratings: int = DEFAULT_SETTINGS.min_ratings,
    horizon: int = 10,
) -> DataFrame:
    """Compute the drift curve over a balanced panel: titles observed in every year from release to the horizon.

    With the same films at every point, a slope cannot come from films entering and leaving the sample.
    """
    within_horizon = _compute_years_since_release(drift, titles, min_ratings).filter(
        col("distance") <= horizon
    )
    with_year_count = within_horizon.withColumn(
        "n_years", count("*").over(Window.partitionBy("title_id"))
    )
    return _aggregate_drift_curve(with_year_count.filter(col("n_years") == horizon + 1))
