"""Profile the rated movies to calibrate the vote threshold that defines the frame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, stddev_samp, when

from reelgap.functions.bands import vote_band
from reelgap.functions.dates import decade_of
from reelgap.functions.numeric import (
    round_half_away,
    rounded_mean,
    rounded_ratio,
    sum_tenths,
)
from reelgap.operators.bridge import add_title_ids
from reelgap.operators.ranking import compute_group_medians
from reelgap.operators.reshape import (
    explode_by_grain,
    count_by_condition,
    with_percentages,
)

# The provisional population used while profiling: wider than the frame is expected to be.
WELL_VOTED_MIN_VOTES = 1000
FIRST_PLAUSIBLE_YEAR = 1920
LAST_PLAUSIBLE_YEAR = 2026

CANDIDATE_VOTE_THRESHOLDS = {
    "n_100": 100,
    "n_1k": 1_000,
    "n_5k": 5_000,
    "n_25k": 25_000,
    "n_100k": 100_000,
}


def filter_well_voted(
    movies: DataFrame, min_votes: int = WELL_VOTED_MIN_VOTES
) -> DataFrame:
    return movies.filter(col("num_votes") >= min_votes)


def compute_threshold_calibration(movies: DataFrame) -> DataFrame:
    """Compute the movie count and rating statistics per vote band.

    ``n_kept`` is the number of movies that a threshold at the band's lower bound would retain.
    """
    band_stats = movies.groupBy(vote_band("num_votes").alias("vote_band")).agg(
        count("*").alias("n_movies"),
        rounded_mean(sum_tenths("average_rating"), count("average_rating"), 2).alias(
            "mean_rating"
        ),
        round_half_away(stddev_samp("average_rating"), 2).alias("sd_rating"),
    )
    # The unpartitioned window is safe: its input has one row per band, so six rows at most.
    n_kept = F.sum("n_movies").over(Window.orderBy("vote_band"))
    return band_stats.select(
        "vote_band", "n_movies", n_kept.alias("n_kept"), "mean_rating", "sd_rating"
    )


def _filter_since_with_decade(movies: DataFrame, min_year: int) -> DataFrame:
    return movies.filter(col("start_year") >= min_year).withColumn(
        "decade", decade_of("start_year")
    )


def build_threshold_matrix(
    movies: DataFrame,
    thresholds: Mapping[str, int] = CANDIDATE_VOTE_THRESHOLDS,
    min_year: int = 1900,
) -> DataFrame:
    """Count the movies per decade that meet each candidate vote threshold."""
    conditions = {
        name: col("num_votes") >= min_votes for name, min_votes in thresholds.items()
    }
    return count_by_condition(
        _filter_since_with_decade(movies, min_year), conditions, ["decade"]
    ).drop("n_rows")


def profile_decades(
    movies: DataFrame,
    min_votes: int = WELL_VOTED_MIN_VOTES,
    min_year: int = FIRST_PLAUSIBLE_YEAR,
) -> DataFrame:
    """Extend the threshold matrix with the mean rating and mean and median votes of each decade's well-voted movies."""
    well_voted = _filter_since_with_decade(
        filter_well_voted(movies, min_votes), min_year
    )
    means = well_voted.groupBy("decade").agg(
        rounded_mean(sum_tenths("average_rating"), count("average_rating"), 2).alias(
            "mean_rating"
        ),
        rounded_ratio(F.sum("num_votes"), count("*"), 0)
        .cast("bigint")
        .alias("mean_votes"),
    )
    medians = compute_group_medians(
        well_voted, ["decade"], "num_votes", "median_votes"
    ).drop("n_total")
    return (
        build_threshold_matrix(movies)
        .join(means, "decade", "left")
        .join(medians, "decade", "left")
    )


def compute_crosswalk_coverage(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Count the movies with a catalogue id in any of their links, per vote band and for all well-voted movies."""
    id_counts = (
        add_title_ids(links).groupBy("title_id").agg(count("tmdb_id").alias("n_ids"))
    )
    buckets = {
        "band": vote_band("num_votes"),
        "total": when(col("num_votes") >= WELL_VOTED_MIN_VOTES, "all 1k+"),
    }
    n_ids = col("n_ids")
    conditions = {
        "n_linked": n_ids.isNotNull(),
        "n_with_id": n_ids > 0,
        "n_need_search": n_ids.isNull() | (n_ids == 0),
    }
    exploded = explode_by_grain(movies.join(id_counts, "title_id", "left"), buckets)
    counts = count_by_condition(exploded, conditions, ["bucket"], "n_movies")
    return with_percentages(counts, "n_movies", ["linked", "with_id"])


def compute_adult_share(movies: DataFrame, min_votes: int) -> DataFrame:
    """Count the adult titles among well-voted movies, above and below the frame's vote threshold."""
    flagged = filter_well_voted(movies).withColumn(
        "passes_cut", col("num_votes") >= min_votes
    )
    return count_by_condition(
        flagged, {"n_adult": col("is_adult")}, ["passes_cut"], "n_movies"
    )
