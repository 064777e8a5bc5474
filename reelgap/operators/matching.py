"""Compare catalogues without the id bridge: by exact title and year, and across editions of the same dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, struct, when

from reelgap.functions.bands import vote_band
from reelgap.functions.dates import decade_of
from reelgap.operators.bridge import add_title_ids
from reelgap.operators.calibration import FIRST_PLAUSIBLE_YEAR, WELL_VOTED_MIN_VOTES
from reelgap.operators.reshape import (
    explode_by_grain,
    count_by_condition,
    with_percentages,
)
from reelgap.operators.skew import skew_aware_join

VOLUME_LEVELS = (30, 100, 1000)
EDITION_STATUSES = SAME, DIFFERENT, MISSING = "same", "different", "missing"


def match_title_year(
    titles: DataFrame,
    volumes: DataFrame,
    title_col: str = "title",
    year_col: str = "year",
) -> DataFrame:
    """Left-join each title to the most-rated dump film with the same lower-cased name and year.

    The dump is deduplicated on the join key first, so common names do not cause fan-out.
    """
    most_rated = F.min(struct((-col("n_ratings")).alias("fewest"), "film_id"))
    grouped_films = volumes.groupBy(
        lower("film_name").alias("match_name"), col("release_year").alias("match_year")
    )
    candidates = grouped_films.agg(
        count("*").alias("n_candidates"),
        most_rated["film_id"].alias("proposed_slug"),
        F.max("n_ratings").alias("n_ratings"),
    )
    keyed_titles = titles.withColumns(
        {"match_name": lower(title_col), "match_year": col(year_col)}
    )
    matched = skew_aware_join(
        keyed_titles, candidates, ["match_name", "match_year"], "left"
    )
    return matched.fillna(0, ["n_candidates", "n_ratings"])


def title_year_overlap(movies: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute a lower bound on the number of rated movies in the dump, per vote band and per decade."""
    matched = match_title_year(movies, volumes, "primary_title", "start_year")
    in_decade_breakdown = (col("num_votes") >= WELL_VOTED_MIN_VOTES) & (
        col("start_year") >= FIRST_PLAUSIBLE_YEAR
    )
    buckets = {
        "vote_band": vote_band("num_votes"),
        "decade": when(in_decade_breakdown, decade_of("start_year")),
    }
    conditions = {"n_matched": col("n_candidates") > 0}
    conditions |= {
        f"n_{threshold}": col("n_ratings") >= threshold for threshold in VOLUME_LEVELS
    }
    counts = count_by_condition(
        explode_by_grain(matched, buckets), conditions, ["grain", "bucket"], "n_movies"
    )
    return with_percentages(counts, "n_movies", ["matched", "100"])


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, key: str = "movie_id", column: str = "title"
) -> DataFrame:
    """Return the old value, new value and status (same, different or missing) for each key in the old edition."""
    old_col = f"old_{column}"
    new_col = f"new_{column}"
    old_values = old_df.groupBy(key).agg(F.min(column).alias(old_col))
    new_values = new_df.groupBy(key).agg(
        F.min(column).alias(new_col), count("*").alias("n_new")
    )
    is_unchanged = col(old_col).eqNullSafe(col(new_col))
    status = (
        when(col("n_new").isNull(), MISSING)
        .when(is_unchanged, SAME)
        .otherwise(DIFFERENT)
    )
    return old_values.join(new_values, key, "left").select(
        key, old_col, new_col, status.alias("status")
    )


def trace_id_coverage(
    items: DataFrame, links: DataFrame, movies: DataFrame
) -> DataFrame:
    """Map each movie id to its title id and flag whether that exists in ``movies``, keeping unmatched ids."""
    linked = items.join(add_title_ids(links), "movie_id", "left")
    flagged = skew_aware_join(
        linked,
        movies.select("title_id", lit(True).alias("reaches_movie")),
        "title_id",
        "left",
    )
    return flagged.select(*items.columns, "title_id", "reaches_movie").fillna(
        False, ["reaches_movie"]
    )


def edition_summary(stability: DataFrame) -> DataFrame:
    """Return one row counting the old edition's ids by status and how many matched in each join."""
    conditions = {f"n_{status}": col("status") == status for status in EDITION_STATUSES}
    conditions |= {
        "n_linked": col("title_id").isNotNull(),
        "n_reaching_movie": col("reaches_movie"),
    }
    return count_by_condition(stability, conditions, total="n_ids")
