"""Build the sampling frame: the population of films that the study covers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgap.functions.bands import quartile_label
from reelgap.functions.dates import decade_of
from reelgap.operators.ranking import with_ranks
from reelgap.settings import DEFAULT_SETTINGS

TITLE_COLUMNS = (
    "title_id",
    "title",
    "original_title",
    "year",
    "decade",
    "runtime",
    "genres",
)


def select_rated_movies(
    basics: DataFrame, votes: DataFrame, title_type: str = "movie"
) -> DataFrame:
    """Return the titles of the given type that have votes, regardless of year."""
    return basics.filter(col("title_type") == title_type).join(votes, "title_id")


def select_frame(
    movies: DataFrame,
    min_votes: int = DEFAULT_SETTINGS.min_votes,
    year_range: tuple[int, int] = DEFAULT_SETTINGS.years,
) -> DataFrame:
    """Filter rated movies by vote threshold and year range (both inclusive), returning their decade and IMDb rating."""
    eligible = movies.filter(
        (col("num_votes") >= min_votes) & col("start_year").between(*year_range)
    )
    renamed = eligible.withColumnsRenamed(
        {"primary_title": "title", "start_year": "year", "runtime_minutes": "runtime"}
    )
    return renamed.withColumn("decade", decade_of("year")).select(
        *TITLE_COLUMNS, "average_rating", "num_votes"
    )


def rank_by_popularity(frame: DataFrame, cohort_col: str = "decade") -> DataFrame:
    """Replace each title's vote count with its percent rank and quartile within its cohort (by default, its decade).

    The same vote threshold keeps only the best-known films of the 1930s but every ordinary release of the 2010s, so
    decades can only be compared at equal popularity.
    """
    ranked = with_ranks(frame, [cohort_col], {"num_votes": "popularity_pct"})
    return ranked.select(
        *TITLE_COLUMNS,
        "popularity_pct",
        quartile_label("popularity_pct").alias("quartile")
    )
