"""Transform raw ratings from a user-configured platform into ratings fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, rint, when

from reelgap.operators.facts import build_fact_from_means
from reelgap.operators.skew import skew_aware_join
from reelgap.settings import Platform

OFF_SCALE = "off_scale"
NO_TITLE = "no_frame_title"
# Ratings are summed as integer millionths so that equal means are identical regardless of summation order.
UNITS_PER_POINT = 1_000_000


def normalize_raw_ratings(ratings: DataFrame, platform: Platform) -> DataFrame:
    """Normalize raw ratings to the schema ``platform, rater, film, rating``.

    The input requires ``rating`` and either ``title_id`` or ``movie_id``; ``user_id`` is optional.
    """
    id_cols = [
        col(name).cast("string")
        for name in ("title_id", "movie_id")
        if name in ratings.columns
    ]
    if not id_cols or "rating" not in ratings.columns:
        raise ValueError("Ratings need the column rating, and title_id or movie_id")
    rater = col("user_id") if "user_id" in ratings.columns else lit(None)
    return ratings.select(
        lit(platform.name).alias("platform"),
        rater.cast("string").alias("rater"),
        coalesce(*id_cols).alias("film"),
        col("rating").try_cast("double"),
    )


def build_film_title_lookup(frame: DataFrame, movie_titles: DataFrame) -> DataFrame:
    """Build a ``film`` to ``title_id`` lookup from each frame title's own id and its primary movie id."""
    movie_lookup = movie_titles.select(
        col("movie_id").cast("string").alias("film"), "title_id"
    )
    return frame.select(col("title_id").alias("film"), "title_id").unionByName(
        movie_lookup
    )


def _is_within_scale(platform: Platform) -> Column:
    return (
        col("rating").between(platform.scale_min, platform.scale_max).eqNullSafe(True)
    )


def build_platform_fact(
    ratings: DataFrame, title_lookup: DataFrame, platform: Platform
) -> DataFrame:
    """Build one fact row per frame title with an in-range rating. Ratings are pre-aggregated before the join."""
    valid_ratings = ratings.filter(
        (col("platform") == platform.name) & _is_within_scale(platform)
    )
    units = rint(col("rating") * UNITS_PER_POINT).cast("bigint")
    per_film = valid_ratings.groupBy("film").agg(
        count("*").alias("n_votes"), F.sum(units).alias("units")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_votes", "units")]
    per_title = per_film.join(title_lookup, "film").groupBy("title_id").agg(*sum_exprs)
    title_means = per_title.withColumn(
        "mean", col("units") / (col("n_votes") * UNITS_PER_POINT)
    )
    return build_fact_from_means(title_means, platform, "mean", "n_votes")


def find_rejected_ratings(
    ratings: DataFrame, title_lookup: DataFrame, platform: Platform
) -> DataFrame:
    """Return the platform's rejected ratings with a ``reason`` column. Null ratings are treated as out of range."""
    joined = skew_aware_join(
        ratings.filter(col("platform") == platform.name), title_lookup, "film", "left"
    )
    reason = when(~_is_within_scale(platform), OFF_SCALE).when(
        col("title_id").isNull(), NO_TITLE
    )
    return joined.select(*ratings.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )
