"""Profile keys, ratings and source feeds before they are used in joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    when,
)

from reelgap.functions.bands import volume_band
from reelgap.functions.dates import utc_year
from reelgap.functions.numeric import rounded_mean, sum_or_zero, sum_tenths
from reelgap.operators.bridge import add_title_ids
from reelgap.operators.reshape import union_with_label, with_share
from reelgap.operators.skew import skew_aware_join

MISSING = "(missing)"


def profile_key(
    df: DataFrame, key: Sequence[str], pattern: str | None = None
) -> DataFrame:
    """Profile a string key in one row: nulls, case-sensitive and -insensitive cardinality, and ``pattern`` mismatches.

    Distinct counts exclude null for a single-column key, but include composite keys that contain a null.
    """
    has_null = reduce(or_, [col(name).isNull() for name in key])
    is_countable = ~has_null if len(key) == 1 else lit(True)
    is_malformed = (
        reduce(or_, [~col(name).rlike(pattern) for name in key])
        if pattern
        else lit(False)
    )
    count_conditions = {
        "n_rows": lit(True),
        "n_null": has_null,
        "n_malformed": is_malformed,
    }

    key_counts = df.groupBy(*key).count()
    lowercase_counts = key_counts.groupBy(*[lower(name) for name in key]).agg(
        *[
            F.sum(when(condition, col("count"))).alias(name)
            for name, condition in count_conditions.items()
        ],
        count_if(is_countable).alias("n_spellings"),
    )
    return lowercase_counts.agg(
        sum_or_zero("n_rows").alias("n_rows"),
        sum_or_zero("n_null").alias("n_null"),
        sum_or_zero("n_spellings").alias("n_distinct"),
        count_if(col("n_spellings") > 0).alias("n_distinct_lower"),
        (sum_or_zero("n_malformed") if pattern else lit(None).cast("bigint")).alias(
            "n_malformed"
        ),
    )


def classify_duplicates(
    df: DataFrame, key: str, attributes: Mapping[str, str]
) -> DataFrame:
    """Classify duplicate keys by which attributes differ between their rows.

    ``attributes`` maps columns to labels. ``repeat_kind`` is the differing labels joined by ``_and_``, or ``same``.
    """
    diff_labels = [
        when(F.min(name) != F.max(name), label) for name, label in attributes.items()
    ]
    by_key = df.filter(col(key).isNotNull()).groupBy(key)
    dups = by_key.agg(
        count("*").alias("n"), concat_ws("_and_", *diff_labels).alias("differs")
    ).filter(col("n") > 1)
    kind = when(col("differs") == "", "same").otherwise(col("differs"))
    return dups.groupBy(kind.alias("repeat_kind")).agg(
        count("*").alias("n_keys"),
        F.sum("n").alias("n_rows"),
        F.min(key).alias("example"),
    )


def profile_ratings(
    ratings: DataFrame, user_col: str, film_col: str, known_films: DataFrame
) -> DataFrame:
    """Profile a raw ratings table in one row: row, user and film counts, rating range, and orphaned ratings.

    Films and users are aggregated separately, which is far cheaper than two distinct counts in one pass.
    """
    per_film = ratings.groupBy(film_col).agg(
        count("*").alias("n"),
        count("rating").alias("n_rated"),
        sum_tenths("rating").alias("tenths"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    film_stats = per_film.join(
        known_films.select(film_col, lit(True).alias("known")), film_col, "left"
    )
    totals = film_stats.agg(
        sum_or_zero("n").alias("n_rows"),
        count(film_col).alias("n_films"),
        sum_or_zero(col("n") - col("n_rated")).alias("n_null_ratings"),
        F.min("lowest").cast("double").alias("min_rating"),
        F.max("highest").cast("double").alias("max_rating"),
        rounded_mean(F.sum("tenths"), F.sum("n_rated"), 3).alias("mean_rating"),
        sum_or_zero(when(col("known").isNull(), col("n"))).alias("n_orphans"),
    )
    n_users = ratings.agg(count_distinct(user_col)).scalar()
    return totals.select("n_rows", n_users.alias("n_users"), *totals.columns[1:])


def volume_histogram(film_totals: DataFrame) -> DataFrame:
    """Count films and ratings per rating-volume band from per-film totals."""
    by_band = film_totals.groupBy(volume_band("n_ratings").alias("volume_band"))
    return by_band.agg(
        count("*").alias("n_films"), F.sum("n_ratings").alias("n_ratings")
    )


def compute_rating_volume(films: DataFrame, slug_totals: DataFrame) -> DataFrame:
    """Return every film in the dump with the count and mean of its non-null ratings. Unrated films get a count of 0."""
    joined = films.join(
        slug_totals.withColumnRenamed("slug", "film_id"), "film_id", "left"
    )
    return joined.select(
        "film_id",
        "film_name",
        "release_year",
        coalesce("n_rated", lit(0)).alias("n_ratings"),
        rounded_mean("rating_tenths", "n_rated", 3).alias("mean_rating"),
    )


def summarize_recent_film_years(volumes: DataFrame, min_year: int = 2021) -> DataFrame:
    """Count films and ratings per recent release year, to show where a dump ends and placeholder entries begin."""
    by_year = volumes.filter(col("release_year") >= min_year).groupBy("release_year")
    return by_year.agg(
        count("*").alias("n_films"), F.sum("n_ratings").alias("n_ratings")
    )


def profile_film_list(films: DataFrame) -> DataFrame:
    """Profile the film list in one row: release years, and whether the literal slug ``null`` was preserved."""
    return films.agg(
        count("*").alias("n_films"),
        count_if(col("film_id") == "null").alias("n_named_null"),
        count_if(col("release_year").isNull()).alias("n_no_year"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def profile_revenue(entries: DataFrame) -> DataFrame:
    """Profile the box office feed in one row: date range, distinct entries and titles, and total revenue."""
    return entries.agg(
        F.min("show_date").alias("first_date"),
        F.max("show_date").alias("last_date"),
        count_distinct("entry_id").alias("n_ids"),
        count_distinct("title").alias("n_titles"),
        F.sum(col("revenue").cast("decimal(28,0)"))
        .cast("double")
        .alias("total_revenue"),
    )


def resolve_link_title_types(links: DataFrame, basics: DataFrame) -> DataFrame:
    """Add the linked ``title_type`` to every crosswalk row, or null if the link has no matching title."""
    return skew_aware_join(
        add_title_ids(links),
        basics.select("title_id", "title_type"),
        "title_id",
        "left",
    )


def compute_value_distributions(
    basics: DataFrame, links: DataFrame, stars: DataFrame, panel: DataFrame
) -> DataFrame:
    """Build frequency tables of title types, linked title types, star ratings and the panel's rating years."""

    def count_values(df: DataFrame, value: Column) -> DataFrame:
        counts = df.groupBy(value.alias("value")).agg(count("*").alias("n_rows"))
        return counts.withColumn(
            "value", coalesce(col("value").cast("string"), lit(MISSING))
        )

    distributions = {
        "title_type": count_values(basics, col("title_type")),
        "linked_type": count_values(
            resolve_link_title_types(links, basics), col("title_type")
        ),
        "letterboxd_rating": count_values(stars, col("rating")),
        "ml1_year": count_values(panel, utc_year("ts")),
    }
    return with_share(
        union_with_label("subject", distributions), "n_rows", "pct", within=["subject"]
    )
