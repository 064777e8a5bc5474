"""Age and gender effects in the rater panel, measured within each film.

The raw ratings are aggregated once, by ``demographic_fact``. All but the per-rater measures use its exact totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from reelgap.functions.bands import age_band
from reelgap.functions.numeric import (
    Z_SCORE_95,
    exact_mean,
    percent,
    round_half_away,
    rounded_mean,
    sum_or_zero,
)
from reelgap.functions.text import genre_entries
from reelgap.operators.facts import merge_totals, aggregate_rating_totals
from reelgap.operators.reshape import (
    filter_complete_groups,
    join_null_safe,
    row_count,
    with_share,
)
from reelgap.operators.skew import HotKeys, skew_aware_join, exceptions
from reelgap.settings import DEFAULT_SETTINGS, PANEL, Platform

DEMOGRAPHIC_KEY = ("title_id", "age_code", "user_gender")
DEMOGRAPHIC_COLUMNS = (
    *DEMOGRAPHIC_KEY,
    "age_band",
    "n_ratings",
    "mean_rating",
    "collected_on",
    "measure_kind",
)


def _join_rater_demographics(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return skew_aware_join(
        ratings,
        users.select("user_id", "age_code", col("gender").alias("user_gender")),
        "user_id",
    )


def select_panel_ratings(
    ratings: DataFrame, users: DataFrame, movie_titles: DataFrame
) -> DataFrame:
    """Return the raw ratings of frame titles by known panel members, with the rater's age code and gender."""
    return HotKeys(ratings, "movie_id").join(
        _join_rater_demographics(ratings, users), movie_titles
    )


def count_panel_ratings(
    ratings: DataFrame, users: DataFrame, movie_titles: DataFrame
) -> DataFrame:
    """Count each frame title's ``select_panel_ratings`` rows as ``n_ratings``, without shuffling the ratings.

    A rating counts once per matching row in ``users``. Nearly all raters match exactly one row, so only the
    missing and duplicated ones are looked up.
    """
    panel_ids = users.filter(col("user_id").isNotNull()).select(
        "user_id", lit(True).alias("is_entry")
    )
    all_ids = ratings.select("user_id", lit(False).alias("is_entry")).unionByName(
        panel_ids
    )
    user_counts = all_ids.groupBy("user_id").agg(
        count_if("is_entry").alias("times"), F.min("is_entry").alias("silent")
    )
    weight_overrides = exceptions(
        user_counts.filter(~col("silent") & (col("times") != 1)).drop("silent")
    )
    if weight_overrides is None:
        weighted = _join_rater_demographics(ratings, users).withColumn("times", lit(1))
    else:
        weighted = join_null_safe(
            ratings, weight_overrides, ["user_id"], "left"
        ).fillna(1, ["times"])
    totals = (
        weighted.filter(col("times") > 0)
        .groupBy("movie_id")
        .agg(F.sum("times").alias("n_ratings"))
    )
    return totals.join(movie_titles, "movie_id").select("title_id", "n_ratings")


def demographic_fact(
    ratings: DataFrame,
    users: DataFrame,
    movie_titles: DataFrame,
    panel: Platform = PANEL,
) -> DataFrame:
    """Compute rating totals and the mean per frame title, age code and gender. Nulls form groups of their own."""
    # Partial aggregation saves little once the ratings are partitioned by user, as few rows in a task share a cell.
    # Including movie_id in the grouping key reuses the partitioning of the movie join instead.
    totals = aggregate_rating_totals(
        select_panel_ratings(ratings, users, movie_titles), "movie_id", *DEMOGRAPHIC_KEY
    )
    return build_demographic_rows(totals, panel)


def build_demographic_rows(totals: DataFrame, panel: Platform = PANEL) -> DataFrame:
    """Build demographic fact rows from totals, adding age band, mean, and the panel's collection date and measure kind."""
    enriched = totals.withColumns(
        {
            "age_band": age_band(),
            "mean_rating": exact_mean("rating_tenths", "n_rated"),
            "collected_on": lit(panel.collected_on.isoformat()).cast("date"),
            "measure_kind": lit(panel.measure_kind),
        }
    )
    return enriched.select(*DEMOGRAPHIC_COLUMNS, "n_rated", "rating_tenths")


def compute_demographic_coverage(fact: DataFrame, frame: DataFrame) -> DataFrame:
    """Return a single-row summary of how much of the frame the panel has rated."""
    totals = fact.agg(
        count("*").alias("n_cells"),
        sum_or_zero("n_ratings").alias("n_ratings"),
        count_distinct("title_id").alias("n_titles"),
    )
    return totals.withColumn("pct_frame", percent("n_titles", row_count(frame)))


def _compute_title_means(fact: DataFrame, per_cell: bool = False) -> DataFrame:
    """Compute ``title_mean`` over all of a title's raters: one row per title, or added to each fact row if ``per_cell``."""
    if per_cell:
        # Window partitions stay small: a title has one row per age code and gender, whatever its rating count.
        title_window = Window.partitionBy("title_id")
        mean = exact_mean(
            F.sum("rating_tenths").over(title_window),
            F.sum("n_rated").over(title_window),
        )
        return fact.filter(col("title_id").isNotNull()).withColumn("title_mean", mean)
    return merge_totals(fact, "title_id").select(
        "title_id", exact_mean("rating_tenths", "n_rated").alias("title_mean")
    )


def center_ratings(panel_ratings: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the title's mean over all raters, and the deviation from it, to each panel rating for rating-level analyses."""
    joined = skew_aware_join(panel_ratings, _compute_title_means(fact), "title_id")
    deviation = (col("rating") - col("title_mean")).alias("deviation")
    return joined.select(
        "title_id",
        "user_id",
        "age_code",
        "user_gender",
        "rating",
        "title_mean",
        deviation,
    )


def compute_rater_gender_effect(centered: DataFrame, min_raters: int = 30) -> DataFrame:
    """Estimate per age band how much higher women rate the same films than men do, with the 95% CI half-width.

    Deviations are first averaged per rater (``lean``), so every rater has equal weight and the confidence
    interval reflects the number of raters rather than the number of ratings.
    """
    by_rater = centered.filter(col("user_gender").isin("F", "M")).groupBy(
        "user_id", "age_code", "user_gender"
    )
    rater_biases = by_rater.agg(avg("deviation").alias("lean"))
    women, men = (when(col("user_gender") == gender, col("lean")) for gender in "FM")
    variance = try_divide(var_samp(women), count(women)) + try_divide(
        var_samp(men), count(men)
    )
    return rater_biases.groupBy("age_code", age_band().alias("age_band")).agg(
        count(women).alias("n_women"),
        count(men).alias("n_men"),
        (least(count(women), count(men)) < min_raters).alias("small_sample"),
        (avg(women) - avg(men)).alias("difference"),
        (Z_SCORE_95 * sqrt(variance)).alias("ci95"),
    )


def age_band_deviation(fact: DataFrame) -> DataFrame:
    """Compute each age band's mean rating of a title and its deviation from the title's overall mean."""
    band_totals = _compute_title_means(
        merge_totals(fact, "title_id", "age_code"), per_cell=True
    )
    mean = exact_mean("rating_tenths", "n_rated")
    return band_totals.select(
        "title_id",
        "age_code",
        age_band().alias("age_band"),
        "n_ratings",
        mean.alias("mean_rating"),
        "title_mean",
        (mean - col("title_mean")).alias("deviation"),
    )


def age_gradient(fact: DataFrame) -> DataFrame:
    """Compute the raw mean and the mean within-title deviation per age band, weighting each rating equally.

    A raw mean that rises with age while the deviation stays flat means that the bands rate
    different films, not that they rate the same films differently.
    """
    deviation_sum = col("rating_tenths") / 10 - col("n_rated") * col("title_mean")

    def mean_deviation(condition: Column) -> Column:
        return round_half_away(
            try_divide(
                F.sum(when(condition, deviation_sum)),
                F.sum(when(condition, col("n_rated"))),
            ),
            3,
        )

    by_band = _compute_title_means(fact, per_cell=True).groupBy("age_code", "age_band")
    return by_band.agg(
        F.sum("n_ratings").alias("n_ratings"),
        count_distinct("title_id").alias("n_titles"),
        rounded_mean(F.sum("rating_tenths"), F.sum("n_rated"), 3).alias("mean_rating"),
        mean_deviation(lit(True)).alias("mean_deviation"),
        mean_deviation(col("user_gender") == "F").alias("deviation_f"),
        mean_deviation(col("user_gender") == "M").alias("deviation_m"),
    )


def compute_age_deviation_by_genre(
    band_deviations: DataFrame,
    titles: DataFrame,
    min_titles: int = DEFAULT_SETTINGS.min_genre_titles,
    min_ratings: int = 10,
    first_genre_only: bool = False,
) -> DataFrame:
    """Compute the mean deviation per genre and age band, for genres with enough titles in every band.

    Each title has equal weight and counts under all its genres, or only the first one listed if ``first_genre_only``.
    """
    genres = (
        F.slice(genre_entries("genres"), 1, 1)
        if first_genre_only
        else genre_entries("genres")
    )
    joined = band_deviations.filter(col("n_ratings") >= min_ratings).join(
        titles.select("title_id", "genres"), "title_id"
    )
    grouped = joined.withColumn("genre", explode(genres)).groupBy(
        "genre", "age_code", "age_band"
    )
    cells = grouped.agg(
        count_distinct("title_id").alias("n_titles"),
        F.sum("n_ratings").alias("n_ratings"),
        avg("deviation").alias("mean_deviation"),
    )
    return filter_complete_groups(cells, "genre", min_titles)


def profile_demographics(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize users, women and ratings per age band for the whole panel, including users with no ratings."""
    user_totals = users.join(
        aggregate_rating_totals(ratings, "user_id"), "user_id", "left"
    )
    band_stats = user_totals.groupBy("age_code").agg(
        count("*").alias("n_users"),
        count_if(col("gender") == "F").alias("n_women"),
        sum_or_zero("n_ratings").alias("n_ratings"),
        rounded_mean(F.sum("rating_tenths"), F.sum("n_rated"), 3).alias("mean_rating"),
    )
    profile = with_share(band_stats, "n_users", "pct_users").withColumn(
        "age_band", age_band()
    )
    return profile.select(
        "age_code",
        "age_band",
        "n_users",
        "pct_users",
        "n_women",
        "n_ratings",
        "mean_rating",
    )
