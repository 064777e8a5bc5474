"""Derive production countries and age classes from the validated catalogue records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from reelgap.functions.bands import origin_stratum
from reelgap.functions.numeric import any_true, percent
from reelgap.functions.payload import is_cinema_release
from reelgap.operators.ranking import get_top_k
from reelgap.operators.reshape import (
    explode_by_grain,
    count_by_condition,
    row_count,
    with_percentages,
    with_share,
)
from reelgap.settings import DEFAULT_SETTINGS

US = "US"
COUNTRY_COLUMNS = ("n_countries", "sole_country", "has_us", "origin")


def explode_countries(metadata: DataFrame) -> DataFrame:
    """Return one row per title and production country."""
    return metadata.select("title_id", explode("countries").alias("country"))


def count_countries_per_title(title_countries: DataFrame) -> DataFrame:
    """Return the country count, sole country (if exactly one) and US flag for each title that has a country."""
    return title_countries.groupBy("title_id").agg(
        count("*").alias("n_countries"),
        when(count("*") == 1, F.min("country")).alias("sole_country"),
        any_true(col("country") == US).alias("has_us"),
    )


def attach_countries(titles: DataFrame, title_countries: DataFrame) -> DataFrame:
    """Add or replace the country columns of the title dimension.

    The catalogue lists countries in arbitrary order, so none is treated as the primary country.
    """
    enriched = titles.drop(*COUNTRY_COLUMNS).join(
        count_countries_per_title(title_countries), "title_id", "left"
    )
    return enriched.fillna({"n_countries": 0, "has_us": False}).withColumn(
        "origin", origin_stratum()
    )


def summarize_country_mix(titles: DataFrame) -> DataFrame:
    """Return one row counting the frame's single-country titles, co-productions and titles without a country."""
    n_countries = col("n_countries")
    conditions = {
        "n_sole": n_countries == 1,
        "n_coproductions": n_countries > 1,
        "n_without_country": n_countries == 0,
    }
    return count_by_condition(
        titles, {**conditions, "n_with_us": col("has_us")}, total="n_titles"
    )


def _aggregate_country_totals(metadata: DataFrame) -> DataFrame:
    exploded = metadata.select(
        (array_size("countries") == 1).alias("alone"),
        array_contains("countries", US).alias("has_us"),
        "countries",
    ).withColumn("country", explode("countries"))
    is_sole = col("alone")
    has_us_partner = col("has_us") & (col("country") != US)
    conditions = {
        "n_sole": is_sole,
        "n_with_us": has_us_partner,
        "n_without_us": ~is_sole & ~has_us_partner,
    }
    return count_by_condition(exploded, conditions, ["country"], "n_titles")


def get_top_countries(metadata: DataFrame, frame: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` countries by title count. A co-production counts towards each of its countries."""
    top_countries = get_top_k(
        _aggregate_country_totals(metadata), [desc("n_titles"), asc("country")], k
    )
    return top_countries.select(
        "country",
        "n_titles",
        "n_sole",
        percent("n_titles", row_count(frame)).alias("pct_frame"),
    )


def compute_country_strata(
    metadata: DataFrame, min_sole_titles: int = DEFAULT_SETTINGS.min_cell_titles
) -> DataFrame:
    """Return the countries with enough single-country titles, counting their co-productions with and without the US."""
    return with_percentages(
        _aggregate_country_totals(metadata).filter(col("n_sole") >= min_sole_titles),
        "n_titles",
        ["sole"],
    )


def metadata_coverage(frame: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count the frame titles that have a validated record, a country and an age class, overall and per decade."""
    enriched = frame.select("title_id", "decade").join(metadata, "title_id", "left")
    has_cert_br, has_class_br, has_cert_us = (
        col(name).isNotNull() for name in ("cert_br", "class_br", "cert_us")
    )
    conditions = {
        "n_validated": col("tmdb_id").isNotNull(),
        "n_country": array_size("countries") > 0,
        "n_one_country": array_size("countries") == 1,
        "n_cert_br": has_cert_br,
        "n_class_br": has_class_br,
        "n_class_cinema": has_class_br & is_cinema_release("cert_br_type"),
        "n_cert_us": has_cert_us,
        "n_only_us": has_cert_us & ~has_cert_br,
    }
    by_grain = explode_by_grain(
        enriched, {"total": lit("all"), "decade": col("decade")}
    )
    counts = count_by_condition(by_grain, conditions, ["bucket"], "n_titles")
    return with_percentages(
        counts, "n_titles", ["validated", "country", "class_br", "cert_us"]
    )


def compute_certification_distribution(metadata: DataFrame) -> DataFrame:
    """Count titles per Brazilian age class, including how many take their class from a cinema release."""
    classified = metadata.filter(col("class_br").isNotNull())
    with_min_age = classified.withColumn(
        "min_age", coalesce(col("class_br").try_cast("int"), lit(0))
    )
    counts = count_by_condition(
        with_min_age,
        {"n_cinema": is_cinema_release("cert_br_type")},
        ["class_br", "min_age"],
        "n_titles",
    )
    return with_share(counts, "n_titles", "pct_classified")


def count_rejected_certifications(metadata: DataFrame) -> DataFrame:
    """Count titles for each Brazilian certification that does not map to an age class."""
    rejected = metadata.filter(col("cert_br").isNotNull() & col("class_br").isNull())
    return rejected.groupBy("cert_br").agg(count("*").alias("n_titles"))
