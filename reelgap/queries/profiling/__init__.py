"""Data profiling queries for the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from reelgap.plans import profile
from reelgap.plans.study import create_ad_hoc_study


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calibration reports and return the movie count at each candidate vote threshold."""
    return profile.profile_sources(create_ad_hoc_study(spark, data_dir))[
        profile.vote_calibration
    ]


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each profiled source."""
    return create_ad_hoc_study(spark, data_dir)[profile.source_row_counts]


def audit_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, orphaned IDs and implausible values in the raw sources using twelve data quality rules."""
    return create_ad_hoc_study(spark, data_dir)[profile.source_audit]


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality and format of each join key, to show where a join would drop rows or fan out."""
    return create_ad_hoc_study(spark, data_dir)[profile.key_profile]


def duplicate_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys in the ID export by which attributes differ, with an example of each class."""
    return create_ad_hoc_study(spark, data_dir)[profile.duplicate_taxonomy]


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables for title types, crosswalk targets, star ratings and rating years."""
    return create_ad_hoc_study(spark, data_dir)[profile.value_distributions]


def decade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's movie count at each candidate vote threshold, with the typical rating and vote count."""
    return create_ad_hoc_study(spark, data_dir)[profile.decade_profile]


def adult_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adult share of high-vote movies above and below the vote threshold, to show if a filter is needed."""
    return create_ad_hoc_study(spark, data_dir)[profile.adult_share]


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, rater, film and orphan counts and the value range of each raw ratings source."""
    return create_ad_hoc_study(spark, data_dir)[profile.rating_profile]


def rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating of every film in the Letterboxd dump."""
    return create_ad_hoc_study(spark, data_dir)[profile.film_volumes]


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of Letterboxd rating counts, showing how many films have enough for a reliable mean."""
    return create_ad_hoc_study(spark, data_dir)[profile.volume_histogram]


def film_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count and release years of the Letterboxd film list."""
    return create_ad_hoc_study(spark, data_dir)[profile.film_list_profile]


def recent_film_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and ratings per release year from 2021 onward, to find the last year the dump actually covers."""
    return create_ad_hoc_study(spark, data_dir)[profile.recent_film_years]


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rater panel to show whether each age band has enough raters and ratings."""
    return create_ad_hoc_study(spark, data_dir)[profile.demographic_profile]


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that get a catalog ID from the crosswalk and those that would need a search."""
    return create_ad_hoc_study(spark, data_dir)[profile.crosswalk_coverage]


def title_year_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lower bound on the overlap between IMDb and Letterboxd by matching on title and year only."""
    return create_ad_hoc_study(spark, data_dir)[profile.title_year_overlap]


def edition_id_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each old movie ID identifies the same film in the new edition and maps to a high-vote movie."""
    study = create_ad_hoc_study(spark, data_dir).sharing(profile.edition_id_stability)
    return study.store(profile.edition_summary)[profile.edition_id_stability]


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count old movie IDs per status, and how many remain after each join on the path to a high-vote movie."""
    return create_ad_hoc_study(spark, data_dir)[profile.edition_summary]


def top_alias_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 regions by number of high-vote movies with an alias in that region."""
    return create_ad_hoc_study(spark, data_dir)[profile.top_alias_regions]


def alias_origin_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each movie's origin from the regions that use its original title; also write reports evaluating this."""
    summaries = (
        profile.origin_proxy_labels,
        profile.region_multiplicity,
        profile.original_alias_fill,
    )
    return create_ad_hoc_study(spark, data_dir).store(
        profile.alias_origin_proxy, *summaries
    )[profile.alias_origin_proxy]


def origin_proxy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent origin labels inferred from aliases."""
    return create_ad_hoc_study(spark, data_dir)[profile.origin_proxy_labels]


def region_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of alias regions per high-vote movie and how often they include the US."""
    return create_ad_hoc_study(spark, data_dir)[profile.region_multiplicity]


def original_alias_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the original-title aliases that have a region or language populated."""
    return create_ad_hoc_study(spark, data_dir)[profile.original_alias_fill]
