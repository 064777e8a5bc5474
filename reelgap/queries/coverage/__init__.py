"""Coverage queries for the sampling frame: Letterboxd ratings, production countries and age certifications."""

from pyspark.sql import DataFrame, SparkSession

from reelgap.plans import gold, reports, silver
from reelgap.plans.study import create_ad_hoc_study


def coverage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the coverage funnel stages each frame title reaches, from having a slug to having 100 Letterboxd ratings."""
    return create_ad_hoc_study(spark, data_dir)[gold.coverage_flags]


def coverage_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate coverage by decade and vote band, and by decade and quartile, to separate era from popularity."""
    return create_ad_hoc_study(spark, data_dir)[gold.coverage_crosstab]


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the share of titles with at least 100 Letterboxd ratings, with decades as rows and quartiles as columns."""
    return create_ad_hoc_study(spark, data_dir)[reports.coverage_matrix]


def most_voted_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the coverage of each decade's 200 most-voted titles with that decade's overall coverage."""
    return create_ad_hoc_study(spark, data_dir)[gold.most_voted_coverage]


def top_uncovered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most-voted titles without a slug and the 15 whose slug is missing from the dump."""
    return create_ad_hoc_study(spark, data_dir)[reports.top_uncovered_titles]


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validated title and production country."""
    return create_ad_hoc_study(spark, data_dir)[silver.title_countries]


def countries_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated titles by number of production countries, including zero."""
    return create_ad_hoc_study(spark, data_dir)[reports.countries_per_title]


def country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frame titles with one, multiple or no production countries, and those involving the US."""
    return create_ad_hoc_study(spark, data_dir)[reports.country_mix]


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 production countries by number of frame titles."""
    return create_ad_hoc_study(spark, data_dir)[gold.top_countries]


def country_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with enough single-country films to form a stratum, and the co-production share of the rest."""
    return create_ad_hoc_study(spark, data_dir)[reports.country_strata]


def certification_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frame titles per Brazilian age certification."""
    return create_ad_hoc_study(spark, data_dir)[gold.certification_distribution]


def rejected_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per Brazilian certification value that could not be parsed as an age rating."""
    return create_ad_hoc_study(spark, data_dir)[reports.rejected_certifications]
