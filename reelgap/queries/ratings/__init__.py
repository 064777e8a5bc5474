"""Rating queries by platform, year and age band."""

from pyspark.sql import DataFrame, SparkSession

from reelgap.operators import demographics, divergence
from reelgap.operators.drift import PANEL_COLUMNS
from reelgap.plans import analysis, bronze, gold, reports, silver
from reelgap.plans.study import create_ad_hoc_study


def _load_reliable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return divergence.filter_reliable_ratings(
        create_ad_hoc_study(spark, data_dir)[silver.ratings_fact]
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's z-score and percent rank within each platform, making the rating scales comparable."""
    return create_ad_hoc_study(spark, data_dir)[gold.normalized_ratings]


def normalization_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored normalized ratings with an independent recomputation: missing, extra and mismatched rows."""
    return create_ad_hoc_study(spark, data_dir).store(gold.normalized_ratings)[
        analysis.normalization_error
    ]


def average_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's percentile within each platform using the analysts' method: ties get their average rank."""
    return divergence.with_average_rank_pct(_load_reliable_ratings(spark, data_dir))


def compare_percentile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the analysts' average-rank percentile with the stored percent rank for each platform."""
    return divergence.compare_percentile_methods(
        _load_reliable_ratings(spark, data_dir)
    )


def platform_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ratings for every pair of platforms on which it has enough votes."""
    return create_ad_hoc_study(spark, data_dir)[gold.platform_pairs]


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each platform's frame coverage, rating spread and typical vote count."""
    return create_ad_hoc_study(spark, data_dir)[analysis.platform_summary]


def title_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's votes per platform and Letterboxd votes per 1,000 on IMDb; also write platforms per title."""
    return create_ad_hoc_study(spark, data_dir).store(analysis.platforms_per_title)[
        analysis.title_visibility
    ]


def platforms_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles rated on one, two, three and four platforms."""
    return create_ad_hoc_study(spark, data_dir)[analysis.platforms_per_title]


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate timestamped ratings to a count and mean per movie and year."""
    return create_ad_hoc_study(spark, data_dir)[bronze.ratings_by_year].select(
        *PANEL_COLUMNS
    )


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each title's yearly ratings from its overall mean; also write the yearly volume."""
    return create_ad_hoc_study(spark, data_dir).store(
        gold.rating_drift, reports.yearly_volume
    )[gold.rating_drift]


def yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frame titles rated in each year, and those with at least 30 and at least 100 ratings."""
    return create_ad_hoc_study(spark, data_dir)[reports.yearly_volume]


def demographic_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's rating count and mean per frame title, age band and gender."""
    return create_ad_hoc_study(spark, data_dir)[silver.demographic_fact].select(
        *demographics.DEMOGRAPHIC_COLUMNS
    )


def demographic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frame titles covered by the rater panel, and their ratings."""
    return create_ad_hoc_study(spark, data_dir)[reports.demographic_reach]


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel rating with the rater's age and gender and its deviation from the title mean."""
    return demographics.center_ratings(
        *create_ad_hoc_study(spark, data_dir).get(
            silver.panel_ratings, silver.demographic_fact
        )
    )


def age_band_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age band's deviation from a title's mean rating across all raters."""
    return create_ad_hoc_study(spark, data_dir)[gold.age_band_deviation]


def age_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each age band's raw mean and within-film deviation, to separate rater leniency from selection bias."""
    return create_ad_hoc_study(spark, data_dir)[gold.age_gradient]


def rater_gender_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-film gender difference in ratings per age band, with its uncertainty given few raters."""
    return demographics.compute_rater_gender_effect(center_ratings(spark, data_dir))
