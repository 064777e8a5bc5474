"""Analysis queries. A positive gap means that a film rates relatively higher on Letterboxd than on IMDb."""

from pyspark.sql import DataFrame, SparkSession

from reelgap.operators import demographics, visibility
from reelgap.plans import analysis, gold, silver
from reelgap.plans.study import create_ad_hoc_study
from reelgap.settings import DEFAULT_SETTINGS, Settings


def gap_by_cell(
    spark: SparkSession,
    data_dir: str,
    min_titles: int = DEFAULT_SETTINGS.min_cell_titles,
) -> DataFrame:
    """Compare the gap across decades among films of similar popularity. This is the study's primary analysis."""
    return create_ad_hoc_study(spark, data_dir, Settings(min_cell_titles=min_titles))[
        analysis.gap_by_cell
    ]


def controlled_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's gap and its residual after controlling for decade and popularity."""
    return create_ad_hoc_study(spark, data_dir)[analysis.controlled_gaps].drop(
        "runtime", "genres"
    )


def canon_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's raw and normalized mean rating per decade, over that decade's top vote quartile."""
    return create_ad_hoc_study(spark, data_dir)[analysis.canon_series]


def pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rating agreement between each pair of platforms."""
    return create_ad_hoc_study(spark, data_dir)[analysis.pair_agreement]


def pair_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform pair's gap dispersion by decade, for canon titles and for all titles."""
    return create_ad_hoc_study(spark, data_dir)[analysis.pair_dispersion]


def disagreement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a cube of each platform pair's gap by decade, origin and genre, for use in dashboards."""
    study = create_ad_hoc_study(spark, data_dir).sharing(
        silver.slug_totals, silver.title_metadata
    )
    return study.store(gold.disagreement_cube)[gold.disagreement_cube]


def origin_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of country of origin on the controlled gap, with a 95% confidence interval."""
    return create_ad_hoc_study(spark, data_dir).sharing(silver.slug_totals)[
        analysis.origin_effect
    ]


def runtime_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of film runtime on the raw and controlled gaps."""
    return create_ad_hoc_study(spark, data_dir)[analysis.runtime_effect]


def runtime_effect_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of film runtime within each genre."""
    return create_ad_hoc_study(spark, data_dir)[analysis.runtime_effect_by_genre]


def certification_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of age certification on the controlled gap."""
    return create_ad_hoc_study(spark, data_dir).sharing(silver.slug_totals)[
        analysis.certification_effect
    ]


def visibility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Letterboxd rating volume relative to IMDb votes, by decade-popularity cell and by origin."""
    return create_ad_hoc_study(spark, data_dir).sharing(silver.slug_totals)[
        analysis.visibility_profile
    ]


def visibility_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between Letterboxd and IMDb vote counts per decade."""
    study = create_ad_hoc_study(spark, data_dir)
    votes_df, titles_df = study.get(analysis.headline_visibility, silver.population)
    return visibility.compute_visibility_correlation(
        votes_df, titles_df, *analysis.get_primary_platform_pair(study)
    )


def drift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating drift by years since release, for canon and non-canon titles."""
    return create_ad_hoc_study(spark, data_dir)[analysis.drift_curve]


def balanced_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating drift over the first ten years after release, using only films observed in all ten."""
    return create_ad_hoc_study(spark, data_dir)[analysis.balanced_drift]


def age_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ratings of the same film vary with rater age, per genre."""
    return create_ad_hoc_study(spark, data_dir)[analysis.age_by_genre]


def age_by_first_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a robustness check of ``age_by_genre`` with only each film's first genre and no minimum ratings per band."""
    study = create_ad_hoc_study(spark, data_dir)
    band_deviation_df, titles_df = study.get(gold.age_band_deviation, silver.population)
    return demographics.compute_age_deviation_by_genre(
        band_deviation_df,
        titles_df,
        study.settings.min_cell_titles,
        min_ratings=1,
        first_genre_only=True,
    )
