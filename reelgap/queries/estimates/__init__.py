"""Queries that return estimates, based on sketches, resampling and fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgap.functions.bands import is_top_vote_quartile
from reelgap.models import bootstrap, rater_effects
from reelgap.operators import divergence, sketches
from reelgap.operators.reshape import union_with_label
from reelgap.plans import analysis, bronze, modelling, silver
from reelgap.plans.study import create_ad_hoc_study
from reelgap.sources.scratch import materialize


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's percent rank per platform to within 0.01, using a sketch instead of an exact ranking."""
    fact_df = create_ad_hoc_study(spark, data_dir)[silver.ratings_fact]
    return sketches.approx_rating_percentiles(
        divergence.filter_reliable_ratings(fact_df)
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per decade and popularity quartile."""
    study = create_ad_hoc_study(spark, data_dir).sharing(silver.title_frame)
    letterboxd_df, ml32_df = study.get(
        modelling.letterboxd_raters, modelling.ml32_raters
    )
    return sketches.approx_distinct_raters(letterboxd_df.unionByName(ml32_df))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of votes per film over each platform's full dataset, as a cheap guide to vote thresholds."""
    study = create_ad_hoc_study(spark, data_dir)
    volumes = {
        study.settings.imdb.name: study[bronze.imdb_ratings].select(
            col("num_votes").cast("bigint").alias("count")
        ),
        study.settings.letterboxd.name: study[bronze.letterboxd_ratings]
        .groupBy("film_id")
        .count()
        .select("count"),
        study.settings.ml32.name: study[bronze.ml32_ratings]
        .groupBy("movie_id")
        .count()
        .select("count"),
    }
    return sketches.approx_volume_quantiles(
        union_with_label("platform", volumes).withColumnRenamed("count", "volume")
    )


def bootstrap_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the gap among canon titles, by decade and US involvement."""
    gaps_df, titles_df = (
        create_ad_hoc_study(spark, data_dir)
        .sharing(silver.slug_totals)
        .get(analysis.headline_gaps, silver.titles)
    )
    canon_df = gaps_df.filter(is_top_vote_quartile()).join(
        titles_df.select("title_id", "has_us"), "title_id"
    )
    return bootstrap.bootstrap_gap_intervals(
        materialize(canon_df, "canon"), ["decade", "has_us"]
    )


def rater_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's Letterboxd rating, adjusted for rater bias."""
    return rater_effects.rater_adjusted_ratings(
        create_ad_hoc_study(spark, data_dir)[bronze.letterboxd_ratings]
    )


def platform_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the four platforms' z-scores, and store each title's component scores."""
    return create_ad_hoc_study(spark, data_dir)[modelling.platform_components]


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films into four clusters by their ratings across platforms, and report each cluster's centroid and size."""
    return create_ad_hoc_study(spark, data_dir).store(modelling.cluster_centres)[
        modelling.title_clusters
    ]


def gap_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's gap from its features, and report the holdout error against a naive baseline."""
    study = create_ad_hoc_study(spark, data_dir).store(
        modelling.predicted_gaps, modelling.regression_error
    )
    return study[modelling.predicted_gaps]


def gap_sign_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's probability of a positive Letterboxd-IMDb gap, and report holdout accuracy and ROC AUC."""
    study = create_ad_hoc_study(spark, data_dir).store(
        modelling.predicted_signs, modelling.classifier_quality
    )
    return study[modelling.predicted_signs]
