"""Model inputs, per-title outputs and evaluation reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelgap.models import clustering, components, gap_models
from reelgap.operators import divergence, sketches
from reelgap.plans import analysis, bronze, gold, silver
from reelgap.plans.study import Study, table, view
from reelgap.sources.lake import GOLD, REPORTS

COMPONENT_SCORES = "component_scores"


@view()
def letterboxd_raters(study: Study) -> DataFrame:
    ratings, titles, slugs = study.get(
        bronze.letterboxd_ratings, silver.title_frame, silver.best_slug
    )
    film_titles = titles.join(slugs, "title_id").withColumnRenamed("slug", "film_id")
    rater_sketches = sketches.build_rater_sketches(
        ratings, "user_name", "film_id", film_titles
    )
    return rater_sketches.withColumn("platform", lit(study.settings.letterboxd.name))


@view()
def ml32_raters(study: Study) -> DataFrame:
    ratings, titles, links = study.get(
        bronze.ml32_ratings, silver.title_frame, silver.primary_links
    )
    rater_sketches = sketches.build_rater_sketches(
        ratings, "user_id", "movie_id", titles.join(links, "title_id")
    )
    return rater_sketches.withColumn("platform", lit(study.settings.ml32.name))


def _get_z_columns(study: Study) -> list[str]:
    return [f"z_{platform}" for platform in study.settings.platform_names]


@view(reused=True)
def z_vectors(study: Study) -> DataFrame:
    return divergence.build_z_vectors(
        study[gold.z_scores], study.settings.platform_names
    )


@table(REPORTS)
def platform_components(study: Study) -> DataFrame:
    """Fit PCA and return the component summary. As a side effect, write per-title scores to the gold layer."""
    pca_model = components.fit_pca(study[z_vectors], study.settings.platform_names)
    study.lake.table(GOLD, COMPONENT_SCORES).replace(
        pca_model.scores(study[z_vectors]), inputs=study.inputs
    )
    return pca_model.summary(study.spark)


@table(GOLD)
def title_clusters(study: Study) -> DataFrame:
    return clustering.cluster_titles(study[z_vectors], _get_z_columns(study))


@table(REPORTS)
def cluster_centres(study: Study) -> DataFrame:
    return clustering.cluster_centres(study[title_clusters], _get_z_columns(study))


@view(reused=True)
def gap_examples(study: Study) -> DataFrame:
    study.sharing(silver.slug_totals, silver.title_metadata)
    return gap_models.build_gap_examples(
        *study.get(analysis.headline_gaps, silver.titles, silver.title_metadata)
    )


@table(GOLD)
def predicted_gaps(study: Study) -> DataFrame:
    return gap_models.predict_gap(study[gap_examples])


@table(REPORTS)
def regression_error(study: Study) -> DataFrame:
    return gap_models.evaluate_regression(study.keep(predicted_gaps))


@table(GOLD)
def predicted_signs(study: Study) -> DataFrame:
    return gap_models.predict_gap_sign(study[gap_examples])


@table(REPORTS)
def classifier_quality(study: Study) -> DataFrame:
    return gap_models.evaluate_classifier(study.keep(predicted_signs))


MODEL_TABLES = (
    platform_components,
    title_clusters,
    cluster_centres,
    predicted_gaps,
    regression_error,
    predicted_signs,
    classifier_quality,
)
