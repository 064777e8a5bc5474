"""Gold layer: normalised measures and analysis-ready aggregates."""

from pyspark.sql import DataFrame

from reelgap.operators import (
    coverage,
    demographics,
    divergence,
    drift,
    gaps,
    integrity,
    metadata,
    validation,
)
from reelgap.plans import bronze, silver
from reelgap.plans.study import Study, table, view
from reelgap.sources.lake import GOLD


@table(GOLD)
def id_arbitration(study: Study) -> DataFrame:
    return validation.arbitrate_sources(
        study[silver.id_bridge], study[silver.population]
    )


@view()
def coverage_flags(study: Study) -> DataFrame:
    return coverage.coverage_flags(
        *study.get(silver.population, silver.title_frame, silver.best_slug)
    )


@table(GOLD)
def coverage_funnel(study: Study) -> DataFrame:
    return coverage.coverage_funnel(study.keep(coverage_flags))


@table(GOLD)
def coverage_crosstab(study: Study) -> DataFrame:
    return coverage.coverage_crosstab(
        study.keep(coverage_flags), study.settings.min_cell_titles
    )


@table(GOLD)
def most_voted_coverage(study: Study) -> DataFrame:
    return coverage.top_n_coverage(study.keep(coverage_flags))


@table(GOLD)
def metadata_coverage(study: Study) -> DataFrame:
    return metadata.metadata_coverage(
        study[silver.population], study[silver.title_metadata]
    )


@table(GOLD)
def top_countries(study: Study) -> DataFrame:
    return metadata.get_top_countries(
        study[silver.title_metadata], study[silver.population]
    )


@table(GOLD)
def certification_distribution(study: Study) -> DataFrame:
    return metadata.compute_certification_distribution(study[silver.title_metadata])


@table(GOLD, rules=integrity.normalized_rules)
def normalized_ratings(study: Study) -> DataFrame:
    return divergence.normalize_ratings(
        study[silver.ratings_fact], study.settings.min_ratings
    )


@view()
def z_scores(study: Study) -> DataFrame:
    """Return the stored normalised ratings if available, else compute only z-scores. Use when ranks are not needed."""
    if study.has(normalized_ratings):
        return study[normalized_ratings]
    return divergence.standardize_ratings(
        study[silver.ratings_fact], study.settings.min_ratings
    )


@view()
def platform_pairs(study: Study) -> DataFrame:
    return divergence.build_platform_pairs(
        study[silver.ratings_fact], study.settings.min_ratings
    )


@table(GOLD, rules=integrity.pair_rules)
def pair_divergence(study: Study) -> DataFrame:
    return divergence.pair_divergence(study.keep(platform_pairs))


@view()
def z_gaps(study: Study) -> DataFrame:
    """Return the stored pair divergence if available, else only z-scores and gaps. Use when ranks are not needed."""
    return (
        study[pair_divergence]
        if study.has(pair_divergence)
        else divergence.with_z_gap(study.keep(platform_pairs))
    )


@table(GOLD, rules=integrity.drift_rules)
def rating_drift(study: Study) -> DataFrame:
    return drift.rating_drift(*study.get(bronze.ratings_by_year, silver.movie_titles))


@table(GOLD)
def age_band_deviation(study: Study) -> DataFrame:
    return demographics.age_band_deviation(study.keep(silver.demographic_fact))


@table(GOLD, rules=integrity.gradient_rules)
def age_gradient(study: Study) -> DataFrame:
    return demographics.age_gradient(study.keep(silver.demographic_fact))


@table(GOLD)
def disagreement_cube(study: Study) -> DataFrame:
    return gaps.build_disagreement_cube(
        *study.get(z_gaps, silver.titles), study.settings.min_cell_titles
    )
