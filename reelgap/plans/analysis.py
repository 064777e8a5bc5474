"""Report tables for the study's findings. On a built lake, they depend only on tables included in a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelgap.operators import (
    demographics,
    divergence,
    drift,
    facts,
    gaps,
    reconciliation,
    visibility,
)
from reelgap.operators.quality import compare_measures
from reelgap.plans import gold, silver
from reelgap.plans.study import Study, Table, log, table, view
from reelgap.settings import DEFAULT_SETTINGS, Settings
from reelgap.sources.lake import REPORTS, Lake, MissingTableError


def get_primary_platform_pair(study: Study) -> tuple[str, str]:
    """Return the names of the study's main platforms: IMDb (general audience) and Letterboxd (cinephiles)."""
    return study.settings.imdb.name, study.settings.letterboxd.name


@view()
def headline_fact(study: Study) -> DataFrame:
    """Return the fact rows of the primary platform pair, without computing those of the other platforms."""
    if study.has(silver.ratings_fact):
        return study[silver.ratings_fact].filter(
            col("platform").isin(*get_primary_platform_pair(study))
        )
    imdb, letterboxd = study.get(silver.imdb_fact, silver.letterboxd_fact)
    return imdb.unionByName(letterboxd)


@view(reused=True)
def headline_ratings(study: Study) -> DataFrame:
    pairs = divergence.build_platform_pairs(
        study[headline_fact], study.settings.min_ratings
    )
    return divergence.filter_platform_pair(pairs, *get_primary_platform_pair(study))


@view()
def headline_gaps(study: Study) -> DataFrame:
    """Return each title's z-score gap for the primary platform pair, joined with its explanatory attributes."""
    if study.has(gold.pair_divergence):
        pairs, titles = study.get(gold.pair_divergence, silver.title_frame)
        pair_gaps = divergence.filter_platform_pair(
            pairs, *get_primary_platform_pair(study)
        )
    else:
        ratings, titles = study.get(headline_ratings, silver.title_frame)
        pair_gaps = divergence.with_z_gap(ratings)
    return pair_gaps.join(titles, "title_id").select(
        "title_id", "decade", "quartile", "runtime", "genres", "gap_z"
    )


@view()
def controlled_gaps(study: Study) -> DataFrame:
    return gaps.with_controlled_gap(study.keep(headline_gaps))


@table(REPORTS)
def gap_by_cell(study: Study) -> DataFrame:
    return gaps.compute_gap_by_cell(
        study[headline_gaps], study.settings.min_cell_titles
    )


@table(REPORTS)
def gap_table(study: Study) -> DataFrame:
    return gaps.pivot_gap_by_quartile(study[gap_by_cell])


@table(REPORTS)
def normalization_error(study: Study) -> DataFrame:
    """Compare the stored z-scores and percent ranks with an independent recomputation from the stored fact table."""
    recomputed = reconciliation.implied_normalized(
        study[silver.ratings_fact], study.settings.min_ratings
    )
    return compare_measures(
        study[gold.normalized_ratings], recomputed, facts.FACT_KEY, ["z", "pct"]
    )


@table(REPORTS)
def platform_summary(study: Study) -> DataFrame:
    inputs = study.get(silver.ratings_fact, gold.z_scores, silver.frame_ids)
    return facts.platform_summary(*inputs, study.settings.min_ratings)


@table(REPORTS)
def canon_series(study: Study) -> DataFrame:
    return gaps.compute_canon_series(*study.get(gold.z_scores, silver.title_frame))


@table(REPORTS)
def pair_agreement(study: Study) -> DataFrame:
    return gaps.pair_agreement(study[gold.z_gaps])


@table(REPORTS)
def pair_dispersion(study: Study) -> DataFrame:
    return gaps.compute_pair_dispersion(
        *study.get(gold.z_gaps, silver.title_frame), study.settings.min_cell_titles
    )


@table(REPORTS)
def origin_effect(study: Study) -> DataFrame:
    return gaps.compute_origin_effect(
        *study.get(controlled_gaps, silver.titles), study.settings.min_origin_titles
    )


@table(REPORTS)
def runtime_effect(study: Study) -> DataFrame:
    return gaps.runtime_effect(study[controlled_gaps])


@table(REPORTS)
def runtime_effect_by_genre(study: Study) -> DataFrame:
    return gaps.compute_runtime_effect_by_genre(
        study[controlled_gaps], study.settings.min_cell_titles
    )


@table(REPORTS)
def certification_effect(study: Study) -> DataFrame:
    return gaps.compute_certification_effect(
        *study.get(controlled_gaps, silver.title_metadata),
        study.settings.min_cell_titles,
    )


@view()
def title_visibility(study: Study) -> DataFrame:
    return visibility.compute_visibility_ratio(
        study[silver.ratings_fact],
        study.settings.platform_names,
        *get_primary_platform_pair(study),
    )


@table(REPORTS)
def platforms_per_title(study: Study) -> DataFrame:
    return (
        study[title_visibility].groupBy("n_platforms").agg(count("*").alias("n_titles"))
    )


@view()
def headline_visibility(study: Study) -> DataFrame:
    return visibility.compute_visibility_ratio(
        study[headline_fact],
        get_primary_platform_pair(study),
        *get_primary_platform_pair(study),
    )


@view(reused=True)
def visibility_strata(study: Study) -> DataFrame:
    return visibility.assign_visibility_strata(
        *study.get(headline_visibility, silver.titles)
    )


@table(REPORTS)
def visibility_profile(study: Study) -> DataFrame:
    return visibility.visibility_profile(
        study[visibility_strata], study.settings.min_origin_titles
    )


@table(REPORTS)
def drift_curve(study: Study) -> DataFrame:
    inputs = study.get(gold.rating_drift, silver.title_frame)
    return drift.compute_drift_curve(
        *inputs, study.settings.min_ratings, study.settings.min_cell_titles
    )


@table(REPORTS)
def balanced_drift(study: Study) -> DataFrame:
    return drift.compute_balanced_drift(
        *study.get(gold.rating_drift, silver.title_frame), study.settings.min_ratings
    )


@table(REPORTS)
def age_by_genre(study: Study) -> DataFrame:
    inputs = study.get(gold.age_band_deviation, silver.title_frame)
    return demographics.compute_age_deviation_by_genre(
        *inputs, study.settings.min_genre_titles
    )


FINDING_TABLES = (
    gap_table,
    normalization_error,
    canon_series,
    pair_agreement,
    pair_dispersion,
    origin_effect,
    runtime_effect,
    visibility_profile,
    balanced_drift,
    age_by_genre,
)
FOLLOW_UP_TABLES = (
    platform_summary,
    platforms_per_title,
    drift_curve,
    runtime_effect_by_genre,
    certification_effect,
)


class ViewStudy(Study):
    """A study that reads only from the registered views of one lake or snapshot and writes its reports to another."""

    def __init__(
        self, source_lake: Lake, findings: Lake, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(findings, settings=settings)
        self.views = source_lake.open_views()
        log.info("Views: %s", ", ".join(self.views))

    def has(self, table_def: Table) -> bool:
        return table_def in self._to_store or table_def.layer not in (None, REPORTS)

    def _read(self, table_def: Table) -> DataFrame:
        if table_def.name not in self.views:
            raise MissingTableError(f"There is no view {table_def.name}")
        return self.spark.table(table_def.name)


def build_analysis_report(
    source_lake: Lake, findings: Lake, settings: Settings = DEFAULT_SETTINGS
) -> ViewStudy:
    """Register the silver and gold tables of a lake or snapshot as views, and write the reports to ``findings``."""
    return ViewStudy(source_lake, findings, settings).store(*FINDING_TABLES)
