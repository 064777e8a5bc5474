"""Small operational reports for monitoring pipeline stages and crawls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, count

from reelgap.operators import (
    bridge,
    coverage,
    demographics,
    drift,
    lookups,
    metadata,
    validation,
)
from reelgap.operators.reshape import build_frequency_table, union_with_label
from reelgap.plans import bronze, gold, silver
from reelgap.plans.study import Study, table, view
from reelgap.sources.lake import REPORTS


@table(REPORTS)
def proposed_methods(study: Study) -> DataFrame:
    return build_frequency_table(
        validation.restore_proposed_bridge(study.keep(silver.proposed_bridge)),
        "match_method",
    )


@table(REPORTS)
def shared_slugs(study: Study) -> DataFrame:
    return bridge.find_shared_slugs(
        study.keep(silver.best_slug), study[silver.population]
    )


@table(REPORTS)
def slug_ambiguity(study: Study) -> DataFrame:
    pairs_by_scope = {
        "export": study.keep(silver.bridge_pairs),
        "frame": study[silver.best_slug],
    }
    return union_with_label(
        "scope",
        {
            scope: bridge.count_ambiguous_pairs(pairs)
            for scope, pairs in pairs_by_scope.items()
        },
    )


@view()
def planned_lookups(study: Study) -> DataFrame:
    proposed_bridge, lookup_states = study.keep_all(
        silver.proposed_bridge, bronze.lookup_states
    )
    return lookups.plan_lookups(
        validation.restore_proposed_bridge(proposed_bridge),
        study[bronze.wikidata_ids],
        lookup_states,
    )


@table(REPORTS)
def pending_lookups(study: Study) -> DataFrame:
    return lookups.pending_lookups(
        study[planned_lookups], study.keep(bronze.lookup_states)
    )


@view()
def identity_audit(study: Study) -> DataFrame:
    proposed_bridge, lookup_states = study.get(
        silver.proposed_bridge, bronze.lookup_states
    )
    return lookups.audit_title_identity(
        validation.restore_proposed_bridge(proposed_bridge), lookup_states
    )


@table(REPORTS)
def lookup_summary(study: Study) -> DataFrame:
    return lookups.lookup_summary(study[identity_audit])


@table(REPORTS)
def record_identity(study: Study) -> DataFrame:
    return validation.audit_identity(study[bronze.catalog_records])


@table(REPORTS)
def validated_methods(study: Study) -> DataFrame:
    return build_frequency_table(study[silver.id_bridge], "match_method")


@table(REPORTS)
def search_recoveries(study: Study) -> DataFrame:
    return validation.count_search_recoveries(study[silver.id_bridge])


@table(REPORTS)
def unvalidated_titles(study: Study) -> DataFrame:
    return validation.find_unvalidated_titles(
        study[silver.id_bridge], study[silver.population]
    )


@table(REPORTS)
def arbitration_verdicts(study: Study) -> DataFrame:
    return (
        study[gold.id_arbitration].groupBy("verdict").agg(count("*").alias("n_titles"))
    )


@table(REPORTS)
def rejected_certifications(study: Study) -> DataFrame:
    return metadata.count_rejected_certifications(study[silver.title_metadata])


@table(REPORTS)
def countries_per_title(study: Study) -> DataFrame:
    return build_frequency_table(
        study[silver.title_metadata],
        array_size("countries").cast("bigint").alias("n_countries"),
    )


@table(REPORTS)
def country_mix(study: Study) -> DataFrame:
    return metadata.summarize_country_mix(study[silver.titles])


@table(REPORTS)
def demographic_reach(study: Study) -> DataFrame:
    return demographics.compute_demographic_coverage(
        study[silver.demographic_fact], study[silver.population]
    )


@table(REPORTS)
def country_strata(study: Study) -> DataFrame:
    return metadata.compute_country_strata(
        study[silver.title_metadata], study.settings.min_cell_titles
    )


@view()
def titles_outside_dump(study: Study) -> DataFrame:
    return coverage.titles_outside_dump(
        study[silver.population], study[silver.best_slug]
    )


@table(REPORTS)
def top_uncovered_titles(study: Study) -> DataFrame:
    return coverage.top_uncovered(study[titles_outside_dump])


@table(REPORTS)
def coverage_matrix(study: Study) -> DataFrame:
    return coverage.coverage_matrix(study[gold.coverage_crosstab])


@table(REPORTS)
def yearly_volume(study: Study) -> DataFrame:
    return drift.compute_yearly_volume(study[gold.rating_drift])


CRAWL_STATUS_REPORTS = (lookup_summary, pending_lookups)
# Additional diagnostics for a fully built lake, beyond the reports its stages write by default.
DIAGNOSTIC_REPORTS = (
    slug_ambiguity,
    shared_slugs,
    record_identity,
    arbitration_verdicts,
    rejected_certifications,
    country_mix,
    country_strata,
    demographic_reach,
    top_uncovered_titles,
    coverage_matrix,
    yearly_volume,
)
