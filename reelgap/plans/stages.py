"""Pipeline stages, each defined by its output tables, and entry points for a full rebuild."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

from reelgap.plans import box_office, bronze, gold, reports, silver
from reelgap.plans.checks import Verdict, check_lake
from reelgap.plans.study import Study, log
from reelgap.session import run_concurrently
from reelgap.settings import DEFAULT_SETTINGS, Settings
from reelgap.sources.lake import Lake
from reelgap.sources.raw import MULTILINE_SOURCES, SOURCE_NAMES, LandingZone, RawSources

INGEST = (
    bronze.imdb_basics,
    bronze.imdb_ratings,
    bronze.movielens_links,
    bronze.ml32_ratings,
    bronze.ml1_users,
    bronze.ml1_ratings,
    bronze.letterboxd_films,
    bronze.letterboxd_ratings,
    bronze.wikidata_ids,
    bronze.ml1_movies,
    bronze.ml1_movies_rejected,
    bronze.ratings_by_year,
)
BRIDGE = (
    silver.population,
    silver.title_frame,
    silver.primary_links,
    silver.bridge_pairs,
    silver.slug_totals,
    silver.best_slug,
    silver.proposed_bridge,
    reports.proposed_methods,
)
FLATTEN = (bronze.catalog_records,)
VALIDATE = (
    silver.id_bridge,
    silver.title_metadata,
    gold.id_arbitration,
    reports.validated_methods,
    reports.search_recoveries,
    reports.unvalidated_titles,
)
FACTS = (
    silver.title_countries,
    silver.titles,
    silver.ratings_fact,
    silver.panel_totals,
    silver.demographic_fact,
)
COVERAGE = (gold.coverage_funnel, gold.coverage_crosstab, gold.most_voted_coverage)
METADATA = (
    gold.metadata_coverage,
    gold.top_countries,
    gold.certification_distribution,
    reports.countries_per_title,
)
DIVERGENCE = (
    gold.normalized_ratings,
    gold.pair_divergence,
    gold.rating_drift,
    gold.age_band_deviation,
    gold.age_gradient,
)

# The three groups of gold tables are independent, so they are written in a single stage.
# The box office feed is optional, so a rebuild skips it.
ALL = {
    "ingest": INGEST,
    "bridge": BRIDGE,
    "flatten": FLATTEN,
    "validate": VALIDATE,
    "facts": FACTS,
    "gold": COVERAGE + METADATA + DIVERGENCE,
    "box_office": box_office.TABLES,
}


def get_default_landing_zone(lake: Lake) -> LandingZone:
    """Return the default landing zone for a lake's raw files."""
    return LandingZone(lake.spark, f"{lake.root}/landing")


def rebuild(
    lake: Lake, sources: RawSources | None = None, settings: Settings = DEFAULT_SETTINGS
) -> Verdict | None:
    """Rebuild the bronze, silver and gold layers, then return the integrity check result.

    The crawl depends on the bridge, and downstream stages depend on the crawl. If there is no
    lookup log yet, the rebuild stops successfully after the bridge stage and returns ``None``.

    Each stage rereads its inputs from the stored tables, and a failure aborts downstream stages.
    Every table is overwritten atomically, so an interrupted rebuild is safe to rerun.
    """
    sources = sources or get_default_landing_zone(lake)

    def run_stages(stage_names: list[str]) -> None:
        for stage_name in stage_names:
            Study(lake, sources, settings).store(*ALL[stage_name])
            log.info("Stage %s is done", stage_name)

    if not sources.has_log():
        run_stages(["ingest", "bridge"])
        log.info("There is no lookup log yet: crawl the catalogue, then rebuild again")
        return None
    # The flatten stage depends only on the lookup log, so it can run concurrently.
    run_concurrently(lake.spark, run_stages, [["ingest", "bridge"], ["flatten"]])
    run_stages(["validate", "facts", "gold"])
    return check_lake(Study(lake, sources, settings), just_written=True)


def build_from_downloads(
    lake: Lake,
    paths: Mapping[str, str],
    blank_node_prefix: str,
    catalog_url_marker: str,
    collected_on: Mapping[str, date],
    settings: Settings = DEFAULT_SETTINGS,
    multiline: Collection[str] = MULTILINE_SOURCES,
) -> Verdict | None:
    """Rebuild a lake from downloaded files, reading them in place without modifying them.

    ``paths`` maps each source to a file or folder, and ``collected_on`` maps each platform to its collection date.
    ``blank_node_prefix`` and ``catalog_url_marker`` identify unknown values and catalog URLs in the ID export.
    A missing source is reported by name before anything is written.
    """
    landing_zone = LandingZone(
        lake.spark, get_default_landing_zone(lake).folder, paths, multiline
    )
    for source in INGEST:
        if source.name in SOURCE_NAMES:
            landing_zone.locate(source.name)
    run_settings = replace(
        settings,
        blank_node_prefix=blank_node_prefix,
        catalog_url_marker=catalog_url_marker,
    )
    return rebuild(lake, landing_zone, run_settings.with_collection_dates(collected_on))
