"""Update a built lake with a newer download of some of its sources, and report how the results changed.

Before any write, the versions of all silver and gold tables are recorded as a baseline. Versions are immutable,
so the previous results stay readable, and a restarted job still compares against the same baseline.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reelgap.operators import changes, divergence
from reelgap.operators.reshape import have_same_rows, build_frequency_table
from reelgap.plans import analysis, bronze, gold, reports, silver, stages
from reelgap.plans.checks import Verdict, check_lake
from reelgap.plans.freshness import update_stale_tables
from reelgap.plans.study import Study, Table, log, table
from reelgap.session import run_concurrently
from reelgap.settings import DEFAULT_SETTINGS, Settings
from reelgap.sources.folders import Folder
from reelgap.sources.lake import (
    GOLD,
    REPORTS,
    SILVER,
    CommitLog,
    Lake,
    MissingTableError,
)
from reelgap.sources.raw import LOOKUP_LOG, SOURCE_NAMES, RawSources, OverlaySources

# The bronze tables that each source is loaded into.
TABLES_BY_SOURCE = {
    table_def.name: (table_def,)
    for table_def in stages.INGEST
    if table_def.name in SOURCE_NAMES
}
TABLES_BY_SOURCE |= {
    bronze.ml1_movies.name: (bronze.ml1_movies, bronze.ml1_movies_rejected),
    LOOKUP_LOG: stages.FLATTEN,
}
BASELINE_TABLES = (silver.titles, silver.id_bridge, gold.pair_divergence)


def apply_new_download(
    lake: Lake,
    downloads: Mapping[str, DataFrame],
    settings: Settings = DEFAULT_SETTINGS,
    base_sources: RawSources | None = None,
) -> Verdict:
    """Ingest newly downloaded sources so that every table matches a full rebuild, then run the lake's checks.

    Unchanged sources are skipped, and only tables downstream of changed sources are recomputed. The reports
    ``title_changes`` and ``change_counts`` describe the last download that changed anything, and ``pending_lookups``
    lists the lookups still needed for the new title frame. Pass ``base_sources`` if the lookup log is outside
    the landing zone.
    """
    if unknown := downloads.keys() - TABLES_BY_SOURCE.keys():
        raise ValueError(
            f"The lake does not load these sources: {', '.join(sorted(unknown))}"
        )
    sources = OverlaySources(
        base_sources or stages.get_default_landing_zone(lake), downloads
    )
    study = Study(lake, sources, settings)
    # Fail fast, before any write, if the lake has not been built.
    study.get(*BASELINE_TABLES)

    def is_unchanged(table_def: Table) -> bool:
        partitions = [(bronze.DOWNLOAD,)] if table_def is bronze.ml32_ratings else None
        stored = lake[table_def.full_name]
        return stored.exists() and have_same_rows(
            table_def.derive(study), stored.read(partitions=partitions)
        )

    candidates = [
        table_def for name in downloads for table_def in TABLES_BY_SOURCE[name]
    ]
    changed = [
        table_def
        for table_def, unchanged in zip(
            candidates, run_concurrently(lake.spark, is_unchanged, candidates)
        )
        if not unchanged
    ]
    log.info(
        "Changed in this download: %s",
        ", ".join(table_def.name for table_def in changed) or "nothing",
    )

    baseline_log = _get_baseline_commits(lake)
    report_version = lake[change_counts.full_name].version()
    baseline = baseline_log.latest()
    if baseline is None or (changed and baseline["n_reports"] < report_version):
        baseline = baseline_log.add(
            {"tables": lake.versions(SILVER, GOLD), "n_reports": report_version},
            after=baseline,
        )
    study.store(*changed)
    updated = update_stale_tables(lake, settings, sources)

    pending_reports = (
        (title_changes, change_counts)
        if baseline["n_reports"] == report_version
        else ()
    )
    return check_lake(
        Study(lake, sources, settings).store(*pending_reports, reports.pending_lookups),
        just_written=updated,
    )


def _get_baseline_commits(lake: Lake) -> CommitLog:
    return CommitLog(Folder(lake.spark, lake.root) / "baselines")


def read_baseline(lake: Lake, layer: str, name: str) -> DataFrame:
    """Read a silver or gold table as it was before the last download that changed anything."""
    stored = lake.table(layer, name)
    baseline = _get_baseline_commits(lake).latest()
    if baseline is None or stored.name not in baseline["tables"]:
        raise MissingTableError(f"There was no {stored.name} before a new download")
    return stored.read(baseline["tables"][stored.name])


@table(REPORTS)
def title_changes(study: Study) -> DataFrame:
    def build_state(
        titles: DataFrame, bridge: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        return changes.build_title_state(
            titles,
            bridge,
            divergence.filter_platform_pair(
                pairs, *analysis.get_primary_platform_pair(study)
            ),
        )

    baseline_dfs = [
        read_baseline(study.lake, table_def.layer, table_def.name)
        for table_def in BASELINE_TABLES
    ]
    return changes.classify_title_changes(
        build_state(*baseline_dfs), build_state(*study.get(*BASELINE_TABLES))
    )


@table(REPORTS)
def change_counts(study: Study) -> DataFrame:
    return build_frequency_table(study[title_changes], "change")
