"""Add a rating platform to an existing lake, update the fact and gold tables, and run the data quality checks.

The platform's raw ratings and metadata are written to bronze first. The fact stage includes it from then on, so it
survives rebuilds and new downloads, and an interrupted job leaves the fact table stale rather than incorrect.
"""

from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgap.operators import divergence, platforms
from reelgap.operators.reshape import create_small_dataframe, have_same_rows
from reelgap.operators.skew import limit_broadcast_size
from reelgap.plans import analysis, bronze, gold, silver
from reelgap.plans.checks import Verdict, check_lake
from reelgap.plans.freshness import update_stale_tables
from reelgap.plans.study import Study, Table, log
from reelgap.settings import CUMULATIVE, DEFAULT_SETTINGS, WINDOW, Platform, Settings
from reelgap.sources.lake import (
    BRONZE,
    SILVER,
    Lake,
    StoredTable,
    get_changed_partitions,
)
from reelgap.sources.scratch import materialize

REJECTED_TABLE = "added_ratings_rejected"
PLATFORM_SCHEMA = "name string, scale_min double, scale_max double, collected_on date, measure_kind string"
FACT_LAYOUT = silver.ratings_fact.layout
REPORT_TABLES = (analysis.platform_summary, analysis.pair_agreement)


@dataclass(frozen=True)
class AddPlatformResult:
    """Rejected rating counts by reason, and the result of the data quality checks run after the load."""

    n_off_scale: int
    n_without_title: int
    verdict: Verdict


def add_rating_platform(
    lake: Lake,
    platform: Platform,
    ratings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> AddPlatformResult:
    """Add a platform from rows of ``rating`` and ``title_id`` or ``movie_id``, without scanning other raw ratings.

    Rows are not deduplicated, and ratings have six-decimal precision. Ratings that are null, out of range or match
    no title in the sampling frame are quarantined in ``silver/added_ratings_rejected``. Re-adding a platform
    overwrites its ratings and metadata; if both are unchanged, only stale tables are rewritten. Checks always run.
    """
    if not platform.name or platform.name in settings.platform_names:
        raise ValueError(
            f"An added platform needs a name of its own, not {platform.name!r}"
        )
    if (
        platform.measure_kind not in (CUMULATIVE, WINDOW)
        or not platform.scale_min < platform.scale_max
    ):
        raise ValueError(
            f"A platform needs a rising scale, and a measure that is {CUMULATIVE} or over a {WINDOW}"
        )

    fact = lake[silver.ratings_fact.full_name]
    partitions = [(platform.name,)]
    raw = lake.table(BRONZE, bronze.ADDED_RATINGS)
    registry = lake.table(BRONZE, bronze.ADDED_PLATFORMS)
    study = Study(lake, settings=settings)
    fact_was_current = all(
        fact.inputs().get(source.name) == source.version() for source in (raw, registry)
    )
    rejected = lake.table(SILVER, REJECTED_TABLE)
    rejected_was_current = _is_current(lake, rejected)

    incoming_df = platforms.normalize_raw_ratings(ratings, platform)
    registered = bronze.list_added_platforms(study)
    if not (
        raw.exists() and have_same_rows(incoming_df, raw.read(partitions=partitions))
    ):
        raw.replace_partitions(incoming_df, partitions, FACT_LAYOUT)
    if platform not in registered:
        updated_platforms = [
            platform,
            *(other for other in registered if other.name != platform.name),
        ]
        registry.replace(
            create_small_dataframe(
                lake.spark, list(map(astuple, updated_platforms)), PLATFORM_SCHEMA
            )
        )

    raw_df = raw.read(partitions=partitions)
    titles = study[silver.film_titles]
    versions = {source.name: source.version() for source in (raw, registry)}
    with limit_broadcast_size(lake.spark):
        if not _is_current(lake, rejected):
            # Input versions are tracked per table, and another platform's partition may use an older sampling frame.
            others_are_current = rejected_was_current or all(
                other.name == platform.name for other in registered
            )
            inputs = (
                (versions | study.versions_behind(silver.film_titles))
                if others_are_current
                else None
            )
            rejected.replace_partitions(
                platforms.find_rejected_ratings(raw_df, titles, platform),
                partitions,
                FACT_LAYOUT,
                inputs,
            )
        # If an earlier load was interrupted, overwriting this partition is not enough; the fact is recomputed below.
        if fact_was_current and not versions.items() <= fact.inputs().items():
            fact.replace_partitions(
                platforms.build_platform_fact(raw_df, titles, platform),
                partitions,
                FACT_LAYOUT,
                versions,
            )
    written_tables = _extend_gold(lake, platform.name, settings)
    written_tables += update_stale_tables(lake, settings)

    rejected_counts = dict(
        rejected.read(partitions=partitions).groupBy("reason").count().collect()
    )
    log.info(
        "Ratings of %s that were set aside: %s",
        platform.name,
        rejected_counts or "none",
    )
    stale_reports = [
        report
        for report in REPORT_TABLES
        if not _is_current(lake, lake[report.full_name])
    ]
    verdict = check_lake(
        Study(lake, settings=settings).store(*stale_reports),
        just_written=written_tables,
    )
    return AddPlatformResult(
        rejected_counts.get(platforms.OFF_SCALE, 0),
        rejected_counts.get(platforms.NO_TITLE, 0),
        verdict,
    )


def _is_current(lake: Lake, stored: StoredTable) -> bool:
    """Return whether the table exists, has recorded input versions, and none of its inputs has changed since."""
    return (
        stored.exists()
        and bool(stored.inputs())
        and not lake.why_stale({stored.name: stored.version()})
    )


def _extend_gold(lake: Lake, name: str, settings: Settings) -> list[str]:
    """Incrementally update gold tables that lag the fact only by this platform's partition, and return their names.

    Scores are computed per platform or platform pair, so existing rows that do not involve this platform stay valid.
    """
    fact = lake[silver.ratings_fact.full_name]

    def merge_normalized_ratings(study: Study) -> DataFrame:
        is_platform = col("platform").eqNullSafe(name)
        added_df = divergence.normalize_ratings(
            study[silver.ratings_fact].filter(is_platform), settings.min_ratings
        )
        return (
            lake[gold.normalized_ratings.full_name]
            .read()
            .filter(~is_platform)
            .unionByName(added_df)
        )

    def merge_pair_divergence(study: Study) -> DataFrame:
        has_platform = (col("platform_a") == name) | (col("platform_b") == name)
        added_df = divergence.pair_divergence(
            materialize(study[gold.platform_pairs].filter(has_platform), "added-pairs")
        )
        return (
            lake[gold.pair_divergence.full_name]
            .read()
            .filter(~has_platform)
            .unionByName(added_df)
        )

    def only_this_platform_changed(table: Table) -> bool:
        stored = lake[table.full_name]
        applied_version = stored.inputs().get(fact.name) if stored.exists() else None
        return bool(applied_version) and get_changed_partitions(
            fact.partitions(applied_version), fact.partitions()
        ) == {(name,)}

    candidates = (
        replace(gold.normalized_ratings, derive=merge_normalized_ratings),
        replace(gold.pair_divergence, derive=merge_pair_divergence),
    )
    tables_to_update = [
        table
        for table in candidates
        if _is_current(lake, fact) and only_this_platform_changed(table)
    ]
    Study(lake, settings=settings).store(*tables_to_update)
    return [table.name for table in tables_to_update]
