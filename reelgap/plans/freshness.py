"""Detect and refresh stored tables that are out of date with their inputs.

Two checks are used. Input versions identify tables computed before a merge, retraction, new download or stage rerun.
Reconciliation against an independent recomputation from the stored fact table finds incorrect gold rows of any cause.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit

from reelgap.operators import reconciliation
from reelgap.operators.divergence import PAIR_KEY
from reelgap.operators.quality import compare_measures
from reelgap.operators.skew import limit_broadcast_size
from reelgap.plans import box_office, bronze, gold, modelling, silver, stages
from reelgap.plans.study import Study, Table, log
from reelgap.session import run_concurrently
from reelgap.settings import DEFAULT_SETTINGS, Settings
from reelgap.sources.lake import REPORTS, Lake
from reelgap.sources.raw import RawSources
from reelgap.sources.scratch import materialize

# All tables derived from bronze, grouped into stages in dependency order.
DERIVED_STAGES = (
    (bronze.ratings_by_year, *stages.BRIDGE),
    stages.VALIDATE,
    stages.FACTS,
    (*stages.ALL["gold"], *box_office.TABLES),
    (gold.disagreement_cube, *modelling.MODEL_TABLES),
)
# These two tables are written by one stage and enriched by a later one, which adds one more input to their lineage.
ENRICHMENT_INPUTS = {
    silver.id_bridge: bronze.catalog_records,
    silver.titles: silver.title_countries,
}


def update_stale_tables(
    lake: Lake,
    settings: Settings = DEFAULT_SETTINGS,
    sources: RawSources | None = None,
    damaged: Collection[str] = (),
) -> list[str]:
    """Recompute only the stored tables that are stale or listed in ``damaged``, and return their names.

    Staleness is determined from the lake itself, so the next run completes an interrupted one.
    ``sources`` is required only if the box office feed has been loaded and is outside the landing zone.
    """

    def needs_enrichment(table_def: Table) -> bool:
        stored = lake[table_def.full_name]
        enrichment_input = ENRICHMENT_INPUTS[table_def].full_name
        return (
            stored.exists()
            and lake[enrichment_input].exists()
            and enrichment_input not in stored.inputs()
        )

    updated = []
    for stage in DERIVED_STAGES:
        stale = lake.why_stale(
            {
                table_def.full_name: lake[table_def.full_name].version()
                for table_def in stage
            }
        )
        unenriched = [
            table_def
            for table_def in stage
            if table_def in ENRICHMENT_INPUTS and needs_enrichment(table_def)
        ]
        to_refresh = [
            table_def
            for table_def in stage
            if table_def.full_name in stale
            or table_def.name in damaged
            or table_def in unenriched
        ]
        # Backfill panel_totals when first needed if the lake was built without it.
        if (
            silver.demographic_fact in to_refresh
            and not lake[silver.panel_totals.full_name].exists()
        ):
            to_refresh.append(silver.panel_totals)
        Study(lake, sources or stages.get_default_landing_zone(lake), settings).store(
            *to_refresh
        )
        updated += [
            table_def.name for table_def in to_refresh if table_def.name not in updated
        ]
    log.info("Brought up to date: %s", ", ".join(updated) or "nothing")
    return updated


def reconcile_gold(lake: Lake, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count matched, missing, extra and different rows per platform (normalised ratings) and per pair (divergence)."""
    return _compare_with_stored_gold(lake, *_recompute_gold(lake, settings))


def _recompute_gold(lake: Lake, settings: Settings) -> list[DataFrame]:
    """Recompute and materialize the expected normalised ratings and pair divergence from the stored fact table."""
    fact = lake[silver.ratings_fact.full_name].read()
    recompute_fns = [
        reconciliation.implied_normalized,
        reconciliation.implied_divergence,
    ]
    with limit_broadcast_size(lake.spark):
        return run_concurrently(
            lake.spark,
            lambda recompute: materialize(
                recompute(fact, settings.min_ratings), "implied"
            ),
            recompute_fns,
        )


def _compare_with_stored_gold(
    lake: Lake, expected_normalized: DataFrame, pairs: DataFrame
) -> DataFrame:
    stored_normalized, stored_divergence = Study(lake).get(
        gold.normalized_ratings, gold.pair_divergence
    )
    count_columns = ["n_matched", "n_missing", "n_extra", "n_different"]
    platforms = compare_measures(
        stored_normalized,
        expected_normalized,
        ["title_id", "platform"],
        ["z", "pct"],
        by=["platform"],
    ).select(
        lit(gold.normalized_ratings.name).alias("table_name"),
        col("platform").alias("platforms"),
        *count_columns,
        "max_z_difference",
        "max_pct_difference",
    )
    pairs = compare_measures(
        stored_divergence,
        pairs,
        ["title_id", *PAIR_KEY],
        ["z_a", "z_b", "pct_a", "pct_b"],
        by=PAIR_KEY,
    ).select(
        lit(gold.pair_divergence.name).alias("table_name"),
        concat_ws("|", *PAIR_KEY).alias("platforms"),
        *count_columns,
        greatest("max_z_a_difference", "max_z_b_difference").alias("max_z_difference"),
        greatest("max_pct_a_difference", "max_pct_b_difference").alias(
            "max_pct_difference"
        ),
    )
    is_current = col("n_missing") + col("n_extra") + col("n_different") == 0
    return platforms.unionByName(pairs).withColumn("is_current", is_current)


def refresh_gold(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS, sources: RawSources | None = None
) -> DataFrame:
    """Rewrite stale or corrupted tables, then store and return the gold reconciliation from before and after.

    This also completes an interrupted merge. Each table is replaced atomically, and any tables that an
    interrupted refresh did not reach remain stale until the next run.
    """
    fact_table = lake[silver.ratings_fact.full_name]
    fact_version = fact_table.version()
    expected = _recompute_gold(lake, settings)
    before = materialize(_compare_with_stored_gold(lake, *expected), "reconciliation")
    damaged = [
        row.table_name
        for row in before.filter(~col("is_current"))
        .select("table_name")
        .distinct()
        .collect()
    ]
    update_stale_tables(lake, settings, sources, damaged)

    # Versions are immutable, so recompute the expected results only if the refresh rewrote the fact table.
    if fact_table.version() != fact_version:
        expected = _recompute_gold(lake, settings)
    after = _compare_with_stored_gold(lake, *expected).select(
        lit("after").alias("phase"), "*"
    )
    report = lake.table(REPORTS, "gold_reconciliation")
    return report.read(
        report.replace(
            before.select(lit("before").alias("phase"), "*").unionByName(after)
        )
    )
