"""Incrementally merge ml32 rating deliveries and retractions into an existing lake, without a full rebuild.

Each job first appends its input to bronze as one new partition. The affected years of the yearly panel are then
rewritten, and their deltas are applied to the fact table's ml32 rows. Both tables track their input versions, so
updates are idempotent: the next job completes an interrupted one, nothing is double-counted, and the result matches
the fact stage's full aggregation of the panel. Gold is left stale and cannot be published until it is refreshed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reelgap.operators import drift, facts
from reelgap.plans import bronze, silver
from reelgap.plans.study import Study
from reelgap.sources.lake import BRONZE, Lake, Layout, get_changed_partitions
from reelgap.sources.scratch import materialize


def merge_rating_increment(study: Study, delivery: str, ratings: DataFrame) -> bool:
    """Merge a named delivery without scanning earlier ratings. Return False if it was already ingested.

    Ratings covered by an earlier retraction are excluded from the aggregates.
    """
    if delivery in ("", bronze.DOWNLOAD):
        raise ValueError(f"A delivery cannot be named {delivery!r}")
    ratings_table = study.lake[bronze.ml32_ratings.full_name]
    is_new = (delivery,) not in ratings_table.partitions()
    if is_new:
        delivery_df = ratings.withColumn("delivery", lit(delivery))
        ratings_table.replace_partitions(
            delivery_df, [(delivery,)], bronze.ml32_ratings.layout
        )
    apply_pending_changes(study)
    return is_new


def retract_ratings(study: Study, requests: DataFrame) -> int:
    """Retract the ratings matching ``kind, user_id, delivery_year`` requests and return the number of new targets.

    Kind ``user`` retracts all ratings by ``user_id``; ``delivery`` retracts all in the UTC year ``delivery_year``.
    Other kinds and null targets are ignored. A rating is subtracted only once even if requests overlap, and the
    fact row of a title with no remaining ratings is deleted. Only user retractions scan the raw ratings.
    """
    kind = col("kind")
    target = when(kind == drift.USER, col("user_id")).when(
        kind == drift.DELIVERY, col("delivery_year")
    )
    targets = (
        requests.select("kind", target.cast("bigint").alias("target"))
        .dropna()
        .distinct()
    )

    withdrawals = study.lake.table(BRONZE, bronze.WITHDRAWALS)
    if withdrawals.exists():
        targets = targets.join(withdrawals.read(), ["kind", "target"], "left_anti")
    batch = withdrawals.version() + 1
    targets = materialize(targets.withColumn("batch", lit(batch)), "withdrawals")
    if n_new := targets.count():
        withdrawals.replace_partitions(
            targets, [(str(batch),)], Layout(["batch"], grouped=True)
        )
    apply_pending_changes(study)
    return n_new


def apply_pending_changes(study: Study) -> None:
    """Propagate unprocessed bronze ratings and withdrawals to the yearly panel, then to the fact table."""
    _update_panel(study.lake)
    panel = study.lake[bronze.ratings_by_year.full_name]
    fact = study.lake[silver.ratings_fact.full_name]
    if not fact.exists() or (applied_version := fact.inputs()[panel.name]) == (
        version := panel.version()
    ):
        return
    years = get_changed_partitions(
        panel.partitions(applied_version), panel.partitions(version)
    )
    movie_deltas = facts.subtract_totals(
        panel.read(version, years), panel.read(applied_version, years), "movie_id"
    )
    updates = facts.apply_deltas_to_fact(
        fact.read(),
        movie_deltas.join(study[silver.movie_titles], "movie_id"),
        study.settings.ml32,
    )
    fact.upsert(
        updates, facts.FACT_KEY, keep=col("n_votes") > 0, inputs={panel.name: version}
    )


def _update_panel(lake: Lake) -> None:
    ratings = lake[bronze.ml32_ratings.full_name]
    panel = lake[bronze.ratings_by_year.full_name]
    withdrawals = lake.table(BRONZE, bronze.WITHDRAWALS)
    applied_versions = panel.inputs()
    current_versions = {
        ratings.name: ratings.version(),
        withdrawals.name: withdrawals.version(),
    }
    if applied_versions == current_versions:
        return
    applied_partitions = ratings.partitions(applied_versions[ratings.name])
    changed_partitions = get_changed_partitions(
        applied_partitions, ratings.partitions()
    )
    # A new download overwrote ratings that were already aggregated, so fall back to a full rebuild.
    if changed_partitions & applied_partitions.keys():
        Study(lake).store(bronze.ratings_by_year)
        return

    withdrawals_df = withdrawals.read() if withdrawals.exists() else None
    deltas = drift.aggregate_active_ratings_by_year(
        ratings.read(partitions=changed_partitions), withdrawals_df
    )
    if (last_batch := applied_versions[withdrawals.name]) < current_versions[
        withdrawals.name
    ]:
        new_withdrawals = withdrawals_df.filter(col("batch") > last_batch)
        kind = col("kind")
        panel_years = [int(year) for (year,) in panel.partitions() if year]
        years = new_withdrawals.filter(
            (kind == drift.DELIVERY) & col("target").isin(panel_years)
        ).collect()
        retracted_totals = panel.read(
            partitions=[(str(year.target),) for year in years]
        )
        if not new_withdrawals.filter(kind == drift.USER).isEmpty():
            batch_totals = drift.aggregate_by_withdrawal_batch(
                ratings.read(applied_versions[ratings.name]), withdrawals_df
            )
            user_only_totals = batch_totals.filter(
                (col("user_batch") > last_batch) & col("delivery_batch").isNull()
            )
            retracted_totals = retracted_totals.unionByName(
                user_only_totals, allowMissingColumns=True
            )
        deltas = facts.subtract_totals(deltas, retracted_totals, *drift.PANEL_KEY)

    deltas = materialize(deltas, "changes")
    years = list(
        map(
            tuple, deltas.select(col("rating_year").cast("string")).distinct().collect()
        )
    )
    totals = drift.with_yearly_mean(
        facts.apply_deltas_to_totals(
            panel.read(partitions=years), deltas, *drift.PANEL_KEY
        )
    )
    panel.upsert(
        totals, drift.PANEL_KEY, keep=col("n_ratings") > 0, inputs=current_versions
    )
