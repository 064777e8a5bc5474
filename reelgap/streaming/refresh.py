"""Streaming queries that upsert into lake tables.

Each micro-batch rewrites the affected partitions with the updated row values, never with deltas.
Writes are therefore idempotent: a batch that Spark replays after a restart is not double-counted.
There are no watermarks, because ratings arrive years late and must still be counted. State holds one small row
per result row, which a session from ``build_session`` stores in RocksDB rather than on the heap.

Each ``refresh_*`` function starts a query and returns it. Without ``every``, the query stops after processing
all available data, which suits a scheduled job; with an interval such as ``"1 minute"`` it keeps running.
``checkpoint`` must be a directory on durable shared storage that no other query uses.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from reelgap.functions.dates import parse_iso_timestamp
from reelgap.operators import drift, facts, lookups
from reelgap.operators.reshape import count_by_condition
from reelgap.operators.skew import HotKeys
from reelgap.plans import bronze, silver
from reelgap.settings import LETTERBOXD, Platform
from reelgap.sources.lake import StoredTable
from reelgap.sources.lookup_log import (
    NOT_FOUND,
    UNFINISHED,
    log_position,
    parse_records,
)

PROGRESS_WINDOW_DURATION = "5 minutes"
PROGRESS_KEY_COLUMNS = ("kind", "window_start")


def _start(
    updates: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    writer = updates.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(lambda batch, _: process_batch(batch)).start()


@contextmanager
def _held(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully materialize a micro-batch before a join, and unpersist it on exit.

    A join may stop reading early, but Spark commits a batch's state only once the batch is fully consumed.
    Knowing the batch size also lets Spark broadcast a small batch instead of shuffling the stored table.
    """
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def refresh_yearly_ratings(
    ratings: DataFrame, panel: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert ``ratings_by_year`` of all ratings streamed so far into the movie-by-year panel."""

    def upsert_batch(yearly_ratings: DataFrame) -> None:
        panel.upsert(yearly_ratings, drift.PANEL_KEY, bronze.ratings_by_year.layout)

    return _start(drift.ratings_by_year(ratings), upsert_batch, checkpoint, every)


def refresh_fact(
    ratings: DataFrame,
    slugs: DataFrame,
    fact_table: StoredTable,
    checkpoint: str,
    platform: Platform = LETTERBOXD,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one platform's running rating totals into the fact table.

    Ratings are aggregated by slug first, so only updated totals, not raw rows, are joined to the static ``slugs``.
    """
    hot_slugs = HotKeys(slugs, "slug")

    def upsert_batch(totals: DataFrame) -> None:
        with _held(totals):
            title_totals = hot_slugs.join(slugs.select("title_id", "slug"), totals)
            fact_table.upsert(
                facts.build_fact_from_totals(title_totals, platform),
                facts.FACT_KEY,
                silver.ratings_fact.layout,
            )

    return _start(
        facts.aggregate_rating_totals(ratings, col("film_id").alias("slug")),
        upsert_batch,
        checkpoint,
        every,
    )


def refresh_catalog_records(
    lines: DataFrame, records: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest successful fetch of each catalog record, by log position rather than arrival order."""

    def upsert_batch(movies: DataFrame) -> None:
        with _held(lookups.get_latest_responses(movies)) as incoming:
            updates = (
                _filter_newer_records(incoming, records.read())
                if records.exists()
                else incoming
            )
            records.upsert(updates, lookups.RECORD_KEY, bronze.catalog_records.layout)

    return _start(lookups.flatten_movies(lines), upsert_batch, checkpoint, every)


def _filter_newer_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming records whose key already exists at the same or a later log position.

    Batches mostly arrive in order, so the pushed-down file name filter skips nearly all existing Parquet data.
    """
    join_keys = list(lookups.RECORD_KEY)
    min_file_name = incoming.agg(F.min("file_name")).first()[0]
    recent = existing.filter(
        (col("file_name") >= min_file_name) | col("file_name").endswith(UNFINISHED)
    )
    matched = recent.select(*join_keys, log_position().alias("stored_position")).join(
        incoming, join_keys
    )
    return incoming.join(
        matched.filter(col("stored_position") >= log_position()), join_keys, "left_anti"
    )


def aggregate_crawl_progress(lines: DataFrame) -> DataFrame:
    """Count requests and their outcomes per kind and five-minute capture window. Also accepts a batch DataFrame."""
    windowed = parse_records(lines).withColumn(
        "window", window(parse_iso_timestamp("captured_at"), PROGRESS_WINDOW_DURATION)
    )
    is_ok = lookups.is_success()
    is_not_found = lookups.has_status(NOT_FOUND)
    outcomes = {
        "n_ok": is_ok,
        "n_not_found": is_not_found,
        "n_failed": ~is_ok & ~is_not_found,
        "n_retried": col("attempts") > 1,
    }
    with_window_start = windowed.withColumn(
        "window_start", unix_seconds("window.start")
    )
    return count_by_condition(
        with_window_start, outcomes, PROGRESS_KEY_COLUMNS, "n_requests"
    )


def refresh_crawl_progress(
    lines: DataFrame, progress: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the request counts of a running crawl into the progress table."""
    return _start(
        aggregate_crawl_progress(lines),
        lambda batch: progress.upsert(batch, PROGRESS_KEY_COLUMNS),
        checkpoint,
        every,
    )
