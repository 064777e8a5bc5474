"""Validate every title against a catalogue with a resumable, four-round crawl."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    get_json_object,
    json_tuple,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from reelgap.operators import lookups
from reelgap.operators.skew import skew_aware_join
from reelgap.operators.validation import restore_proposed_bridge
from reelgap.plans.study import log
from reelgap.sources.lookup_log import (
    BATCH_SIZE,
    FETCH,
    NOT_FOUND,
    OK,
    SEARCH,
    append_response_log,
    read_response_log,
)
from reelgap.sources.scratch import materialize


class Catalog(Protocol):
    """A lookup client that adds ``http_status`` and ``response`` (a JSON string) columns to each task."""

    def search(self, tasks: DataFrame) -> DataFrame:
        """Look up the catalogue IDs for each task's ``title_id``."""

    def fetch(self, tasks: DataFrame) -> DataFrame:
        """Look up the record for each task's ``requested_id``."""


class TableCatalog:
    """A catalogue backed by two tables, such as a bulk export, so each crawl round runs as a join.

    ``entries`` has one row per ``tmdb_id`` with its JSON ``response``. ``index`` maps ``title_id``
    to ``tmdb_id`` for searches.
    """

    def __init__(self, entries: DataFrame, index: DataFrame):
        self._entries = entries
        self._index = index

    @classmethod
    def from_export(cls, documents: DataFrame) -> "TableCatalog":
        """Build a catalogue from an export with one JSON film record per row in the ``value`` column."""
        fields = json_tuple("value", "id", "external_ids").alias("id", "external_ids")
        records = documents.select(col("value").alias("response"), fields)
        records_with_id = records.withColumn(
            "tmdb_id", col("id").try_cast("bigint")
        ).dropna(subset=["tmdb_id"])
        # Deduplicate by tmdb_id. Any record is acceptable as long as the choice is deterministic.
        deduplicated = records_with_id.groupBy("tmdb_id").agg(
            F.max(struct("response", "external_ids")).alias("record")
        )
        entries = materialize(deduplicated.select("tmdb_id", "record.*"), "catalog")
        return cls(
            entries,
            entries.select(
                get_json_object("external_ids", "$.imdb_id").alias("title_id"),
                "tmdb_id",
            ),
        )

    def search(self, tasks: DataFrame) -> DataFrame:
        matches_by_title = self._index.join(tasks, "title_id", "left_semi").groupBy(
            "title_id"
        )
        hits = matches_by_title.agg(
            sort_array(collect_set(struct(col("tmdb_id").alias("id")))).alias("hits")
        )
        response = to_json(struct(coalesce("hits", array()).alias("movie_results")))
        joined = tasks.join(hits, "title_id", "left")
        return joined.select(
            *tasks.columns, lit(OK).alias("http_status"), response.alias("response")
        )

    def fetch(self, tasks: DataFrame) -> DataFrame:
        responses = self._entries.select(
            col("tmdb_id").alias("requested_id"), "response"
        )
        status = when(col("response").isNull(), NOT_FOUND).otherwise(OK)
        joined = skew_aware_join(tasks, responses, "requested_id", "left")
        return joined.select(*tasks.columns, status.alias("http_status"), "response")


def crawl_catalog(
    bridge: DataFrame,
    id_export: DataFrame,
    catalog: Catalog,
    log_path: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run the four crawl rounds, append every response to the log, and return the latest state of each lookup.

    Each round is planned from the stored log and skips lookups that are already resolved. A resumed crawl
    therefore repeats no work, and rerunning a completed crawl appends nothing.
    """
    bridge = restore_proposed_bridge(bridge)

    def load_lookup_states() -> DataFrame:
        return materialize(
            lookups.get_latest_lookup_states(
                read_response_log(bridge.sparkSession, log_path)
            ),
            "lookups",
        )

    def plan_missing_id_searches(_: DataFrame) -> DataFrame:
        return lookups.build_search_tasks(bridge.filter(col("tmdb_id").isNull()))

    def plan_initial_fetches(states: DataFrame) -> DataFrame:
        initial_hits = lookups.extract_search_hits(
            states.filter(~col("round_no").eqNullSafe(3))
        )
        return lookups.build_fetch_tasks(
            lookups.list_candidate_ids(bridge, id_export), initial_hits
        )

    def plan_unconfirmed_searches(states: DataFrame) -> DataFrame:
        return lookups.build_search_tasks(
            lookups.find_unconfirmed_titles(bridge, states)
        )

    def plan_final_fetches(states: DataFrame) -> DataFrame:
        return lookups.build_fetch_tasks(lookups.extract_search_hits(states))

    rounds = [
        (SEARCH, plan_missing_id_searches),
        (FETCH, plan_initial_fetches),
        (SEARCH, plan_unconfirmed_searches),
        (FETCH, plan_final_fetches),
    ]
    states = load_lookup_states()
    for round_no, (kind, plan_tasks) in enumerate(rounds, start=1):
        tasks = materialize(
            lookups.pending_lookups(plan_tasks(states), states).select(
                *lookups.TASK_KEY
            ),
            "tasks",
        )
        n_tasks = tasks.count()
        log.info("Crawl round %d has %d lookups to make", round_no, n_tasks)
        if n_tasks:
            responses = (
                catalog.search(tasks) if kind == SEARCH else catalog.fetch(tasks)
            )
            audit_columns = {
                "round_no": lit(round_no),
                "attempts": lit(1),
                "captured_at": current_timestamp(),
            }
            append_response_log(
                responses.withColumns(audit_columns), log_path, kind, batch_size
            )
            states = load_lookup_states()
    return states
