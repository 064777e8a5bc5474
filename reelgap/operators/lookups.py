"""Replay the catalogue lookup log to derive lookup states, movie records and pending tasks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    sort_array,
    unix_seconds,
    when,
)

from reelgap.functions.dates import (
    SECONDS_PER_HOUR,
    parse_iso_date,
    parse_iso_timestamp,
)
from reelgap.functions.numeric import sum_or_zero
from reelgap.functions.payload import (
    extract_credits,
    extract_integer_ids,
    extract_keyword_names,
    pick_certification,
    pluck_names,
)
from reelgap.functions.text import join_values
from reelgap.operators.bridge import CONFLICT
from reelgap.operators.ranking import first_per_key, first_per_rare_repeat
from reelgap.operators.reshape import join_null_safe, alias_columns
from reelgap.operators.skew import skew_aware_join
from reelgap.sources import schemas
from reelgap.sources.lookup_log import (
    FETCH,
    NOT_FOUND,
    OK,
    SEARCH,
    log_position,
    parse_records,
)

TASK_KEY = ("kind", "title_id", "requested_id")
RECORD_KEY = ("title_id", "tmdb_id")

# Payload fields that are stored unchanged.
SCALAR_FIELDS = (
    "vote_average",
    "vote_count",
    "popularity",
    "runtime",
    "budget",
    "revenue",
    "original_language",
    "status",
)


def has_status(status: int) -> Column:
    return col("http_status").eqNullSafe(status)


def is_success() -> Column:
    return has_status(OK) & col("has_body")


def summarize_response(records: DataFrame) -> DataFrame:
    """Project each log record to the columns needed to track crawler state."""
    return records.select(
        *TASK_KEY,
        "round_no",
        "file_name",
        "line_no",
        "http_status",
        "has_body",
        "response.external_ids.imdb_id",
        extract_integer_ids(col("response.movie_results")).alias("found_ids"),
        (has_status(NOT_FOUND) | is_success()).alias("is_final"),
    )


def get_latest_lookup_states(log_lines: DataFrame) -> DataFrame:
    """Return the latest outcome of each search and fetch in the log, regardless of status."""
    return first_per_key(
        summarize_response(parse_records(log_lines)), TASK_KEY, [log_position().desc()]
    )


def flatten_movies(log_lines: DataFrame) -> DataFrame:
    """Flatten each successful fetch in the log into a typed row, using the requested id as ``tmdb_id``."""
    records = parse_records(
        log_lines.filter(col("file_name").startswith(f"{FETCH}-")),
        schemas.MOVIE_PAYLOAD_SCHEMA,
    )
    successful_fetches = records.filter(
        is_success() & col("title_id").isNotNull() & col("requested_id").isNotNull()
    )
    response = col("response")
    releases = response["release_dates"]["results"]
    countries = response["production_countries"]
    with_certifications = successful_fetches.withColumns(
        {
            "br": pick_certification(releases, "BR"),
            "us": pick_certification(releases, "US"),
        }
    )
    derived_cols = {
        "cert_br": col("br.certification"),
        "cert_br_type": col("br.type"),
        "cert_us": col("us.certification"),
        "cert_us_type": col("us.type"),
        "genres": pluck_names(response["genres"]),
        "keywords": extract_keyword_names(response["keywords"]),
        "countries": pluck_names(countries, "iso_3166_1"),
        "country_names": pluck_names(countries),
        "companies": pluck_names(response["production_companies"]),
        "languages": pluck_names(response["spoken_languages"], "iso_639_1"),
        **extract_credits(response["credits"]),
        "capture_hour": floor(
            unix_seconds(parse_iso_timestamp("captured_at")) / SECONDS_PER_HOUR
        ),
    }
    return with_certifications.select(
        "title_id",
        col("requested_id").alias("tmdb_id"),
        "file_name",
        "line_no",
        "response.external_ids.imdb_id",
        "response.title",
        "response.original_title",
        parse_iso_date("response.release_date").alias("release_date"),
        *[f"response.{field}" for field in SCALAR_FIELDS],
        "captured_at",
        *alias_columns(derived_cols),
    )


def get_latest_responses(movies: DataFrame, stored: bool = False) -> DataFrame:
    """Deduplicate flattened fetches, keeping the latest in log order per title and catalogue id.

    Set ``stored`` when the input is materialised and cheap to rescan, so that only duplicated keys are shuffled.
    """
    deduplicate = first_per_rare_repeat if stored else first_per_key
    return deduplicate(movies, RECORD_KEY, [log_position().desc()])


def find_unconfirmed_titles(bridge: DataFrame, states: DataFrame) -> DataFrame:
    """Return the bridge rows for which no fetch returned an IMDb id matching ``title_id``."""
    confirmed = states.filter(
        (col("kind") == FETCH) & has_status(OK) & (col("imdb_id") == col("title_id"))
    )
    return bridge.join(confirmed.select("title_id").distinct(), "title_id", "left_anti")


def build_search_tasks(titles: DataFrame) -> DataFrame:
    return titles.select(
        lit(SEARCH).alias("kind"),
        "title_id",
        lit(None).cast("bigint").alias("requested_id"),
    )


def extract_search_hits(states: DataFrame) -> DataFrame:
    """Explode successful searches into one ``title_id``, ``tmdb_id`` row per hit."""
    searches = states.filter((col("kind") == SEARCH) & has_status(OK))
    return searches.select("title_id", explode("found_ids").alias("tmdb_id"))


def list_candidate_ids(bridge: DataFrame, export: DataFrame) -> DataFrame:
    """Return each title's current catalogue id, plus all its ids in the export if the sources conflict."""
    conflicting = skew_aware_join(
        export, bridge.filter(col("match_method") == CONFLICT), "title_id", "left_semi"
    )
    return (
        bridge.select(*RECORD_KEY)
        .unionByName(conflicting.select(*RECORD_KEY))
        .filter(col("tmdb_id").isNotNull())
    )


def build_fetch_tasks(*candidates: DataFrame) -> DataFrame:
    """Build one fetch task per distinct title and catalogue id among the candidates."""
    ids = reduce(DataFrame.unionByName, candidates).distinct()
    return ids.select(
        lit(FETCH).alias("kind"), "title_id", col("tmdb_id").alias("requested_id")
    )


def plan_lookups(bridge: DataFrame, export: DataFrame, states: DataFrame) -> DataFrame:
    """Return all search and fetch tasks required by the bridge and the responses so far, including completed ones."""
    has_id = col("tmdb_id").isNotNull()
    to_search = bridge.filter(~has_id).unionByName(
        find_unconfirmed_titles(bridge.filter(has_id), states)
    )
    return build_search_tasks(to_search).unionByName(
        build_fetch_tasks(
            list_candidate_ids(bridge, export), extract_search_hits(states)
        )
    )


def pending_lookups(tasks: DataFrame, states: DataFrame) -> DataFrame:
    """Return the tasks that were never attempted or whose latest outcome is retryable."""
    outcomes = join_null_safe(
        tasks, states.select(*TASK_KEY, "http_status", "is_final"), TASK_KEY, "left"
    )
    is_final = col("is_final")
    return outcomes.filter(~is_final.eqNullSafe(True)).select(
        *TASK_KEY,
        is_final.isNotNull().alias("was_tried"),
        col("http_status").alias("last_status"),
    )


def audit_title_identity(bridge: DataFrame, states: DataFrame) -> DataFrame:
    """Count fetch outcomes per bridge title and list any mismatched IMDb ids that were returned."""
    returned_id = col("imdb_id")
    expected_id = col("title_id")
    outcomes = {
        "n_matching": has_status(OK) & (returned_id == expected_id),
        "n_other_film": has_status(OK) & (returned_id != expected_id),
        "n_no_identity": has_status(OK) & returned_id.isNull(),
        "n_not_found": has_status(NOT_FOUND),
        "n_failed": ~has_status(OK) & ~has_status(NOT_FOUND),
    }
    fetches = states.filter(col("kind") == FETCH)
    per_title = fetches.groupBy("title_id").agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()],
        sort_array(collect_set(when(outcomes["n_other_film"], returned_id))).alias(
            "other_films"
        ),
    )
    audited = bridge.join(per_title, "title_id", "left").fillna(0, list(outcomes))
    return audited.select(
        "title_id",
        "match_method",
        (col("n_matching") > 0).alias("confirmed"),
        *outcomes,
        join_values("other_films", ",").alias("other_films"),
    )


def lookup_summary(audit: DataFrame) -> DataFrame:
    """Aggregate an identity audit into a single row of totals."""
    return audit.agg(
        count_if("confirmed").alias("n_confirmed"),
        count_if(~col("confirmed")).alias("n_unconfirmed"),
        sum_or_zero(col("n_other_film") + col("n_no_identity")).alias(
            "n_wrong_candidates"
        ),
        sum_or_zero("n_not_found").alias("n_not_found"),
        sum_or_zero("n_failed").alias("n_failed"),
    )
