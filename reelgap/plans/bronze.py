"""Bronze layer: source data cast to the correct types and otherwise unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelgap.operators import drift, lookups
from reelgap.plans.study import Study, Table, table, view
from reelgap.settings import Platform
from reelgap.sources import feeds
from reelgap.sources.lake import BRONZE, Layout, rebalance_if_needed
from reelgap.sources.scratch import materialize

# Users and years whose ml32 ratings are excluded. Only retractions write this table, so it persists across rebuilds.
WITHDRAWALS = "withdrawals"
# Metadata and raw ratings for platforms added later. These also persist across rebuilds.
ADDED_PLATFORMS = "added_platforms"
ADDED_RATINGS = "added_ratings"
# The `delivery` partition value for the downloaded ml32 ratings.
DOWNLOAD = "download"
# Cap the rows per file: a flattened fetch record is over ten times larger in memory than on disk.
FETCHES_PER_FILE = 10_000


def _define_passthrough_table(name: str) -> Table:
    return Table(name, BRONZE, lambda study: study.sources.table(name))


imdb_ratings = _define_passthrough_table("imdb_ratings")
movielens_links = _define_passthrough_table("movielens_links")
ml1_users = _define_passthrough_table("ml1_users")
ml1_ratings = _define_passthrough_table("ml1_ratings")
letterboxd_films = _define_passthrough_table("letterboxd_films")
letterboxd_ratings = _define_passthrough_table("letterboxd_ratings")


@table(BRONZE, layout=Layout(["delivery"], grouped=True), sole_partition=(DOWNLOAD,))
def ml32_ratings(study: Study) -> DataFrame:
    return study.sources.table("ml32_ratings").withColumn("delivery", lit(DOWNLOAD))


@table(BRONZE)
def imdb_basics(study: Study) -> DataFrame:
    return feeds.parse_titles(study.sources.table("imdb_basics"))


@table(BRONZE)
def wikidata_ids(study: Study) -> DataFrame:
    id_export = study.sources.table("wikidata_ids")
    return feeds.parse_id_export(
        id_export, study.settings.blank_node_prefix, study.settings.catalog_url_marker
    )


@view()
def old_movie_lines(study: Study) -> DataFrame:
    return feeds.parse_old_movie_list(study.sources.feed(feeds.OLD_MOVIE_LIST))


@table(BRONZE)
def ml1_movies(study: Study) -> DataFrame:
    return feeds.filter_valid_lines(study[old_movie_lines]).select(
        "movie_id", "title", "genres"
    )


@table(BRONZE)
def ml1_movies_rejected(study: Study) -> DataFrame:
    return feeds.filter_malformed_lines(study[old_movie_lines])


@table(BRONZE, layout=Layout(["rating_year"]))
def ratings_by_year(study: Study) -> DataFrame:
    return drift.aggregate_active_ratings_by_year(
        study[ml32_ratings], study.optional(BRONZE, WITHDRAWALS)
    )


@table(BRONZE, allow_empty=False, layout=Layout(["capture_hour"]), arranged=True)
def catalog_records(study: Study) -> DataFrame:
    movies = lookups.flatten_movies(study.sources.log())
    if not study.has(catalog_records):
        return lookups.get_latest_responses(movies)
    # Materializing these wide rows costs a fifth of a shuffle and avoids two, as the log is already ordered by hour.
    latest = lookups.get_latest_responses(
        materialize(movies, "fetches", "zstd", FETCHES_PER_FILE), stored=True
    )
    return rebalance_if_needed(latest, catalog_records.layout.columns)


# The sources below are needed only for profiling and auditing, so a rebuild does not load them.


@view()
def lookup_states(study: Study) -> DataFrame:
    return lookups.get_latest_lookup_states(study.sources.log())


@view()
def imdb_akas(study: Study) -> DataFrame:
    return study.sources.table("imdb_akas")


@view()
def new_movie_lines(study: Study) -> DataFrame:
    return feeds.parse_new_movie_list(study.sources.feed(feeds.NEW_MOVIE_LIST))


@table(BRONZE)
def ml32_movies_rejected(study: Study) -> DataFrame:
    return feeds.filter_malformed_lines(study[new_movie_lines])


@view()
def box_office_lines(study: Study) -> DataFrame:
    return feeds.parse_box_office(study.sources.feed(feeds.BOX_OFFICE))


def list_added_platforms(study: Study) -> list[Platform]:
    """Return the platforms that have been added to the lake, sorted by name."""
    platforms_df = study.optional(BRONZE, ADDED_PLATFORMS)
    return (
        []
        if platforms_df is None
        else [Platform(*row) for row in sorted(platforms_df.collect())]
    )
