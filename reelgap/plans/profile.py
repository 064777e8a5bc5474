"""Profile the raw sources: their contents, join coverage and candidate thresholds for the sampling frame."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc_nulls_last

from reelgap.functions.ids import TITLE_ID_PATTERN
from reelgap.functions.text import csv_fields
from reelgap.operators import (
    aliases,
    audit,
    calibration,
    demographics,
    matching,
    profiling,
)
from reelgap.operators.bridge import add_title_ids
from reelgap.operators.quality import in_range
from reelgap.operators.ranking import get_top_k
from reelgap.operators.reshape import (
    create_small_dataframe,
    union_with_label,
    count_table_rows,
)
from reelgap.plans import bronze, silver
from reelgap.plans.study import Study, table, view
from reelgap.sources.feeds import BOX_OFFICE, OLD_MOVIE_LIST, filter_valid_lines
from reelgap.sources.inference import (
    INFERRED_COLUMNS_SCHEMA,
    infer_column_types,
    infer_feed_columns,
)
from reelgap.sources.lake import REPORTS

PROFILED_SOURCES = (
    bronze.imdb_basics,
    bronze.imdb_ratings,
    bronze.imdb_akas,
    bronze.movielens_links,
    bronze.ml32_ratings,
    bronze.ml1_users,
    bronze.ml1_ratings,
    bronze.letterboxd_films,
    bronze.letterboxd_ratings,
)
DESCRIBED_SOURCES = (
    "imdb_basics",
    "imdb_ratings",
    "imdb_akas",
    "movielens_links",
    "letterboxd_films",
    "letterboxd_ratings",
    "ml1_users",
)


@table(REPORTS)
def source_row_counts(study: Study) -> DataFrame:
    """Count the rows in each source. Feed counts include valid and malformed lines but exclude headers."""
    sources = {source.name: source for source in PROFILED_SOURCES}
    sources |= {
        BOX_OFFICE: bronze.box_office_lines,
        OLD_MOVIE_LIST: bronze.old_movie_lines,
    }
    return count_table_rows({name: study[source] for name, source in sources.items()})


@table(REPORTS)
def source_schemas(study: Study) -> DataFrame:
    """Infer each source's schema from its values, for comparison with the declared schema.

    The box office feed is known to contain malformed lines, so its inferred types only need to fit nearly all values.
    """
    schemas = {
        name: infer_column_types(study.sources.text(name)) for name in DESCRIBED_SOURCES
    }
    feed_columns = infer_feed_columns(
        study.sources.feed(BOX_OFFICE).withColumn("fields", csv_fields("raw_line"))
    )
    schemas[BOX_OFFICE] = create_small_dataframe(
        study.spark, feed_columns, INFERRED_COLUMNS_SCHEMA
    ).drop("n_misfit")
    return union_with_label("source", schemas)


@view()
def well_voted_movies(study: Study) -> DataFrame:
    return calibration.filter_well_voted(study[silver.rated_movies])


@table(REPORTS)
def vote_calibration(study: Study) -> DataFrame:
    return calibration.compute_threshold_calibration(study[silver.rated_movies])


@table(REPORTS)
def decade_profile(study: Study) -> DataFrame:
    return calibration.profile_decades(study.keep(silver.rated_movies))


@table(REPORTS)
def adult_share(study: Study) -> DataFrame:
    return calibration.compute_adult_share(
        study[silver.rated_movies], study.settings.min_votes
    )


@table(REPORTS)
def crosswalk_coverage(study: Study) -> DataFrame:
    return calibration.compute_crosswalk_coverage(
        study[silver.rated_movies], study[bronze.movielens_links]
    )


@view()
def film_volumes(study: Study) -> DataFrame:
    return profiling.compute_rating_volume(
        study[bronze.letterboxd_films], study[silver.slug_totals]
    )


@table(REPORTS)
def title_year_overlap(study: Study) -> DataFrame:
    return matching.title_year_overlap(study[silver.rated_movies], study[film_volumes])


@table(REPORTS)
def volume_histogram(study: Study) -> DataFrame:
    return profiling.volume_histogram(study[silver.slug_totals])


@table(REPORTS)
def film_list_profile(study: Study) -> DataFrame:
    return profiling.profile_film_list(study[bronze.letterboxd_films])


@table(REPORTS)
def recent_film_years(study: Study) -> DataFrame:
    return profiling.summarize_recent_film_years(study[film_volumes])


@table(REPORTS)
def rating_profile(study: Study) -> DataFrame:
    films = study[bronze.letterboxd_films]
    links = study[bronze.movielens_links]
    profiles = {
        "letterboxd": profiling.profile_ratings(
            study[bronze.letterboxd_ratings], "user_name", "film_id", films
        ),
        "ml32": profiling.profile_ratings(
            study[bronze.ml32_ratings], "user_id", "movie_id", links
        ),
        "ml1": profiling.profile_ratings(
            study[bronze.ml1_ratings], "user_id", "movie_id", links
        ),
    }
    return union_with_label("source", profiles)


@table(REPORTS)
def demographic_profile(study: Study) -> DataFrame:
    return demographics.profile_demographics(
        study[bronze.ml1_users], study[bronze.ml1_ratings]
    )


@table(REPORTS)
def value_distributions(study: Study) -> DataFrame:
    sources = (
        bronze.imdb_basics,
        bronze.movielens_links,
        bronze.letterboxd_ratings,
        bronze.ml1_ratings,
    )
    return profiling.compute_value_distributions(*study.get(*sources))


@table(REPORTS)
def key_profile(study: Study) -> DataFrame:
    wikidata_ids = study[bronze.wikidata_ids]
    links = add_title_ids(study[bronze.movielens_links])
    profiles = {
        "export_title": profiling.profile_key(
            wikidata_ids, ["title_id"], TITLE_ID_PATTERN
        ),
        "export_slug": profiling.profile_key(wikidata_ids, ["slug"]),
        "export_pair": profiling.profile_key(wikidata_ids, ["title_id", "slug"]),
        "link_title": profiling.profile_key(links, ["title_id"], TITLE_ID_PATTERN),
        "film": profiling.profile_key(study[bronze.letterboxd_films], ["film_id"]),
    }
    return union_with_label("key_name", profiles)


@table(REPORTS)
def duplicate_taxonomy(study: Study) -> DataFrame:
    wikidata_ids = study[bronze.wikidata_ids]
    duplicates_by_key = {
        "title_id": profiling.classify_duplicates(
            wikidata_ids, "title_id", {"slug": "slug", "tmdb_id": "id"}
        ),
        "slug": profiling.classify_duplicates(
            wikidata_ids, "slug", {"title_id": "title"}
        ),
    }
    return union_with_label("key_name", duplicates_by_key)


@table(REPORTS)
def source_audit(study: Study) -> DataFrame:
    letterboxd = study.settings.letterboxd
    is_out_of_range = ~in_range(
        "rating", letterboxd.scale_min, letterboxd.scale_max, nullable=False
    )
    findings = [
        audit.audit_ratings(
            study[bronze.ml32_ratings],
            study[bronze.movielens_links],
            key="movie_id",
            other_key="user_id",
            repeat_rule="ml32_repeat",
            orphan_rule="ml32_no_link",
        ),
        audit.audit_ratings(
            study[bronze.ml1_ratings],
            study[bronze.ml1_users],
            key="user_id",
            other_key="movie_id",
            repeat_rule="ml1_repeat",
            orphan_rule="ml1_no_user",
        ),
        audit.audit_ratings(
            study[bronze.letterboxd_ratings],
            study[bronze.letterboxd_films],
            key="film_id",
            other_key="user_name",
            repeat_rule="letterboxd_repeat",
            orphan_rule="letterboxd_no_film",
            row_rules={"letterboxd_bad_rating": is_out_of_range},
        ),
        audit.audit_votes(study[bronze.imdb_ratings], study[bronze.imdb_basics]),
        audit.audit_movies(study[well_voted_movies]),
    ]
    return reduce(DataFrame.unionByName, findings)


@table(REPORTS)
def top_alias_regions(study: Study) -> DataFrame:
    return aliases.top_regions(study[bronze.imdb_akas], study[well_voted_movies])


@table(REPORTS)
def alias_origin_proxy(study: Study) -> DataFrame:
    return aliases.infer_origin_from_aliases(
        study[bronze.imdb_akas], study[well_voted_movies]
    )


@table(REPORTS)
def origin_proxy_labels(study: Study) -> DataFrame:
    return aliases.top_origin_proxy_labels(study[alias_origin_proxy])


@table(REPORTS)
def region_multiplicity(study: Study) -> DataFrame:
    return aliases.summarize_region_counts(study.keep(alias_origin_proxy))


@table(REPORTS)
def original_alias_fill(study: Study) -> DataFrame:
    return aliases.original_alias_completeness(
        study[bronze.imdb_akas], study[well_voted_movies]
    )


@view()
def edition_id_stability(study: Study) -> DataFrame:
    comparison_df = matching.compare_versions(
        study[bronze.ml1_movies], filter_valid_lines(study[bronze.new_movie_lines])
    )
    return matching.trace_id_coverage(
        comparison_df, study[bronze.movielens_links], study[well_voted_movies]
    )


@table(REPORTS)
def edition_summary(study: Study) -> DataFrame:
    return matching.edition_summary(study[edition_id_stability])


@table(REPORTS)
def revenue_profile(study: Study) -> DataFrame:
    return profiling.profile_revenue(filter_valid_lines(study[bronze.box_office_lines]))


@table(REPORTS)
def top_revenue_days(study: Study) -> DataFrame:
    entries = filter_valid_lines(study[bronze.box_office_lines]).drop("feed")
    return get_top_k(
        entries, [desc_nulls_last("revenue"), asc("file_name"), asc("line_no")], 3
    )


# Reports used to choose the sampling frame.
CALIBRATION_REPORTS = (
    source_row_counts,
    source_schemas,
    vote_calibration,
    decade_profile,
    crosswalk_coverage,
    title_year_overlap,
    rating_profile,
    volume_histogram,
    demographic_profile,
    top_alias_regions,
    alias_origin_proxy,
)
# Reports used to assess source data quality.
DIAGNOSTIC_REPORTS = (
    source_audit,
    key_profile,
    duplicate_taxonomy,
    value_distributions,
    adult_share,
    film_list_profile,
    recent_film_years,
    origin_proxy_labels,
    region_multiplicity,
    original_alias_fill,
    edition_summary,
    revenue_profile,
    top_revenue_days,
)


def profile_sources(study: Study, diagnostics: bool = False) -> Study:
    """Write the calibration reports and, optionally, the diagnostic reports. Shared inputs are computed once."""
    study.keep_all(silver.rated_movies, silver.slug_totals)
    return study.store(
        *CALIBRATION_REPORTS, *(DIAGNOSTIC_REPORTS if diagnostics else ())
    )
