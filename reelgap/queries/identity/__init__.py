"""Entity resolution queries: the title frame, the ID bridge between sources, and its validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, year

from reelgap.functions.text import join_values
from reelgap.operators import bridge, clusters, linkage, lookups, matching, validation
from reelgap.operators.ranking import get_top_k
from reelgap.plans import bronze, gold, profile, reports, silver
from reelgap.plans.study import create_ad_hoc_study
from reelgap.sources.feeds import filter_valid_lines


def title_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling frame (1930-2023 movies with at least 5,000 votes), ranked by votes within each decade."""
    return create_ad_hoc_study(spark, data_dir)[silver.title_frame]


def most_popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles by within-decade popularity percentile, as a sanity check of the frame."""
    return get_top_k(
        create_ad_hoc_study(spark, data_dir)[silver.title_frame],
        [desc("popularity_pct"), asc("title_id")],
        5,
    )


def primary_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crosswalk by title ID, so that a title's ratings are not counted under two movie IDs."""
    return create_ad_hoc_study(spark, data_dir)[silver.primary_links]


def clean_bridge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (title, slug) pairs in the ID export, flagged where either side is ambiguous."""
    return create_ad_hoc_study(spark, data_dir)[silver.bridge_pairs]


def best_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected slug for each frame title, with the number of titles that share it."""
    slugs = bridge.with_slug_title_count(
        create_ad_hoc_study(spark, data_dir).keep(silver.best_slug)
    )
    return slugs.select(
        "title_id",
        "slug",
        "tmdb_id",
        "n_tmdb",
        *bridge.AMBIGUITY_FLAGS,
        "in_dump",
        "n_ratings",
        "n_frame_titles",
    )


def shared_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame titles that share a slug, which would double-count its ratings."""
    return create_ad_hoc_study(spark, data_dir)[reports.shared_slugs]


def slug_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ambiguous (title, slug) pairs in the full ID export and among the pairs selected for the frame."""
    return create_ad_hoc_study(spark, data_dir)[reports.slug_ambiguity]


def match_method_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and share of the frame for each match method in the validated bridge."""
    return create_ad_hoc_study(spark, data_dir).sharing(silver.id_bridge)[
        reports.validated_methods
    ]


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles whose catalog ID differs between the crosswalk and Wikidata."""
    conflicts = bridge.find_id_conflicts(
        *create_ad_hoc_study(spark, data_dir).get(
            silver.proposed_bridge, silver.population
        )
    )
    return conflicts.select("title_id", "title", "year", "primary_id", "secondary_id")


def plan_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search and fetch requests needed to crawl the frame, given the responses so far."""
    return create_ad_hoc_study(spark, data_dir)[reports.planned_lookups]


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending search and fetch requests of an interrupted crawl, with the outcome of each last attempt."""
    return create_ad_hoc_study(spark, data_dir)[reports.pending_lookups]


def unconfirmed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame titles not confirmed by any fetch, with their proposed IDs."""
    titles = lookups.find_unconfirmed_titles(
        *create_ad_hoc_study(spark, data_dir).get(
            silver.proposed_bridge, bronze.lookup_states
        )
    )
    return titles.select("title_id", "tmdb_id", "match_method")


def audit_title_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's confirmation status and how its other candidates failed; also write the lookup summary."""
    study = create_ad_hoc_study(spark, data_dir).sharing(reports.identity_audit)
    return study.store(reports.lookup_summary)[reports.identity_audit]


def lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the crawl in one row: (un)confirmed titles, wrong candidates, missing IDs and terminal failures."""
    return create_ad_hoc_study(spark, data_dir)[reports.lookup_summary]


def misidentified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog records fetched for a frame title that reference a different film or none."""
    records, proposed_bridge = create_ad_hoc_study(spark, data_dir).get(
        bronze.catalog_records, silver.proposed_bridge
    )
    return validation.find_misidentified_records(records, proposed_bridge)


def search_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles that had no catalog ID and gained a confirmed one through search."""
    return create_ad_hoc_study(spark, data_dir)[reports.search_recoveries]


def unvalidated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles without a confirmed catalog ID, oldest first, for manual review."""
    return create_ad_hoc_study(spark, data_dir)[reports.unvalidated_titles]


def arbitrate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source the catalog confirmed for each title with conflicting IDs; also write the verdict counts."""
    return create_ad_hoc_study(spark, data_dir).store(
        gold.id_arbitration, reports.arbitration_verdicts
    )[gold.id_arbitration]


def validated_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed title's catalog record and age rating; also write the rejected certifications report."""
    study = create_ad_hoc_study(spark, data_dir).store(
        silver.title_metadata, reports.rejected_certifications
    )
    return study[silver.title_metadata].select(
        *["title_id", "tmdb_id", "imdb_id", "vote_average", "vote_count"],
        join_values("countries", "|").alias("countries"),
        *["cert_br", "cert_br_type", "cert_us", "class_br"],
    )


def recover_missing_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a slug by title and year for frame titles that the bridge does not link to the Letterboxd dump."""
    study = create_ad_hoc_study(spark, data_dir).sharing(silver.slug_totals)
    unmatched_titles, film_volumes = study.get(
        reports.titles_outside_dump, profile.film_volumes
    )
    return matching.match_title_year(unmatched_titles, film_volumes).select(
        "title_id", "n_candidates", "proposed_slug", "n_ratings"
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into connected components by shared slugs and catalog IDs, so they can be disambiguated."""
    return clusters.identity_clusters(
        *create_ad_hoc_study(spark, data_dir).get(
            bronze.wikidata_ids, bronze.movielens_links
        )
    )


def fuzzy_title_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match Letterboxd and box office entries to titles by name and year, tolerating typos and translations."""
    study = create_ad_hoc_study(spark, data_dir)
    entries = linkage.prepare_linkage_entries(
        study[bronze.letterboxd_films],
        filter_valid_lines(study[bronze.box_office_lines]),
    )
    name_keys = linkage.build_title_name_keys(
        *study.get(bronze.imdb_basics, bronze.imdb_ratings, bronze.imdb_akas)
    )
    return linkage.link_titles(entries, name_keys)


def link_film_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered cinema listings to titles, with a confidence score for deciding which links to review."""
    study = create_ad_hoc_study(spark, data_dir)
    listings = study.sources.table("film_listings").select(
        "listing_id",
        col("listed_name").alias("name"),
        col("release_year").alias("year"),
        year("show_date").alias("shown_in"),
    )
    name_keys = linkage.build_title_name_keys(
        *study.get(bronze.imdb_basics, bronze.imdb_ratings, bronze.imdb_akas)
    )
    return linkage.link_titles(listings, name_keys)
