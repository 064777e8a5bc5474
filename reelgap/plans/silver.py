"""Silver layer: the sampling frame, ID bridge and fact tables. All tables join to ``titles`` on ``title_id``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgap.operators import (
    bridge,
    demographics,
    facts,
    frame,
    integrity,
    metadata,
    platforms,
    validation,
)
from reelgap.plans import bronze
from reelgap.plans.study import Study, table, view
from reelgap.sources.lake import BRONZE, SILVER, Layout


@view()
def rated_movies(study: Study) -> DataFrame:
    return frame.select_rated_movies(
        study[bronze.imdb_basics], study[bronze.imdb_ratings]
    )


@table(SILVER, reused=True)
def population(study: Study) -> DataFrame:
    """Select the sampling frame's titles with their IMDb votes, which is enough to check if a title is in scope."""
    return frame.select_frame(
        study[rated_movies], study.settings.min_votes, study.settings.years
    )


@table(SILVER, name="titles")
def title_frame(study: Study) -> DataFrame:
    """Build the pre-crawl title dimension, which ``titles`` later overwrites."""
    return frame.rank_by_popularity(study[population])


@view()
def frame_ids(study: Study) -> DataFrame:
    """Return the sampling frame's title IDs.

    Uses the stored dimension if available, since snapshots also include it. Otherwise uses ``population`` to avoid
    the ranking step.
    """
    return study[title_frame if study.has(title_frame) else population].select(
        "title_id"
    )


@table(SILVER)
def primary_links(study: Study) -> DataFrame:
    return bridge.primary_links(study[bronze.movielens_links])


@view()
def movie_titles(study: Study) -> DataFrame:
    """Map each title in the sampling frame to the single movie ID used to aggregate its ratings."""
    links_df, population_df = study.get(primary_links, population)
    return links_df.join(population_df, "title_id", "left_semi").select(
        "title_id", "movie_id"
    )


@table(SILVER)
def bridge_pairs(study: Study) -> DataFrame:
    return bridge.clean_bridge_pairs(
        study[bronze.wikidata_ids], in_steps=study.has(bridge_pairs)
    )


@table(SILVER)
def slug_totals(study: Study) -> DataFrame:
    return facts.aggregate_rating_totals(
        study[bronze.letterboxd_ratings], col("film_id").alias("slug")
    )


@table(SILVER)
def best_slug(study: Study) -> DataFrame:
    return bridge.best_slug(
        *study.get(bridge_pairs, population, bronze.letterboxd_films, slug_totals)
    )


@table(SILVER, name="id_bridge")
def proposed_bridge(study: Study) -> DataFrame:
    """Build the unvalidated bridge table from the ID sources, which ``id_bridge`` later overwrites."""
    return bridge.reconcile_ids(*study.get(population, primary_links, best_slug))


@table(SILVER, rules=integrity.bridge_rules)
def id_bridge(study: Study) -> DataFrame:
    return validation.apply_validation(
        *study.keep_all(proposed_bridge, bronze.catalog_records)
    )


@table(SILVER, rules=integrity.metadata_rules)
def title_metadata(study: Study) -> DataFrame:
    bridge_table = id_bridge if study.has(id_bridge) else proposed_bridge
    return validation.select_validated_records(
        *study.get(bridge_table, bronze.catalog_records)
    )


@table(SILVER)
def title_countries(study: Study) -> DataFrame:
    return metadata.explode_countries(study[title_metadata])


@table(SILVER, rules=integrity.title_rules)
def titles(study: Study) -> DataFrame:
    return metadata.attach_countries(*study.get(title_frame, title_countries))


@view()
def imdb_fact(study: Study) -> DataFrame:
    return facts.build_fact_from_means(
        study[population], study.settings.imdb, "average_rating", "num_votes"
    )


@view()
def tmdb_fact(study: Study) -> DataFrame:
    rated_df = study[title_metadata].filter(col("vote_count") > 0)
    return facts.build_fact_from_means(
        rated_df, study.settings.tmdb, "vote_average", "vote_count"
    )


@view()
def letterboxd_fact(study: Study) -> DataFrame:
    return facts.build_fact_from_totals(study[best_slug], study.settings.letterboxd)


@view()
def ml32_fact(study: Study) -> DataFrame:
    """Build the MovieLens 32M fact, using stored yearly totals if available to avoid scanning the largest source."""
    if study.has(bronze.ratings_by_year):
        totals_df = facts.merge_totals(study[bronze.ratings_by_year], "movie_id")
    else:
        totals_df = facts.aggregate_rating_totals(
            study[bronze.ml32_ratings], "movie_id"
        )
    return facts.build_fact_from_totals(
        totals_df.join(study[movie_titles], "movie_id"), study.settings.ml32
    )


PLATFORM_FACTS = (imdb_fact, letterboxd_fact, ml32_fact, tmdb_fact)


@view()
def film_titles(study: Study) -> DataFrame:
    return platforms.build_film_title_lookup(*study.get(population, movie_titles))


@table(
    SILVER,
    reused=True,
    layout=Layout(["platform"], grouped=True),
    rules=integrity.fact_rules,
)
def ratings_fact(study: Study) -> DataFrame:
    # Compute slug_totals once: it feeds both the Letterboxd fact and the slug selection used to match catalog records.
    builtin_facts = study.sharing(slug_totals).get(*PLATFORM_FACTS)
    added_platforms = bronze.list_added_platforms(study)
    ratings_df = study.optional(BRONZE, bronze.ADDED_RATINGS)
    added_facts = [
        platforms.build_platform_fact(ratings_df, study[film_titles], platform)
        for platform in added_platforms
    ]
    return reduce(DataFrame.unionByName, builtin_facts + added_facts)


@view()
def panel_ratings(study: Study) -> DataFrame:
    return demographics.select_panel_ratings(
        *study.get(bronze.ml1_ratings, bronze.ml1_users, movie_titles)
    )


@view()
def panel_counts(study: Study) -> DataFrame:
    return demographics.count_panel_ratings(
        *study.get(bronze.ml1_ratings, bronze.ml1_users, movie_titles)
    )


@table(SILVER)
def panel_totals(study: Study) -> DataFrame:
    """Aggregate panel ratings by age code and gender for all linked titles, so any sampling frame can reuse them."""
    fact_df = demographics.demographic_fact(
        *study.get(bronze.ml1_ratings, bronze.ml1_users, primary_links)
    )
    return fact_df.select(*demographics.DEMOGRAPHIC_KEY, *facts.TOTAL_COLUMNS)


@table(SILVER, rules=integrity.demographic_rules)
def demographic_fact(study: Study) -> DataFrame:
    """Build the demographic fact, using stored totals if available to avoid rejoining raw ratings for a new frame."""
    if study.has(panel_totals):
        frame_totals_df = study[panel_totals].join(
            study[population], "title_id", "left_semi"
        )
        return demographics.build_demographic_rows(
            frame_totals_df, study.settings.panel
        )
    input_dfs = study.get(bronze.ml1_ratings, bronze.ml1_users, movie_titles)
    return demographics.demographic_fact(*input_dfs, study.settings.panel)
