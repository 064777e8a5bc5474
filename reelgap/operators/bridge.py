"""Build the bridge table that maps each title to its slug, movie ID and TMDB ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    min_by,
    when,
)

from reelgap.functions.ids import format_title_id, is_title_id
from reelgap.functions.numeric import sum_or_zero
from reelgap.operators.ranking import first_per_key
from reelgap.operators.skew import HotKeys, skew_aware_join, exceptions
from reelgap.sources.scratch import materialize

# Values of ``match_method``: which of the two ID sources supplied a title's TMDB ID.
BOTH = "both"
CONFLICT = "conflict"
PRIMARY = "primary"
SECONDARY = "secondary"
NONE = "none"

AMBIGUITY_FLAGS = ("slug_ambiguous", "slug_shared")


def add_title_ids(links: DataFrame) -> DataFrame:
    """Derive ``title_id`` for each crosswalk row, or null if its ``imdb_id`` is invalid."""
    return links.select(
        format_title_id("imdb_id").alias("title_id"), "movie_id", "tmdb_id"
    )


def primary_links(links: DataFrame) -> DataFrame:
    """Deduplicate the crosswalk by title, keeping the row with the smallest movie ID."""
    valid_links = add_title_ids(links).filter(col("title_id").isNotNull())
    return valid_links.groupBy("title_id").agg(
        F.min("movie_id").alias("movie_id"),
        min_by("tmdb_id", "movie_id").alias("tmdb_id"),
        count("*").alias("n_links"),
    )


def clean_bridge_pairs(export: DataFrame, in_steps: bool = False) -> DataFrame:
    """Return one row per valid title ID and lowercased slug, flagging IDs and slugs that appear in multiple pairs.

    ``in_steps`` materializes the pairs and their duplicate keys, which runs more jobs but shuffles far less data.
    """
    valid_rows = export.filter(is_title_id("title_id") & col("slug").isNotNull())
    pairs = valid_rows.groupBy("title_id", lower("slug").alias("slug")).agg(
        F.min("tmdb_id").alias("tmdb_id"), count_distinct("tmdb_id").alias("n_tmdb")
    )
    flagged = pairs = materialize(pairs, "pairs", "zstd") if in_steps else pairs
    for key, flag in zip(("title_id", "slug"), AMBIGUITY_FLAGS):
        # Count with an aggregation, since a window would send all rows of a hot key to one task.
        duplicate_keys = (
            pairs.groupBy(key).agg((count("*") > 1).alias(flag)).filter(flag)
        )
        small_lookup = exceptions(duplicate_keys) if in_steps else None
        flagged = (
            HotKeys(pairs, key).join(flagged, duplicate_keys, "left")
            if small_lookup is None
            else flagged.join(small_lookup, key, "left")
        )
    return flagged.select(*pairs.columns, *AMBIGUITY_FLAGS).fillna(
        False, AMBIGUITY_FLAGS
    )


def best_slug(
    pairs: DataFrame, frame: DataFrame, films: DataFrame, slug_totals: DataFrame
) -> DataFrame:
    """Select one slug per frame title, with its rating totals.

    Slugs present in the dump rank first, then those with the most ratings. Ties are broken alphabetically.
    """
    dump_slugs = films.select(col("film_id").alias("slug"), lit(True).alias("in_dump"))
    frame_pairs = skew_aware_join(
        pairs, frame.select("title_id"), "title_id", "left_semi"
    )
    hot_slugs = HotKeys(pairs, "slug")
    enriched = hot_slugs.join(
        hot_slugs.join(frame_pairs, dump_slugs, "left"), slug_totals, "left"
    )
    candidates = enriched.fillna({"in_dump": False, "n_ratings": 0})
    return first_per_key(
        candidates, ["title_id"], [desc("in_dump"), desc("n_ratings"), asc("slug")]
    )


def count_ambiguous_pairs(pairs: DataFrame) -> DataFrame:
    """Return a one-row summary of the ambiguous title-slug pairs, which a sensitivity analysis would drop."""
    title_counts = pairs.groupBy("title_id", "slug_ambiguous").agg(
        count("*").alias("n"),
        count_if("slug_shared").alias("shared"),
        count_if(col("n_tmdb") > 1).alias("several_ids"),
    )
    return title_counts.agg(
        sum_or_zero("n").alias("n_pairs"),
        count("*").alias("n_titles"),
        count_if("slug_ambiguous").alias("n_ambiguous_titles"),
        sum_or_zero(when(col("slug_ambiguous"), col("n"))).alias("n_ambiguous_pairs"),
        sum_or_zero("shared").alias("n_shared_pairs"),
        sum_or_zero("several_ids").alias("n_pairs_with_several_ids"),
    )


def with_slug_title_count(slugs: DataFrame) -> DataFrame:
    """Add ``n_frame_titles``, the number of titles that map to the same slug and therefore share its ratings."""
    return skew_aware_join(
        slugs, slugs.groupBy("slug").agg(count("*").alias("n_frame_titles")), "slug"
    )


def find_shared_slugs(slugs: DataFrame, frame: DataFrame) -> DataFrame:
    """Return the frame titles whose ratings are counted more than once because they share a slug."""
    shared_slugs = with_slug_title_count(slugs).filter(col("n_frame_titles") > 1)
    return shared_slugs.join(frame, "title_id").select(
        "slug", "title_id", "title", "year", "n_ratings", "n_frame_titles"
    )


def reconcile_ids(frame: DataFrame, links: DataFrame, slugs: DataFrame) -> DataFrame:
    """Return one row per frame title, preferring the crosswalk's TMDB ID over the knowledge graph's.

    ``match_method`` records the source of the ID; ``primary_id`` and ``secondary_id`` retain both candidates.
    """
    candidates = (
        frame.select("title_id")
        .join(
            links.select("title_id", col("tmdb_id").alias("primary_id")),
            "title_id",
            "left",
        )
        .join(slugs.withColumnRenamed("tmdb_id", "secondary_id"), "title_id", "left")
    )
    primary_id = col("primary_id")
    secondary_id = col("secondary_id")
    match_method = (
        when(primary_id == secondary_id, BOTH)
        .when(primary_id != secondary_id, CONFLICT)
        .when(primary_id.isNotNull(), PRIMARY)
        .when(secondary_id.isNotNull(), SECONDARY)
        .otherwise(NONE)
    )
    return candidates.fillna(False, AMBIGUITY_FLAGS).select(
        "title_id",
        coalesce(primary_id, secondary_id).alias("tmdb_id"),
        "slug",
        match_method.alias("match_method"),
        *AMBIGUITY_FLAGS,
        "primary_id",
        "secondary_id",
    )


def find_id_conflicts(bridge: DataFrame, frame: DataFrame) -> DataFrame:
    """Return the bridge rows where the two ID sources disagree, with title and year."""
    conflicts = bridge.filter(col("primary_id") != col("secondary_id"))
    return frame.select("title_id", "title", "year").join(conflicts, "title_id")
