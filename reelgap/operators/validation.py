"""Validate the ID bridge against the catalogue. An ID is valid if its record's IMDb ID matches the expected title."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    sort_array,
    when,
)

from reelgap.functions.payload import normalize_certification
from reelgap.operators.bridge import (
    BOTH,
    CONFLICT,
    NONE,
    PRIMARY,
    SECONDARY,
    find_id_conflicts,
)
from reelgap.operators.ranking import first_per_key
from reelgap.operators.reshape import count_by_condition
from reelgap.operators.skew import skew_aware_join, narrow_semi_join

UNVALIDATED = "unvalidated"
ARBITRATED = "arbitrated"
FOUND = "found"
CORRECTED = "corrected"
VALIDATED_METHODS = (
    BOTH,
    PRIMARY,
    SECONDARY,
    NONE,
    UNVALIDATED,
    ARBITRATED,
    FOUND,
    CORRECTED,
)


def restore_proposed_bridge(bridge: DataFrame) -> DataFrame:
    """Return the bridge as originally proposed by the ID sources, reverting any validation."""
    if "previous_method" not in bridge.columns:
        return bridge
    restored = bridge.withColumns(
        {"tmdb_id": col("previous_id"), "match_method": col("previous_method")}
    )
    return restored.drop("previous_id", "previous_method", "n_valid")


def filter_confirming_records(records: DataFrame) -> DataFrame:
    return records.filter(col("imdb_id") == col("title_id"))


def choose_validated_id(bridge: DataFrame, records: DataFrame) -> DataFrame:
    """Return one valid record per confirmed bridge title, preferring the proposed ID and then the smallest ID."""
    proposals = restore_proposed_bridge(bridge).select(
        "title_id", "tmdb_id", lit(True).alias("is_proposed")
    )
    candidates = filter_confirming_records(records).join(
        proposals, ["title_id", "tmdb_id"], "left"
    )
    selected = first_per_key(
        candidates, ["title_id"], [desc_nulls_last("is_proposed"), asc("tmdb_id")]
    )
    return selected.drop("is_proposed").join(bridge, "title_id", "left_semi")


def apply_validation(bridge: DataFrame, records: DataFrame) -> DataFrame:
    """Update each title with its confirmed ID and the resulting match method.

    The original proposal is preserved in ``previous_id`` and ``previous_method``, and every run starts from it.
    This makes validation idempotent and lets a later crawl confirm a previously unvalidated title.
    """
    proposed = restore_proposed_bridge(bridge)
    selected_ids = choose_validated_id(proposed, records).select(
        "title_id", col("tmdb_id").alias("valid_id")
    )
    valid_counts = (
        filter_confirming_records(records)
        .groupBy("title_id")
        .agg(count("*").alias("n_valid"))
    )
    joined = (
        proposed.join(selected_ids, "title_id", "left")
        .join(valid_counts, "title_id", "left")
        .fillna(0, ["n_valid"])
    )

    valid_id = col("valid_id")
    old_id = col("tmdb_id")
    old_method = col("match_method")
    method = (
        when(valid_id.isNull() & old_id.isNull(), NONE)
        .when(valid_id.isNull(), UNVALIDATED)
        .when(old_method == CONFLICT, ARBITRATED)
        .when(old_method == NONE, FOUND)
        .when(valid_id != old_id, CORRECTED)
        .otherwise(old_method)
    )
    updates = {"tmdb_id": coalesce(valid_id, old_id), "match_method": method}
    return joined.withColumns(
        {**updates, "previous_id": old_id, "previous_method": old_method}
    ).drop("valid_id")


def list_valid_ids(records: DataFrame) -> DataFrame:
    """Collect the valid catalogue IDs of each confirmed title, in ascending order."""
    by_title = filter_confirming_records(records).groupBy("title_id")
    return by_title.agg(sort_array(collect_list("tmdb_id")).alias("valid_ids"))


def select_validated_records(bridge: DataFrame, records: DataFrame) -> DataFrame:
    """Return the catalogue record for each title's confirmed ID, with its Brazilian certification normalised.

    If the bridge is already validated, its IDs are reused instead of being selected again.
    """
    records = records.drop("file_name", "line_no", "capture_hour")
    if "n_valid" in bridge.columns:
        selected = narrow_semi_join(
            records, bridge.filter(col("n_valid") > 0), ["title_id", "tmdb_id"]
        )
    else:
        selected = choose_validated_id(bridge, records)
    return selected.withColumn("class_br", normalize_certification("cert_br"))


def arbitrate_sources(validated_bridge: DataFrame, title_frame: DataFrame) -> DataFrame:
    """Report which source, if any, the catalogue confirmed for each title with conflicting IDs."""
    final_id = col("tmdb_id")
    verdict = (
        when(col("match_method") == UNVALIDATED, "neither")
        .when(final_id == col("primary_id"), PRIMARY)
        .when(final_id == col("secondary_id"), SECONDARY)
        .otherwise("other")
    )
    return find_id_conflicts(validated_bridge, title_frame).select(
        "title_id",
        "title",
        "year",
        "primary_id",
        "secondary_id",
        final_id.alias("final_id"),
        verdict.alias("verdict"),
    )


def audit_identity(records: DataFrame) -> DataFrame:
    """Count catalogue records by whether they match the expected title and have a certification or country."""
    actual_id = col("imdb_id")
    expected_id = col("title_id")
    conditions = {
        "n_matching": actual_id == expected_id,
        "n_other_film": actual_id != expected_id,
        "n_no_identity": actual_id.isNull(),
        "n_cert_br": col("cert_br").isNotNull(),
        "n_cert_us": col("cert_us").isNotNull(),
        "n_country": array_size("countries") > 0,
    }
    return count_by_condition(records, conditions, total="n_records")


def find_misidentified_records(records: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return records of bridge titles with a mismatched or null IMDb ID, along with the original match method."""
    mismatched = records.filter(~col("imdb_id").eqNullSafe(col("title_id")))
    match_methods = restore_proposed_bridge(bridge).select("title_id", "match_method")
    return skew_aware_join(
        mismatched.select("title_id", "tmdb_id", "imdb_id", "title"),
        match_methods,
        "title_id",
    )


def count_search_recoveries(validated_bridge: DataFrame) -> DataFrame:
    """Count the titles that had no ID in either source, and how many of them a search recovered."""
    without_id = validated_bridge.filter(col("previous_method") == NONE)
    is_found = col("match_method") == FOUND
    return count_by_condition(
        without_id,
        {"n_recovered": is_found, "n_still_missing": ~is_found},
        total="n_without_id",
    )


def find_unvalidated_titles(
    validated_bridge: DataFrame, title_frame: DataFrame
) -> DataFrame:
    """Return the titles without a confirmed catalogue ID, ordered by year."""
    unvalidated = validated_bridge.filter(
        col("match_method").isin(NONE, UNVALIDATED)
    ).join(title_frame, "title_id")
    return unvalidated.select(
        "title_id", "title", "year", "tmdb_id", "match_method"
    ).orderBy("year", "title_id")
