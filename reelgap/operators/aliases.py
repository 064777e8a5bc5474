"""Evaluate whether a film's alias regions are a usable proxy for its country of origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    lit,
    lower,
    sort_array,
    when,
)

from reelgap.functions.numeric import any_true, percent, rounded_ratio, sum_or_zero
from reelgap.functions.text import join_values
from reelgap.operators.metadata import US
from reelgap.operators.ranking import compute_group_medians, get_top_k
from reelgap.operators.reshape import count_by_condition, row_count


def top_regions(aliases: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` regions by number of movies with an alias there. A null region is its own group."""
    title_regions = (
        aliases.select("title_id", "region_code")
        .distinct()
        .join(movies, "title_id", "left_semi")
    )
    counts = title_regions.groupBy("region_code").agg(count("*").alias("n_titles"))
    top_k = get_top_k(counts, [desc("n_titles"), asc_nulls_last("region_code")], k)
    return top_k.withColumn("pct_movies", percent("n_titles", row_count(movies)))


def infer_origin_from_aliases(aliases: DataFrame, movies: DataFrame) -> DataFrame:
    """For each movie with aliases, find the regions that use its original title. A single match suggests its origin."""
    region = col("region_code")
    title_regions = aliases.groupBy("title_id", "region_code").agg(
        any_true(col("is_original") == 1).alias("has_original")
    )
    region_stats = title_regions.groupBy("title_id").agg(
        count(region).alias("n_regions"),
        any_true(region == US).alias("has_us"),
        F.max("has_original").alias("has_original"),
    )
    # Include the name in the join key so that a title with many aliases does not become a hot key.
    alias_names = (
        aliases.filter(region.isNotNull())
        .select("title_id", lower("title").alias("name"), region)
        .distinct()
    )
    matched_aliases = alias_names.join(
        movies.select("title_id", lower("original_title").alias("name")),
        ["title_id", "name"],
    )
    matching_regions = matched_aliases.groupBy("title_id").agg(
        sort_array(collect_list(region)).alias("matching")
    )

    titles = region_stats.join(movies, "title_id", "left_semi").join(
        matching_regions, "title_id", "left"
    )
    n_matching = coalesce(array_size("matching"), lit(0)).cast("bigint")
    ambiguous_label = concat(lit("ambiguous: "), n_matching)
    proxy = when(n_matching == 1, get("matching", 0)).when(
        n_matching > 1, ambiguous_label
    )
    output_cols = {
        "n_matching": n_matching,
        "matching_regions": join_values("matching", ","),
        "origin_proxy": proxy,
    }
    return titles.withColumns(output_cols).drop("matching")


def top_origin_proxy_labels(proxies: DataFrame, k: int = 30) -> DataFrame:
    """Return the ``k`` most frequent non-null ``origin_proxy`` values."""
    counts = (
        proxies.dropna(subset=["origin_proxy"])
        .groupBy("origin_proxy")
        .agg(count("*").alias("n_titles"))
    )
    return get_top_k(counts, [desc("n_titles"), asc("origin_proxy")], k)


def summarize_region_counts(proxies: DataFrame) -> DataFrame:
    """Return a one-row summary of regions per movie and the percentages of movies with US and original-title aliases."""
    n_regions = col("n_regions")
    n_titles = count("*")
    summary = proxies.agg(
        n_titles.alias("n_titles"),
        rounded_ratio(F.sum(n_regions), n_titles, 1).alias("mean_regions"),
        count_if(n_regions == 1).alias("n_one_region"),
        count_if(n_regions <= 3).alias("n_up_to_three"),
        percent(count_if("has_us"), n_titles).alias("pct_us"),
        percent(count_if("has_original"), n_titles).alias("pct_original"),
    )
    median = compute_group_medians(proxies, [], "n_regions", "median").select("median")
    return summary.withColumn("median_regions", median.scalar())


def original_alias_completeness(aliases: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the original-title aliases with a non-null region or language, which would identify the origin directly."""
    conditions = {
        "n_with_region": col("region_code").isNotNull(),
        "n_with_language": col("language_code").isNotNull(),
    }
    title_counts = count_by_condition(
        aliases.filter(col("is_original") == 1), conditions, ["title_id"]
    )
    totals = [sum_or_zero(name).alias(name) for name in ("n_rows", *conditions)]
    return title_counts.join(movies, "title_id", "left_semi").agg(*totals)
