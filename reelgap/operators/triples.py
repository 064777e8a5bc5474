"""Extract the id crosswalk from knowledge graph triples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelgap.operators.skew import skew_aware_join

# Knowledge graph properties for the title id, slug and catalog id.
TITLE_PROPERTY = "P345"
SLUG_PROPERTY = "P6127"
CATALOG_PROPERTY = "P4947"

ROWS_PER_SHARD = 100_000


def build_bridge_from_triples(
    statements: DataFrame, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Return every combination of title id, slug and optional catalog id for each subject.

    ``statements`` has ``subject``, ``property`` and ``value`` columns and is deduplicated first. A subject
    with many values would produce all its rows in one task, so its highest-cardinality property is
    hash-partitioned into shards and the other two are replicated to each shard.
    """
    property_cols = {
        TITLE_PROPERTY: "imdb",
        SLUG_PROPERTY: "lb",
        CATALOG_PROPERTY: "tmdb",
    }
    triples = statements.filter(
        col("property").isin(*property_cols) & col("value").isNotNull()
    )
    triples = triples.select("subject", "property", "value").distinct()

    n_titles, n_slugs, n_catalog_ids = counts = [
        count_if(col("property") == prop) for prop in property_cols
    ]
    n_combinations = n_titles.cast("double") * n_slugs * greatest(n_catalog_ids, lit(1))
    max_count = greatest(*counts)
    shard_plan = triples.groupBy("subject").agg(
        least(ceil(n_combinations / rows_per_shard), max_count).alias("n_shards"),
        coalesce(
            *[when(n == max_count, prop) for prop, n in zip(property_cols, counts)]
        ).alias("dealt_property"),
    )
    hash_shard = array(pmod(xxhash64("value"), "n_shards"))
    all_shards = sequence(lit(0), col("n_shards") - 1)
    shards = when(col("property") == col("dealt_property"), hash_shard).otherwise(
        all_shards
    )
    with_shard_plan = skew_aware_join(
        triples, shard_plan.filter(col("n_shards") > 0), "subject"
    )

    join_key = ["subject", "dealt_property", "shard"]
    # Set the partition count explicitly, or AQE would coalesce partitions that are small only before the join fans out.
    n_partitions = int(triples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = with_shard_plan.withColumn("shard", explode(shards)).repartition(
        n_partitions, *join_key
    )
    titles, slugs, catalog_ids = (
        sharded.filter(col("property") == prop).select(
            *join_key, col("value").alias(column)
        )
        for prop, column in property_cols.items()
    )
    joined = titles.join(slugs, join_key).join(catalog_ids, join_key, "left")
    is_empty_catalog_shard = col("tmdb").isNull() & (
        col("dealt_property") == CATALOG_PROPERTY
    )
    return joined.filter(~is_empty_catalog_shard).select(
        "subject", *property_cols.values()
    )
