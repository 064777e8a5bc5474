"""Cluster the titles that are transitively connected by shared slugs and catalogue ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from reelgap.functions.ids import is_title_id
from reelgap.operators.bridge import add_title_ids
from reelgap.operators.skew import skew_aware_join
from reelgap.sources.scratch import materialize

ID_KINDS = ["slug", "catalog_id"]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its component. The roots themselves get no row.

    ``edges`` has columns ``high`` and ``low``, with ``high`` the greater. They are rewired by alternating
    large-star and small-star steps until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). A chain converges in a roughly logarithmic number of iterations,
    the edge count never grows, and a high-degree node's neighbours are only aggregated, never collected into a list.
    """
    edges = materialize(edges.select("high", "low", lit(True).alias("moved")), "edges")
    while not edges.filter(col("moved")).isEmpty():
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it has a smaller one."""
    joined = skew_aware_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    needs_rewiring = col("low") != col("lowest")
    rewired = skew_aware_join(edges, _find_min_neighbours(edges), "high").select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def identity_clusters(export: DataFrame, links: DataFrame) -> DataFrame:
    """Return every title id in the export and the crosswalk with its cluster id and the cluster's size.

    Each slug and catalogue id is first assigned to the smallest title id that has it, so only the few
    titles that share an identifier take part in the connected components iteration.
    """
    export_ids = export.filter(is_title_id("title_id")).select(
        "title_id", lower("slug").alias("slug"), "tmdb_id"
    )
    link_ids = add_title_ids(links).filter(col("title_id").isNotNull()).drop("movie_id")
    combined = export_ids.unionByName(link_ids, allowMissingColumns=True)
    ids = combined.withColumn("catalog_id", col("tmdb_id").cast("string"))
    title_keys = materialize(
        ids.unpivot("title_id", ID_KINDS, "kind", "key").distinct(), "mentions"
    )

    non_null_keys = title_keys.filter(col("key").isNotNull()).withColumnRenamed(
        "title_id", "high"
    )
    key_stats = non_null_keys.groupBy("kind", "key").agg(
        F.min("high").alias("low"), count("*").alias("n_holders")
    )
    shared_keys = skew_aware_join(
        non_null_keys, key_stats.filter(col("n_holders") > 1), ["kind", "key"]
    )
    roots = find_connected_components(
        shared_keys.filter(col("high") > col("low"))
    ).withColumnRenamed("node", "title_id")

    assigned_keys = key_stats.select(col("low").alias("title_id"), "kind")
    nodes = title_keys.select("title_id").unionByName(
        assigned_keys, allowMissingColumns=True
    )
    titles = nodes.groupBy("title_id").agg(
        *[count_if(col("kind") == kind).alias(kind) for kind in ID_KINDS]
    )
    clustered = titles.join(roots, "title_id", "left").withColumn(
        "cluster_id", coalesce("root", "title_id")
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_titles"),
        *[F.sum(kind).alias(f"n_{kind}s") for kind in ID_KINDS],
    )
    return skew_aware_join(clustered, cluster_sizes, "cluster_id").select(
        "title_id", *cluster_sizes.columns
    )
