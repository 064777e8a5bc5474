"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, raise_error, spark_partition_id

from reelgap.operators import skew
from reelgap.queries.registry import discover_queries, build_expected_sql
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def salt_from(monkeypatch, configure):
    """Return a function that disables auto-broadcast and treats keys above the given row count as hot."""

    def lower_thresholds(hot_key_threshold: int) -> None:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(skew, "PIECES_PER_PARTITION", 10**6)
        monkeypatch.setattr(skew, "MIN_PIECE_ROWS", hot_key_threshold)

    return lower_thresholds


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(table, salt_from, how):
    salt_from(5)
    key_counts = {
        "hot": 60,
        "hot and unlisted": 50,
        None: 40,
        "warm": 30,
        "cold": 2,
        "unlisted": 1,
    }
    df = table(
        "key string, value int",
        *[(key, i % 2) for key, count in key_counts.items() for i in range(count)],
    )
    lookup_keys = ["hot", "hot", None, "warm", "cold", "unused"]
    lookup_df = table("note int, key string", *enumerate(lookup_keys))
    salted_df = skew.skew_aware_join(df, lookup_df, "key", how)
    plain_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert_rows(salted_df, plain_df.collect())


@pytest.mark.parametrize(
    "gathered", [False, True], ids=["scattered copies", "partitioned by the key"]
)
def test_hot_key_is_distributed_across_tasks(spark, configure, gathered):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, numPartitions=30).withColumn(
        "key", col("id") * least(col("id") % 3, lit(1))
    )
    df = df.repartition("key") if gathered else df.drop("id")
    joined_df = skew.skew_aware_join(df, df.groupBy("key").count(), "key")
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"))
        .collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


def test_key_counting_is_skipped_when_lookup_is_broadcast(spark, table):
    failing_df = spark.range(10**9).select(
        raise_error("scanned").cast("int").alias("key")
    )
    assert skew.skew_aware_join(
        failing_df, table("key int, note string", (1, "a")), "key"
    ).columns == ["key", "note"]


@pytest.mark.parametrize(
    "name",
    [
        "title_frame",
        "best_slug",
        "center_ratings",
        "title_year_overlap",
        "identity_clusters",
    ],
)
def test_queries_match_expected_sql_when_all_duplicate_keys_are_salted(
    spark, awkward_dir, salt_from, name
):
    salt_from(1)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_dir),
        build_expected_sql(name),
        awkward_dir,
    )
