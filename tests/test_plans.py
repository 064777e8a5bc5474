"""Tests for physical plan properties that matter at scale but have no visible effect on small data."""

import re
from contextlib import closing

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelgap.models.rater_effects import RatingGraph
from reelgap.operators import divergence, ranking
from reelgap.plans import bronze, silver
from reelgap.plans.study import create_ad_hoc_study
from reelgap.sources.scratch import materialize
from tests.support import data_dir


@pytest.fixture
def study(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return create_ad_hoc_study(spark, data_dir("sf0.001"))


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_ranking_avoids_sorting_entire_group_in_one_window(study, explain):
    plan = explain(
        ranking.with_ranks(study[silver.population], ["decade"], {"num_votes": "pct"})
    )
    window_columns = [
        re.findall(r"(\w+)#", spec)
        for spec in re.findall(r"windowspecdefinition\((.*?)specified", plan)
    ]
    assert sorted(window_columns) == [
        ["decade"],
        ["decade", "range"],
        ["decade", "range", "num_votes"],
    ]


def test_raw_ratings_are_column_pruned_and_partially_aggregated_before_shuffle(
    study, explain
):
    lines = explain(study[silver.ml32_fact]).splitlines()
    scan_index = next(
        index
        for index, line in enumerate(lines)
        if "FileScan" in line and "rating#" in line
    )
    assert lines[scan_index].endswith("struct<movie_id:bigint,rating:decimal(2,1)>")
    next_operator = next(
        line
        for line in reversed(lines[:scan_index])
        if not re.search("Filter|Project", line)
    )
    assert "partial_sum" in next_operator


@pytest.mark.parametrize(
    "table",
    [bronze.catalog_records, bronze.lookup_states],
    ids=lambda table: table.name,
)
def test_log_lines_are_parsed_once_and_deduplicated_before_shuffle(
    study, explain, table
):
    plan = explain(study[table])
    assert plan.count("from_json(") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_bridge_plan_avoids_broadcast_cartesian_product_and_python_udfs(study, explain):
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition", explain(study[silver.titles])
    )


def test_pair_divergence_rescans_pairs_once_after_counting_ratings(table, explain):
    schema = "title_id string, platform_a string, platform_b string, rating_a double, rating_b double"
    plan = explain(
        divergence.pair_divergence(
            materialize(table(schema, ("tt1", "a", "b", 1.0, 2.0)))
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*rating_a", plan)) == 1


@pytest.mark.parametrize("n_films", [3, 3000], ids=["hot films", "even films"])
def test_solver_step_shuffles_vector_but_not_ratings(
    spark, configure, explain, n_films
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings_df = spark.range(9000).select(
        col("id").alias("user"), (col("id") % n_films).alias("film")
    )
    vector_df = spark.range(n_films).select(
        col("id").alias("film"), lit(1).alias("value")
    )
    with closing(RatingGraph(ratings_df)) as graph:
        propagated_df = graph.carry(vector_df, "film", "user")
        plan = explain(propagated_df)
        assert (
            "Exchange"
            not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        )
        assert propagated_df.agg(F.sum("value")).first()[0] == 9000


def test_solver_step_partition_count_is_independent_of_session_shuffle_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "400",
        }
    )
    ratings_df = spark.range(9000).select(
        (col("id") % 3000).alias("user"), (col("id") % 3).alias("film")
    )
    vector_df = materialize(
        spark.range(3000).select(col("id").alias("user"), lit(1).alias("value"))
    )
    with closing(RatingGraph(ratings_df)) as graph:
        propagated_df = graph.carry(vector_df, "user", "film")
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        partition_counts = re.findall(r"hashpartitioning\(user[^)]*, (\d+)\)", plan)
        assert set(partition_counts) == {str(spark.sparkContext.defaultParallelism)}
        assert sorted(map(tuple, propagated_df.collect())) == [
            (0, 3000),
            (1, 3000),
            (2, 3000),
        ]
