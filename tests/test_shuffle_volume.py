"""Tests that the lake build avoids shuffling or sorting wide rows, or all raw ratings, when their keys suffice."""

import pytest
from pyspark.sql.functions import col, desc

from reelgap.operators import demographics, drift, ranking, skew, validation
from reelgap.plans import bronze
from reelgap.plans.study import create_ad_hoc_study
from reelgap.sources import lake
from reelgap.sources.scratch import materialize
from tests.support import assert_rows, data_dir, collect_sorted_rows


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture(params=[100, 0], ids=["few exceptions", "too many exceptions"])
def any_exceptions(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_EXCEPTIONS", request.param)


def count_shuffles(df) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_records_are_validated_without_shuffle(table):
    records = table(
        "title_id string, tmdb_id bigint, cert_br string",
        ("a", 1, "L"),
        ("a", 2, "12"),
        ("b", 3, "14"),
    )
    bridge = table(
        "title_id string, tmdb_id bigint, n_valid bigint", ("a", 2, 1), ("b", 3, 0)
    )
    validated_df = validation.select_validated_records(bridge, materialize(records))
    assert count_shuffles(validated_df) == 0
    assert collect_sorted_rows(validated_df, "title_id", "tmdb_id") == [("a", 2)]


def test_shuffle_avoiding_dedup_and_semi_join_match_full_shuffle(table, any_exceptions):
    df = table(
        "n int, key string",
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, None),
        (5, "b"),
        (6, "c"),
    )
    assert_rows(
        ranking.first_per_rare_repeat(df, ["key"], [desc("n")]),
        [(2, "a"), (4, None), (5, "b"), (6, "c")],
    )
    keys_df = table("key string", "a", "a", None, "c", "d")
    assert_rows(
        skew.narrow_semi_join(df, keys_df, ["key"]),
        [("a", 1), ("a", 2), ("a", 2), ("c", 6)],
    )


def test_panel_rating_is_counted_once_per_matching_user_row(table, any_exceptions):
    ratings = table(
        "user_id int, movie_id int",
        (1, 7),
        (1, 7),
        (2, 7),
        (3, 7),
        (None, 7),
        (3, 8),
        (1, 9),
    )
    users = table(
        "user_id int, age_code int, gender string",
        *[(user, 18, "F") for user in (1, 2, 2, 4, None)]
    )
    titles = table("title_id string, movie_id int", ("a", 7), ("b", 8))
    assert_rows(demographics.count_panel_ratings(ratings, users, titles), [("a", 4)])


def test_drift_shuffles_yearly_ratings_once(table):
    yearly_df = table(
        "movie_id int, rating_year int, n_ratings int, mean_rating double",
        (7, 1, 1, 2.0),
        (7, 2, 3, 4.0),
    )
    titles = table("title_id string, movie_id int", ("a", 7))
    drift_df = drift.rating_drift(materialize(yearly_df), materialize(titles))
    assert count_shuffles(drift_df) == 2
    assert_rows(drift_df, [("a", 1, 1, 2.0, 3.5, -1.5), ("a", 2, 3, 4.0, 3.5, 0.5)])


def test_downloaded_ratings_are_not_sorted_by_constant_partition_column(
    spark, monkeypatch
):
    def mock_partition_by(writer, *columns):
        assert not columns
        return writer

    monkeypatch.setattr(type(spark.range(0).write), "partitionBy", mock_partition_by)
    study = create_ad_hoc_study(spark, data_dir("sf0.001")).store(bronze.ml32_ratings)
    assert list(study.lake[bronze.ml32_ratings.full_name].partitions()) == [
        (bronze.DOWNLOAD,)
    ]
    assert_rows(study[bronze.ml32_ratings], bronze.ml32_ratings.derive(study).collect())


@pytest.mark.parametrize(
    ("n_hours", "max_task_rows", "stays"),
    [(2, 2000, True), (100, 2000, False), (2, 1999, False)],
    ids=["even", "tiny files", "huge tasks"],
)
def test_rebalances_only_for_small_files_or_oversized_tasks(
    spark, monkeypatch, n_hours, max_task_rows, stays
):
    monkeypatch.setattr(lake, "MAX_TASK_ROWS", max_task_rows)
    df = spark.range(0, 4000, numPartitions=2).withColumn("hour", col("id") % n_hours)
    assert (lake.rebalance_if_needed(df, ["hour"]) is df) == stays
