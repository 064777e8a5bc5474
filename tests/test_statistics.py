"""Tests for statistical invariants that the metrics must satisfy on any input."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, when

from reelgap.operators import demographics, divergence, drift, gaps
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def fact(table):
    rng = random.Random(11)
    rows = [
        (f"tt{title}", platform, rng.randint(2, 20) / 2, rng.choice([29, 30, 500]))
        for title in range(80)
        for platform in ("a", "b", "a new platform")
    ]
    return table(
        "title_id string, platform string, rating double, n_votes bigint", *rows
    )


def test_divergence_is_invariant_to_linear_rescaling(fact):
    rating = col("rating")
    rescaled_df = fact.withColumn(
        "rating", when(col("platform") == "b", rating * 7.5 + 3).otherwise(rating)
    )
    before, after = (
        divergence.pair_divergence(divergence.build_platform_pairs(df)).drop("rating_b")
        for df in (fact, rescaled_df)
    )
    assert_rows(after, before.collect())


def test_gaps_have_zero_mean_and_stddev_determined_by_correlation(fact):
    pairs = divergence.with_z_gap(divergence.build_platform_pairs(fact))
    assert_rows(
        pairs.groupBy(*divergence.PAIR_KEY)
        .agg(avg("gap_z").alias("mean"))
        .select("mean"),
        [(0.0,)] * 3,
    )
    for pair in gaps.pair_agreement(pairs).collect():
        assert pair.sd_gap == pytest.approx(math.sqrt(2 * (1 - pair.correlation)))


def test_zero_variance_platform_yields_null_gaps(fact):
    constant_rating = when(col("platform") == "b", 3.3).otherwise(col("rating"))
    constant_df = fact.filter(col("platform").isin("a", "b")).withColumn(
        "rating", constant_rating
    )
    agreement = gaps.pair_agreement(
        divergence.with_z_gap(divergence.build_platform_pairs(constant_df))
    )
    assert collect_sorted_rows(agreement, "correlation", "sd_gap", "mean_abs_gap") == [
        (None, None, None)
    ]


def test_balanced_panel_excludes_titles_with_missing_or_low_volume_years(table):
    counts = {
        "steady": [30, 30, 30, 30],
        "thin year": [30, 30, 29, 30],
        "gap year": [30, 30, 0, 30, 30],
    }
    rows = [
        (title, 1999 + year, n, 0.5 * year)
        for title, ns in counts.items()
        for year, n in enumerate(ns)
        if n
    ]
    panel = table(
        "title_id string, rating_year int, n_ratings int, deviation double", *rows
    )
    titles = table(
        "title_id string, year int, quartile int",
        *[(title, 2000, 4) for title in counts],
    )
    assert_rows(
        drift.compute_balanced_drift(panel, titles, horizon=2),
        [(0, True, 1, 0.5), (1, True, 1, 1.0), (2, True, 1, 1.5)],
    )


def test_age_gradient_controls_for_title_selection_bias(table):
    users = table(
        "user_id int, gender string, age_code int", (1, "F", 18), (2, "M", 56)
    )
    young_rows = [(1, 10, 2)] * 3 + [(1, 20, 5)]
    old_rows = [(2, 10, 2)] + [(2, 20, 5)] * 3
    ratings = table(
        "user_id int, movie_id int, rating int", *young_rows, *old_rows, (9, 10, 5)
    )
    links = table("title_id string, movie_id int", ("poor", 10), ("good", 20))
    gradient = demographics.age_gradient(
        demographics.demographic_fact(ratings, users, links)
    )
    assert_rows(
        gradient,
        [
            (18, "18-24", 4, 2, 2.75, 0.0, 0.0, None),
            (56, "56+", 4, 2, 4.25, 0.0, None, 0.0),
        ],
    )
