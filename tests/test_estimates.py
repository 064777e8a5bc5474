"""End-to-end tests comparing the approximate queries with exact results from SQL and NumPy."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelgap.operators import sketches
from reelgap.queries import estimates
from reelgap.queries.registry import build_expected_sql
from tests import brute_force
from tests.support import data_dir, open_sources, collect_sorted_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    """Return a function that fetches the given columns from a query's exact SQL result."""
    return (
        lambda query_name, columns: open_sources(folder)
        .sql(f"SELECT {columns} FROM ({build_expected_sql(query_name)})")
        .fetchall()
    )


@pytest.fixture(scope="module")
def z_vectors(exact):
    z_scores = sorted(exact("normalize_ratings", "title_id, platform, z"))
    vectors = {
        title: [row[2] for row in rows]
        for title, rows in itertools.groupby(z_scores, lambda row: row[0])
    }
    return {title: vector for title, vector in vectors.items() if len(vector) == 4}


@pytest.fixture(scope="module")
def examples(exact):
    origins = dict(exact("attach_countries", "title_id, origin"))
    classes = dict(exact("validated_metadata", "title_id, class_br"))
    features = {
        title: [f"runtime {runtime}", *(genres or ["no genre"])]
        for title, runtime, genres in exact("title_traits", "*")
    }
    return [
        (
            title,
            title[-1] in "05",
            gap,
            [
                str(decade),
                f"from {origins[title]}",
                f"class {classes.get(title)}",
                *features[title],
            ],
        )
        for title, decade, gap in exact("controlled_gap", "title_id, decade, gap_z")
    ]


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, folder, exact):
    expected = {
        (title, platform): pct
        for title, platform, pct in exact(
            "normalize_ratings", "title_id, platform, pct"
        )
    }
    rows = estimates.approx_rating_percentiles(spark, folder).collect()
    assert {
        (row.title_id, row.platform): row.pct_approx for row in rows
    } == pytest.approx(expected, abs=0.005)
    cdf_points = sorted({(row.platform, row.rating, row.pct_approx) for row in rows})
    assert all(
        low[1] < high[1] and low[2] <= high[2]
        for low, high in itertools.pairwise(cdf_points)
        if low[0] == high[0]
    )


def test_approx_percentiles_handle_small_platforms_and_heavy_ties(table):
    ratings_by_platform = {
        "lone": [3.0],
        "few": [1.0, 2.0, 2.0, 3.0],
        "tied": [float(value) for value in [*range(400), *[200] * 400]],
    }
    rows = [
        (f"tt{index}", platform, rating)
        for platform, ratings in ratings_by_platform.items()
        for index, rating in enumerate(ratings)
    ]
    ratings_df = table("title_id string, platform string, rating double", *rows)
    for row in sketches.approx_rating_percentiles(ratings_df).collect():
        platform_ratings = ratings_by_platform[row.platform]
        assert row.pct_approx == pytest.approx(
            sum(other < row.rating for other in platform_ratings)
            / max(len(platform_ratings) - 1, 1),
            abs=0.005,
        )


def test_approx_distinct_raters_are_within_five_percent(spark, folder, exact):
    expected = {row[:4]: row[4] for row in exact("exact_distinct_raters", "*")}
    estimated = {
        row[:4]: row[4]
        for row in collect_sorted_rows(estimates.approx_distinct_raters(spark, folder))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


@pytest.mark.parametrize(
    "broadcast_up_to", ["-1", "10m"], ids=["shuffled", "broadcast"]
)
def test_shared_slug_counts_ratings_per_title_and_raters_once(
    table, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    rating_rows = [
        ("ann", "shared"),
        ("ann", "shared"),
        ("", "shared"),
        (None, "shared"),
        (None, "anonymous"),
        ("bo", "other"),
    ]
    title_rows = [
        ("shared", 1990, 1),
        ("shared", 1990, 1),
        ("shared", 1990, 2),
        ("anonymous", 1990, 3),
    ]
    ratings_df = table("user string, film string", *rating_rows)
    film_titles_df = table("film string, decade int, quartile int", *title_rows)
    sketches_df = sketches.build_rater_sketches(
        ratings_df, "user", "film", film_titles_df
    )
    merged_df = sketches.approx_distinct_raters(
        sketches_df.withColumn("platform", lit("p"))
    ).filter(col("decade") == "all")
    expected = [("1", 8, 2), ("2", 4, 2), ("3", 1, 0), ("all", 13, 2)]
    assert (
        collect_sorted_rows(merged_df, "quartile", "n_ratings", "n_raters_approx")
        == expected
    )


def test_approx_volume_quantiles_are_within_rank_error(spark, folder):
    volume_queries = {
        "imdb": "SELECT num_votes FROM imdb_ratings",
        "letterboxd": "SELECT count(*) FROM letterboxd_ratings GROUP BY film_id",
        "ml32": "SELECT count(*) FROM ml32_ratings GROUP BY movie_id",
    }
    volumes = {
        name: sorted(row[0] for row in open_sources(folder).sql(sql).fetchall())
        for name, sql in volume_queries.items()
    }
    rows = collect_sorted_rows(estimates.approx_volume_quantiles(spark, folder))
    assert {row[:2] for row in rows} == set(
        itertools.product(volumes, (25, 50, 75, 90, 99))
    )
    for platform, percentile, n_films, volume in rows:
        assert n_films == len(volumes[platform])
        ranks = [
            rank
            for rank, other in enumerate(volumes[platform], start=1)
            if other == volume
        ]
        assert (
            min(abs(rank - n_films * percentile / 100) for rank in ranks)
            <= 0.005 * n_films + 1
        )


def test_bootstrap_intervals(spark, folder, exact):
    has_us_by_title = dict(exact("attach_countries", "title_id, has_us"))
    gaps_by_group = {}
    for title, decade, quartile, gap in exact(
        "controlled_gap", "title_id, decade, quartile, gap_z"
    ):
        if quartile == 4:
            gaps_by_group.setdefault((decade, has_us_by_title[title]), []).append(gap)
    rows = collect_sorted_rows(estimates.bootstrap_gap_intervals(spark, folder))
    assert {row[:2] for row in rows} == set(gaps_by_group)
    for decade, has_us, n_titles, mean, *interval in rows:
        brute_force.assert_matches_bootstrap_interval(
            np.array(gaps_by_group[decade, has_us]), n_titles, mean, interval
        )


def test_rater_adjusted_ratings(spark, awkward_dir):
    rating_rows = (
        open_sources(awkward_dir)
        .sql("FROM letterboxd_ratings WHERE COLUMNS(*) IS NOT NULL")
        .fetchall()
    )
    adjusted = dict(
        collect_sorted_rows(
            estimates.rater_adjusted_ratings(spark, awkward_dir),
            "film_id",
            "adjusted_rating",
        )
    )
    assert adjusted == pytest.approx(
        brute_force.solve_adjusted_ratings(rating_rows), abs=2e-4
    )


def test_platform_components(spark, folder, z_vectors):
    variances, loadings = brute_force.compute_principal_components(
        np.array(list(z_vectors.values()))
    )
    expected = np.column_stack(
        [
            [1, 2, 3, 4],
            [len(z_vectors)] * 4,
            variances,
            variances / variances.sum(),
            loadings,
        ]
    )
    assert np.array(
        collect_sorted_rows(estimates.platform_components(spark, folder))
    ) == pytest.approx(expected, abs=1e-8)


def test_title_clusters(spark, folder, z_vectors):
    rows = collect_sorted_rows(estimates.cluster_titles(spark, folder))
    assert [row[0] for row in rows] == sorted(z_vectors, key=repr)
    result = np.array([row[1:] for row in rows])
    assert result[:, :4] == pytest.approx(np.array([z_vectors[row[0]] for row in rows]))
    brute_force.assert_valid_clustering(result)


def test_gap_regression_on_held_out_titles(spark, folder, examples):
    rows = collect_sorted_rows(estimates.gap_regression(spark, folder))
    assert {row[:2] for row in rows} == {row[:2] for row in examples}
    rmse = np.sqrt(
        np.mean(
            [(gap - predicted) ** 2 for _, is_test, gap, predicted in rows if is_test]
        )
    )
    assert rmse <= 1.01 * brute_force.compute_least_squares_rmse(examples)


def test_gap_sign_classifier_on_held_out_titles(spark, folder, examples):
    rows = collect_sorted_rows(estimates.gap_sign_classifier(spark, folder))
    assert {row[:3] for row in rows} == {
        (title, is_test, gap > 0) for title, is_test, gap, _ in examples
    }
    labels, scores = np.array([row[2:4] for row in rows if row[1]]).T
    assert (
        brute_force.roc_area(labels == 1, scores)
        >= brute_force.compute_logistic_roc_auc(examples) - 0.02
    )
