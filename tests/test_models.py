"""Compare the models with NumPy reference implementations on small synthetic datasets."""

from decimal import Decimal

import numpy as np
import pytest

from reelgap.models import bootstrap, clustering, components, gap_models, rater_effects
from reelgap.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_rows, collect_sorted_rows

RATINGS_SCHEMA = "user_name string, film_id string, rating decimal(2,1)"
VECTORS_SCHEMA = "title_id int, z_a double, z_b double, z_c double"
FEATURE_COLUMNS = ["z_a", "z_b", "z_c"]
EXAMPLES_SCHEMA = (
    "title_id string, is_test boolean, gap_z double, categories array<string>"
)


def to_indexed_rows(points: np.ndarray) -> list[tuple]:
    return [(index, *point) for index, point in enumerate(points.tolist())]


def test_rater_effects_converge_on_poorly_connected_graph(table):
    rng = np.random.default_rng(1)
    low_ratings = [
        (f"h{rng.integers(8)}", f"x{rng.integers(5)}", rng.integers(1, 4))
        for _ in range(1500)
    ]
    high_ratings = [
        (f"k{rng.integers(30)}", f"y{rng.integers(20)}", rng.integers(7, 11))
        for _ in range(1500)
    ]
    chain = [
        (f"c{i}", f"z{i + offset}", 1 + i % 10) for i in range(12) for offset in (0, 1)
    ] * 20
    rows = [
        (user, film, Decimal(int(half_stars)) / 2)
        for user, film, half_stars in [
            *low_ratings,
            *high_ratings,
            *chain,
            ("h0", "y0", 2),
        ]
    ]
    ratings_df = table(
        RATINGS_SCHEMA, *rows, (None, "x0", Decimal(5)), ("h0", "unrated", None)
    )

    adjusted = dict(
        collect_sorted_rows(
            rater_effects.rater_adjusted_ratings(ratings_df),
            "film_id",
            "adjusted_rating",
        )
    )
    assert adjusted == pytest.approx(
        brute_force.solve_adjusted_ratings(rows), abs=rater_effects.TOLERANCE
    )


def test_pca_matches_svd(spark, table):
    points = (
        np.random.default_rng(2).normal(size=(200, 3))
        @ [[3, 2, 1], [0, -1, 0.5], [0, 0, 0.2]]
        + 1
    )
    vectors_df = table(VECTORS_SCHEMA, *to_indexed_rows(points))
    model = components.fit_pca(vectors_df, ["a", "b", "c"])
    variances, loadings = brute_force.compute_principal_components(points)
    summary = np.array(sorted(collect_sorted_rows(model.summary(spark))))
    assert summary[:, 2:] == pytest.approx(
        np.column_stack([variances, variances / variances.sum(), loadings])
    )
    scores = np.array(sorted(collect_sorted_rows(model.scores(vectors_df))))[:, 1:]
    assert scores == pytest.approx((points - points.mean(axis=0)) @ loadings.T)


def test_pca_returns_no_components_for_too_few_titles(spark, table):
    vectors_df = table(VECTORS_SCHEMA, *to_indexed_rows(np.eye(3)))
    assert components.fit_pca(vectors_df, ["a", "b", "c"]).summary(spark).isEmpty()


def test_clustering_is_valid_and_independent_of_partitioning(table):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal(size=(600, 1)) + 0.4 * rng.normal(size=(600, 3)),
            [[9.0, -9.0, 0.0]] * 5,
        ]
    )
    vectors_df = table(VECTORS_SCHEMA, *to_indexed_rows(points))
    clustered_df = clustering.cluster_titles(vectors_df, FEATURE_COLUMNS)
    brute_force.assert_valid_clustering(
        np.array(
            collect_sorted_rows(clustered_df, *FEATURE_COLUMNS, "cluster", "distance")
        )
    )
    assert_rows(
        clustering.cluster_titles(vectors_df.repartition(3), FEATURE_COLUMNS),
        clustered_df.collect(),
    )


@pytest.mark.parametrize(("n_distinct", "n_clusters"), [(0, 0), (1, 1), (3, 3), (6, 4)])
def test_points_in_single_grid_cell_yield_expected_cluster_count(
    table, n_distinct, n_clusters
):
    points = np.repeat(0.1 + np.arange(n_distinct)[:, None] * [1e-4, 0, 0], 3, axis=0)
    assignments = collect_sorted_rows(
        clustering.cluster_titles(
            table(VECTORS_SCHEMA, *to_indexed_rows(points)), FEATURE_COLUMNS
        ),
        "z_a",
        "cluster",
    )
    assert {cluster for _, cluster in assignments} == set(range(n_clusters))
    assert len(set(assignments)) == n_distinct


def test_bootstrap_intervals_match_naive_resampling(table):
    rng = np.random.default_rng(4)
    groups = {
        "skewed": rng.exponential(size=30),
        "large": rng.normal(size=900),
        "small": rng.normal(size=29),
    }
    rows = [
        (f"{group}{index}", group, gap)
        for group, gaps in groups.items()
        for index, gap in enumerate(gaps.tolist())
    ]
    gaps_df = table(
        "title_id string, grp string, gap_z double", *rows, ("no gap", "small", None)
    )

    intervals = bootstrap.bootstrap_gap_intervals(gaps_df, ["grp"]).collect()
    for group, n_titles, mean, *interval in intervals:
        brute_force.assert_matches_bootstrap_interval(
            groups[group], n_titles, mean, interval
        )
    assert_rows(
        bootstrap.bootstrap_gap_intervals(gaps_df.repartition(3), ["grp"]), intervals
    )


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(5)
    effects = {
        f"{attribute}={level}": rng.normal()
        for attribute in "abc"
        for level in range(5)
    }
    category_lists = [
        [f"{attribute}={rng.integers(5)}" for attribute in "abc"] for _ in range(800)
    ]
    rows = [
        (
            str(index),
            index % 5 == 0,
            float(sum(map(effects.get, categories)) + rng.normal()),
            categories,
        )
        for index, categories in enumerate(category_lists)
    ]
    return [*rows, ("unseen", True, 0.5, ["a=new"])]


def test_regression_matches_least_squares_without_test_set_leakage(table, examples):
    predictions_df = gap_models.predict_gap(table(EXAMPLES_SCHEMA, *examples))
    metrics = gap_models.evaluate_regression(predictions_df).first()
    assert (
        metrics.rmse
        <= 1.01 * brute_force.compute_least_squares_rmse(examples)
        < metrics.rmse_of_mean
    )

    modified_examples = [
        (title_id, is_test, 99.0 if is_test else gap, categories)
        for title_id, is_test, gap, categories in examples
    ]
    refit_predictions_df = gap_models.predict_gap(
        table(EXAMPLES_SCHEMA, *modified_examples).repartition(3)
    )
    assert_rows(
        refit_predictions_df.drop("gap_z"), predictions_df.drop("gap_z").collect()
    )


def test_classifier_matches_logistic_regression_and_reports_correct_roc_auc(
    table, examples
):
    predictions_df = gap_models.predict_gap_sign(table(EXAMPLES_SCHEMA, *examples))
    labels, scores = np.array(
        collect_sorted_rows(
            predictions_df.filter(predictions_df["is_test"]), "label", "probability"
        )
    ).T
    metrics = gap_models.evaluate_classifier(predictions_df).first()
    assert metrics.roc_area == pytest.approx(brute_force.roc_area(labels == 1, scores))
    assert metrics.accuracy == pytest.approx(np.mean((scores >= 0.5) == labels))
    assert metrics.roc_area >= brute_force.compute_logistic_roc_auc(examples) - 0.01
    assert_rows(
        gap_models.predict_gap_sign(table(EXAMPLES_SCHEMA, *examples).repartition(3)),
        predictions_df.collect(),
    )


def test_high_cardinality_features_get_one_coefficient_per_category(table):
    # With three titles per category and an L2 penalty of 1, each prediction shrinks to 3/4 of the gap.
    gaps = {f"genre={index}": 2.0 if index % 2 else -2.0 for index in range(5000)}
    rows = [
        (f"{category} {i}", False, gap, [category])
        for category, gap in gaps.items()
        for i in range(3)
    ]
    df = materialize(table(EXAMPLES_SCHEMA, *rows))
    gap, predicted = np.array(
        collect_sorted_rows(gap_models.predict_gap(df), "gap_z", "predicted_gap")
    ).T
    assert predicted == pytest.approx(0.75 * gap)
    label, probability = np.array(
        collect_sorted_rows(gap_models.predict_gap_sign(df), "label", "probability")
    ).T
    assert np.log(probability / (1 - probability)) == pytest.approx(
        3 * (label - probability)
    )


@pytest.mark.parametrize(
    "training",
    [[], [["a"]], [["a"], ["a", "b"], ["a", "c"]]],
    ids=["none", "one", "one label"],
)
def test_degenerate_training_sets_yield_finite_predictions(table, training):
    rows = [
        (str(index), False, 1.0, categories)
        for index, categories in enumerate(training)
    ]
    df = table(EXAMPLES_SCHEMA, *rows, ("held out", True, -1.0, ["z"]))
    assert np.isfinite(
        collect_sorted_rows(gap_models.predict_gap(df), "predicted_gap")
    ).all()
    assert all(
        0.5 <= probability <= 1
        for (probability,) in collect_sorted_rows(
            gap_models.predict_gap_sign(df), "probability"
        )
    )
