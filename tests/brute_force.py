"""Brute-force NumPy reference implementations used to validate the models."""

import numpy as np
import pytest


def solve_adjusted_ratings(
    rows: list[tuple], penalty: float = 10.0
) -> dict[str, float]:
    """Return adjusted film ratings by directly solving the normal equations for user and film effects."""
    nodes = sorted(
        {("user", row[0]) for row in rows} | {("film", row[1]) for row in rows}
    )
    node_index = {node: i for i, node in enumerate(nodes)}
    mean = np.mean([float(row[2]) for row in rows])
    matrix = penalty * np.eye(len(nodes))
    totals = np.zeros(len(nodes))
    for user, film, rating in rows:
        indices = [node_index["user", user], node_index["film", film]]
        matrix[np.ix_(indices, indices)] += 1
        totals[indices] += float(rating) - mean
    effects = np.linalg.solve(matrix, totals)
    return {
        name: mean + effects[i]
        for (kind, name), i in node_index.items()
        if kind == "film"
    }


def compute_principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return singular_values**2 / (len(points) - 1), np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    )


def assert_valid_clustering(result: np.ndarray) -> None:
    """Assert that ``result`` is a near-optimal k-means fit. Its columns are the coordinates, cluster and distance."""
    points = result[:, :-2]
    clusters = result[:, -2].astype(int)
    distances = result[:, -1]

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_k_means_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(100):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    assert set(clusters) == {0, 1, 2, 3}
    assert distances == pytest.approx(
        compute_centroid_distances(clusters)[np.arange(len(points)), clusters], abs=1e-9
    )
    assert (
        np.mean(compute_centroid_distances(clusters).argmin(axis=1) == clusters) >= 0.99
    )
    assert (distances**2).sum() <= 1.02 * min(map(compute_k_means_inertia, range(20)))


def assert_matches_bootstrap_interval(
    values: np.ndarray, n_titles: int, mean: float, interval: list
) -> None:
    assert (n_titles, mean) == (len(values), pytest.approx(values.mean()))
    if n_titles < 30:
        assert interval == [None, None]
        return
    bootstrap_means = (
        np.random.default_rng(0).choice(values, (20_000, n_titles)).mean(axis=1)
    )
    standard_error = values.std(ddof=1) / np.sqrt(n_titles)
    assert interval == pytest.approx(
        np.percentile(bootstrap_means, [2.5, 97.5]), abs=0.4 * standard_error
    )


def _train_test_split(examples: list[tuple]) -> tuple[np.ndarray, ...]:
    """Return the indicator features and target gaps of the training set, followed by those of the test set."""
    categories = sorted({category for row in examples for category in row[3]})
    features = np.array(
        [[1, *[category in row[3] for category in categories]] for row in examples],
        dtype=float,
    )
    gaps = np.array([row[2] for row in examples])
    test_mask = np.array([row[1] for row in examples])
    return features[~test_mask], gaps[~test_mask], features[test_mask], gaps[test_mask]


def compute_least_squares_rmse(examples: list[tuple]) -> float:
    features, gaps, test_features, test_gaps = _train_test_split(examples)
    return np.sqrt(
        np.mean((test_features @ np.linalg.lstsq(features, gaps)[0] - test_gaps) ** 2)
    )


def roc_area(labels: np.ndarray, scores: np.ndarray) -> float:
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def compute_logistic_roc_auc(examples: list[tuple]) -> float:
    features, gaps, test_features, test_gaps = _train_test_split(examples)
    weights = np.zeros(features.shape[1])
    for _ in range(3000):
        weights += (
            features.T
            @ ((gaps > 0) - 1 / (1 + np.exp(-features @ weights)))
            / len(gaps)
        )
    return roc_area(test_gaps > 0, test_features @ weights)
