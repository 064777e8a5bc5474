"""PCA of the platforms' z-scores. The first component captures overall quality and the rest capture disagreement."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_samp

from reelgap.operators.reshape import create_small_dataframe


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. Row ``i`` of ``loadings`` is the unit eigenvector with the ``i``-th largest variance."""

    platforms: Sequence[str]
    n_titles: int
    means: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its variance, explained variance ratio and per-platform loadings."""
        total_variance = float(self.variances.sum())
        rows = [
            (
                component,
                self.n_titles,
                variance,
                variance / total_variance if total_variance else None,
                *vector,
            )
            for component, (variance, vector) in enumerate(
                zip(self.variances.tolist(), self.loadings.tolist()), start=1
            )
        ]
        loadings_ddl = ", ".join(
            f"load_{platform} double" for platform in self.platforms
        )
        return create_small_dataframe(
            spark,
            rows,
            f"component int, n_titles bigint, variance double, variance_share double, {loadings_ddl}",
        )

    def scores(self, vectors: DataFrame) -> DataFrame:
        """Project each title onto the components, producing ``score_1``, ``score_2``, etc."""
        centred = [
            col(f"z_{platform}") - mean
            for platform, mean in zip(self.platforms, self.means.tolist())
        ]
        score_cols = [
            sum(z * loading for z, loading in zip(centred, vector)).alias(
                f"score_{component}"
            )
            for component, vector in enumerate(self.loadings.tolist(), start=1)
        ]
        return vectors.select("title_id", *score_cols)


def fit_pca(vectors: DataFrame, platforms: Sequence[str]) -> PrincipalComponents:
    """Fit PCA from the sample covariance of the ``z_<platform>`` columns, computed in a single aggregation.

    If there are no more titles than platforms, the covariance is rank-deficient and the model has no components.
    """
    columns = [f"z_{platform}" for platform in platforms]
    n_features = len(platforms)
    n_titles, means, upper_triangle = vectors.agg(
        count("*"),
        array(*[avg(name) for name in columns]),
        array(
            *[covar_samp(a, b) for a, b in combinations_with_replacement(columns, 2)]
        ),
    ).first()
    if n_titles <= n_features:
        return PrincipalComponents(
            platforms,
            n_titles,
            np.zeros(n_features),
            np.zeros(0),
            np.zeros((0, n_features)),
        )

    covariance = np.zeros((n_features, n_features))
    covariance[np.triu_indices(n_features)] = upper_triangle
    variances, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    loadings = eigenvectors.T[::-1]
    # Eigenvector signs are arbitrary, so make the largest-magnitude loading positive for deterministic output.
    signs = np.sign(loadings[np.arange(n_features), np.abs(loadings).argmax(axis=1)])
    return PrincipalComponents(
        platforms,
        n_titles,
        np.array(means),
        variances[::-1].clip(min=0),
        loadings * signs[:, None],
    )
