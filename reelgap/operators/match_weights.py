"""Estimate match weights from unlabelled links (Fellegi and Sunter, 1969).

Links are modelled as a mixture of true matches and non-matches. Comparisons are assumed to be conditionally
independent within each class, and expectation-maximisation estimates the m- and u-probability of each comparison
level. This needs only the link count per combination of levels, which is one aggregation with a fixed-size result.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, exp, get, lit

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9


class MatchModel(NamedTuple):
    """Model parameters: the ``share`` of true matches and each column's m- and u-probabilities (``chances``)."""

    share: float
    chances: Mapping[str, tuple[Sequence[float], Sequence[float]]]

    def weights(self) -> dict[str, np.ndarray]:
        """Return the match weight (log-likelihood ratio) for each level of each column."""
        return {
            name: np.log(m_probs) - np.log(u_probs)
            for name, (m_probs, u_probs) in self.chances.items()
        }

    def confidence(self) -> Column:
        """Return the posterior probability that a link is a true match. Null levels have zero weight."""
        weight_cols = [
            coalesce(get(lit(weights.tolist()), name), lit(0.0))
            for name, weights in self.weights().items()
        ]
        return 1 / (1 + exp(-sum(weight_cols, _log_odds(self.share))))


def compute_min_level_distribution(
    level_probs: Sequence[float], n_draws: int
) -> list[float]:
    """Return the distribution of the minimum level over ``n_draws`` independent draws."""
    return np.diff(1 - (1 - np.cumsum([0, *level_probs])) ** n_draws).tolist()


def fit_match_model(
    links: DataFrame,
    prior: MatchModel,
    anchors: Collection[str] = (),
    prior_links: float = 50,
) -> MatchModel:
    """Fit the model to links that have a zero-based or null comparison level in each of the prior's columns.

    The prior adds ``prior_links`` pseudo-counts per class. It identifies the classes and dominates when links are few.
    Columns listed in ``anchors`` keep their prior probabilities, for cases that the data alone cannot resolve.
    """
    pattern_counts = links.groupBy(*prior.chances).count().fillna(-1).collect()
    *levels, counts = (
        np.array(sorted(pattern_counts), np.int64).reshape(-1, len(prior.chances) + 1).T
    )

    def estimate_probs(
        level: np.ndarray, n_links: np.ndarray, prior_probs: Sequence[float]
    ) -> np.ndarray:
        smoothed_counts = np.bincount(
            level[level >= 0], n_links[level >= 0], len(prior_probs)
        ) + prior_links * np.array(prior_probs)
        return smoothed_counts / smoothed_counts.sum()

    model, n_matches = prior, np.zeros(len(counts))
    for _ in range(MAX_ITERATIONS):
        total_weight = sum(
            np.where(level >= 0, weights[level], 0)
            for level, weights in zip(levels, model.weights().values())
        )
        prev_n_matches, n_matches = n_matches, counts / (
            1 + np.exp(-_log_odds(model.share) - total_weight)
        )
        level_probs = {
            name: (
                estimate_probs(level, n_matches, m_probs),
                estimate_probs(level, counts - n_matches, u_probs),
            )
            for level, (name, (m_probs, u_probs)) in zip(levels, prior.chances.items())
        } | {name: prior.chances[name] for name in anchors}
        model = MatchModel(
            float(
                (n_matches.sum() + prior_links * prior.share)
                / (counts.sum() + prior_links)
            ),
            level_probs,
        )
        if np.all(np.abs(n_matches - prev_n_matches) <= TOLERANCE * counts):
            break
    return model


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
