"""A generalised additive model with pairwise interactions, fitted by cyclic boosting (Lou et al., 2013).

Every term is a lookup table over the bins of one or two features. Boosting cycles through the terms and adds a
shallow tree to each table, so the fitted model consists only of those tables and is directly interpretable.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# L2 regularization, which keeps the update small for leaves with few examples.
_RIDGE = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: up to ``bins`` per feature, ``pairs`` interactions, and ``cycles`` over the terms."""

    bins: int = 64
    pairs: int = 4
    cycles: int = 60
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature, and log-odds ``tables`` keyed by each term's feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the interactions that best explain the residuals. With no examples, predict 0.5."""
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [], {})
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(values, config.bins) for values in features.T],
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histogram(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's cell index in the term's table, and the residual and Hessian sums per cell."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = logistic(log_odds)
        sums = [
            np.bincount(cells, values, np.prod(shape))
            for values in (labels - probs, probs * (1 - probs))
        ]
        return cells, np.reshape(sums, (2, *shape))

    def boost(terms: list[tuple[int, ...]], depth: int) -> None:
        for term in terms * config.cycles:
            cells, histogram = build_histogram(term)
            step = config.learning_rate * _fit_tree(histogram, depth)
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells]

    boost([(feature,) for feature in range(len(bins))], depth=2)
    ranked_pairs = sorted(
        combinations(range(len(bins)), 2),
        key=lambda pair: -_compute_split_gains(build_histogram(pair)[1]).max(),
    )
    boost(ranked_pairs[: config.pairs], depth=1)
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced so that gaps in the tails can also be split."""
    fractions = np.linspace(0, 1, max_bins // 2 + 1)[1:-1]
    return np.unique(
        [*np.quantile(values, fractions), *(values.min() + fractions * np.ptp(values))]
    )


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return, for every cell, the gain from splitting each axis immediately after it."""
    leaves = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [np.cumsum(leaf, axis) for leaf in leaves]
        leaves = left_sums + [left.take([-1], axis) - left for left in left_sums]
    return sum(residual**2 / (hessian + _RIDGE) for residual, hessian in leaves)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree that splits each axis once per level, and return the Newton step for every cell."""
    steps = np.full(
        histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + _RIDGE)
    )
    if depth and steps.size > 1:
        gains = _compute_split_gains(histogram)
        # Splits within a gap between examples have equal gain; the middle one leaves the widest margin.
        best_splits = np.argwhere(gains >= gains.max())
        for leaf in product(
            *(
                (slice(split + 1), slice(split + 1, None))
                for split in best_splits[len(best_splits) // 2]
            )
        ):
            steps[leaf] = _fit_tree(histogram[(slice(None), *leaf)], depth - 1)
    return steps
