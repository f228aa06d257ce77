"""Gradient-boosted trees with isotonic calibration, for a dense feature matrix of bounded size.

The fitted model is a few small arrays, so tasks can extract features and score them in one pass.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 256
_LEAF_PENALTY = 1.0
# Minimum Hessian sum per leaf; prevents a leaf from overfitting to a few mislabelled samples.
_MIN_LEAF_WEIGHT = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order, one per row; leaf values sum to the log-odds."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        node = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + (values > self.thresholds[tree, node])
        return self.start + self.leaves[tree, node - n_leaves].sum(axis=1)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint bin edges that spread the distinct values evenly across bins."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _BINS:
        edges = edges[np.linspace(0, len(edges) - 1, _BINS - 1).astype(int)]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Minimise the logistic loss with Newton steps, growing each tree level by level."""
    n_features = samples.shape[1]
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    )

    margins = np.full(len(samples), base_margin)
    for tree in range(n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        node = np.zeros(len(samples), np.int64)
        for n_nodes in (1 << level for level in range(depth)):
            hist_idx = (
                (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
            ).ravel()
            grad, hess = (
                np.bincount(
                    hist_idx,
                    np.repeat(weights, n_features),
                    n_nodes * n_features * _BINS,
                )
                .reshape(n_nodes, n_features, _BINS)
                .cumsum(axis=2)
                for weights in derivatives
            )
            right_grad = grad[..., -1:] - grad
            right_hess = hess[..., -1:] - hess
            gain = grad**2 / (hess + _LEAF_PENALTY)
            gain += right_grad**2 / (right_hess + _LEAF_PENALTY)
            # The last edge sends every sample left and is the fallback if no split is allowed.
            gain[..., :-1][
                np.minimum(hess, right_hess)[..., :-1] < _MIN_LEAF_WEIGHT
            ] = -1
            feature, split_bin = np.divmod(
                gain.reshape(n_nodes, -1).argmax(axis=1), _BINS
            )
            model.features[tree, n_nodes : 2 * n_nodes] = feature
            model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
            node = 2 * node + (
                bins[np.arange(len(samples)), feature[node]] > split_bin[node]
            )
        grad, hess = (np.bincount(node, weights, 1 << depth) for weights in derivatives)
        model.leaves[tree] = learning_rate * grad / (hess + _LEAF_PENALTY)
        margins += model.leaves[tree, node]
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on margins and return its knots.

    Uses pool adjacent violators (PAVA): adjacent pools are merged until positive rates increase.
    """
    distinct, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, count, positives in zip(
        distinct, np.bincount(inverse), np.bincount(inverse, labels), strict=True
    ):
        low = high
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            low, _, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
        pools.append((low, high, count, positives))
    pool_stats = np.array(pools or [(0, 0, 1, 0)], np.float64)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 3] / pool_stats[:, 2], 2)


@dataclass(frozen=True)
class CalibratedTrees:
    """Tree ensembles whose mean margin is calibrated to a probability by isotonic regression."""

    ensembles: list[BoostedTrees]
    knots: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> "CalibratedTrees":
        """Fit one ensemble per held-out fold, then calibrate on the out-of-fold margins.

        With a single class the probability always equals its label; with no labels it is 0.
        """
        ensembles, margins = [], np.zeros(len(samples))
        for fold in np.unique(folds):
            held_out = folds == fold
            ensembles.append(fit_trees(samples[~held_out], labels[~held_out]))
            margins[held_out] = ensembles[-1].margins(samples[held_out])
        return cls(ensembles, fit_isotonic(margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        margins = sum(
            (trees.margins(samples) for trees in self.ensembles), np.zeros(len(samples))
        )
        return np.interp(margins / max(len(self.ensembles), 1), *self.knots)
