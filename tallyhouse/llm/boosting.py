"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from typing import NamedTuple

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.2
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_PENALTY = 5.0
# Without a minimum, every tree would isolate the same few mislabelled samples and never learn to classify similar ones.
_MIN_LEAF_ROWS = 10
# The minimum leaf size is lowered if the minority class is too small to fill this many leaves.
_LEAVES_PER_LABEL = 3


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and, above its threshold, ``2i + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        tree = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        node = np.zeros((len(samples), len(tree)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.prior + self.leaves[tree, node - num_internal_nodes].sum(axis=1)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    bin_edges = np.stack([_compute_bin_edges(values) for values in samples.T])
    bins = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((trees, 2**depth)),
    )

    margins = np.full(len(labels), prior)
    sample_idx = np.arange(len(labels))
    min_leaf_rows = np.clip(
        np.bincount(labels, minlength=2).min() // _LEAVES_PER_LABEL, 1, _MIN_LEAF_ROWS
    )
    for tree in range(trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        node = np.zeros_like(sample_idx)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                node * _BINS + bins, num_nodes, residuals, hessians, min_leaf_rows
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (bins[feature[node], sample_idx] > split_bin[node])
        residual_sums = np.bincount(node, residuals, 2**depth)
        hessian_sums = np.bincount(node, hessians, 2**depth)
        model.leaves[tree] = (
            _LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
        )
        margins += model.leaves[tree, node]
    return model


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, clamping margins to the fitted range."""
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression with the pool adjacent violators algorithm. Empty input gives a constant 0."""
    if not len(margins):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools: list[tuple[float, int, int]] = []
    for positives, count in zip(np.bincount(inverse, labels), np.bincount(inverse)):
        width = 1
        while pools and pools[-1][0] * count >= positives * pools[-1][1]:
            previous = pools.pop()
            positives = positives + previous[0]
            count = count + previous[1]
            width = width + previous[2]
        pools.append((positives, count, width))
    positives, count, widths = map(np.array, zip(*pools))
    return Calibration(unique_margins, np.repeat(positives / count, widths))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, sampled evenly from the midpoints between distinct values and padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1))
        .round()
        .astype(np.int64)
    ]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    histogram_idx: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the last bin of the left child."""

    def cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, num_nodes * _BINS).reshape(num_nodes, _BINS)
            for idx in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    residual_sums, hessian_sums, counts = map(
        cumulative_histogram, (residuals, hessians, None)
    )
    left_score = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right_score = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    is_valid = np.minimum(counts, counts[..., -1:] - counts) >= min_leaf_rows
    # Splitting after the last bin leaves the node unsplit, which is always allowed.
    is_valid[..., -1] = True
    return np.divmod(
        np.where(is_valid, left_score + right_score, -np.inf)
        .reshape(num_nodes, -1)
        .argmax(axis=1),
        _BINS,
    )
