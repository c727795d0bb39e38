"""Gradient-boosted trees on small integer features, evaluated as a Spark expression.

The model is fitted on a training set of bounded size. The trees are then embedded as a literal and traversed with
``aggregate``, so candidates can be scored in place in each document's array, without a Python UDF or a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal

# Feature values start at 0 and are clipped to the last bin.
BINS = 64

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
)
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees stored in heap order.

    Node ``n`` branches to ``2n + 2`` if its feature exceeds its threshold, and to ``2n + 1`` otherwise.
    """

    trees: list[dict[str, list]]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit each tree to the Newton step of the logistic loss, level by level, using gradient histograms."""
        features = np.minimum(features, BINS - 1)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(rounds):
            probs = sigmoid(margins)
            gradients = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(labels), int)
            split_features = []
            thresholds = []
            for level in range(depth):
                level_features, level_thresholds = _find_best_splits(
                    features, nodes, 2**level, gradients, hessians
                )
                nodes = 2 * nodes + (
                    features[np.arange(len(labels)), level_features[nodes]]
                    > level_thresholds[nodes]
                )
                split_features += level_features.tolist()
                thresholds += level_thresholds.tolist()
            sums = np.bincount(nodes, gradients, 2**depth), np.bincount(
                nodes, hessians, 2**depth
            )
            leaf_values = learning_rate * sums[0] / (sums[1] + _LEAF_PENALTY)
            margins += leaf_values[nodes]
            trees.append(
                {
                    "features": split_features,
                    "cuts": thresholds,
                    "leaves": leaf_values.tolist(),
                }
            )
        return cls(trees, depth)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of a feature matrix."""
        features, margins = np.minimum(features, BINS - 1), np.zeros(len(features))
        for tree in self.trees:
            split_features, thresholds, leaf_values = map(np.array, tree.values())
            nodes = np.zeros(len(features), int)
            for _ in range(self.depth):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        features[np.arange(len(features)), split_features[nodes]]
                        > thresholds[nodes]
                    )
                )
            margins += leaf_values[nodes - len(thresholds)]
        return margins

    def margin(self, features: Column) -> Column:
        """Predict the log-odds for an array column of features."""

        def predict_tree(tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                value = F.least(features[tree["features"][node]], F.lit(BINS - 1))
                return 2 * node + 1 + (value > tree["cuts"][node]).cast("int")

            leaf_node = F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.lit(0), select_child
            )
            return tree["leaves"][leaf_node - F.size(tree["cuts"])]

        return F.aggregate(
            typed_literal(self.trees, _TREES_SCHEMA),
            F.lit(0.0),
            lambda acc, tree: acc + predict_tree(tree),
        )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out examples, returning the slope and intercept that calibrate the margins."""
    num_positives = labels.sum()
    num_negatives = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coeffs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ coeffs)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + np.eye(2)
        coeffs += np.linalg.solve(
            hessian, inputs.T @ (targets - probs) + prior - coeffs
        )
    return float(coeffs[0]), float(coeffs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_features = features.shape[1]
    bin_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * BINS + features
    ).reshape(-1)

    def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            bin_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * BINS,
        )
        return sums.reshape(num_nodes, num_features, BINS).cumsum(axis=2)

    left_grad = build_cumulative_histogram(gradients)
    left_hess = build_cumulative_histogram(hessians)
    right_gain = (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + _LEAF_PENALTY
    )
    return np.divmod(
        (left_grad**2 / (left_hess + _LEAF_PENALTY) + right_gain)
        .reshape(num_nodes, -1)
        .argmax(axis=1),
        BINS,
    )
