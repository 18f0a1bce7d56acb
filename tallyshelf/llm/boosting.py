"""Gradient-boosted trees for binary classification, trained on a bounded sample and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, lit, size

from tallyshelf.llm.expressions import nested_literal, let
from tallyshelf.llm.logistic import sigmoid

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees in heap order. Rows go right if the feature exceeds the split threshold."""

    depth: int
    trees: list[dict[str, list]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on logistic loss. Features are small integers, so every threshold is evaluated."""
        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            fitted_trees.append(
                _fit_tree(
                    features, labels - probs, probs * (1 - probs), depth, learning_rate
                )
            )
            margins += cls(depth, fitted_trees[-1:]).margins(features)
        return cls(depth, fitted_trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        log_odds = np.zeros(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                nodes = _route_to_children(
                    features, nodes, tree["features"], tree["cuts"]
                )
            log_odds += np.take(tree["leaves"], nodes - len(tree["cuts"]))
        return log_odds

    def margin(self, features: Column) -> Column:
        """Return a column expression that computes the log-odds from a feature array column."""
        trees = nested_literal(
            self.trees,
            "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>",
        )

        def predict_tree(tree: Column, values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            leaf_node = aggregate(
                array_repeat(lit(0), self.depth), lit(0), select_child
            )
            return tree["leaves"][leaf_node - size(tree["cuts"])]

        def sum_predictions(values: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
            )

        return let(features, sum_predictions)


def _fit_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> dict[str, list]:
    num_bins = int(features.max()) + 1
    nodes, split_features, thresholds = np.zeros(len(features), np.int64), [], []
    for level in range(depth):
        residual_sum, hessian_sum = (
            _build_histograms(
                features, nodes - len(thresholds), weights, 2**level, num_bins
            ).cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gain = _structure_score(residual_sum, hessian_sum) + _structure_score(
            residual_sum[..., -1:] - residual_sum, hessian_sum[..., -1:] - hessian_sum
        )
        best_features, best_thresholds = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), num_bins
        )
        split_features += best_features.tolist()
        thresholds += best_thresholds.tolist()
        nodes = _route_to_children(features, nodes, split_features, thresholds)
    residual_sum, hessian_sum = (
        np.bincount(nodes - len(thresholds), weights, 2**depth)
        for weights in (residuals, hessians)
    )
    return {
        "features": split_features,
        "cuts": thresholds,
        "leaves": (learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
        .round(5)
        .tolist(),
    }


def _build_histograms(
    features: np.ndarray,
    node_indices: np.ndarray,
    weights: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum the weights by node, feature and bin, one feature at a time to avoid copying the feature matrix."""
    node_offsets = node_indices * num_bins
    histograms = [
        np.bincount(node_offsets + feature, weights, num_nodes * num_bins)
        for feature in features.T
    ]
    return np.stack(
        [histogram.reshape(num_nodes, num_bins) for histogram in histograms], axis=1
    )


def _structure_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _L2_PENALTY)


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: list[int],
    thresholds: list[int],
) -> np.ndarray:
    return (
        2 * nodes
        + 1
        + (
            features[np.arange(len(nodes)), np.take(split_features, nodes)]
            > np.take(thresholds, nodes)
        )
    )
