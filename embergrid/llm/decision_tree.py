"""A classification tree (Breiman et al., 1984), fitted on a small table and evaluated as SQL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Split(NamedTuple):
    """An internal node that routes rows whose ``feature`` is at most ``threshold`` to ``low``.

    Leaves are represented by their class label.
    """

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int = 10,
    leaf_penalty: float = 4,
) -> Tree:
    """Fit a tree using greedy Gini impurity splits and cost-complexity pruning.

    Each additional leaf must avoid more than ``leaf_penalty`` misclassifications. Ties between
    splits go to the earlier feature, and a leaf with tied class counts predicts false.
    """

    def build_subtree(
        features: np.ndarray, labels: np.ndarray, depth: int
    ) -> tuple[float, Tree]:
        n_positive = int(labels.sum())
        n_negative = int((~labels).sum())
        leaf = (min(n_positive, n_negative) + leaf_penalty, n_positive > n_negative)
        if depth == 0 or not n_positive or not n_negative:
            return leaf
        candidates = [
            (*_find_best_split(values, labels), i)
            for i, values in enumerate(features.T)
        ]
        impurity, threshold, feature = min(
            candidates, key=lambda candidate: candidate[0]
        )
        if impurity == np.inf:
            return leaf
        low_mask = features[:, feature] <= threshold
        low_cost, low = build_subtree(features[low_mask], labels[low_mask], depth - 1)
        high_cost, high = build_subtree(
            features[~low_mask], labels[~low_mask], depth - 1
        )
        split = (low_cost + high_cost, Split(feature, threshold, low, high))
        return min(leaf, split, key=lambda candidate: candidate[0])

    return build_subtree(features, labels, max_depth)[1]


def predict(tree: Tree, features: Sequence[Column]) -> Column:
    """Return the predicted class as a single expression over the feature columns."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values)
    values = values[order]
    cumulative_pos = np.cumsum(labels[order])
    n_low = np.arange(1, len(values))
    n_low_pos = cumulative_pos[:-1]
    n_high = len(values) - n_low
    n_high_pos = cumulative_pos[-1] - n_low_pos
    impurity = n_low_pos * (1 - n_low_pos / n_low) + n_high_pos * (
        1 - n_high_pos / n_high
    )
    impurity[values[1:] == values[:-1]] = np.inf
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )
