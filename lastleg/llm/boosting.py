"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a single SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lastleg.llm.calibration import sigmoid


class Split(NamedTuple):
    """An internal tree node. Each child is either another split or a leaf value."""

    feature: int
    at_most: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the logistic loss. Features are small non-negative ints, one row per example."""
        unique_rows, weights = np.unique(
            np.column_stack([features, labels]), axis=0, return_counts=True
        )
        features = unique_rows[:, :-1]
        labels = unique_rows[:, -1]
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    weights * (labels - probs),
                    weights * probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features: str) -> str:
        """Return a SQL expression for the margin, where ``features`` is a SQL expression for the feature array."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            return f"if({features}[{node.feature}] <= {node.at_most}, {to_sql(node.low)}, {to_sql(node.high)})"

        return " + ".join(map(to_sql, self.trees))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    """Grow a tree greedily by gain. The 1 in each denominator is an L2 penalty that shrinks low-support leaves."""
    residual = residuals.sum()
    hessian = hessians.sum()
    best_gain = residual**2 / (hessian + 1) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else ()):
        left_residual, left_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + 1) + (
            residual - left_residual
        ) ** 2 / (hessian - left_hessian + 1)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual / (hessian + 1))
    left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (left, ~left)
    )
    return Split(*best_split, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    left = features[:, node.feature] <= node.at_most
    return np.where(
        left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
