"""Gradient-boosted trees with logistic loss, fitted on a bounded sample and compiled to a single SQL expression."""

from dataclasses import dataclass

import numpy as np

from reelmill.llm.logistic import sigmoid

L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5
SPLITS_PER_FEATURE = 32


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows whose ``feature`` is at most ``cut`` go to ``low``. Leaves are plain floats."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.cut,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({features_col}[{tree.feature}] <= {tree.cut}, {_tree_to_sql(tree.low, features_col)}, {_tree_to_sql(tree.high, features_col)})"


def _sum_sql(terms: list[str]) -> str:
    """Sum the terms as a balanced tree to keep the SQL expression shallow."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent quantiles. Uses distinct values so that rare ones also get thresholds."""
    quantiles = np.unique(
        np.quantile(
            np.unique(values),
            np.linspace(0, 1, SPLITS_PER_FEATURE + 1),
            method="nearest",
        )
    )
    return (quantiles[:-1] + quantiles[1:]) // 2


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees over integer features, whose leaf values sum to log odds."""

    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ):
        """Fit trees sequentially, each taking a Newton step on the loss of the current ensemble."""
        splits = [
            (feature, int(threshold))
            for feature, values in enumerate(features.T)
            for threshold in _compute_split_thresholds(values)
        ]
        left_mask = np.zeros((len(labels), len(splits)), np.float32)
        for index, (feature, threshold) in enumerate(splits):
            left_mask[:, index] = features[:, feature] <= threshold

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + L2_REGULARIZATION)

        def grow_tree(
            row_indices: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
        ) -> Split | float:
            node_sums = grad_hess[:, row_indices].sum(axis=1, keepdims=True)
            if remaining_depth and splits:
                left_sums = grad_hess[:, row_indices] @ left_mask[row_indices]
                gains = (
                    score_node(left_sums)
                    + score_node(node_sums - left_sums)
                    - score_node(node_sums)
                )
                if gains[best := gains.argmax()] > MIN_GAIN:
                    child_indices = (
                        row_indices[left_mask[row_indices, best] == is_left]
                        for is_left in (1, 0)
                    )
                    return Split(
                        *splits[best],
                        *(
                            grow_tree(indices, grad_hess, remaining_depth - 1)
                            for indices in child_indices
                        ),
                    )
            return round(
                float(
                    learning_rate
                    * node_sums[0, 0]
                    / (node_sums[1, 0] + L2_REGULARIZATION)
                ),
                4,
            )

        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = sigmoid(log_odds)
            grad_hess = np.array([labels - probs, probs * (1 - probs)], np.float32)
            trees.append(grow_tree(np.arange(len(labels)), grad_hess, max_depth))
            log_odds += _predict_tree(trees[-1], features)
        return cls(trees)

    def odds(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, features_col: str) -> str:
        """Return a SQL expression for the log odds of the feature array named by ``features_col``."""
        return _sum_sql([_tree_to_sql(tree, features_col) for tree in self.trees])
