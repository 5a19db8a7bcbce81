"""Gradient-boosted trees on integer features, fitted on a small table and evaluated as one Spark SQL expression."""

from dataclasses import dataclass

import numpy as np

from strandwise.llm.recurrent import sigmoid

NUM_TREES = 60
MAX_TREE_DEPTH = 4
LEARNING_RATE = 0.3
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features_expr: str) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: "Leaf | Split"
    high: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.at_most
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features_expr: str) -> str:
        return f"if({features_expr}[{self.feature}] <= {self.at_most}, {self.low.sql(features_expr)}, {self.high.sql(features_expr)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier that predicts ``sigmoid(slope * margin + offset)``, where the margin is the sum of tree outputs."""

    trees: tuple[Leaf | Split, ...]
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = NUM_TREES,
        max_depth: int = MAX_TREE_DEPTH,
    ) -> "BoostedTrees":
        """Fit each tree as a damped Newton step on the logistic loss. Features must be non-negative."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probabilities = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                    max_depth,
                )
            )
            margins += trees[-1].predict(features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a model with the same trees, calibrated by Platt scaling on held-out rows."""
        num_positive = labels.sum()
        num_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design_matrix = np.stack(
            [self._margins(features), np.ones(len(labels))], axis=1
        )
        # The second derivative of the logistic loss is at most 1/4, so steps using this Hessian bound cannot overshoot.
        inverse_hessian = np.linalg.pinv(design_matrix.T @ design_matrix / 4)
        coefficients = np.zeros(2)
        while (
            np.abs(
                step := inverse_hessian
                @ (design_matrix.T @ (targets - sigmoid(design_matrix @ coefficients)))
            ).max()
            > 1e-7
        ):
            coefficients += step
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(features) + self.offset)

    def sql(self, features_expr: str) -> str:
        """Return the SQL equivalent of :meth:`probabilities` for the array expression ``features_expr``."""
        margin = " + ".join(tree.sql(features_expr) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.offset!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Leaf | Split:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + 1e-6
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else ()):
        low_residual, low_hessian = (
            np.bincount(values, weights).cumsum() for weights in (residuals, hessians)
        )
        gains = low_residual**2 / (low_hessian + L2_REGULARIZATION)
        gains += (residual_sum - low_residual) ** 2 / (
            hessian_sum - low_hessian + L2_REGULARIZATION
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return Leaf(
            float(LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION))
        )
    is_low = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    ]
    return Split(*best_split, *children)
