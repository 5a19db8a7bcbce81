"""Classify regions as condition or control using all their motifs as features."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.models.blocks import Block, RegionMatrix, Vectors
from strandwise.operators.distribution import prepare_lookup
from strandwise.schemas import GROUP_KEY, REGION_KEY

# A fit has converged when every weight is within about this fraction of its standard error of the optimum.
TOLERANCE = 1e-3
MAX_PASSES = 1000
LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class ConditionClassifier:
    """Logistic regression on motif presence, with a ridge penalty centred on each motif's marginal log odds ratio.

    With few regions this approaches naive Bayes, which needs little data. With many it approaches the joint
    fit, which does not double-count near-duplicate motifs.

    The model is fitted with L-BFGS, so each iteration returns one value per motif. ``point`` is the current
    iterate in standardized feature space, and ``weights`` are the coefficients at the trial point ``point + step``.
    """

    ridge: float

    def measure(self, block: Block, model: Vectors) -> Vectors:
        if not model:
            class_masks = np.stack([block.is_condition, ~block.is_condition])
            return {
                "holders": list(map(block.per_motif, class_masks)),
                "regions": class_masks.sum(axis=1),
            }
        logits = model["weights"][0] + block.per_region(model["weights"][1:])
        residuals = (1 + np.tanh(logits / 2)) / 2 - block.is_condition
        return {
            "loss": (np.logaddexp(0, logits) - block.is_condition * logits).sum(),
            "gradient": np.append(residuals.sum(), block.per_motif(residuals)),
        }

    def update(self, model: Vectors, totals: Vectors) -> tuple[Vectors, bool]:
        if not model:
            return self._start(totals)
        prior_offsets = model["weights"][1:] - model["prior"]
        gradient = totals["gradient"]
        loss = totals["loss"] + self.ridge / 2 * prior_offsets @ prior_offsets
        scaled_grad = (
            gradient
            + np.append(0, self.ridge * prior_offsets - model["shares"] * gradient[0])
        ) / model["scale"]
        if np.abs(scaled_grad).max() < TOLERANCE:
            return {"weights": model["weights"]}, True
        if model["passes"][0] >= MAX_PASSES:
            raise ArithmeticError("a classifier of regions did not converge")

        if (
            loss[0]
            > model["loss"][0] * (1 + 1e-12) + 1e-4 * model["slope"] @ model["step"]
        ):
            model = model | {"step": model["step"] / 2}
        else:
            history = model["history"].reshape(-1, 2, len(scaled_grad))
            if model["step"] @ (scaled_grad - model["slope"]) > 0:
                history = np.array(
                    [
                        *history[1 - LBFGS_HISTORY_SIZE :],
                        (model["step"], scaled_grad - model["slope"]),
                    ]
                )
            accepted_state = {
                "point": model["point"] + model["step"],
                "loss": loss,
                "slope": scaled_grad,
            }
            model = (
                model
                | accepted_state
                | {
                    "history": history,
                    "step": -_apply_inverse_hessian(scaled_grad, history),
                }
            )
        weights = (model["point"] + model["step"]) / model["scale"]
        weights[0] -= model["shares"] @ weights[1:]
        return model | {"weights": weights, "passes": model["passes"] + 1}, False

    def _start(self, totals: Vectors) -> tuple[Vectors, bool]:
        (condition_hits, control_hits), (n_condition, n_control) = (
            totals["holders"].reshape(2, -1),
            totals["regions"],
        )
        if not (n_condition and n_control):
            return {}, True
        means = (condition_hits + control_hits) / (n_condition + n_control)
        curvature = n_condition * n_control / (n_condition + n_control)
        scale = np.sqrt(
            np.append(curvature, curvature * means * (1 - means) + self.ridge)
        )
        weights = np.append(
            np.log(n_condition / n_control), np.zeros(len(condition_hits))
        )
        return {
            "prior": np.log(
                (condition_hits + 1)
                * (n_control - control_hits + 1)
                / ((n_condition - condition_hits + 1) * (control_hits + 1))
            ),
            "shares": means,
            "scale": scale,
            "weights": weights,
            "point": weights * scale,
            **dict.fromkeys(("step", "slope"), np.zeros(len(weights))),
            "loss": np.array([np.inf]),
            "history": np.zeros(0),
            "passes": np.zeros(1),
        }, False


def _apply_inverse_hessian(slope: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Multiply the gradient ``slope`` by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    ``history`` holds the (step, gradient change) pairs of earlier iterations.
    """
    alphas = []
    for step, grad_diff in history[::-1]:
        alphas.append(step @ slope / (step @ grad_diff))
        slope = slope - alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        slope = slope * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        slope = slope + (alpha - grad_diff @ slope / (step @ grad_diff)) * step
    return slope


def train_classifier(region_hits: DataFrame, ridge: float = 20.0) -> DataFrame:
    """Return ``comparison, motif_id, weight`` for comparisons with both groups. The intercept has a null ``motif_id``."""
    matrix = RegionMatrix.of(region_hits, ["comparison"], dense=False)
    return (
        matrix.fit(ConditionClassifier(ridge))
        .selectExpr("comparison", "posexplode(model.weights) AS (place, weight)")
        .selectExpr("comparison", "place - 1 AS motif_no", "weight")
        .join(matrix.vocabulary, ["comparison", "motif_no"], "left")
        .selectExpr("comparison", "motif_id", "weight")
    )


def score_regions(region_hits: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict ``condition_probability`` for every region whose comparison has weights."""
    terms = region_hits.selectExpr(
        *GROUP_KEY, *REGION_KEY, "explode(array(NULL, motif_id)) AS motif_id"
    ).distinct()

    def with_null_safe_key(df: DataFrame) -> DataFrame:
        return df.selectExpr("* EXCEPT (motif_id)", "struct(motif_id) AS term")

    return (
        with_null_safe_key(terms)
        .join(prepare_lookup(with_null_safe_key(weights)), ["comparison", "term"])
        .groupBy(*GROUP_KEY, *REGION_KEY)
        .agg(
            expr(
                "1 / (1 + exp(-sum(CAST(weight AS DECIMAL(18, 12))))) AS condition_probability"
            )
        )
    )
