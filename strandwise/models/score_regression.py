"""Logistic regression of motif presence on region score, fitted per group and motif."""

import numpy as np
from pyspark.sql import DataFrame

from strandwise.models.blocks import Block, RegionMatrix, Vectors
from strandwise.schemas import GROUP_KEY

TOLERANCE = 1e-8
MAX_PASSES = 1000


class ScoreRegression:
    """Newton's method with step halving, vectorized over all motifs in a group.

    Each motif's linear predictor is parameterized by its ``slope`` and its ``level`` (the logit at ``centre``). The
    centre tracks the weighted mean score, so extreme outliers and large offsets do not cause loss of precision.
    """

    def measure(self, block: Block, model: Vectors) -> Vectors:
        has_score = ~np.isnan(block.scores)
        scores = block.scores[has_score, None]
        labels = block.holds[has_score]
        if not model:
            totals = {
                "regions": len(scores),
                "holders": labels.sum(axis=0),
                "score_sum": scores.sum(),
            }
            for name, mask in (("with", labels > 0), ("without", labels == 0)):
                totals[f"max_{name}"] = np.where(mask, scores, -np.inf).max(
                    axis=0, initial=-np.inf
                )
                totals[f"max_negated_{name}"] = np.where(mask, -scores, -np.inf).max(
                    axis=0, initial=-np.inf
                )
            return totals

        scaled_scores = (scores - model["centre"]) / model["scale"]
        logits = (
            model["level"]
            + model["level_step"]
            + (model["slope"] + model["slope_step"]) * scaled_scores
        )
        tail_odds = np.exp(-np.abs(logits))
        tail_probs = tail_odds / (1 + tail_odds)
        label_errors = labels[:, model["motif_no"].astype(int)] - (logits > 0)
        residuals = label_errors + np.where(logits > 0, tail_probs, -tail_probs)
        weights = tail_probs * (1 - tail_probs)
        return {
            "log_likelihood": (label_errors * logits - np.log1p(tail_odds)).sum(axis=0),
            "gradient": [
                (residuals * scaled_scores**power).sum(axis=0) for power in range(2)
            ],
            "curvature": [
                (weights * scaled_scores**power).sum(axis=0) for power in range(3)
            ],
        }

    def update(self, model: Vectors, totals: Vectors) -> tuple[Vectors, bool]:
        if not model:
            return self._start(totals)
        if model["passes"][0] >= MAX_PASSES:
            raise ArithmeticError(
                "a logistic regression on region scores did not converge"
            )
        (g0, g1), (h0, h1, h2) = totals["gradient"].reshape(2, -1), totals[
            "curvature"
        ].reshape(3, -1)
        slope = model["slope"] + model["slope_step"]
        with np.errstate(all="ignore"):
            centre = model["centre"] + h1 / h0 * model["scale"]
            proposed = {
                "centre": centre,
                "level": model["level"]
                + model["level_step"]
                + slope * (centre - model["centre"]) / model["scale"],
                "slope": slope,
                "level_step": g0 / h0,
                "slope_step": (g1 - h1 / h0 * g0)
                / np.maximum(h2 - h1 / h0 * h1, 1e-12 * h2),
                "log_likelihood": totals["log_likelihood"],
            }
        improved = totals["log_likelihood"] >= model["log_likelihood"] * (1 + 1e-10)
        accepted = improved & np.isfinite(list(proposed.values())).all(axis=0)
        backtracked = model | {
            "level_step": model["level_step"] / 2,
            "slope_step": model["slope_step"] / 2,
        }
        model = model | {
            name: np.where(accepted, values, backtracked[name])
            for name, values in proposed.items()
        }
        relative_steps = [
            abs(model[f"{name}_step"]) / (1 + abs(model[name]))
            for name in ("level", "slope")
        ]
        return (
            model | {"passes": model["passes"] + 1},
            np.max(relative_steps) <= TOLERANCE,
        )

    def _start(self, totals: Vectors) -> tuple[Vectors, bool]:
        """Initialize intercept-only models, skipping motifs with complete or quasi-complete separation."""
        max_scores = np.stack([totals["max_with"], totals["max_without"]])
        min_scores = -np.stack(
            [totals["max_negated_with"], totals["max_negated_without"]]
        )
        estimable = np.flatnonzero((max_scores > min_scores[::-1]).all(axis=0))
        if not len(estimable):
            return {}, True
        n_regions = totals["regions"]
        n_with_motif = totals["holders"][estimable]
        zeros = np.zeros(len(estimable))
        return {
            "motif_no": estimable,
            "regions": n_regions,
            "holders": n_with_motif,
            "scale": np.array([max_scores.max() - min_scores.min()]),
            "centre": zeros + totals["score_sum"] / n_regions,
            "level": np.log(n_with_motif / (n_regions - n_with_motif)),
            **dict.fromkeys(("slope", "level_step", "slope_step"), zeros),
            "log_likelihood": zeros - np.inf,
            "passes": np.zeros(1),
        }, False


def regress_on_scores(region_hits: DataFrame) -> DataFrame:
    """Return the maximum-likelihood fit on raw scores for each group and motif where it is finite and unique."""
    matrix = RegionMatrix.of(region_hits, GROUP_KEY)
    fits = (
        matrix.fit(ScoreRegression())
        .selectExpr(
            "*", "posexplode(CAST(model.motif_no AS ARRAY<INT>)) AS (place, motif_no)"
        )
        .selectExpr(
            "*",
            "(model.slope[place] + model.slope_step[place]) / model.scale[0] AS slope",
        )
    )
    return matrix.with_names(fits).selectExpr(
        *GROUP_KEY,
        "motif_id",
        "bigint(model.regions[0]) AS region_count",
        "bigint(model.holders[place]) AS regions_with_motif",
        "model.level[place] + model.level_step[place] - slope * model.centre[place] AS intercept",
        "slope",
        "model.log_likelihood[place] AS log_likelihood",
    )
