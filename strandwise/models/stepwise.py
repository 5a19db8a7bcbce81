"""Stepwise selection of independent signals: select the most enriched motif, drop its regions, and retest."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from strandwise.functions.exact_test import neg_log10_pvalues
from strandwise.models.blocks import Block, RegionMatrix, Vectors
from strandwise.operators.enrichment import TIE_DIGITS
from strandwise.schemas import CONTINGENCY_COLUMNS, MOTIF
from strandwise.settings import FALSE_DISCOVERY_RATE, check_probability

_SELECTION_FIELDS = ("motif_no", *CONTINGENCY_COLUMNS, "log10_fdr")


@dataclass(frozen=True)
class StepwiseSelection:
    """Forward selection: the model stores the selected motifs, and the statistics are 2x2 tables of remaining regions."""

    min_log10_fdr: float

    def measure(self, block: Block, model: Vectors) -> Vectors:
        remaining = (
            block.per_region(np.isin(np.arange(block.width), model.get("motif_no", [])))
            == 0
        )
        group_masks = np.stack(
            [remaining & block.is_condition, remaining & ~block.is_condition]
        )
        return {
            "holders": list(map(block.per_motif, group_masks)),
            "regions": group_masks.sum(axis=1),
        }

    def update(self, model: Vectors, totals: Vectors) -> tuple[Vectors, bool]:
        (a, c), (n_condition, n_control) = (
            totals["holders"].reshape(2, -1),
            totals["regions"],
        )
        tested = np.flatnonzero((a > 0) & (c > 0))
        a, b, c, d = tables = np.stack([a, n_condition - a, c, n_control - c])[
            :, tested
        ]
        neg_log10_p = neg_log10_pvalues(tables)
        order = np.argsort(neg_log10_p)
        log10_fdr = np.empty(len(tested))
        rank_fraction = np.linspace(1, 0, len(tested), endpoint=False)
        log10_fdr[order] = np.maximum.accumulate(
            neg_log10_p[order] + np.log10(rank_fraction)
        )

        candidates = (log10_fdr > self.min_log10_fdr) & (a * d > b * c)
        if not candidates.any():
            return model, True
        best = np.argmax(
            candidates
            & (neg_log10_p >= neg_log10_p[candidates].max() * (1 - 10.0**-TIE_DIGITS))
        )
        selection = (tested[best], *tables[:, best], log10_fdr[best])
        return {
            name: np.append(model.get(name, []), value)
            for name, value in zip(_SELECTION_FIELDS, selection)
        }, False


def select_motifs_stepwise(
    region_hits: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each comparison's selected motifs by round, with their counts and significance at selection time."""
    matrix = RegionMatrix.of(region_hits, ["comparison"], MOTIF, dense=False)
    models = matrix.fit(StepwiseSelection(-math.log10(check_probability("fdr", fdr))))
    selections = models.selectExpr(
        "*", "posexplode(CAST(model.motif_no AS ARRAY<INT>)) AS (step, motif_no)"
    )
    return matrix.with_names(selections).selectExpr(
        "comparison",
        "step + 1 AS round_no",
        *MOTIF,
        *[f"bigint(model.{cell}[step]) AS {cell}" for cell in CONTINGENCY_COLUMNS],
        "model.log10_fdr[step] AS log10_fdr",
    )
