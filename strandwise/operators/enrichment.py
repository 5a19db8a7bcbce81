"""Enrichment tests on 2x2 contingency tables: exact p-values, odds ratios, FDR correction, ranking and calls."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, when

from strandwise import schemas
from strandwise.functions.columns import (
    log2_effect,
    motif_label,
    neg_log10,
    round_significant,
    zero_below,
)
from strandwise.functions.exact_test import conditional_odds_ratios, neg_log10_pvalues
from strandwise.operators.counting import add_motif_fractions
from strandwise.schemas import CONTINGENCY_COLUMNS, MOTIF
from strandwise.settings import FALSE_DISCOVERY_RATE, check_probability

# Statistics that agree to this many significant digits are treated as ties when ranking.
TIE_DIGITS = 9
BANDS_PER_FOLD = 1024
CALL_COLUMNS = (
    *MOTIF,
    "motif_label",
    "log10_fdr",
    "log2_odds_ratio",
    "verdict",
    "condition_label",
    "control_label",
)


def add_fisher_pvalues(
    tables: DataFrame, cells: Sequence[str] = CONTINGENCY_COLUMNS
) -> DataFrame:
    """Add ``neg_log10_p`` from a two-sided Fisher's exact test."""

    @arrow_udf(schemas.DOUBLE)
    def neg_log10_p(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        return pa.array(neg_log10_pvalues(np.stack([a, b, c, d])))

    return tables.withColumn("neg_log10_p", neg_log10_p(*cells))


def add_odds_ratios(tables: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add the conditional maximum-likelihood ``odds_ratio`` and its exact bounds ``odds_low`` and ``odds_high``."""
    check_probability("confidence", confidence)
    result_schema = schemas.struct(
        odds_ratio=schemas.DOUBLE, odds_low=schemas.DOUBLE, odds_high=schemas.DOUBLE
    )

    @arrow_udf(result_schema)
    def estimate_odds(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        columns = conditional_odds_ratios(np.stack([a, b, c, d]), confidence)
        return pa.StructArray.from_arrays(list(columns), result_schema.names)

    return tables.withColumn("_odds", estimate_odds(*CONTINGENCY_COLUMNS)).selectExpr(
        "* EXCEPT (_odds)", "_odds.*"
    )


def adjust_pvalues(
    tests: DataFrame, family_keys: Sequence[str] = ("comparison",)
) -> DataFrame:
    """Add ``log10_fdr``, the Benjamini-Hochberg correction within each test family, computed in log space.

    A family has one row per motif, so its size does not grow with the genome or the regions.
    """
    partition = f"PARTITION BY {', '.join(family_keys)}"
    window_spec = f"{partition} ORDER BY neg_log10_p"
    rank_fraction = (
        f"1 - (rank() OVER ({window_spec}) - 1) / count(*) OVER ({partition})"
    )
    return (
        tests.selectExpr("*", f"neg_log10_p + log10({rank_fraction}) AS _scaled")
        .selectExpr(
            "* EXCEPT (_scaled)", f"max(_scaled) OVER ({window_spec}) AS log10_fdr"
        )
        .withColumns({name: zero_below(name) for name in ("neg_log10_p", "log10_fdr")})
    )


def adjust_pvalues_distributed(tests: DataFrame) -> DataFrame:
    """Compute :func:`adjust_pvalues` for materialized tests where one comparison may not fit in a single task.

    Tests are ranked within narrow bands of ``neg_log10_p``. Windows that span bands process only one row per band.
    """
    band_keys = ["comparison", "_band"]
    banded = tests.selectExpr(
        "*", f"floor(ln(1 + neg_log10_p) * {BANDS_PER_FOLD}) AS _band"
    )
    band_window = f"OVER (PARTITION BY {', '.join(band_keys)} ORDER BY neg_log10_p"
    ranks = (
        banded.groupBy(*band_keys, "neg_log10_p")
        .count()
        .selectExpr("*", f"sum(count) {band_window} DESC) AS in_band")
    )
    band_counts = banded.groupBy(*band_keys).count()
    band_counts = band_counts.selectExpr(
        *band_keys,
        "sum(count) OVER (PARTITION BY comparison ORDER BY _band DESC) - count AS stronger",
        "sum(count) OVER (PARTITION BY comparison) AS family",
    )
    scaled = ranks.join(band_counts, band_keys).selectExpr(
        "*", "neg_log10_p + log10((stronger + in_band) / family) AS scaled"
    )
    preceding_bands = "OVER (PARTITION BY comparison ORDER BY _band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lower_bounds = (
        scaled.groupBy(*band_keys)
        .agg(F.max("scaled").alias("top"))
        .selectExpr(*band_keys, f"max(top) {preceding_bands} AS least")
    )
    adjusted = scaled.join(lower_bounds, band_keys).selectExpr(
        *band_keys,
        "neg_log10_p",
        f"greatest(least, max(scaled) {band_window})) AS log10_fdr",
    )
    joined = banded.join(adjusted, [*band_keys, "neg_log10_p"]).select(
        *tests.columns, "log10_fdr"
    )
    return joined.withColumns(
        {name: zero_below(name) for name in ("neg_log10_p", "log10_fdr")}
    )


def run_fisher_tests(
    tables: DataFrame,
    family_keys: Sequence[str] = ("comparison",),
    cells: Sequence[str] = CONTINGENCY_COLUMNS,
) -> DataFrame:
    """Add ``neg_log10_p`` and ``log10_fdr``, unrounded."""
    return adjust_pvalues(add_fisher_pvalues(tables, cells), family_keys)


def rank_motifs(tests: DataFrame) -> DataFrame:
    """Add ``motif_rank`` per comparison, ordered by significance, then effect size, then abundance, then name."""
    sort_keys = {"_strength": "neg_log10_p", "_effect": "odds_ratio"}
    return tests.withColumns(
        {key: round_significant(name, TIE_DIGITS) for key, name in sort_keys.items()}
    ).selectExpr(
        "* EXCEPT (_strength, _effect)",
        """bigint(row_number() OVER (
               PARTITION BY comparison
               ORDER BY _strength DESC, _effect DESC, condition_withmotif DESC, motif_id, motif_alt_id NULLS FIRST
           )) AS motif_rank""",
    )


def build_enrichment_table(tables: DataFrame) -> DataFrame:
    """Return the ranked results of every comparison, with double columns rounded to three significant digits."""
    ranked = rank_motifs(adjust_pvalues(add_odds_ratios(add_fisher_pvalues(tables))))
    effect_cols = {
        "log2_odds_ratio": "odds_ratio",
        "conf_low": "odds_low",
        "conf_high": "odds_high",
    }
    double_cols = [
        field.name for field in schemas.ENRICHMENT if field.dataType == schemas.DOUBLE
    ]
    return (
        add_motif_fractions(ranked)
        .withColumns({name: log2_effect(ratio) for name, ratio in effect_cols.items()})
        .withColumns({name: round_significant(name) for name in double_cols})
        .selectExpr(*schemas.ENRICHMENT.names)
    )


def classify_motifs(
    enrichment: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add ``motif_label`` and ``verdict``. Significance is based on the rounded value that is reported."""
    cutoff = neg_log10(f"{check_probability('fdr', fdr)!r}D")
    direction = expr("if(log2_odds_ratio < 0, 'depleted', 'enriched')")
    verdict = when(col("log10_fdr") > cutoff, direction).otherwise("not_significant")
    return enrichment.withColumns({"motif_label": motif_label(), "verdict": verdict})


def build_volcano_calls(
    enrichment: DataFrame, groups: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return the labelled calls with the columns needed for a volcano plot."""
    return build_labelled_calls(enrichment, groups, fdr).select(
        "comparison", *CALL_COLUMNS
    )


def build_labelled_calls(
    enrichment: DataFrame, groups: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Apply :func:`classify_motifs` and join the condition and control labels.

    ``groups`` is any table with the columns ``comparison, grp, group_label``.
    """
    labels = groups.groupBy("comparison").agg(
        expr("max(if(grp = 'condition', group_label, NULL)) AS condition_label"),
        expr("max(if(grp = 'control', group_label, NULL)) AS control_label"),
    )
    return classify_motifs(enrichment, fdr).join(labels, "comparison")


def count_motif_recurrence(
    tables: DataFrame, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Count the comparisons in which each motif is tested, enriched and depleted."""
    tests = adjust_pvalues(
        add_odds_ratios(add_fisher_pvalues(tables))
    ).withColumnRenamed("log10_fdr", "exact_log10_fdr")
    reported = tests.withColumns(
        {
            "log10_fdr": round_significant("exact_log10_fdr"),
            "log2_odds_ratio": log2_effect("odds_ratio"),
        }
    )
    return (
        classify_motifs(reported, fdr)
        .groupBy(*MOTIF)
        .agg(
            expr("count(*) AS tested_in"),
            expr("count_if(verdict = 'enriched') AS enriched_in"),
            expr("count_if(verdict = 'depleted') AS depleted_in"),
            expr("max(exact_log10_fdr) AS best_log10_fdr"),
        )
    )
