"""Build a catalog of integer score matrices with exact p-values from motif databases."""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from strandwise.functions.columns import clean_motif_name
from strandwise.functions.letters import BASES
from strandwise.functions.matching import tail_probabilities
from strandwise.operators.genome import Background
from strandwise.schemas import MOTIF
from strandwise.settings import PVALUE_THRESHOLD, check_probability

# The site count used when a matrix does not specify one, the background weight used for smoothing,
# and the maximum integer score per position.
DEFAULT_NSITES = 20.0
PSEUDOCOUNT = 0.1
SCORE_RANGE = 100


def clean_names(motifs: DataFrame) -> DataFrame:
    return motifs.withColumns({name: clean_motif_name(name) for name in MOTIF})


def build_motif_catalog(*databases: DataFrame) -> DataFrame:
    """Union the databases and deduplicate by cleaned id, keeping the first entry by ``db_path`` and ``motif_no``.

    ``entry_count`` is the number of entries with that id, and ``conflicting`` is true if their matrices differ.
    """
    return (
        clean_names(reduce(DataFrame.unionByName, databases))
        .groupBy("motif_id")
        .agg(
            expr("min(struct(db_path, motif_no, motif_alt_id, nsites, probs)) AS kept"),
            expr("count(*) AS entry_count"),
            expr("min(probs) != max(probs) AS conflicting"),
        )
        .selectExpr(
            "motif_id",
            "kept.motif_alt_id",
            "kept.db_path",
            "kept.motif_no",
            "size(kept.probs) AS width",
            f"coalesce(kept.nsites, {DEFAULT_NSITES}D) AS nsites",
            "kept.probs",
            "entry_count",
            "conflicting",
        )
    )


def find_shadowed_entries(motifs: DataFrame) -> DataFrame:
    """Return the entries dropped from the catalog because an earlier entry has the same cleaned id."""
    return motifs.join(
        build_motif_catalog(motifs), ["db_path", "motif_no"], "left_anti"
    )


def select_motifs(catalog: DataFrame, motif_ids: Iterable[str]) -> DataFrame:
    """Filter the catalog to the given cleaned ids. Unknown ids are ignored."""
    return catalog.filter(col("motif_id").isin(list(motif_ids)))


def explode_matrix_rows(motifs: DataFrame) -> DataFrame:
    """Explode ``probs`` into one row per position, with a 1-based ``motif_pos`` and a column per base."""
    return motifs.selectExpr(
        "* EXCEPT (probs)", "posexplode(probs) AS (_pos, _row)"
    ).selectExpr(
        "* EXCEPT (_pos, _row)",
        "_pos + 1 AS motif_pos",
        *[f"_row[{code}] AS prob_{base}" for code, base in enumerate(BASES.lower())],
    )


def add_score_matrices(
    catalog: DataFrame,
    background: Background,
    pseudocount: float = PSEUDOCOUNT,
    score_range: int = SCORE_RANGE,
) -> DataFrame:
    """Add ``log_odds`` against the background, and ``scores``, the log-odds scaled to small integers."""
    frequencies = (
        f"array({', '.join(f'{float(frequency)!r}D' for frequency in background)})"
    )
    smoothed = f"(p * nsites + {pseudocount}D * bg) / (nsites + {pseudocount}D)"
    return (
        catalog.selectExpr(
            "*",
            f"transform(probs, row -> zip_with(row, {frequencies}, (p, bg) -> log2({smoothed} / bg))) AS log_odds",
        )
        .selectExpr(
            "*",
            "floor(array_min(flatten(log_odds))) AS _low",
            "array_max(flatten(log_odds)) AS _high",
        )
        .selectExpr("*", "int(if(_low = _high, _low - 1, _low)) AS score_offset")
        .selectExpr(
            "*", f"floor({score_range} / (_high - score_offset)) AS score_scale"
        )
        .selectExpr(
            "* EXCEPT (_low, _high)",
            """transform(log_odds, row ->
                   transform(row, value -> int(floor((value - score_offset) * score_scale + 0.5D)))) AS scores""",
        )
    )


def explode_score_matrices(scored_motifs: DataFrame) -> DataFrame:
    """Explode score matrices into one row per motif, ``motif_pos`` and ``base``."""
    return scored_motifs.selectExpr(
        "*", "posexplode(flatten(scores)) AS (cell, score)"
    ).selectExpr(
        "motif_id",
        "int(cell div 4) + 1 AS motif_pos",
        f"substring('{BASES}', cell % 4 + 1, 1) AS base",
        "log_odds[int(cell div 4)][cell % 4] AS log_odds",
        "score_offset",
        "try_cast(score_scale AS INT) AS score_scale",
        "score",
    )


def compute_score_pvalues(
    scored_motifs: DataFrame,
    background: Background,
    threshold: float = PVALUE_THRESHOLD,
) -> DataFrame:
    """Return each motif's attainable total scores, their exact p-values and whether they pass ``threshold``."""
    check_probability("threshold", threshold)

    @arrow_udf("array<double>")
    def tail_probabilities_udf(matrices: pa.Array) -> pa.Array:
        pvalue_tables = [
            tail_probabilities(np.array(scores), background)
            for scores in matrices.to_pylist()
        ]
        return pa.array(pvalue_tables, pa.list_(pa.float64()))

    return (
        scored_motifs.select(
            "motif_id",
            posexplode(tail_probabilities_udf("scores")).alias("total_score", "pvalue"),
        )
        .filter("NOT isnan(pvalue)")
        .selectExpr("*", f"pvalue <= {threshold!r}D AS passes")
    )
