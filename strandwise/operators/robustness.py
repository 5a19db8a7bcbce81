"""Sensitivity analyses for the enrichment test."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.functions.columns import zero_below
from strandwise.operators.counting import build_contingency_tables, count_regions
from strandwise.operators.enrichment import run_fisher_tests
from strandwise.schemas import GROUP_KEY, MOTIF


def run_threshold_sweep(
    region_hits: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Test each comparison at every ``min_logpval`` threshold, counting only hits at or above it."""
    thresholds_sql = (
        f"array({', '.join(f'{float(threshold)!r}D' for threshold in thresholds)})"
    )
    passed_thresholds = expr(
        f"explode_outer(filter({thresholds_sql}, level -> motif_logpval >= level))"
    )
    counts = count_regions(
        region_hits.withColumn("min_logpval", passed_thresholds),
        GROUP_KEY,
        ["min_logpval", *MOTIF],
    )
    tables = build_contingency_tables(counts, ["min_logpval", "comparison", *MOTIF])
    return run_fisher_tests(tables, ["comparison", "min_logpval"]).drop("neg_log10_p")


def run_orientation_tests(region_hits: DataFrame) -> DataFrame:
    """Run separate tests for hits on the region's strand (``sense``) and on the opposite strand (``antisense``)."""
    oriented = region_hits.selectExpr(
        "*", "if(motif_strand = region_strand, 'sense', 'antisense') AS orientation"
    )
    counts = count_regions(oriented, GROUP_KEY, [*MOTIF, "orientation"])
    return run_fisher_tests(
        build_contingency_tables(counts, ["comparison", *MOTIF, "orientation"])
    ).drop("neg_log10_p")


def run_file_pair_tests(counts: DataFrame) -> DataFrame:
    """Run pairwise tests between all region files, using their counts per ``file_path`` and motif.

    Only the counts are self-joined, and each pair yields a result row. Regions and hits are joined once per file.
    """

    def select_as_group(grp: str) -> DataFrame:
        return counts.selectExpr(
            f"file_path AS {grp}_file",
            "struct(motif_id, motif_alt_id) AS motif",
            f"regions_with_motif AS {grp}_withmotif",
            f"group_regions - regions_with_motif AS {grp}_nomotif",
        )

    file_cols = ["condition_file", "control_file"]
    pairs = (
        select_as_group("condition")
        .join(select_as_group("control"), "motif")
        .filter("condition_file < control_file")
    )
    tables = pairs.selectExpr(
        *file_cols, "motif.*", "* EXCEPT (condition_file, control_file, motif)"
    )
    return run_fisher_tests(tables, file_cols).drop("neg_log10_p")


def run_stratified_tests(motif_counts: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Compute the Mantel-Haenszel odds ratio and chi-square across GC strata, per comparison and ``motif_id``.

    ``motif_counts`` has ``regions_with_motif`` per group, ``gc_stratum`` and motif, and ``group_sizes`` has
    ``group_regions`` per group and stratum. A stratum in which no region has the motif contributes 0 to every sum.
    """

    def sum_for_group(grp: str, column: str, alias: str):
        return expr(f"double(sum(if(grp = '{grp}', {column}, 0))) AS {alias}")

    strata = (
        group_sizes.groupBy("comparison", "gc_stratum")
        .agg(
            sum_for_group("condition", "group_regions", "n1"),
            sum_for_group("control", "group_regions", "n2"),
        )
        .selectExpr(
            "*",
            "int(count_if(n1 * n2 > 0) OVER (PARTITION BY comparison)) AS strata_used",
        )
    )
    tables = (
        motif_counts.groupBy("comparison", "gc_stratum", "motif_id")
        .agg(
            sum_for_group("condition", "regions_with_motif", "a"),
            sum_for_group("control", "regions_with_motif", "c"),
        )
        .join(strata, ["comparison", "gc_stratum"])
        .selectExpr("*", "n1 - a AS b", "n2 - c AS d", "n1 + n2 AS n")
    )
    terms = {
        "concordant": "a * d / n",
        "discordant": "b * c / n",
        "excess": "(a * d - b * c) / n",
        "variance": "n1 * n2 * (a + c) * (b + d) / (n * n * (n - 1))",
    }
    return (
        tables.groupBy("comparison", "motif_id", "strata_used")
        .agg(
            expr("sum(a) > 0 AND sum(c) > 0 AS in_both"),
            *[
                expr(f"sum(if(n1 * n2 > 0, {term}, 0D)) AS {name}")
                for name, term in terms.items()
            ],
        )
        .filter("in_both")
        .selectExpr(
            "comparison",
            "motif_id",
            "strata_used",
            """CASE WHEN discordant > 0 THEN concordant / discordant
                    WHEN concordant > 0 THEN double('inf') END AS adjusted_odds_ratio""",
            "try_divide(excess * excess, variance) AS cmh_chi2",
        )
        .withColumn("cmh_chi2", zero_below("cmh_chi2", 1e-9))
    )
