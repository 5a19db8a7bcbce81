"""Aggregate region hits into 2x2 contingency tables. Each region counts once, however many hits it contains.

*Region hits* have one row per region and hit. A row with null hit columns records only that the
region exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from strandwise.operators.containment import join_contained_hits
from strandwise.schemas import GROUP_KEY, MOTIF, REGION_KEY, GROUP_NAMES


def filter_matched_rows(region_hits: DataFrame) -> DataFrame:
    """Return the rows that have a hit."""
    return region_hits.filter("motif_start >= 0")


def count_regions(
    region_hits: DataFrame,
    group_key: Sequence[str] = GROUP_KEY,
    motif_key: Sequence[str] = MOTIF,
) -> DataFrame:
    """Compute ``regions_with_motif`` and ``group_regions`` per group and motif.

    ``motif_key`` lists the columns that identify a motif, compared with null-safe equality. A row has
    no hit if the first of these columns is null.
    """
    return count_regions_with_totals(region_hits, group_key, motif_key).filter(
        "regions_with_motif IS NOT NULL"
    )


def count_regions_with_totals(
    region_hits: DataFrame,
    group_key: Sequence[str] = GROUP_KEY,
    motif_key: Sequence[str] = MOTIF,
) -> DataFrame:
    """Compute the rows of :func:`count_regions` plus a total row (null motif) per group, in a single pass."""
    rollup_expr = f"explode(if({motif_key[0]} IS NULL, array(false), array(false, true))) AS as_holder"
    counts = (
        region_hits.selectExpr(*group_key, *REGION_KEY, *motif_key, rollup_expr)
        .groupBy(
            *group_key,
            *[expr(f"if(as_holder, {name}, NULL) AS {name}") for name in motif_key],
        )
        .agg(count_distinct(*REGION_KEY).alias("count"))
    )
    return _with_group_sizes(counts, group_key, motif_key)


def count_regions_from_hits(
    regions: DataFrame,
    hits: DataFrame,
    group_key: Sequence[str],
    motif_key: Sequence[str] = MOTIF,
) -> DataFrame:
    """Compute the same counts as :func:`count_regions` from distinct, materialized regions and genome-wide hits."""
    regions_with_id = regions.selectExpr(
        *group_key, *REGION_KEY[:3], "monotonically_increasing_id() AS region_no"
    )
    motif_counts = (
        join_contained_hits(regions_with_id, hits)
        .groupBy(*group_key, *motif_key)
        .agg(count_distinct("region_no").alias("count"))
    )
    counts = motif_counts.unionByName(
        regions.groupBy(*group_key).count(), allowMissingColumns=True
    )
    return _with_group_sizes(counts, group_key, motif_key).filter(
        "regions_with_motif IS NOT NULL"
    )


def _with_group_sizes(
    counts: DataFrame, group_key: Sequence[str], motif_key: Sequence[str]
) -> DataFrame:
    """Add each group's size from its total row (null motif). The result is partitioned by the first group column."""
    return counts.repartition(group_key[0]).selectExpr(
        *group_key,
        *motif_key,
        f"if({motif_key[0]} IS NULL, NULL, count) AS regions_with_motif",
        f"max(count) OVER (PARTITION BY {', '.join(group_key)}) AS group_regions",
    )


def build_contingency_tables(
    counts: DataFrame, keys: Sequence[str] = ("comparison", *MOTIF), unit: str = "motif"
) -> DataFrame:
    """Pivot condition and control counts into 2x2 tables, keeping only keys that occur in both groups."""
    cell_exprs = []
    for grp in GROUP_NAMES:
        cell_exprs.append(
            f"max(if(grp = '{grp}', regions_with_motif, NULL)) AS {grp}_with{unit}"
        )
        cell_exprs.append(
            f"max(if(grp = '{grp}', group_regions - regions_with_motif, NULL)) AS {grp}_no{unit}"
        )
    tables = counts.groupBy(*keys).agg(*map(expr, cell_exprs))
    return tables.filter(f"condition_with{unit} > 0 AND control_with{unit} > 0")


def add_motif_fractions(tables: DataFrame) -> DataFrame:
    """Add the fraction of each group's regions that contain the motif."""
    return tables.selectExpr(
        "*",
        "try_divide(condition_withmotif, condition_withmotif + condition_nomotif) AS condition_fraction",
        "try_divide(control_withmotif, control_withmotif + control_nomotif) AS control_fraction",
    )


def compute_region_totals(region_hits: DataFrame) -> DataFrame:
    """Compute each group's region count, number of regions without hits, and total region length."""
    return (
        region_hits.groupBy(*GROUP_KEY, *REGION_KEY)
        .agg(expr("count(motif_start) AS hit_rows"))
        .groupBy(*GROUP_KEY)
        .agg(
            expr("count(*) AS region_count"),
            expr("count_if(hit_rows = 0) AS regions_without_hit"),
            expr("sum(region_end - region_start) AS total_bases"),
        )
    )


def find_single_group_motifs(region_hits: DataFrame) -> DataFrame:
    """Return the motifs that have no contingency table because they occur in only one group of a comparison."""
    return (
        count_regions_with_totals(region_hits)
        .selectExpr(
            "*",
            "count(motif_id) OVER (PARTITION BY comparison, motif_id, motif_alt_id) AS holders",
            "sum(if(motif_id IS NULL, group_regions, 0)) OVER (PARTITION BY comparison) AS all_regions",
        )
        .filter("holders = 1")
        .selectExpr(
            "comparison",
            *MOTIF,
            "grp",
            "regions_with_motif",
            "group_regions",
            "regions_with_motif / group_regions AS motif_fraction",
            "all_regions - group_regions AS other_group_regions",
        )
    )
