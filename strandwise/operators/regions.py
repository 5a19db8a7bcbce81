"""Prepare regions for a comparison: validate, extend along the strand, clamp and merge."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.operators.distribution import (
    prepare_lookup,
    prepare_settings_lookup,
    repartition_if_small,
)
from strandwise.operators.genome import chrom_sizes
from strandwise.operators.intervals import (
    TILE_SIZE,
    ordered_concat_sql,
    merge_intervals,
    explode_bins,
)
from strandwise.schemas import BED6, GROUP_KEY, REGION_KEY, REGION_SET_KEY, GROUP_NAMES

# Rejection reasons, in the order they are checked. Unstranded regions are rejected only when merging.
PROBLEM_TYPES = ("unknown_chrom", "bad_interval", "emptied", "unstranded")

# A 64-bit hash key keeps shuffled rows narrow and, unlike a row number, is stable across restarts.
_REGION_SET_KEY_EXPR = "xxhash64(file_path, upstream, dnstream) AS region_set"


@dataclass(frozen=True)
class Design:
    """The comparison configuration and the assembly's chromosome sizes, both ready to be joined to regions."""

    comparisons: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, comparisons: DataFrame, genome: DataFrame) -> "Design":
        return cls(comparisons, prepare_lookup(chrom_sizes(genome).drop("known_bases")))

    def checked(self, regions: DataFrame) -> DataFrame:
        """Return all regions of each group with their extended interval and validation ``problem``, if any."""
        return validate_regions(
            expand_comparisons(regions, self.comparisons), self.sizes
        )

    def extended(self, regions: DataFrame) -> DataFrame:
        """Return each group's usable regions, extended and clamped."""
        return _select_usable_regions(self.checked(regions), GROUP_KEY)

    def rejected(self, regions: DataFrame, for_merging: bool = True) -> DataFrame:
        """Return each group's rejected regions with their original coordinates and the ``problem``."""
        is_rejected = (
            "problem IS NOT NULL" if for_merging else "problem != 'unstranded'"
        )
        return (
            self.checked(regions)
            .filter(is_rejected)
            .selectExpr(*GROUP_KEY, "file_path", *BED6.names, "problem")
        )

    def extended_sets(self, regions: DataFrame) -> DataFrame:
        """Like :meth:`extended`, but computed once per ``region_set``, regardless of how many groups use it."""
        region_sets = self.comparisons.selectExpr(
            "file_path", "upstream", "dnstream", _REGION_SET_KEY_EXPR
        ).distinct()
        return _select_usable_regions(
            validate_regions(
                expand_comparisons(repartition_if_small(regions), region_sets),
                self.sizes,
            ),
            REGION_SET_KEY,
        )

    def merged_sets(self, regions: DataFrame, with_members: bool = False) -> DataFrame:
        """Merge and materialize each region set's intervals. ``with_members`` adds ids and scores at extra cost."""
        extended = self.extended_sets(regions)
        return (
            merge_regions(extended, REGION_SET_KEY)
            if with_members
            else _merge_by_strand(extended, REGION_SET_KEY, {})
        )

    def per_group(self, df: DataFrame, columns: Sequence[str] = GROUP_KEY) -> DataFrame:
        """Fan out each region set's rows to the groups that use it, identified by the configuration ``columns``."""
        groups = prepare_settings_lookup(
            self.comparisons.selectExpr(*columns, _REGION_SET_KEY_EXPR)
        )
        value_cols = [name for name in df.columns if name not in REGION_SET_KEY]
        return df.join(groups, list(REGION_SET_KEY)).selectExpr(*columns, *value_cols)

    def groups_of_sets(self) -> DataFrame:
        """Return each ``region_set``'s ``groups`` as a JSON list, for output that is fanned out only at the end."""
        groups_json = expr(
            f"to_json(collect_list(struct({', '.join(GROUP_KEY)}))) AS groups"
        )
        return prepare_lookup(
            self.comparisons.groupBy(expr(_REGION_SET_KEY_EXPR)).agg(groups_json)
        )


def expand_comparisons(regions: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Join each configuration row to the regions of its file."""
    return regions.join(prepare_settings_lookup(comparisons), "file_path")


def validate_regions(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``new_start``, ``new_end`` and ``problem`` to regions with ``upstream`` and ``dnstream`` columns."""
    left_flank = "if(region_strand = '-', dnstream, upstream)"
    right_flank = "if(region_strand = '-', upstream, dnstream)"
    # Overflow yields null, which least() ignores, so the result is clamped to the chromosome end.
    return (
        regions.join(sizes, "chrom", "left")
        .selectExpr(
            "*",
            f"greatest(0, least(try_subtract(region_start, {left_flank}), chrom_size)) AS new_start",
            f"greatest(0, least(try_add(region_end, {right_flank}), chrom_size)) AS new_end",
        )
        .selectExpr(
            "*",
            """CASE WHEN chrom_size IS NULL THEN 'unknown_chrom'
                    WHEN region_start < 0 OR region_end < region_start THEN 'bad_interval'
                    WHEN new_start >= new_end THEN 'emptied'
                    WHEN region_strand IS NULL OR region_strand NOT IN ('+', '-') THEN 'unstranded'
               END AS problem""",
        )
    )


def _select_usable_regions(validated: DataFrame, groups: Sequence[str]) -> DataFrame:
    return validated.filter(
        "coalesce(problem, 'unstranded') = 'unstranded'"
    ).selectExpr(
        *groups,
        "chrom",
        "new_start AS region_start",
        "new_end AS region_end",
        "region_id",
        "region_score",
        "region_strand",
    )


def merge_regions(regions: DataFrame, groups: Sequence[str] = GROUP_KEY) -> DataFrame:
    """Merge each group's overlapping regions per strand, concatenating their ids and keeping the maximum score."""
    with_ids = regions.withColumn("region_id", expr("coalesce(region_id, '.')"))
    measures = {
        "region_id": ordered_concat_sql("region_id"),
        "region_score": "max(region_score)",
    }
    return _merge_by_strand(with_ids, groups, measures).selectExpr(*groups, *BED6.names)


def merge_regions_with_counts(
    regions: DataFrame, groups: Sequence[str] = GROUP_KEY
) -> DataFrame:
    """Like :func:`merge_regions`, but sum ``member_count`` instead of concatenating ids."""
    return _merge_by_strand(
        regions,
        groups,
        {"member_count": "sum(member_count)", "region_score": "max(region_score)"},
    )


def _merge_by_strand(
    regions: DataFrame, groups: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    stranded = regions.filter("region_strand IN ('+', '-')")
    merged = merge_intervals(
        stranded,
        [*groups, "chrom", "region_strand"],
        "region_start",
        "region_end",
        measures,
    )
    return merged.selectExpr(*groups, *REGION_KEY, *measures)


def summarize_rejected_regions(design: Design, regions: DataFrame) -> DataFrame:
    """Count each group's rejected regions by reason, and flag whether its comparison can run."""
    outcome_types = [*PROBLEM_TYPES, "usable"]
    outcomes = design.checked(regions).selectExpr(
        *GROUP_KEY, "file_path", "coalesce(problem, 'usable') AS outcome"
    )
    all_groups = design.comparisons.selectExpr(
        *GROUP_KEY, "file_path", "string(NULL) AS outcome"
    )
    return (
        outcomes.unionByName(all_groups)
        .groupBy(*GROUP_KEY, "file_path")
        .agg(
            expr("count(outcome) AS region_rows"),
            *[
                expr(f"count_if(outcome = '{name}') AS {name}")
                for name in outcome_types
            ],
        )
        .selectExpr(
            "*", "count_if(usable > 0) OVER (PARTITION BY comparison) = 2 AS runnable"
        )
    )


def compute_group_overlap(merged: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Count each group's merged regions and covered bases, and how many of them overlap the other group.

    A sweep line per tile avoids a join. Each region contributes the bases past the maximum preceding end.
    Shared bases follow by inclusion-exclusion: the sum of both groups' coverage minus that of their union.
    """
    tiled = explode_bins(
        merged, "region_start", "region_end", TILE_SIZE, "tile"
    ).selectExpr(
        "*",
        f"greatest(region_start, tile * {TILE_SIZE}) AS low",
        f"least(region_end, (tile + 1) * {TILE_SIZE}) AS high",
    )

    def preceding_agg_sql(aggregate: str, column: str, grp: str, direction: str) -> str:
        order_by = ", ".join(
            f"{key} {direction}" for key in ("low", "grp", "region_strand")
        )
        return f"""{aggregate}(if(grp = '{grp}', {column}, NULL)) OVER (
            PARTITION BY tile, chrom, comparison ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    with_bounds = tiled.selectExpr(
        "*",
        *[
            f"{preceding_agg_sql('max', 'high', grp, 'ASC')} AS {grp}_reach"
            for grp in GROUP_NAMES
        ],
        *[
            f"{preceding_agg_sql('min', 'low', grp, 'DESC')} AS {grp}_next"
            for grp in GROUP_NAMES
        ],
    )
    regions = with_bounds.groupBy(*REGION_KEY, *GROUP_KEY).agg(
        expr(
            """max(if(grp = 'condition', control_reach > low OR control_next < high,
                                            condition_reach > low OR condition_next < high)) AS overlapping"""
        ),
        expr(
            """sum(greatest(0, high - greatest(low, if(grp = 'condition', condition_reach, control_reach))))
                  AS new_to_group"""
        ),
        expr(
            "sum(greatest(0, high - greatest(low, condition_reach, control_reach))) AS new_to_both"
        ),
    )
    return (
        regions.unionByName(
            comparisons.selectExpr(*GROUP_KEY), allowMissingColumns=True
        )
        .groupBy(*GROUP_KEY)
        .agg(
            expr("count(chrom) AS region_count"),
            expr("count_if(overlapping) AS overlapping_regions"),
            expr("coalesce(sum(new_to_group), 0) AS covered_bases"),
            expr("coalesce(sum(new_to_group - new_to_both), 0) AS covered_second"),
        )
        .selectExpr(
            "* EXCEPT (covered_second)",
            "sum(covered_second) OVER (PARTITION BY comparison) AS shared_bases",
        )
    )
