"""Frequent itemset mining of motifs that co-occur in regions, to find candidate regulatory modules of any size.

Uses Apriori (Agrawal and Srikant, 1994): each pass extends sets by one motif by joining frequent sets that share a
prefix. Each group's regions are hash-partitioned into blocks stored as one bitmap per motif, and each block counts
candidate support by intersecting bitmaps. This avoids a row per (region, set) pair and spreads a large comparison
across many tasks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.pandas.types import from_arrow_schema

from strandwise.operators.distribution import broadcast_if_small
from strandwise.operators.enrichment import (
    add_fisher_pvalues,
    adjust_pvalues_distributed,
)
from strandwise.schemas import GROUP_KEY, REGION_KEY, GROUP_NAMES
from strandwise.sources.workspace import materialize, scratch_table

MIN_REGIONS = 10
MIN_SUPPORT_DIVISOR = 200
BLOCK_REGIONS = 1 << 16

CONTINGENCY_COLUMNS = tuple(
    f"{grp}_{cell}" for grp in GROUP_NAMES for cell in ("withset", "noset")
)
_BLOCK_KEY = [*GROUP_KEY, "block"]
_GROUP_TYPES = dict.fromkeys(GROUP_KEY, pa.string())
_BITMAP_SCHEMA = pa.schema(
    _GROUP_TYPES | {"block": pa.int64(), "motif_id": pa.string(), "bits": pa.binary()}
)
_COUNT_SCHEMA = pa.schema(
    _GROUP_TYPES | {"motifs": pa.list_(pa.string()), "holders": pa.int64()}
)


def find_frequent_motif_sets(
    region_hits: DataFrame,
    min_regions: int = MIN_REGIONS,
    one_in: int = MIN_SUPPORT_DIVISOR,
) -> DataFrame:
    """Find and test the frequent sets of two or more motif IDs in each comparison that has both groups.

    A set is frequent if it occurs in at least ``min_regions`` regions and in at least ``1 / one_in`` of all
    regions, counted across both groups.
    """
    if min_regions < 1 or one_in < 1:
        raise ValueError("min_regions and one_in must be at least 1")
    regions = scratch_table(
        region_hits.groupBy(*GROUP_KEY, *REGION_KEY).agg(
            collect_set("motif_id").alias("motifs")
        )
    )
    group_sizes = (
        regions.groupBy("comparison")
        .agg(*[expr(f"count_if(grp = '{grp}') AS {grp}") for grp in GROUP_NAMES])
        .where("condition > 0 AND control > 0")
        .selectExpr(
            "*",
            f"greatest({min_regions}, (condition + control - 1) div {one_in} + 1) AS enough",
        )
    )
    group_sizes = broadcast_if_small(materialize(group_sizes))
    last_block = f"(if(grp = 'condition', condition, control) - 1) div {BLOCK_REGIONS}"
    block = expr(f"pmod(xxhash64({', '.join(REGION_KEY)}), {last_block} + 1) AS block")
    bucketed = regions.join(group_sizes, "comparison").select(
        *GROUP_KEY, block, "motifs"
    )
    bitmaps = scratch_table(
        bucketed.groupBy(*_BLOCK_KEY).applyInArrow(
            _build_bitmaps, from_arrow_schema(_BITMAP_SCHEMA)
        )
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        support_exprs = [
            expr(f"sum(if(grp = '{grp}', holders, 0)) AS {grp}_withset")
            for grp in GROUP_NAMES
        ]
        totals = (
            counts.groupBy("comparison", "motifs")
            .agg(*support_exprs)
            .join(group_sizes, "comparison")
        )
        return scratch_table(
            totals.where("condition_withset + control_withset >= enough")
        )

    singletons = regions.selectExpr(*GROUP_KEY, "explode(motifs) AS motif_id")
    levels = [
        filter_frequent(
            singletons.selectExpr(
                *GROUP_KEY, "array(motif_id) AS motifs", "1 AS holders"
            )
        )
    ]
    while not levels[-1].isEmpty():
        prefix_groups = (
            levels[-1]
            .groupBy(
                "comparison",
                *GROUP_NAMES,
                expr("slice(motifs, 1, size(motifs) - 1) AS stem"),
            )
            .agg(expr("sort_array(collect_list(element_at(motifs, -1))) AS endings"))
            .where("size(endings) > 1")
            .selectExpr("*", f"explode(array{GROUP_NAMES}) AS grp")
            .selectExpr(
                *GROUP_KEY,
                f"explode(sequence(0L, {last_block})) AS block",
                "stem",
                "endings",
            )
        )
        cogrouped = bitmaps.groupBy(*_BLOCK_KEY).cogroup(
            prefix_groups.groupBy(*_BLOCK_KEY)
        )
        levels.append(
            filter_frequent(
                cogrouped.applyInArrow(
                    _count_candidate_support, from_arrow_schema(_COUNT_SCHEMA)
                )
            )
        )

    noset_columns = {
        f"{grp}_noset": expr(f"{grp} - {grp}_withset") for grp in GROUP_NAMES
    }
    tables = (
        reduce(DataFrame.union, levels)
        .where("size(motifs) > 1")
        .withColumns(noset_columns)
    )
    tables = tables.selectExpr(
        "comparison",
        "array_join(motifs, ' ') AS motif_set",
        "size(motifs) AS set_size",
        *CONTINGENCY_COLUMNS,
    )
    return adjust_pvalues_distributed(
        scratch_table(add_fisher_pvalues(tables, CONTINGENCY_COLUMNS))
    ).select(*tables.columns, "log10_fdr")


def _build_bitmaps(key: tuple[pa.Scalar, ...], regions: pa.Table) -> pa.Table:
    """Build a bitmap for each motif in a block, with one bit per region."""
    motif_lists = regions["motifs"].combine_chunks()
    motifs, (word, bit) = motif_lists.flatten().dictionary_encode(), np.divmod(
        motif_lists.value_parent_indices().to_numpy(), 64
    )
    bits = np.zeros((len(motifs.dictionary), len(motif_lists) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits, (motifs.indices.to_numpy(), word), np.uint64(1) << bit.astype(np.uint64)
    )
    columns = [
        *[pa.repeat(value, len(bits)) for value in key],
        motifs.dictionary,
        [row.tobytes() for row in bits],
    ]
    return pa.table(columns, _BITMAP_SCHEMA)


def _count_candidate_support(
    key: tuple[pa.Scalar, ...], bitmaps: pa.Table, prefix_groups: pa.Table
) -> pa.Table:
    """Count the block's regions that contain each candidate (a prefix plus two suffixes), omitting zero counts."""
    bits = {
        row["motif_id"]: np.frombuffer(row["bits"], np.uint64)
        for row in bitmaps.to_pylist()
    }

    def count_extensions(
        prefix: list[str], suffixes: list[str]
    ) -> Iterator[tuple[list[str], int]]:
        suffixes = [motif for motif in suffixes if motif in bits]
        if len(suffixes) > 1 and all(motif in bits for motif in prefix):
            intersections = reduce(
                np.bitwise_and,
                map(bits.get, prefix),
                np.stack([bits[motif] for motif in suffixes]),
            )
            for i, suffix in enumerate(suffixes):
                counts = (
                    np.bitwise_count(intersections[i] & intersections[i + 1 :])
                    .sum(axis=1)
                    .tolist()
                )
                yield from (
                    ([*prefix, suffix, last], n)
                    for last, n in zip(suffixes[i + 1 :], counts)
                    if n
                )

    supports = [
        item
        for group in prefix_groups.to_pylist()
        for item in count_extensions(group["stem"], group["endings"])
    ]
    key_columns = [pa.repeat(value, len(supports)) for value in key[:2]]
    return pa.table(
        [
            *key_columns,
            [motifs for motifs, _ in supports],
            [count for _, count in supports],
        ],
        _COUNT_SCHEMA,
    )
