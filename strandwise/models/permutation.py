"""Family-wise adjusted p-values from permuting the condition labels of regions (Westfall and Young 1993).

Each permutation is sampled exactly but in stages, so no task needs a whole comparison: the condition labels are
allocated down a tree to the blocks, and each block assigns its quota to a random subset of its regions.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from strandwise.models.blocks import Block, RegionMatrix, unpack_blocks
from strandwise.operators.distribution import get_task_count
from strandwise.schemas import MOTIF

PERMUTATIONS_PER_BATCH = 125
SHUFFLE_BLOCK_REGIONS = 1 << 13
FAN_OUT = 256

_NODE_KEY = ["comparison", "node"]


def run_permutation_tests(
    region_hits: DataFrame, shuffles: int = 1000, seed: int = 0
) -> DataFrame:
    """Return each tested motif's ``chi2`` and ``adjusted_p``, the rate at which a permutation's maximum reaches it.

    ``shuffles``, the number of permutations, is rounded up to a multiple of the batch size.
    """
    shuffles += -shuffles % PERMUTATIONS_PER_BATCH
    matrix = RegionMatrix.of(
        region_hits, ["comparison"], MOTIF, max_regions=SHUFFLE_BLOCK_REGIONS
    )
    blocks = matrix.blocks.withColumnRenamed("block_no", "node")
    results = (
        blocks.repartition(get_task_count(blocks.sparkSession), *_NODE_KEY)
        .join(_allocate_label_quotas(blocks, shuffles, seed).hint("merge"), _NODE_KEY)
        .withColumn("seed", expr(f"xxhash64({seed}L, comparison, node)"))
        .mapInArrow(
            _permute_blocks, "comparison string, batch long, counts array<double>"
        )
        .repartition(get_task_count(blocks.sparkSession), "comparison", "batch")
        .groupBy("comparison", "batch")
        .applyInArrow(
            _count_exceedances,
            "comparison string, motif_no long, chi2 double, reached long",
        )
        .groupBy("comparison", "motif_no")
        .agg(
            expr("max(chi2) AS chi2"),
            expr(f"(sum(reached) + 1) / {shuffles + 1} AS adjusted_p"),
        )
    )
    return matrix.with_names(results).selectExpr(
        "comparison", *MOTIF, "chi2", "adjusted_p"
    )


def _allocate_label_quotas(blocks: DataFrame, shuffles: int, seed: int) -> DataFrame:
    """Return each block's ``quotas``: the number of condition labels it receives in each permutation."""

    @arrow_udf("array<array<bigint>>")
    def split_quotas(sizes: pa.Array, quotas: pa.Array, seeds: pa.Array) -> pa.Array:
        samples = map(
            _sample_multivariate_hypergeometric,
            sizes.to_pylist(),
            quotas.to_pylist(),
            seeds.to_pylist(),
        )
        return pa.array(
            [list(sample.T) for sample in samples], pa.list_(pa.list_(pa.int64()))
        )

    [(max_block_count,)] = blocks.selectExpr("coalesce(max(block_count), 1)").collect()
    span = 1
    while span < max_block_count:
        span *= FAN_OUT
    label_count_expr = "sum(size(array_remove(members.is_condition, false)))"
    quotas = blocks.groupBy("comparison", expr("0L AS node")).agg(
        expr(f"array_repeat({label_count_expr}, {shuffles}) AS quotas")
    )
    while span := span // FAN_OUT:
        children = (
            blocks.groupBy("comparison", expr(f"node div {span} AS child"))
            .agg(expr("sum(size(members)) AS size"))
            .groupBy("comparison", expr(f"child div {FAN_OUT} AS node"))
            .agg(expr("sort_array(collect_list(struct(child, size))) AS children"))
        )
        seeds = expr(f"xxhash64({seed}L, comparison, node, {span})")
        quotas = (
            children.join(quotas, _NODE_KEY)
            .withColumn("shares", split_quotas("children.size", "quotas", seeds))
            .selectExpr(
                "comparison",
                "inline(arrays_zip(children.child, shares)) AS (node, quotas)",
            )
        )
    return quotas


def _sample_multivariate_hypergeometric(
    sizes: list[int], quotas: list[int], seed: int
) -> np.ndarray:
    """Draw one multivariate hypergeometric sample per quota, with no limit on ``sizes``.

    Repeated binomial splits define a random ordering of the regions, and the first regions in it get the labels.
    """
    if len(sizes) == 1:
        return np.array(quotas)[:, None]
    rng = np.random.default_rng(seed % 2**64)
    undecided = np.tile(sizes, (len(quotas), 1))
    allocated = np.zeros_like(undecided)
    while (remaining := quotas - allocated.sum(axis=1)).any():
        drawn = rng.binomial(undecided, 0.5)
        within_quota = (drawn.sum(axis=1) <= remaining)[:, None]
        allocated += drawn * within_quota
        undecided = np.where(within_quota, undecided - drawn, drawn)
    return allocated


def _permute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the counts for each permutation batch, summed over consecutive blocks of the same comparison."""
    block_counts = (
        (row["comparison"], _permute_block_labels(block, row["quotas"], row["seed"]))
        for batch in batches
        for block, row in zip(
            unpack_blocks(batch["members"], batch["motif_total"]),
            batch.drop_columns("members").to_pylist(),
        )
    )
    for comparison, partials in groupby(block_counts, itemgetter(0)):
        counts = list(sum(partial for _, partial in partials))
        yield pa.record_batch(
            {
                "comparison": [comparison] * len(counts),
                "batch": range(len(counts)),
                "counts": counts,
            }
        )


def _permute_block_labels(block: Block, quotas: list[int], seed: int) -> np.ndarray:
    """Return total and per-motif region counts for each permutation batch.

    Counts cover all regions, then the observed condition group, then each permuted condition group.
    """
    rng = np.random.default_rng(seed % 2**64)
    size = len(block.holds)
    counts = []
    indicators = np.column_stack([np.ones(size), block.holds]).astype(np.float32)
    for batch in np.reshape(quotas, (-1, PERMUTATIONS_PER_BATCH)):
        masks = np.zeros((2 + len(batch), size), np.float32)
        masks[0], masks[1] = 1, block.is_condition
        for mask, quota in zip(masks[2:], batch):
            mask[rng.choice(size, quota, replace=False, shuffle=False)] = 1
        counts.append((masks @ indicators).ravel())
    return np.array(counts, float)


def _count_exceedances(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = sum(
        batch["counts"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    counts = sums.reshape(2 + PERMUTATIONS_PER_BATCH, -1)
    (n_regions, n_condition), n_with_motif, a = (
        counts[:2, 0],
        counts[0, 1:],
        counts[1:, 1:],
    )
    tested = np.flatnonzero((a[0] > 0) & (n_with_motif > a[0]))
    denominator = (
        n_condition
        * (n_regions - n_condition)
        * n_with_motif
        * (n_regions - n_with_motif)
    )
    chi2 = (
        n_regions
        * (a * n_regions - n_condition * n_with_motif) ** 2
        / np.maximum(denominator, 1)
    )[:, tested]
    observed = chi2[0]
    max_chi2 = chi2[1:].max(axis=1, initial=0)
    exceedances = (max_chi2[:, None] >= observed * (1 - 1e-12)).sum(axis=0)
    yield pa.record_batch(
        {
            "comparison": pa.repeat(key[0], len(tested)),
            "motif_no": tested,
            "chi2": observed,
            "reached": exceedances,
        }
    )
