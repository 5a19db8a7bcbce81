"""Sample random control regions. Sampling hashes positions, so it is deterministic under retries and reordering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.functions.letters import UNKNOWN, iter_encoded_batches
from strandwise.operators.distribution import (
    prepare_lookup,
    add_global_row_number,
    add_row_number_per_key,
    repartition_if_small,
)
from strandwise.operators.genome import SEGMENT_SPAN, build_background_model, pieces
from strandwise.schemas import REGION_KEY

# The increment, multipliers and shifts of the SplitMix64 generator (Steele, Lea and Flood 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sample_sites(genome: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` distinct known bases, each on a random strand. Return all if there are fewer.

    Uses bottom-k sampling: every base gets a random key (``ticket``) and the smallest keys are selected. Tasks emit
    only keys under a cutoff expected to yield slightly more than ``size`` rows; if too few pass, the cutoff is raised.
    """
    if size < 0:
        raise ValueError(f"size must not be negative, got {size}")
    num_known_bases = sum(
        row.base_count for row in build_background_model(genome).collect()
    )
    chunks = pieces(repartition_if_small(genome), SEGMENT_SPAN).selectExpr(
        "*", f"xxhash64({seed}L, chrom) AS stream"
    )
    fraction = (size + 8 * size**0.5 + 40) / max(num_known_bases, 1)
    while True:
        candidates = add_global_row_number(
            _sample_candidate_sites(chunks, fraction),
            ["ticket", "chrom", "region_start"],
            "place",
        )
        if fraction >= 1 or candidates.count() >= size:
            break
        fraction *= 2
    return candidates.filter(f"place <= {size}").selectExpr(
        "chrom",
        "region_start",
        "region_start + 1 AS region_end",
        f"if(xxhash64({seed}L, chrom, region_start) < 0, '-', '+') AS region_strand",
    )


def _sample_candidate_sites(chunks: DataFrame, fraction: float) -> DataFrame:
    cutoff = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sequences in iter_encoded_batches(batches):
            lengths = np.diff(sequences.offsets)
            positions = np.repeat(
                batch["start"].to_numpy() - sequences.offsets[:-1], lengths
            ) + np.arange(lengths.sum())
            random_keys = _splitmix64(
                np.repeat(batch["stream"].to_numpy(), lengths), positions
            )
            sampled_idx = np.flatnonzero(
                (random_keys <= cutoff) & (sequences.codes != UNKNOWN)
            )
            columns = [
                batch["chrom"].take(sequences.locate(sampled_idx)[0]),
                positions[sampled_idx],
                (random_keys[sampled_idx] >> 1).astype(int),
            ]
            yield pa.record_batch(columns, ["chrom", "region_start", "ticket"])

    # Shuffle the small candidate set so that the downstream sort does not recompute it when sampling range bounds.
    return chunks.mapInArrow(
        sample_batches, "chrom string, region_start long, ticket long"
    ).hint("rebalance")


def _splitmix64(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output at the given position of each stream."""
    state = streams.view(np.uint64) + positions.view(np.uint64) * _GOLDEN_GAMMA
    for shift, multiplier in _MIX_STEPS:
        state ^= state >> shift
        state *= multiplier
    return state


def sample_matched_controls(stratified_regions: DataFrame, seed: int = 0) -> DataFrame:
    """Sample as many control regions as there are condition regions in each comparison and ``gc_stratum``."""
    stratum_keys = ["comparison", "gc_stratum"]
    target_counts = (
        stratified_regions.filter("grp = 'condition'")
        .groupBy(*stratum_keys)
        .agg(expr("count(*) AS wanted"))
    )
    controls = stratified_regions.filter("grp = 'control'").selectExpr(
        *stratum_keys,
        *REGION_KEY,
        f"xxhash64({seed}L, comparison, {', '.join(REGION_KEY)}) AS ticket",
    )
    return (
        add_row_number_per_key(controls, stratum_keys, ["ticket", *REGION_KEY], "place")
        .join(prepare_lookup(target_counts), stratum_keys)
        .filter("place <= wanted")
        .selectExpr("comparison", *REGION_KEY, "gc_stratum")
    )
