"""Find and mask homopolymer runs and short tandem repeats, which would otherwise cause spurious motif hits.

A position is in a repeat if and only if it is in a repeat of the minimum allowed length. It is therefore enough to
test short windows local to each chunk; a repeat of any length is the union of its windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise.functions.letters import EncodedSequences, iter_encoded_batches
from strandwise.operators.distribution import prepare_lookup
from strandwise.operators.genome import pieces, build_segments
from strandwise.operators.intervals import merge_intervals, explode_bins

MASK_BIN_SIZE = 1 << 14


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat criteria: a period of up to ``max_period``, and at least ``min_letters`` bases and ``min_units`` units."""

    max_period: int = 6
    min_letters: int = 12
    min_units: int = 3

    def __post_init__(self) -> None:
        if self.max_period < 1 or self.min_units < 2:
            raise ValueError(
                "a repeat needs a period of at least 1 and at least two units"
            )

    def shortest(self, period: int) -> int:
        return max(self.min_letters, self.min_units * period)


def find_repeats(
    genome: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return maximal repeat intervals (``mask_start`` to ``mask_end``) with the minimum period as ``least_period``.

    Overlapping or adjacent repeats are merged. A repeat never spans a gap or a base other than A, C, G and T.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sequences in iter_encoded_batches(batches):
            for period in range(1, settings.max_period + 1):
                starts, lengths = _find_periodic_runs(
                    sequences, period, settings.shortest(period)
                )
                row_idx, offset = sequences.locate(starts)
                mask_start = batch["start"].to_numpy()[row_idx] + offset
                columns = [
                    batch["chrom"].take(row_idx),
                    mask_start,
                    mask_start + lengths,
                    np.full(len(row_idx), period, np.int32),
                ]
                yield pa.record_batch(
                    columns, ["chrom", "mask_start", "mask_end", "least_period"]
                )

    segments = build_segments(genome, settings.shortest(settings.max_period))
    runs = segments.mapInArrow(
        scan_batches, "chrom string, mask_start long, mask_end long, least_period int"
    )
    # Pad each run by one position so that adjacent runs overlap and are merged.
    padded = runs.selectExpr("*", "mask_end + 1 AS reach")
    measures = {"least_period": "min(least_period)"}
    merged = merge_intervals(
        padded, ["chrom"], "mask_start", "reach", measures, piled=False
    )
    return merged.selectExpr(
        "chrom", "mask_start", "reach - 1 AS mask_end", "least_period"
    )


def mask_genome(genome: DataFrame, masks: DataFrame) -> DataFrame:
    """Replace the bases in the disjoint ``masks`` with N. Chunks are also split at multiples of ``MASK_BIN_SIZE``."""
    binned = explode_bins(masks, "mask_start", "mask_end", MASK_BIN_SIZE).groupBy(
        "bin", "chrom"
    )
    binned = binned.agg(
        expr(
            "sort_array(collect_list(struct(mask_start AS low, mask_end AS high))) AS masks"
        )
    )
    overlapping_masks = (
        "filter(masks, mask -> mask.low < start + length(seq) AND mask.high > start)"
    )
    start_offset = "greatest(mask.low - start, 0)"
    end_offset = "least(mask.high - start, length(seq))"
    overlay_expr = f"overlay(letters, binary(repeat('N', int({end_offset} - {start_offset}))), int({start_offset} + 1))"
    masked_seq = f"coalesce(aggregate({overlapping_masks}, seq, (letters, mask) -> {overlay_expr}), seq)"
    joined = pieces(genome, MASK_BIN_SIZE).join(
        prepare_lookup(binned), ["bin", "chrom"], "left"
    )
    return joined.selectExpr(
        "chrom", "start AS chunk_start", f"string({masked_seq}) AS seq"
    )


def _find_periodic_runs(
    sequences: EncodedSequences, period: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs with the given ``period`` and at least ``min_length`` bases."""
    is_periodic = (sequences.codes[period:] == sequences.codes[:-period]) & (
        sequences.room[:-period] > period
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_periodic, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts + period
    return starts[lengths >= min_length], lengths[lengths >= min_length]
