"""Co-locate the distinct hits of each chromosome tile in one task, using a single compact shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandwise.functions.batches import rebatch
from strandwise.operators.intervals import explode_bins

HIT_TILE_SIZE = 1 << 18
ROWS_PER_PACK = 1 << 19
PAIRS_PER_SLICE = 1 << 21

_PACK_SCHEMA = "chrom string, tile long, motif_id string, starts array<long>, ends array<long>, forward array<boolean>"


def pack_hits(hits: DataFrame, margin: int = 0) -> DataFrame:
    """Pack hits into ``starts``, ``ends`` and ``forward`` arrays per ``chrom``, ``tile`` and ``motif_id``.

    No shuffle is needed. A hit is replicated to every tile within ``margin`` of it. Each task deduplicates its own
    hits, so a tile's input is bounded by its width and the number of tasks, regardless of how many duplicates exist.
    """
    key_cols = ["chrom", "tile", "motif_id"]
    value_cols = ["starts", "ends", "forward"]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_PACK):
            distinct_hits = (
                pa.table(batch)
                .group_by(key_cols + value_cols, use_threads=False)
                .aggregate([])
            )
            packs = distinct_hits.group_by(key_cols, use_threads=False).aggregate(
                [(name, "list") for name in value_cols]
            )
            yield from packs.rename_columns(key_cols + value_cols).to_batches()

    tiled_hits = explode_bins(
        hits,
        f"greatest(motif_start - {margin}, 0)",
        f"motif_end + {margin}",
        HIT_TILE_SIZE,
        "tile",
    )
    return tiled_hits.selectExpr(
        "motif_chrom AS chrom",
        "tile",
        "motif_id",
        "motif_start AS starts",
        "motif_end AS ends",
        "motif_strand = '+' AS forward",
    ).mapInArrow(pack_partition, _PACK_SCHEMA)


@dataclass(frozen=True)
class TileHits:
    """The distinct hits of one tile, sorted by ``start``. ``motif`` holds indices into the sorted ``names``."""

    names: pa.Array
    motif: np.ndarray
    start: np.ndarray
    end: np.ndarray
    forward: np.ndarray

    @classmethod
    def unpack(cls, packs: pa.Table) -> "TileHits":
        motif_ids = packs["motif_id"].unique().sort()
        motif_idx = np.repeat(
            pc.index_in(packs["motif_id"], motif_ids),
            pc.list_value_length(packs["starts"]),
        )
        columns = np.stack(
            [
                motif_idx,
                *[
                    pc.list_flatten(packs[name])
                    for name in ("starts", "ends", "forward")
                ],
            ]
        )
        columns = columns[
            :, np.lexsort((columns[2], 2 * columns[0] + columns[3], columns[1]))
        ]
        return cls(motif_ids, *columns[:, np.diff(columns, prepend=-1).any(axis=0)])

    def starting_within(
        self, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield size-bounded slices of ``(range indices, hit indices)`` for hits starting in each ``[low, high)``."""
        first_hit_idx = np.searchsorted(self.start, low)
        counts = np.searchsorted(self.start, high) - first_hit_idx
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_PER_SLICE)) + 1
        for range_idx in np.split(np.arange(len(counts)), split_points):
            slice_counts = counts[range_idx]
            offsets = np.repeat(
                first_hit_idx[range_idx] + slice_counts - np.cumsum(slice_counts),
                slice_counts,
            )
            yield np.repeat(range_idx, slice_counts), offsets + np.arange(
                slice_counts.sum()
            )
