"""Streaming motif scan over genome chunks that arrive out of order.

Windows within a chunk are scanned statelessly on arrival. For windows that cross chunk boundaries,
each chromosome tile keeps the contiguous runs received so far in state, storing only the first and
last few bases of each. When two runs are adjacent, their boundary is scanned and they are merged.
Every window is therefore scanned exactly once, as soon as it is complete.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strandwise import schemas
from strandwise.operators.genome import (
    SEGMENT_SPAN,
    Background,
    pieces_to_segments,
    pieces,
)
from strandwise.operators.intervals import explode_bins
from strandwise.operators.scan import build_motif_panels, scan_segments
from strandwise.settings import FORWARD, ScanSettings
from strandwise.sources.workspace import materialize
from strandwise.streaming.deliveries import StoredStream

_STATE_SCHEMA = "runs array<struct<start: long, end: long, head: string, tail: string>>"
_BOUNDARY_SCHEMA = schemas.struct(
    chrom=schemas.STRING,
    start=schemas.LONG,
    starts_before=schemas.INT,
    ends_after=schemas.INT,
    seq=schemas.STRING,
)


class _ContiguousRun(NamedTuple):
    start: int
    end: int
    head: str
    tail: str


class ChunkScanner(StoredStream):
    """Scans a stream of genome chunks and appends the motif hits, scored against a fixed background."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: DataFrame,
        background: Background,
        settings: ScanSettings = FORWARD,
    ):
        super().__init__(spark, root)
        self._panels = build_motif_panels(catalog, background)
        self._background = background
        self._settings = settings

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        overlap = self._panels.max_width - 1
        chunks = pieces(stream, SEGMENT_SPAN)
        segments = pieces_to_segments(chunks)
        return super().writer(
            segments.unionByName(_stitch_chunk_boundaries(chunks, overlap))
            if overlap
            else segments
        )

    def rows(self) -> DataFrame:
        return self.batches.read("hits", schemas.HITS).drop("version")

    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        rows = materialize(rows) if self._panels.size > 1 else rows
        scan_segments(
            rows, self._panels, self._background, self._settings
        ).write.parquet(f"{batch_dir}/hits")


def _stitch_chunk_boundaries(chunks: DataFrame, overlap: int) -> DataFrame:
    def update_state(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chrom, tile = key
        tile_start = tile * SEGMENT_SPAN
        tile_end = (tile + 1) * SEGMENT_SPAN
        runs = [_ContiguousRun(*run) for run in state.get[0]] if state.exists else []
        for pdf in pdf_iter:
            runs += map(
                _ContiguousRun, *[pdf[name].tolist() for name in _ContiguousRun._fields]
            )

        merged_runs, boundaries = [], []
        for run in sorted(runs):
            if merged_runs and merged_runs[-1].end == run.start:
                left = merged_runs.pop()
                start = left.end - len(left.tail)
                boundaries.append(
                    (
                        chrom,
                        start,
                        min(left.end, tile_end) - start,
                        len(left.tail),
                        left.tail + run.head,
                    )
                )
                run = _ContiguousRun(
                    left.start,
                    run.end,
                    (left.head + run.head)[:overlap],
                    (left.tail + run.tail)[-overlap:],
                )
            merged_runs.append(run)

        if (
            merged_runs[0].start == tile_start
            and merged_runs[0].end >= tile_end + overlap
        ):
            state.remove()
        else:
            state.update(([tuple(run) for run in merged_runs],))
        if boundaries:
            yield pd.DataFrame(boundaries, columns=_BOUNDARY_SCHEMA.names)

    chunk_edges = chunks.selectExpr(
        "chrom",
        "start",
        "start + length(seq) AS end",
        f"string(substring(seq, 1, {overlap})) AS head",
        f"string(substring(seq, -least({overlap}, length(seq)))) AS tail",
    )
    # Windows belong to the tile they start in, so each tile also needs the chunks just past its end.
    return (
        explode_bins(
            chunk_edges, f"greatest(start - {overlap}, 0)", "end", SEGMENT_SPAN, "tile"
        )
        .groupBy("chrom", "tile")
        .applyInPandasWithState(
            update_state,
            _BOUNDARY_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr("* EXCEPT (seq)", "binary(seq) AS seq")
    )
