"""An index over hit files, used to join regions to hits without shuffling the hits.

Files are split into *spans* of consecutive lines, and the index stores each span's byte range and its minimum and
maximum genomic position. Each sweep task receives only the index rows for its range and reads the spans that overlap
its regions. Hits that are already sorted are therefore never reshuffled, and small region sets read only a few spans.

Line order affects only the join strategy, not the results. The join falls back to shuffling the hits if tasks would
read the average span more than twice, or if a file is plain gzip and therefore not splittable.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandwise import schemas
from strandwise.functions.batches import split_on_key_change
from strandwise.functions.positions import SortedPlaces, argsort_positions
from strandwise.operators.balancing import MARKS_PER_RANGE, HitHistogram, range_count
from strandwise.operators.delivery import (
    HitSource,
    HitTable,
    Unpacker,
    pack_for_ranges,
    unpack,
)
from strandwise.schemas import HIT_LOCATION
from strandwise.sources.digests import value_digest
from strandwise.sources.files import Paths, list_files
from strandwise.sources.hit_lines import HIT_LINES, parse_hit_lines, read_hit_lines
from strandwise.sources.lines import iter_line_blocks, get_ranges_by_uri
from strandwise.sources.ranges import RANGE, FileRange, RangeReader, read_ranges
from strandwise.sources.workspace import scratch_table
from strandwise.stores.batches import BatchStore

# Typical line size in bytes. Each byte range gets about one span per histogram mark, which keeps the index near
# 1/10,000 the size of a large file.
LINE_BYTES = 64

_SPAN = schemas.struct(
    HIT_LINES[: len(HIT_LOCATION)],
    last_chrom=schemas.STRING,
    **dict.fromkeys(
        ["last_start", "position", "byte_count", "hit_count"], schemas.LONG
    ),
    is_split=schemas.BOOLEAN,
)
SPANS = schemas.struct(RANGE, _SPAN, span_no=schemas.LONG, salt=schemas.DOUBLE)


def index_hit_files(spark: SparkSession, paths: Paths, root: str) -> DataFrame:
    """Return the ``SPANS`` index of BED6+2 files, directories or globs, cached under ``root`` until a file changes."""
    store = BatchStore(spark, root)
    fingerprint = value_digest(list_files(spark, paths))
    commit = store.latest()
    if not (commit and commit.note == fingerprint and store.is_intact(commit)):
        spans = read_ranges(
            get_ranges_by_uri(spark, paths), _iter_spans, _SPAN, RANGE.names
        )
        # Salt in golden-ratio increments to spread the spans of a skewed position evenly across its histogram cells.
        salted = spans.selectExpr(
            "*",
            "monotonically_increasing_id() AS span_no",
            "span_no % 1000003 * 0.618034D % 1",
        )
        store.commit({"spans": salted.toDF(*SPANS.names)}, fingerprint, snapshot=True)
    return store.read("spans", SPANS).drop("version")


def hit_file_source(spark: SparkSession, paths: Paths, root: str) -> HitSource:
    """Return a ``HIT_LINES`` source for these files, reusable across sweeps. The index is stored under ``root``."""
    spans = index_hit_files(spark, paths, root)
    [(count, all_splittable)] = spans.selectExpr(
        "coalesce(sum(hit_count), 0)", "count_if(NOT is_split) = 0"
    ).collect()
    histogram = HitHistogram.of_spans(
        spans.select(*HIT_LOCATION, "hit_count", "last_chrom", "last_start", "salt"),
        count,
    )
    first_cells, last_cells = _cells(histogram, histogram.marks)
    if (
        all_splittable
        and (last_cells - first_cells).sum() * range_count(spans, count)
        <= len(first_cells) ** 2
    ):
        return IndexedHits(spans, histogram)
    return HitTable.of(scratch_table(read_hit_lines(get_ranges_by_uri(spark, paths))))


@dataclass(frozen=True)
class IndexedHits(HitSource):
    """A hit source that reads directly from indexed files. Only the ``SPANS`` index rows are shuffled."""

    spans: DataFrame
    histogram: HitHistogram
    schema = HIT_LINES

    def packs(self, required_cells: np.ndarray) -> tuple[DataFrame, Unpacker]:
        histogram = self.histogram

        def assign_cells(
            spans: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
            return spans, *_cells(histogram, spans)

        return pack_for_ranges(
            self.spans, assign_cells, SPANS, required_cells
        ), partial(_read_spans, histogram)


def _iter_spans(text: RangeReader) -> Iterator[pa.RecordBatch]:
    span_lines = text.place.step // (MARKS_PER_RANGE * LINE_BYTES) + 1
    for block in iter_line_blocks(text):
        hits, offsets = parse_hit_lines(block.text)
        if not len(hits):
            continue
        order, starts = argsort_positions(
            hits["motif_chrom"], hits["motif_start"]
        ), np.arange(0, len(hits), span_lines)
        ranks, bounds = np.argsort(order, kind="stable"), np.append(starts, len(hits))
        first, last = (
            hits.take(order[ufunc.reduceat(ranks, starts)]).columns
            for ufunc in (np.minimum, np.maximum)
        )
        extents = (
            block.position + offsets[starts],
            np.diff(offsets[bounds]),
            np.diff(bounds),
        )
        columns = [*first[:3], *last[:2], *extents, np.full(len(starts), text.is_split)]
        yield from pa.table(columns, _SPAN.names).to_batches()


def _cells(
    histogram: HitHistogram, spans: pa.RecordBatch | pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the histogram cells of each span's first and last hit.

    All hits in a span share its salt, so the remaining hits fall between these two cells.
    """
    bounds = [
        (spans[f"{prefix}_chrom"], spans[f"{prefix}_start"], spans["salt"])
        for prefix in ("motif", "last")
    ]
    return histogram.cells_of_hits(*bounds[0]), histogram.cells_of_hits(*bounds[1])


def _read_spans(
    histogram: HitHistogram, packed_spans: pa.ChunkedArray, regions: pa.Table
) -> pa.Table:
    spans = (
        unpack(packed_spans, SPANS)
        .group_by(SPANS.names, use_threads=False)
        .aggregate([])
    )
    spans = spans.filter(_spans_overlap_regions(spans, regions)).sort_by(
        [(name, "ascending") for name in [*RANGE.names, "position"]]
    )
    tables = [parse_hit_lines(b"")[0]]
    for range_spans in split_on_key_change(spans, RANGE.names):
        with closing(
            RangeReader(FileRange(**range_spans.select(RANGE.names)[:1].to_pylist()[0]))
        ) as reader:
            extents = (
                range_spans["position"].to_pylist(),
                range_spans["byte_count"].to_pylist(),
            )
            tables.append(parse_hit_lines(b"\n".join(map(reader.read, *extents)))[0])
    hits = pa.concat_tables(tables)
    positions = hits["motif_chrom"], hits["motif_start"]
    cells = histogram.cells_of_hits(
        *positions, np.repeat(spans["salt"], spans["hit_count"])
    )
    return hits.append_column("cell", [cells]).take(
        argsort_positions(*positions, cells)
    )


def _spans_overlap_regions(spans: pa.Table, regions: pa.Table) -> np.ndarray:
    """Return a mask of the spans that overlap any region.

    A region overlaps a span if it starts at or before the span's last hit and ends after its first hit.
    """
    regions = regions.filter(np.less(regions["region_start"], regions["region_end"]))
    starts, ends = (
        regions.select(["chrom", name]) for name in ("region_start", "region_end")
    )
    starts, ends = (
        SortedPlaces.of(*bounds.take(argsort_positions(*bounds.columns)).columns)
        for bounds in (starts, ends)
    )
    started_count = starts.up_to(spans["last_chrom"], spans["last_start"])
    return started_count > ends.up_to(spans["motif_chrom"], spans["motif_start"])
