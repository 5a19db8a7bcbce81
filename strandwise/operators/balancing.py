"""Skew-aware range partitioning of the region-hit join, preserving the sort order of its output.

The output is sorted by region, then by hit. A histogram of the hits estimates each region's output row count, and
range boundaries are chosen to equalize the work. A boundary can therefore fall between regions with the same start,
between duplicates of a region, or inside a region, even among the hits on a single base. The estimates affect only
load balance, not correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from strandwise.functions.batches import rebatch
from strandwise.functions.positions import SortedPlaces, expand_ranges
from strandwise.operators.distribution import get_task_count
from strandwise.schemas import HIT_LOCATION

# A task sorts its range's hits in memory, using several hundred bytes per hit.
# Use more ranges than cores if a range would otherwise exceed this row count.
RANGE_ROWS = 1 << 20
# Candidate boundaries are sampled from batches of this many regions, regardless of partition size.
PICK_ROWS = 1 << 18
MARKS_PER_RANGE = 256
# Markers are taken at even intervals from a larger random sample, which makes cell depths much more uniform.
SAMPLES_PER_MARKER = 16
# A region partition can have up to this multiple of its share of the work before boundaries must be resampled.
SPARE_BORDERS = 8
# Cap on the weight of input hits relative to output rows, unless a range would receive too many hits.
INPUT_FRACTION = 0.25
# Maximum number of markers collected and sent to tasks; enough for over 10**11 rows.
MAX_MARKERS = 1 << 21
MAX_RANGES = MAX_MARKERS // 8

# Sort key for regions. ``serial`` is the tiebreaker for duplicates.
REGION_KEY = ["chrom", "region_start", "region_end", "serial"]
_BOUNDARY_COLUMNS = [*REGION_KEY, "cell"]
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class HitHistogram:
    """Equi-depth histogram with about ``depth`` hits per cell.

    ``marks`` contains the sampled hits that delimit the cells; cell *n* follows the first *n* markers.
    """

    marks: pa.Table
    places: SortedPlaces
    depth: float

    @classmethod
    def of(cls, hits: DataFrame) -> "HitHistogram":
        """Build a histogram from a sample of the hits, reading only their location columns."""
        count = hits.count()
        marker_count = MARKS_PER_RANGE * range_count(hits, count)
        sample_size = min(MAX_MARKERS, SAMPLES_PER_MARKER * marker_count, count)
        sample = (
            hits.select(*HIT_LOCATION)
            .sample(sample_size / max(count, 1), seed=0)
            .toArrow()
        )
        sorted_sample = sample.sort_by([(name, "ascending") for name in HIT_LOCATION])
        markers = sorted_sample.take(
            np.arange(0, len(sample), max(sample_size // marker_count, 1))
        )
        return cls(
            markers,
            SortedPlaces.of(markers["motif_chrom"], markers["motif_start"]),
            count / max(len(markers), 1),
        )

    @classmethod
    def of_spans(cls, spans: DataFrame, count: int) -> "HitHistogram":
        """Build a histogram from spans that cover ``count`` hits in total.

        Each span row gives the location of the first of ``hit_count`` consecutive hits. Markers retain all columns.
        """
        marker_count = min(MAX_MARKERS, MARKS_PER_RANGE * range_count(spans, count))
        stride = count / min(MAX_MARKERS, SAMPLES_PER_MARKER * marker_count)
        sample = spans.filter(rand(0) * stride < col("hit_count")).toArrow()
        sorted_sample = sample.sort_by([(name, "ascending") for name in HIT_LOCATION])
        cumulative_hits = np.cumsum(np.maximum(sorted_sample["hit_count"], stride))
        ranks = np.linspace(
            0,
            cumulative_hits.max(initial=0),
            min(marker_count, len(sorted_sample)),
            endpoint=False,
        )
        markers = sorted_sample.take(np.searchsorted(cumulative_hits, ranks, "right"))
        return cls(
            markers,
            SortedPlaces.of(markers["motif_chrom"], markers["motif_start"]),
            count / max(len(markers), 1),
        )

    @property
    def count(self) -> float:
        return self.depth * len(self.marks)

    def cells_of_hits(
        self, chrom: pa.Array, start: pa.Array, salt: pa.Array
    ) -> np.ndarray:
        """Return each hit's cell. A ``salt`` in [0, 1) spreads hits at a marker position across the adjacent cells."""
        first = self.places.before(chrom, start)
        return first + (
            np.asarray(salt) * (self.places.up_to(chrom, start) - first + 1)
        ).astype(np.int64)

    def cells_of_regions(
        self, chrom: pa.Array, start: pa.Array, end: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last cell that can contain a hit for each region."""
        first = self.places.before(chrom, start)
        return first, np.maximum(first, self.places.before(chrom, end))

    def hits_before(self, chrom: pa.Array, position: pa.Array) -> np.ndarray:
        """Estimate the hit count before each position by interpolating linearly between a chromosome's markers."""
        cell = self.places.before(chrom, position)
        limits = np.iinfo(np.int64)
        first, last = (
            self.places.before(chrom, np.full(len(cell), bound))
            for bound in (limits.min, limits.max)
        )
        interior = np.flatnonzero((first < cell) & (cell < last))
        fraction = np.full(len(cell), 0.5)
        low, high = (
            np.asarray(self.marks["motif_start"])[cell[interior] - offset]
            for offset in (1, 0)
        )
        fraction[interior] = (np.asarray(position)[interior] - low) / (high - low)
        return self.depth * (cell + fraction)

    def work(self, regions: pa.RecordBatch) -> np.ndarray:
        """Estimate each region's work as its expected output row count times its ``cost``."""
        start, end = (
            self.hits_before(regions["chrom"], regions[name])
            for name in ("region_start", "region_end")
        )
        return (1 + np.maximum(end - start, 0)) * np.asarray(regions["cost"])

    def possible_borders(self, regions: DataFrame) -> pa.Table:
        """Sample candidate boundaries, each with a ``weight`` of work, from regions with ``REGION_KEY`` and ``cost``.

        The sample size scales with the number of ranges, not input partitions. The first pass samples equally from
        each partition. If the work is too skewed for that, all partitions are resampled in proportion to their work.
        """
        sample_size = min(
            MAX_MARKERS // SPARE_BORDERS,
            MARKS_PER_RANGE * get_task_count(regions.sparkSession),
        )
        samples_per_partition = (
            SPARE_BORDERS
            * sample_size
            // max(regions.rdd.getNumPartitions(), SPARE_BORDERS)
        )
        candidates = self._pick_borders(
            regions, samples_per_partition, RANGE_ROWS * MAX_RANGES / MAX_MARKERS
        )
        target_spacing = max(np.sum(candidates["weight"]) / sample_size, 1)
        if np.max(candidates["spacing"], initial=0) > target_spacing:
            candidates = self._pick_borders(regions, 0, target_spacing)
        return candidates.drop_columns("spacing")

    def _pick_borders(
        self, regions: DataFrame, wanted: int, max_spacing: float
    ) -> pa.Table:
        def sample_partition(batches: _Batches) -> _Batches:
            for batch_no, batch in enumerate(rebatch(batches, PICK_ROWS)):
                yield _evenly_spaced(
                    batch, self, 0 if batch_no else wanted, max_spacing
                )

        schema = (
            regions.select(REGION_KEY)
            .schema.add("cell", "long")
            .add("weight", "double")
            .add("spacing", "double")
        )
        return regions.mapInArrow(sample_partition, schema).toArrow()


@dataclass(frozen=True)
class Borders:
    """Range partition boundaries. Range *n* starts at the *n*-th entry of ``places``: a region key and ``cells[n]``."""

    histogram: HitHistogram
    places: SortedPlaces
    cells: np.ndarray

    @classmethod
    def draw(
        cls,
        candidates: pa.Table,
        histogram: HitHistogram,
        hit_count: float,
        num_ranges: int,
    ) -> "Borders":
        """Choose boundaries that balance the work of :meth:`HitHistogram.possible_borders` plus ``hit_count`` reads."""
        work = np.sum(candidates["weight"])
        # Weight the markers too, or one range could receive all the hits in an interval with few regions.
        min_input_weight = (
            work * hit_count / max(num_ranges * RANGE_ROWS - hit_count, work, 1)
        )
        markers = histogram.marks.select(HIT_LOCATION[:2])
        zeros = np.zeros(len(histogram.marks), np.int64)
        weights = zeros + max(
            min(hit_count, INPUT_FRACTION * work), min_input_weight
        ) / max(len(markers), 1)
        points = pa.concat_tables(
            [
                candidates,
                pa.table(
                    [*markers.columns, zeros, zeros, zeros, weights], candidates.schema
                ),
            ]
        )
        points = points.sort_by([(name, "ascending") for name in _BOUNDARY_COLUMNS])

        cumulative_weight = np.cumsum(points["weight"])
        boundaries = points.take(
            np.flatnonzero(
                np.diff(cumulative_weight * num_ranges // (cumulative_weight[-1:] + 1))
            )
            + 1
        )
        positions = SortedPlaces.of(*boundaries.select(_BOUNDARY_COLUMNS).columns)
        keys, unique_indices = np.unique(positions.keys, return_index=True)
        return cls(
            histogram,
            positions._replace(keys=keys),
            np.pad(np.asarray(boundaries["cell"])[unique_indices], 1),
        )

    @property
    def range_count(self) -> int:
        return len(self.places.keys) + 1

    def cut(
        self, chrom: pa.Array, start: pa.Array, end: pa.Array, serial: pa.Array
    ) -> pa.ListArray:
        """Split each region into one piece per range it overlaps, with the histogram cells that piece covers."""
        first, last = self.histogram.cells_of_regions(chrom, start, end)
        low, high = (
            self.places.up_to(chrom, start, end, serial, cell) for cell in (first, last)
        )
        region_idx, range_no = expand_ranges(low, high - low + 1)
        has_previous = range_no > low[region_idx]
        has_next = range_no < high[region_idx]
        pieces = {
            "range_no": range_no.astype(np.int32),
            "first_cell": np.where(
                has_previous, self.cells[range_no], first[region_idx]
            ),
            "last_cell": np.where(
                has_next, self.cells[range_no + 1] - 1, last[region_idx]
            ),
            "resumes": has_previous,
            "goes_on": has_next,
        }
        offsets = np.append(0, np.cumsum(high - low + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(pieces).to_struct_array()
        )


def range_count(rows: DataFrame, work: float) -> int:
    return min(
        MAX_RANGES, max(get_task_count(rows.sparkSession), int(work // RANGE_ROWS) + 1)
    )


def _evenly_spaced(
    regions: pa.RecordBatch, histogram: HitHistogram, wanted: int, max_spacing: float
) -> pa.RecordBatch:
    """Sample about ``wanted`` points evenly over the regions' work, or more if ``spacing`` would exceed ``max_spacing``.

    Points at the same position are merged into one row with their total ``weight``.
    """
    work = histogram.work(regions)
    cumulative_work = np.cumsum(work)
    count = (
        int(max(min(wanted, cumulative_work[-1]), cumulative_work[-1] / max_spacing))
        + 1
    )
    spacing = cumulative_work[-1] / count
    points = spacing * (
        np.arange(count) + np.random.default_rng(regions["serial"][0].as_py()).random()
    )
    rows = np.searchsorted(cumulative_work[:-1], points, "right")
    sampled = regions.select(REGION_KEY).take(rows)

    first, last = histogram.cells_of_regions(*sampled.columns[:3])
    cell = last - (
        (cumulative_work[rows] - points) / work[rows] * (last - first + 1)
    ).astype(np.int64)
    # Split a region only at a marker it fully contains, so no piece needs to check whether another piece has a hit.
    marker_ends = np.append(histogram.marks["motif_end"], 0)[np.maximum(cell - 1, 0)]
    cell *= (cell > first) & (marker_ends <= sampled["region_end"])
    run_starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(cell, prepend=-1))
    extra_columns = (
        cell[run_starts],
        spacing * np.diff(run_starts, append=count),
        np.full(len(run_starts), spacing),
    )
    return pa.record_batch(
        [*sampled.take(run_starts).columns, *extra_columns],
        [*_BOUNDARY_COLUMNS, "weight", "spacing"],
    )
