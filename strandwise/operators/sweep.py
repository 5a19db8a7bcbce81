"""Left outer join of regions to the hits they fully contain, implemented as a sweep over co-partitioned ranges.

Regions are shuffled once, together with either the hits or pointers into the hit files. Each task merges its input
into a single sort order, in which each region's hits are contiguous. The joined pairs are globally sorted across
partitions and are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, monotonically_increasing_id
from pyspark.sql.types import StructType

from strandwise import schemas
from strandwise.functions.positions import SortedPlaces, argsort_positions
from strandwise.operators.balancing import REGION_KEY, Borders, range_count
from strandwise.operators.delivery import HitSource, HitTable, Unpacker
from strandwise.schemas import HIT_LOCATION
from strandwise.sources.workspace import materialize

# Number of pairs emitted per slice. Slices are smaller when rows have a higher cost.
SLICE_ROWS = 1 << 15

_PIECES_TYPE = "array<struct<range_no: int, first_cell: long, last_cell: long, resumes: boolean, goes_on: boolean>>"
_Batches = Iterator[pa.RecordBatch]


class SweptRange:
    """The ``regions`` and ``hits`` of range ``number``. Hits are sorted by position, regions by track and position."""

    def __init__(self, number: int, regions: pa.Table, hits: pa.Table):
        self.number, self.hits = number, hits
        sort_keys = regions.select([*REGION_KEY[:3], "tie_break"]).columns
        self.regions = regions.take(
            argsort_positions(*sort_keys, track=regions["track"])
        )
        chrom = self.hits["motif_chrom"]
        self._cells, self._ends = np.asarray(self.hits["cell"]), np.asarray(
            self.hits["motif_end"]
        )
        self._starts = SortedPlaces.of(chrom, self.hits["motif_start"])
        # Suffix minimum: the smallest end among each hit and the later hits on its chromosome.
        end_order = np.lexsort((self._ends, pc.index_in(chrom, chrom.unique())))
        min_end_idx = end_order[
            np.minimum.accumulate(np.argsort(end_order)[::-1])[::-1]
        ]
        self._soonest_ends = np.append(self._ends[min_end_idx], 0)

    def pairs(self, regions: pa.Table) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield slices of ``(region indices, hit indices)`` for a subset of this range's regions.

        The hit index is null for a region with no hits.
        """
        chrom = regions["chrom"]
        start = regions["region_start"]
        end = np.asarray(regions["region_end"])
        low = np.maximum(
            self._starts.before(chrom, start),
            np.searchsorted(self._cells, regions["first_cell"]),
        )
        high = np.minimum(
            self._starts.before(chrom, end),
            np.searchsorted(self._cells, regions["last_cell"], "right"),
        )
        has_hits = (low < high) & (self._soonest_ends[low] <= end)
        counts = np.where(
            has_hits, high - low, ~np.logical_or(regions["resumes"], regions["goes_on"])
        )

        cum_counts, cum_costs = (
            np.append(0, np.cumsum(sizes))
            for sizes in (counts, counts * np.asarray(regions["cost"]))
        )
        split_points = np.interp(
            np.arange(0, cum_costs[-1], SLICE_ROWS), cum_costs, cum_counts
        ).astype(np.int64)
        for slice_start, slice_end in pairwise(
            np.union1d(split_points, cum_counts[-1:])
        ):
            pair_idx = np.arange(slice_start, slice_end)
            region_idx = np.searchsorted(cum_counts, pair_idx, "right") - 1
            hit_idx = low[region_idx] + pair_idx - cum_counts[region_idx]
            is_unmatched = ~has_hits[region_idx]
            keep_mask = is_unmatched.copy()
            keep_mask[~is_unmatched] = (
                self._ends[hit_idx[~is_unmatched]] <= end[region_idx[~is_unmatched]]
            )
            yield region_idx[keep_mask], pa.array(
                hit_idx[keep_mask], mask=is_unmatched[keep_mask]
            )

    def rows(
        self,
        regions: pa.Table,
        pairs: tuple[np.ndarray, pa.Array],
        columns: Sequence[str],
    ) -> _Batches:
        """Yield the joined rows for one slice of :meth:`pairs`, selecting ``columns`` from either side."""
        sources = [
            (
                (regions, pairs[0])
                if name in regions.column_names
                else (self.hits, pairs[1])
            )
            for name in columns
        ]
        yield from pa.table(
            {
                name: table[name].take(indices)
                for name, (table, indices) in zip(columns, sources)
            }
        ).to_batches()


@dataclass(frozen=True)
class Sweep:
    """A join plan: materialized region ``pieces`` and ``packs`` of candidate hits, both keyed by ``range_no``."""

    pieces: DataFrame
    packs: DataFrame
    open_packs: Unpacker
    hit_schema: StructType
    range_count: int

    @classmethod
    def plan(
        cls, regions: DataFrame, hits: HitSource, cost_expr: str = "1", track: str = "0"
    ) -> "Sweep":
        """Plan the range partitioning. ``regions`` should be materialized. Hits are not read until :meth:`run`.

        ``cost_expr`` is a SQL expression for the cost of one of a region's rows relative to an ordinary row.
        ``track`` is an integer SQL expression that groups regions within a range.
        """
        extra_cols = {
            "cost": f"double({cost_expr})",
            "track": f"bigint({track})",
            "tie_break": "xxhash64(*)",
        }
        keyed = regions.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in extra_cols.items()]
        )
        keyed = keyed.withColumn("serial", monotonically_increasing_id())
        candidate_borders = hits.histogram.possible_borders(
            keyed.select(*REGION_KEY, "cost")
        )
        total_weight = np.sum(candidate_borders["weight"])
        hits, hit_count = hits.narrowed(regions.select(REGION_KEY[:3]), total_weight)
        borders = Borders.draw(
            candidate_borders,
            hits.histogram,
            hit_count,
            range_count(regions, total_weight + hit_count),
        )

        @arrow_udf(_PIECES_TYPE)
        def split_at_borders(
            chrom: pa.Array, start: pa.Array, end: pa.Array, serial: pa.Array
        ) -> pa.Array:
            return borders.cut(chrom, start, end, serial)

        pieces = materialize(
            keyed.select("*", inline(split_at_borders(*REGION_KEY))).drop("serial")
        )
        return cls(
            pieces,
            *hits.packs(_get_required_cell_spans(pieces)),
            hits.schema,
            borders.range_count,
        )

    def run(
        self, process_range: Callable[[SweptRange], _Batches], schema: StructType
    ) -> DataFrame:
        """Apply ``process_range`` to every range. The output partition ID equals the range number."""
        open_packs = self.open_packs

        def sweep_partition(batches: _Batches) -> _Batches:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                regions = table.drop_columns("pack").filter(table["pack"].is_null())
                swept_range = SweptRange(
                    table["range_no"][0].as_py(),
                    regions,
                    open_packs(table["pack"].drop_null(), regions),
                )
                del batches, table, regions
                yield from process_range(swept_range)

        combined = self.pieces.unionByName(
            self.packs.select("range_no", "pack"), allowMissingColumns=True
        )
        return combined.repartitionById(self.range_count, "range_no").mapInArrow(
            sweep_partition, schema
        )

    def schema_of(self, columns: Sequence[str]) -> StructType:
        types = {
            field.name: field.dataType
            for field in [*self.pieces.schema, *self.hit_schema]
        }
        return schemas.struct(**{name: types[name] for name in columns})


def containment_join(regions: DataFrame, hits: DataFrame | HitSource) -> DataFrame:
    """Left join each region to the hits it fully contains, sorted by chromosome and start.

    A region with no hits appears once with null hit columns. Duplicates on either side multiply the output rows.
    All columns from both sides are preserved, regardless of their names.
    """
    output_names = [*regions.columns, *hits.schema.names]
    regions = _with_neutral_names(regions, REGION_KEY[:3], "of_region")
    hits = (
        hits
        if isinstance(hits, HitSource)
        else HitTable.of(_with_neutral_names(hits, HIT_LOCATION, "of_hit"))
    )
    sweep = Sweep.plan(regions, hits)
    columns = [*regions.columns, *hits.schema.names]

    def join_range(swept_range: SweptRange) -> _Batches:
        for pairs in swept_range.pairs(swept_range.regions):
            yield from swept_range.rows(swept_range.regions, pairs, columns)

    return sweep.run(join_range, sweep.schema_of(columns)).toDF(*output_names)


def _with_neutral_names(
    df: DataFrame, location_cols: Sequence[str], prefix: str
) -> DataFrame:
    return df.toDF(
        *[
            name if name in location_cols else f"{prefix}_{i}"
            for i, name in enumerate(df.columns)
        ]
    )


def _get_required_cell_spans(pieces: DataFrame) -> np.ndarray:
    """Return ``(range_no, first_cell, last_cell)`` rows for the cells each range needs.

    A range has at most two spans, which never overlap: one for the regions that start in it, and one for the region
    that continues from the previous range.
    """
    cell_bounds = (
        pieces.groupBy("range_no", "resumes")
        .agg(F.min("first_cell"), F.max("last_cell"))
        .drop("resumes")
    )
    spans = []
    for range_no, first_cell, last_cell in sorted(cell_bounds.collect()):
        if spans and spans[-1][0] == range_no:
            first_cell = max(first_cell, spans[-1][2] + 1)
        if first_cell <= last_cell:
            spans.append((range_no, first_cell, last_cell))
    return np.array(spans, np.int32).reshape(-1, 3)
