"""Binned range join of regions to the hits they fully contain, on either strand.

Each hit is assigned to the bin of its start position and each region to every bin it overlaps, turning the range
condition into an equi-join that matches each pair exactly once. Regions are read more than once, so materialize
them first. Use this for counting; use :mod:`strandwise.operators.sweep` for sorted output.
"""

from pyspark.sql import DataFrame

from strandwise.operators.intervals import join_bins

BIN_SIZE = 512

_INTERVAL_COLUMNS = ["chrom", "region_start", "region_end"]


def join_contained_hits(regions: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per region and contained hit. Duplicates on either side multiply the output rows."""
    return _join_on_containment(regions, hits, "inner", piled=True).selectExpr(
        *regions.columns, *hits.columns
    )


def filter_hits_in_regions(regions: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the hits contained in at least one region. Hits are read once, so they can come directly from a scan."""
    return _join_on_containment(
        regions.selectExpr(*_INTERVAL_COLUMNS), hits, "left_semi", piled=False
    ).selectExpr(*hits.columns)


def _join_on_containment(
    regions: DataFrame, hits: DataFrame, how: str, piled: bool
) -> DataFrame:
    binned_hits = hits.selectExpr(
        "*", "motif_chrom AS chrom", f"motif_start div {BIN_SIZE} AS bin"
    )
    join_condition = "motif_start >= region_start AND motif_end <= region_end"
    return join_bins(
        binned_hits,
        regions,
        "region_start",
        "region_end",
        BIN_SIZE,
        join_condition,
        how,
        piled,
    )
