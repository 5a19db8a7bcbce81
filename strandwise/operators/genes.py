"""Assign sites to genes as genic (near the start), intragenic, antisense or intergenic.

A region's *anchor* is its first base along its strand. Sites and genes are cogrouped by tile. Each tile receives
the genes that overlap it and the nearest anchor on either side, at any distance, so site-gene pairs are never
materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strandwise import schemas
from strandwise.operators.distribution import prepare_lookup, salt_hot_keys
from strandwise.operators.intervals import explode_bins
from strandwise.sources.workspace import materialize

GENE_FILE = "annotation/gene_bodies.bed"
GENIC_DISTANCE = 30
GENE_TILE = 1 << 18
# In priority order: a site is assigned the first class that matches.
SITE_CLASSES = ("genic", "intragenic", "antisense", "intergenic")

SITE_COLUMNS = (
    "file_path",
    "chrom",
    "region_start",
    "region_end",
    "region_id",
    "region_strand",
)
# Also the tie-break order for equidistant genes.
_GENE_COLUMNS = ("gene_start", "gene_end", "gene_strand", "gene_id")
_TILE_KEY = ["tile", "chrom"]


def assign_sites(
    regions: DataFrame, gene_file: str = GENE_FILE, genic_distance: int = GENIC_DISTANCE
) -> DataFrame:
    """Return each distinct stranded, non-empty region not from ``gene_file``, with its ``site_class`` and gene.

    A site is genic if it is within ``genic_distance`` of the anchor of a gene on the same strand. Among the genes
    that qualify for its class, the one with the nearest anchor is assigned. ``gene_offset`` is measured from that
    anchor along the gene's strand. On a chromosome without genes, a site is intergenic and its gene columns are null.
    """
    if genic_distance < 0:
        raise ValueError(f"genic_distance must not be negative, got {genic_distance!r}")
    valid_regions = regions.filter(
        "region_start >= 0 AND region_start < region_end AND region_strand IN ('+', '-')"
    )
    anchored = valid_regions.selectExpr(
        *SITE_COLUMNS, "if(region_strand = '+', region_start, region_end - 1) AS anchor"
    )
    anchored = anchored.selectExpr("*", f"anchor div {GENE_TILE} AS tile")
    is_gene = col("file_path") == gene_file
    gene_aliases = [
        f"{name.replace('gene', 'region')} AS {name}" for name in _GENE_COLUMNS
    ]
    sites = anchored.filter(~is_gene)
    genes = anchored.filter(is_gene).selectExpr(*_TILE_KEY, "anchor", *gene_aliases)

    candidates = materialize(
        _find_genes_near_tiles(genes, sites, genic_distance).unionByName(
            _find_flanking_genes(genes, sites)
        )
    )
    sites, candidates, keys = salt_hot_keys(sites, candidates, _TILE_KEY)
    candidates, sites, keys = salt_hot_keys(candidates, sites, keys)
    assignment_schema = schemas.struct(
        sites.select(*SITE_COLUMNS).schema,
        genes.select(*_GENE_COLUMNS).schema,
        class_no=schemas.LONG,
    )

    def assign_genes(tile_sites: pa.Table, tile_genes: pa.Table) -> pa.Table:
        return _assign_genes_in_tile(tile_sites, tile_genes, genic_distance)

    distance_order = "gene_offset IS NULL, abs(gene_offset)"
    # A single min() both deduplicates sites and picks the best assignment across the salts of a skewed tile.
    return (
        sites.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(
            assign_genes,
            schemas.struct(assignment_schema, gene_offset=schemas.LONG).toNullable(),
        )
        .groupBy(*SITE_COLUMNS)
        .agg(
            expr(
                f"min(struct(class_no, {distance_order}, {', '.join(_GENE_COLUMNS)}, gene_offset)) AS best"
            )
        )
        .selectExpr(
            *SITE_COLUMNS,
            f"array{SITE_CLASSES}[int(best.class_no)] AS site_class",
            *[
                f"best.gene_{name}"
                for name in ("id", "start", "end", "strand", "offset")
            ],
        )
    )


def _find_genes_near_tiles(
    genes: DataFrame, sites: DataFrame, margin: int
) -> DataFrame:
    """Return the genes within ``margin`` of each tile.

    Among genes with the same strand and the same bounds after clipping to the padded tile, only the one with the
    nearest anchor is kept.
    """
    last_sites = prepare_lookup(
        sites.groupBy("chrom").agg(F.max("anchor").alias("last_site"))
    )
    padded_start = f"greatest(gene_start - {margin}, 0)"
    # Truncate genes at the last site, but keep those that start beyond it: they may still be the nearest in their tile.
    padded_end = f"greatest(least(gene_end - 1, last_site - {margin}) + {margin}, {padded_start}) + 1"
    joined = genes.drop("tile").join(last_sites, "chrom")
    tile_start = f"tile * {GENE_TILE}"
    min_offset = -margin - 1
    max_offset = GENE_TILE + margin + 1
    clipped_bounds = [
        f"greatest(gene_start - {tile_start}, {min_offset})",
        f"least(gene_end - {tile_start}, {max_offset})",
    ]
    nearest_gene = f"min(struct(abs(anchor - {tile_start}), {', '.join(_GENE_COLUMNS)}, anchor)) AS best"
    return (
        explode_bins(joined, padded_start, padded_end, GENE_TILE, "tile")
        .groupBy(*_TILE_KEY, "gene_strand", *map(expr, clipped_bounds))
        .agg(expr(nearest_gene))
        .select(*_TILE_KEY, *[f"best.{name}" for name in ("anchor", *_GENE_COLUMNS)])
    )


def _find_flanking_genes(genes: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the genes with the nearest anchors before and after each tile.

    Windows that span tiles process only one row per tile.
    """
    gene_fields = f"{', '.join(_GENE_COLUMNS)}, anchor"
    by_tile = genes.unionByName(
        sites.select(*_TILE_KEY).distinct(), allowMissingColumns=True
    ).groupBy(*_TILE_KEY)
    outermost_genes = by_tile.agg(
        expr(
            f"min(struct(-anchor AS key, {gene_fields})) FILTER (WHERE anchor IS NOT NULL) AS highest"
        ),
        expr(
            f"min(struct(anchor AS key, {gene_fields})) FILTER (WHERE anchor IS NOT NULL) AS lowest"
        ),
    )
    window_template = "OVER (PARTITION BY chrom ORDER BY tile {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    nearest = f"array(last(highest, true) {window_template.format('ASC')}, last(lowest, true) {window_template.format('DESC')})"
    flanking_genes = outermost_genes.selectExpr(*_TILE_KEY, f"{nearest} AS nearest")
    return flanking_genes.selectExpr(*_TILE_KEY, "inline(array_compact(nearest))").drop(
        "key"
    )


def _assign_genes_in_tile(
    sites: pa.Table, genes: pa.Table, genic_distance: int
) -> pa.Table:
    sites = sites.sort_by("anchor")
    genes = genes.sort_by(
        [(name, "ascending") for name in _GENE_COLUMNS], null_placement="at_start"
    )
    positions = np.asarray(sites["anchor"])
    anchors = np.append(genes["anchor"], 0)
    site_forward, gene_forward = (
        np.asarray(pc.equal(strand, "+"))
        for strand in (sites["region_strand"], genes["gene_strand"])
    )

    nearest = [
        _find_nearest_anchor(positions, anchors, np.flatnonzero(mask))
        for mask in (gene_forward, ~gene_forward, gene_forward | True)
    ]
    containing = [
        _find_containing_gene(positions, genes, np.flatnonzero(mask), sign)
        for mask, sign in ((gene_forward, -1), (~gene_forward, 1))
    ]
    genic_idx = np.where(site_forward, *nearest[:2])
    genic_idx[abs(positions - anchors[genic_idx]) > genic_distance] = -1
    idx_by_class = np.stack(
        [
            genic_idx,
            np.where(site_forward, *containing),
            np.where(site_forward, *containing[::-1]),
            nearest[2],
        ]
    )
    class_no = np.where(
        idx_by_class[-1] < 0, len(SITE_CLASSES) - 1, (idx_by_class >= 0).argmax(axis=0)
    )
    gene_idx = idx_by_class[class_no, np.arange(len(positions))]

    offset = pa.array(
        (positions - anchors[gene_idx])
        * np.where(np.append(gene_forward, True)[gene_idx], 1, -1),
        mask=gene_idx < 0,
    )
    columns = [
        *sites.select(SITE_COLUMNS).columns,
        *genes.select(_GENE_COLUMNS)
        .take(pa.array(gene_idx, mask=gene_idx < 0))
        .columns,
    ]
    return pa.table(
        [*columns, class_no, offset],
        [*SITE_COLUMNS, *_GENE_COLUMNS, "class_no", "gene_offset"],
    )


def _find_nearest_anchor(
    at: np.ndarray, anchors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """For each position in ``at``, return the gene index from ``rows`` with the nearest anchor, or -1 if none.

    Ties resolve to the first index.
    """
    if not len(rows):
        return np.full(len(at), -1)
    unique_anchors, first_indices = np.unique(anchors[rows], return_index=True)
    neighbours = np.clip(
        np.searchsorted(unique_anchors, at) - [[1], [0]], 0, len(unique_anchors) - 1
    )
    (left_idx, right_idx), (left_dist, right_dist) = rows[
        first_indices[neighbours]
    ], abs(at - unique_anchors[neighbours])
    return np.select(
        [left_dist < right_dist, left_dist > right_dist],
        [left_idx, right_idx],
        np.minimum(left_idx, right_idx),
    )


def _find_containing_gene(
    at: np.ndarray, genes: pa.Table, rows: np.ndarray, sign: int
) -> np.ndarray:
    """For each sorted position in ``at``, return the index from ``rows`` of the gene containing it, or -1 if none.

    Among overlapping genes, the one with the smallest ``sign * anchor`` is chosen. Which of two same-strand genes is
    nearer does not depend on the position, so genes are written farthest first and nearer ones overwrite them.
    """
    rows = rows[np.argsort(sign * np.asarray(genes["anchor"])[rows], kind="stable")][
        ::-1
    ]
    starts, ends = (
        np.searchsorted(at, np.asarray(genes[name])[rows])
        for name in ("gene_start", "gene_end")
    )
    best_idx = np.full(len(at), -1)
    for gene_idx, start, end in zip(rows, starts, ends):
        best_idx[start:end] = gene_idx
    return best_idx
