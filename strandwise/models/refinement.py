"""Refine database motifs for a study by re-estimating each matrix from its own hits."""

from pyspark.sql import DataFrame

from strandwise.operators.genome import Background
from strandwise.operators.hits import COUNT_COLUMNS, build_count_matrices
from strandwise.operators.scan import build_motif_panels, scan_segments
from strandwise.operators.sequences import build_region_segments
from strandwise.settings import BOTH_STRANDS, ScanSettings
from strandwise.sources.workspace import materialize


def refine_motifs(
    catalog: DataFrame,
    regions: DataFrame,
    genome: DataFrame,
    background: Background,
    settings: ScanSettings = BOTH_STRANDS,
    passes: int = 3,
) -> DataFrame:
    """Re-estimate the catalog ``passes`` times from the hits inside ``regions``, which should be materialized.

    ``counts`` contains the base counts from the last pass. It is null for a motif with no sites in that pass, which
    keeps its previous matrix. Region segments are extracted once up front to avoid joining hits to regions each pass.
    """
    [(max_width,)] = catalog.selectExpr("coalesce(max(size(probs)), 1)").collect()
    segments = materialize(build_region_segments(regions, genome, max_width))
    for _ in range(passes):
        hits = scan_segments(
            segments, build_motif_panels(catalog, background), background, settings
        )
        count_matrices = build_count_matrices(hits)
        catalog = materialize(
            catalog.drop("counts")
            .join(count_matrices, "motif_id", "left")
            .selectExpr(
                "motif_id",
                "motif_alt_id",
                "coalesce(double(site_count), nsites) AS nsites",
                "coalesce(transform(counts, row -> transform(row, n -> n / site_count)), probs) AS probs",
                "counts",
            )
        )
    return catalog


def explode_site_counts(refined: DataFrame) -> DataFrame:
    """Explode the base counts from the last pass into one row per motif and position."""
    positions = refined.selectExpr(
        "motif_id",
        "posexplode(coalesce(counts, array_repeat(array_repeat(0L, 4), size(probs)))) AS (place, row)",
    )
    return positions.selectExpr(
        "motif_id",
        "place + 1 AS motif_pos",
        "row[0] + row[1] + row[2] + row[3] AS site_count",
        *[f"row[{code}] AS {name}" for code, name in enumerate(COUNT_COLUMNS)],
    )
