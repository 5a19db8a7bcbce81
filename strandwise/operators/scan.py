"""Scan a genome for all windows that match a motif at a given p-value threshold."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from strandwise import schemas
from strandwise.functions.batches import rebatch
from strandwise.functions.columns import neg_log10
from strandwise.functions.letters import iter_encoded_batches
from strandwise.functions.matching import SequenceWindows, tail_probabilities
from strandwise.operators.distribution import add_global_row_number
from strandwise.operators.genome import (
    Background,
    compute_base_frequencies,
    build_segments,
    count_valid_windows,
)
from strandwise.operators.motifs import add_score_matrices
from strandwise.settings import FORWARD, ScanSettings, check_probability
from strandwise.sources.workspace import materialize, scratch_table

# Number of score matrix positions broadcast per pass over the sequences; about 3,000 typical motifs.
PANEL_POSITIONS = 1 << 15
MATCHES_PER_BATCH = 1 << 15


class Panel(NamedTuple):
    """A size-bounded broadcast list of ``(motif_id, label, scores)`` tuples."""

    motifs: Broadcast
    max_width: int


class Panels(NamedTuple):
    """A motif catalog split into ``size`` panels. ``load`` broadcasts the panel at a given index."""

    size: int
    max_width: int
    load: Callable[[int], Panel]


def build_motif_panels(
    catalog: DataFrame, background: Background, label: str = "motif_alt_id"
) -> Panels:
    """Compute the catalog's score matrices and split them into broadcast panels.

    A catalog too large for one panel is written to a scratch table, from which panels are loaded on demand.
    Panels are filled in ``label`` order, so motifs with the same label span as few panels as possible.
    A panel exceeds ``PANEL_POSITIONS`` by at most the width of its last motif.
    """
    scored = add_score_matrices(catalog, background).selectExpr(
        "motif_id", label, "scores"
    )

    def broadcast_panel(rows: list[Row]) -> Panel:
        motifs = [
            (motif_id, label_value, np.array(scores, np.int32))
            for motif_id, label_value, scores in rows
        ]
        max_width = max((len(row.scores) for row in rows), default=1)
        return Panel(catalog.sparkSession.sparkContext.broadcast(motifs), max_width)

    head_rows = scored.take(PANEL_POSITIONS + 1)
    if sum(len(row.scores) for row in head_rows) <= PANEL_POSITIONS:
        single_panel = broadcast_panel(head_rows)
        return Panels(1, single_panel.max_width, lambda _: single_panel)
    positions = materialize(scored).selectExpr(
        "*", "explode(sequence(1, size(scores))) AS position"
    )
    positions = positions.withColumn("scores", expr("if(position = 1, scores, NULL)"))
    numbered = add_global_row_number(
        positions, [label, "motif_id", "position"], "place"
    ).filter("position = 1")
    panel_table = scratch_table(
        numbered.selectExpr(
            *scored.columns, f"(place - 1) div {PANEL_POSITIONS} AS panel_no"
        )
    )
    [(num_panels, max_width)] = panel_table.selectExpr(
        "max(panel_no) + 1", "max(size(scores))"
    ).collect()

    def load_panel(panel_idx: int) -> Panel:
        return broadcast_panel(
            panel_table.filter(col("panel_no") == panel_idx).drop("panel_no").collect()
        )

    return Panels(num_panels, max_width, load_panel)


def for_each_panel(
    panels: Panels, search_fn: Callable[[Panel], DataFrame]
) -> DataFrame:
    """Apply ``search_fn`` to each panel and union the results.

    With multiple panels, each result is written out and its broadcast destroyed before the next panel is loaded.
    """
    if panels.size == 1:
        return search_fn(panels.load(0))
    results = []
    for panel in map(panels.load, range(panels.size)):
        results.append(scratch_table(search_fn(panel)))
        panel.motifs.destroy()
    return reduce(DataFrame.unionByName, results)


def scan_genome(
    genome: DataFrame,
    catalog: DataFrame,
    settings: ScanSettings = FORWARD,
    background: Background | None = None,
) -> DataFrame:
    """Return all hits of the catalog's motifs, including overlapping hits.

    ``background`` defaults to the genome's base frequencies.
    """
    return matches_to_hits(find_matches(genome, catalog, settings, background))


def find_matches(
    genome: DataFrame,
    catalog: DataFrame,
    settings: ScanSettings = FORWARD,
    background: Background | None = None,
) -> DataFrame:
    """Like :func:`scan_genome`, but return raw scores, raw p-values and 1-based inclusive coordinates."""
    background = background or compute_base_frequencies(genome)
    return for_each_panel(
        build_motif_panels(catalog, background),
        lambda panel: _scan_panel(
            build_segments(genome, panel.max_width), panel, background, settings
        ),
    )


def scan_segments(
    segments: DataFrame, panels: Panels, background: Background, settings: ScanSettings
) -> DataFrame:
    """Return the hits of all panels in ``segments``, which must have been built for the widest motif."""
    return matches_to_hits(
        for_each_panel(
            panels, lambda panel: _scan_panel(segments, panel, background, settings)
        )
    )


def _scan_panel(
    segments: DataFrame, panel: Panel, background: Background, settings: ScanSettings
) -> DataFrame:
    strands = "+-" if settings.both_strands else "+"

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = []
        for *ids, scores in panel.motifs.value:
            pvalues = tail_probabilities(scores, background)
            passing_scores = np.flatnonzero(pvalues <= settings.pvalue_threshold)
            if len(passing_scores):
                matchers += [
                    _MotifMatcher(*ids, strand, scores, pvalues, passing_scores[0])
                    for strand in strands
                ]
        for batch, encoded in iter_encoded_batches(batches):
            windows = SequenceWindows(encoded, panel.max_width)
            yield from rebatch(
                (matcher.matches(batch, windows) for matcher in matchers),
                MATCHES_PER_BATCH,
            )

    return segments.mapInArrow(scan_partition, schemas.MATCHES)


@dataclass(frozen=True)
class _MotifMatcher:
    motif_id: str
    alt_id: str | None
    strand: str
    scores: np.ndarray
    pvalues: np.ndarray
    threshold: int

    def matches(self, rows: pa.RecordBatch, windows: SequenceWindows) -> pa.RecordBatch:
        # The background is strand-symmetric, so the reverse-complement matrix has the same p-values.
        width = len(self.scores)
        is_reverse = self.strand == "-"
        starts, total_scores = windows.reaching(
            self.scores[::-1, ::-1] if is_reverse else self.scores, self.threshold
        )
        row_idx, offset = windows.letters.locate(starts)
        in_bounds = (offset < rows["starts_before"].to_numpy()[row_idx]) & (
            offset + width > rows["ends_after"].to_numpy()[row_idx]
        )
        starts, total_scores, row_idx = (
            starts[in_bounds],
            total_scores[in_bounds],
            row_idx[in_bounds],
        )
        position = rows["start"].to_numpy()[row_idx] + offset[in_bounds]

        def repeat_value(value: str | None) -> pa.Array:
            return pa.repeat(pa.scalar(value, pa.string()), len(row_idx))

        return pa.record_batch(
            {
                "motif_id": repeat_value(self.motif_id),
                "motif_alt_id": repeat_value(self.alt_id),
                "chrom": rows["chrom"].take(row_idx),
                "first_base": position + 1,
                "last_base": position + width,
                "strand": repeat_value(self.strand),
                "total_score": total_scores.astype(np.int32),
                "pvalue": self.pvalues[total_scores],
                "match_sequence": windows.letters.text(starts, width, is_reverse),
            }
        )


def filter_matches_by_pvalue(matches: DataFrame, pvalue_threshold: float) -> DataFrame:
    """Apply a stricter p-value threshold to matches without rescanning."""
    return matches.filter(
        col("pvalue") <= check_probability("pvalue_threshold", pvalue_threshold)
    )


def matches_to_hits(matches: DataFrame) -> DataFrame:
    """Convert raw matches to the eight-column BED6+2 hit schema."""
    return matches.withColumn("motif_logpval", neg_log10("pvalue")).selectExpr(
        "chrom AS motif_chrom",
        "first_base - 1 AS motif_start",
        "last_base AS motif_end",
        "motif_id",
        "motif_logpval",
        "strand AS motif_strand",
        "motif_alt_id",
        "match_sequence",
    )


def compute_false_discovery_rates(
    genome: DataFrame, catalog: DataFrame, settings: ScanSettings = FORWARD
) -> DataFrame:
    """Compute the observed hits, the hits expected by chance and the q-value for each motif and hit score."""
    [(max_width,)] = catalog.selectExpr("coalesce(max(width), 1)").collect()
    hit_counts = (
        find_matches(genome, catalog, settings)
        .groupBy("motif_id", expr("last_base - first_base + 1 AS width"), "total_score")
        .agg(expr("min(pvalue) AS pvalue"), expr("count(*) AS hits"))
    )
    num_strands = 2 if settings.both_strands else 1
    score_window = "PARTITION BY motif_id ORDER BY total_score"
    return (
        hit_counts.join(count_valid_windows(genome, max_width), "width")
        .selectExpr(
            "motif_id",
            "total_score",
            "pvalue",
            f"windows_scored * {num_strands} AS windows_scored",
            f"sum(hits) OVER ({score_window} DESC) AS hits_at_least",
        )
        .selectExpr("*", "pvalue * windows_scored AS expected_hits")
        .selectExpr(
            "*",
            f"least(1D, min(expected_hits / hits_at_least) OVER ({score_window})) AS qvalue",
        )
    )
