"""Extract the DNA sequences of regions and compute their base composition, k-mer counts and best motif matches.

Region rows must be distinct, as merged regions are, and should be materialized.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandwise import schemas
from strandwise.functions.batches import sorted_unique, split_batches_by_column
from strandwise.functions.columns import decode_kmer
from strandwise.functions.dna import base_composition, orient_with_composition
from strandwise.functions.letters import iter_encoded_batches
from strandwise.functions.matching import SequenceWindows, tail_probabilities
from strandwise.operators.distribution import repartition_if_small
from strandwise.operators.genome import (
    Background,
    concat_with_gaps_sql,
    pieces,
    build_segments,
)
from strandwise.operators.intervals import join_bins, explode_bins
from strandwise.operators.scan import Panel, for_each_panel, build_motif_panels
from strandwise.schemas import REGION_KEY
from strandwise.sources.workspace import materialize

BIN_SIZE = 2048
SECTION = 1 << 16
NUM_GC_STRATA = 10

_SITE_SCHEMA = schemas.struct(
    total_score=schemas.INT,
    site_offset=schemas.LONG,
    pvalue=schemas.DOUBLE,
    match_sequence=schemas.STRING,
)


def filter_genome_to_regions(regions: DataFrame, genome: DataFrame) -> DataFrame:
    """Filter the genome table to the pieces that overlap any region. Regions may overlap each other."""
    matched_pieces = _join_genome_pieces(
        regions, genome, "region_start", "region_end", "left_semi"
    )
    return matched_pieces.selectExpr(
        "chrom", "start AS chunk_start", "string(seq) AS seq"
    )


def build_region_segments(
    regions: DataFrame, genome: DataFrame, max_width: int
) -> DataFrame:
    """Like :func:`~strandwise.operators.genome.build_segments`, but only for windows contained in a region.

    Regions may overlap, but each window is covered exactly once. Within a bin, it is assigned to the first region
    that contains it: the window lies in that region and ends past ``reach``, the maximum end of all earlier regions.
    """
    preceding_window = "PARTITION BY bin, chrom ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    intervals = (
        explode_bins(regions, "region_start", "region_end", BIN_SIZE)
        .groupBy(
            "bin", "chrom", expr(f"greatest(region_start, bin * {BIN_SIZE}) AS low")
        )
        .agg(expr("max(region_end) AS high"))
        .selectExpr(
            "chrom",
            "low",
            "high",
            f"greatest(low, max(high) OVER ({preceding_window})) AS reach",
        )
        .filter("high > reach")
    )
    # The filtered genome is split at every bin boundary, so all windows of a segment start in the same bin.
    segments = build_segments(
        filter_genome_to_regions(regions, genome), max_width
    ).withColumn("bin", expr(f"start div {BIN_SIZE}"))
    start_offset = "greatest(low - start, 0)"
    ends_after = "greatest(ends_after, reach - start)"
    end_offset = "least(high - start, length(seq))"
    join_condition = f"{start_offset} < starts_before AND {ends_after} < {end_offset}"
    return join_bins(
        segments,
        materialize(intervals),
        "low",
        "(low + 1)",
        BIN_SIZE,
        join_condition,
        piled=False,
    ).selectExpr(
        "chrom",
        f"start + {start_offset} AS start",
        f"int(starts_before - {start_offset}) AS starts_before",
        f"int({ends_after} - {start_offset}) AS ends_after",
        f"substring(seq, int({start_offset} + 1), int({end_offset} - {start_offset})) AS seq",
    )


def region_sequences(regions: DataFrame, genome: DataFrame) -> DataFrame:
    """Add ``seq``, oriented to the region's strand with N for unknown bases, and its base counts."""
    sequences = _with_sequence(regions, genome, "region_start", "region_end")
    return sequences.withColumn(
        "dna", orient_with_composition("seq", "region_strand")
    ).selectExpr(*regions.columns, "dna.*")


def add_gc_stratum(regions: DataFrame, genome: DataFrame) -> DataFrame:
    """Add ``gc_stratum``, the GC content decile, and drop regions with no known bases.

    Bases are counted per genome piece and summed, so a region's full sequence is never assembled.
    """
    stratum_expr = (
        f"int(least({NUM_GC_STRATA - 1}, {NUM_GC_STRATA} * gc_bases div known_bases))"
    )
    return (
        _extract_overlapping_parts(regions, genome, "region_start", "region_end")
        .withColumn("counts", base_composition("part.letters"))
        .groupBy(*regions.columns)
        .agg(
            expr("sum(counts.gc_bases) AS gc_bases"),
            expr("sum(counts.known_bases) AS known_bases"),
        )
        .filter("known_bases > 0")
        .selectExpr(*regions.columns, f"{stratum_expr} AS gc_stratum")
    )


def split_into_sections(
    regions: DataFrame, genome: DataFrame, max_width: int
) -> DataFrame:
    """Split each region's sequence into overlapping sections so that every window of ``max_width`` fits in one.

    Adds ``seq`` (in stored orientation), ``section_offset`` (along the region's strand) and ``whole`` (true if the
    region has only one section).
    """
    region_length = "region_end - region_start"
    start_offset = f"section * {SECTION}"
    end_offset = f"least({start_offset} + {SECTION + max_width - 1}, {region_length})"
    sections = explode_bins(
        regions, "0L", region_length, SECTION, "section"
    ).selectExpr(
        *regions.columns,
        f"{start_offset} AS section_offset",
        f"if(region_strand = '-', region_end - {end_offset}, region_start + {start_offset}) AS _low",
        f"if(region_strand = '-', region_end - {start_offset}, region_start + {end_offset}) AS _high",
    )
    return _with_sequence(sections, genome, "_low", "_high").selectExpr(
        "* EXCEPT (_low, _high)", f"{region_length} <= {SECTION} AS whole"
    )


def _join_genome_pieces(
    rows: DataFrame, genome: DataFrame, start_col: str, end_col: str, how: str
) -> DataFrame:
    overlap_condition = f"start < {end_col} AND start + length(seq) > {start_col}"
    return join_bins(
        pieces(repartition_if_small(genome), BIN_SIZE),
        rows,
        start_col,
        end_col,
        BIN_SIZE,
        overlap_condition,
        how,
        piled=False,
    )


def _extract_overlapping_parts(
    rows: DataFrame, genome: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to its overlapping genome pieces, adding the overlap as ``part`` (``start`` and ``letters``)."""
    part_start = f"greatest(start, {start_col})"
    part_seq = f"string(substring(seq, int({part_start} - start + 1), int(least({end_col} - {part_start}, {BIN_SIZE}))))"
    return _join_genome_pieces(rows, genome, start_col, end_col, "inner").selectExpr(
        *rows.columns, f"struct({part_start} AS start, {part_seq} AS letters) AS part"
    )


def _with_sequence(
    rows: DataFrame, genome: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    return (
        _extract_overlapping_parts(rows, genome, start_col, end_col)
        .unionByName(rows, allowMissingColumns=True)
        .groupBy(start_col, *[name for name in rows.columns if name != start_col])
        .agg(expr("sort_array(collect_list(part)) AS parts"))
        .selectExpr(
            *rows.columns,
            f"rpad({concat_with_gaps_sql('parts', start_col)}, int({end_col} - {start_col}), 'N') AS seq",
        )
    )


def count_words(
    sections: DataFrame, groups: Sequence[str], kmer_length: int
) -> DataFrame:
    """Count the regions that contain each k-mer (``word``) per group, as ``regions_with_motif``.

    ``sections`` is the output of :func:`split_into_sections`. Single-section regions are pre-aggregated within each
    task. Only multi-section regions carry their key through the shuffle, so a k-mer found in two sections counts once.
    """
    key_cols = [*groups, "split_region"]
    num_kmers = 4**kmer_length
    keyed = sections.selectExpr(
        *groups,
        f"if(whole, NULL, to_json(struct({', '.join(REGION_KEY)}))) AS split_region",
        "region_strand",
        "seq",
    )
    schema = schemas.struct(
        keyed.selectExpr(*key_cols).schema, code=schemas.LONG, regions=schemas.LONG
    )

    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in iter_encoded_batches(batches, "region_strand"):
            row_by_position = np.repeat(
                np.arange(batch.num_rows), np.diff(encoded.offsets)
            )
            occurrences = (row_by_position * num_kmers + encoded.words(kmer_length))[
                encoded.room >= kmer_length
            ]
            row_idx, kmer_code = np.divmod(sorted_unique(occurrences), num_kmers)
            # Represent each group by the index of the first row with its key.
            key_idx = batch["keys"].dictionary_encode().indices.to_numpy()
            first_row_idx = np.unique(key_idx, return_index=True)[1][key_idx]
            group_kmers, region_counts = np.unique(
                first_row_idx[row_idx] * num_kmers + kmer_code, return_counts=True
            )
            row_idx, kmer_code = np.divmod(group_kmers, num_kmers)
            yield pa.record_batch(
                [
                    *batch.select(key_cols).take(row_idx).columns,
                    kmer_code,
                    region_counts,
                ],
                schema.names,
            )

    return (
        keyed.selectExpr("*", f"to_json(struct({', '.join(key_cols)})) AS keys")
        .mapInArrow(count_kmers, schema)
        .groupBy("code", *key_cols)
        .agg(expr("if(split_region IS NULL, sum(regions), 1) AS regions"))
        .groupBy("code", *groups)
        .agg(expr("sum(regions) AS regions_with_motif"))
        .select(
            *groups,
            decode_kmer("code", kmer_length).alias("word"),
            "regions_with_motif",
        )
    )


def find_best_sites(
    regions: DataFrame, genome: DataFrame, catalog: DataFrame, background: Background
) -> DataFrame:
    """Return each motif's top-scoring window in each region, on the region's strand, with no score threshold."""
    panels = build_motif_panels(catalog, background)
    sections = materialize(split_into_sections(regions, genome, panels.max_width))
    return for_each_panel(
        panels, lambda panel: find_best_windows(sections, panel, background)
    )


def find_best_windows(
    sections: DataFrame,
    panel: Panel,
    background: Background,
    label: str | None = None,
    spelled: bool = False,
) -> DataFrame:
    """Return the top-scoring window for each region and motif, breaking ties by lowest offset.

    ``sections`` is the materialized output of :func:`split_into_sections`. If ``label`` names a column, each motif
    is scored only against regions with the same label, and regions whose label is not in the panel are skipped.
    If ``spelled`` is true, the window's ``match_sequence`` is included.
    """
    if label:
        sections = sections.filter(
            col(label).isin({label_value for _, label_value, _ in panel.motifs.value})
        )
    key_cols = sections.drop("seq", "section_offset", "whole").columns
    site_schema = _SITE_SCHEMA if spelled else _SITE_SCHEMA[:-1]
    schema = schemas.struct(
        sections.selectExpr(*key_cols).schema,
        schemas.struct(motif_id=schemas.STRING),
        site_schema,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_motifs_for_label(
            label_value: str | None,
        ) -> list[tuple[str, np.ndarray, np.ndarray]]:
            selected = [
                motif
                for motif in panel.motifs.value
                if not label or motif[1] == label_value
            ]
            return [
                (motif_id, scores, tail_probabilities(scores, background))
                for motif_id, _, scores in selected
            ]

        for batch, encoded in iter_encoded_batches(
            split_batches_by_column(batches, label) if label else batches,
            "region_strand",
        ):
            windows = SequenceWindows(encoded, panel.max_width)
            for motif_id, scores, pvalues in get_motifs_for_label(
                batch[label][0].as_py() if label else None
            ):
                starts, total_scores = windows.best(scores)
                row_idx, offset = encoded.locate(starts)
                columns = [
                    *batch.select(key_cols).take(row_idx).columns,
                    pa.repeat(motif_id, len(row_idx)),
                ]
                columns += [
                    total_scores,
                    offset + batch["section_offset"].to_numpy()[row_idx],
                    pvalues[total_scores],
                ]
                if spelled:
                    columns.append(encoded.text(starts, len(scores)))
                yield pa.record_batch(columns, schema.names)

    multi_section_sites = (
        sections.filter("NOT whole")
        .mapInArrow(scan_partition, schema)
        .groupBy(*key_cols, "motif_id")
        .agg(
            expr(
                f"max_by(struct({', '.join(site_schema.names)}), struct(total_score, -site_offset)) AS site"
            )
        )
        .selectExpr(*key_cols, "motif_id", "site.*")
    )
    return (
        sections.filter("whole")
        .mapInArrow(scan_partition, schema)
        .unionByName(multi_section_sites)
    )
