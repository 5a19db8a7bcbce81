"""Whole-genome summaries, plus segments and tiles for reading across chunk boundaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least

from strandwise.functions.columns import orient_to_strand, decode_kmer
from strandwise.functions.dna import base_composition
from strandwise.functions.letters import BASES, EncodedSequences, iter_encoded_batches
from strandwise.operators.distribution import repartition_if_small
from strandwise.operators.intervals import explode_bins

# The weight of the uniform prior in background frequencies.
BACKGROUND_PSEUDOCOUNT = 0.1
SEGMENT_SPAN = 1 << 18

Background = tuple[float, ...]


def chrom_sizes(genome: DataFrame) -> DataFrame:
    """Return each chromosome's length, including gaps and ambiguous bases, and its number of known bases."""
    return (
        genome.withColumn("known_bases", base_composition("seq")["known_bases"])
        .groupBy("chrom")
        .agg(
            expr("max(chunk_start + length(seq)) AS chrom_size"),
            expr("sum(known_bases) AS known_bases"),
        )
    )


def build_background_model(genome: DataFrame) -> DataFrame:
    """Return the count of each base and its frequency averaged over both strands."""

    def count_bases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in iter_encoded_batches(batches):
            counts = {
                base: [np.count_nonzero(encoded.codes == code)]
                for code, base in enumerate(BASES)
            }
            yield pa.record_batch(counts)

    partial_counts = genome.select("seq").mapInArrow(
        count_bases, "A long, C long, G long, T long"
    )
    totals = partial_counts.selectExpr(
        *[f"coalesce(sum({base}), 0) AS {base}" for base in BASES]
    )
    base_counts = totals.selectExpr(
        "A + C + G + T AS total",
        "stack(4, 'A', A, A + T, 'C', C, C + G, 'G', G, C + G, 'T', T, A + T) AS (base, base_count, paired)",
    )
    return base_counts.select(
        "base",
        "base_count",
        _strand_averaged_frequency(col("paired"), col("total")).alias("freq"),
    )


def compute_base_frequencies(genome: DataFrame) -> Background:
    """Return the background frequencies of A, C, G and T."""
    return tuple(row.freq for row in sorted(build_background_model(genome).collect()))


def background_from_counts(gc_bases: int, known_bases: int) -> Background:
    """Derive the same frequencies as :func:`compute_base_frequencies` from the GC and known base counts."""
    at_freq, gc_freq = (
        _strand_averaged_frequency(pair_count, known_bases)
        for pair_count in (known_bases - gc_bases, gc_bases)
    )
    return at_freq, gc_freq, gc_freq, at_freq


def _strand_averaged_frequency[Number: (float, Column)](
    pair_count: Number, total: Number
) -> Number:
    return (pair_count / 2 + BACKGROUND_PSEUDOCOUNT / 4) / (
        total + BACKGROUND_PSEUDOCOUNT
    )


def build_markov_background(genome: DataFrame, max_length: int = 6) -> DataFrame:
    """Return the count and strand-averaged frequency of every k-mer of up to ``max_length`` bases."""
    lengths = range(1, max_length + 1)

    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {length: np.zeros(4**length, np.int64) for length in lengths}
        for batch, encoded in iter_encoded_batches(batches):
            kmers = encoded.words(max_length)
            min_widths = compute_min_window_widths(batch, encoded)
            for length in lengths:
                owned_kmers = kmers[
                    (min_widths <= length) & (encoded.room >= length)
                ] >> 2 * (max_length - length)
                counts[length] += np.bincount(owned_kmers, minlength=4**length)
        for length, code_counts in counts.items():
            codes = np.flatnonzero(code_counts)
            yield pa.record_batch(
                {
                    "size": np.full(len(codes), length),
                    "code": codes,
                    "found": code_counts[codes],
                }
            )

    partial_counts = build_segments(genome, max_length).mapInArrow(
        count_kmers, "size long, code long, found long"
    )
    all_kmers = genome.sparkSession.range(
        1, max_length + 1, numPartitions=1
    ).selectExpr(
        "id AS size",
        "explode(sequence(0L, shiftleft(1L, int(2 * id)) - 1)) AS code",
        "0L AS found",
    )
    kmer_counts = (
        partial_counts.unionByName(all_kmers)
        .groupBy("size", "code")
        .agg(expr("sum(found) AS word_count"))
        .withColumn("word", decode_kmer("code", "int(size)"))
        .withColumn("duplex", least("word", orient_to_strand("word", "'-'")))
    )
    pseudocount = f"{BACKGROUND_PSEUDOCOUNT}D"
    return kmer_counts.selectExpr(
        "word",
        "word_count",
        f"""(avg(word_count) OVER (PARTITION BY size, duplex) + {pseudocount} / pow(4, size))
            / (sum(word_count) OVER (PARTITION BY size) + {pseudocount}) AS freq""",
    )


def count_valid_windows(genome: DataFrame, max_width: int) -> DataFrame:
    """Count the windows that contain only known bases, for each width up to ``max_width``."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded in iter_encoded_batches(batches):
            min_widths = compute_min_window_widths(batch, encoded)
            max_widths = np.minimum(encoded.room, max_width)
            increments = np.bincount(
                min_widths[min_widths <= max_widths], minlength=max_width + 2
            )
            decrements = np.bincount(
                max_widths[min_widths <= max_widths] + 1, minlength=max_width + 2
            )
            window_counts = np.cumsum(increments - decrements)[1:-1]
            yield pa.record_batch(
                {"width": np.arange(1, max_width + 1), "windows": window_counts}
            )

    partial_counts = build_segments(genome, max_width).mapInArrow(
        count_windows, "width long, windows long"
    )
    return partial_counts.groupBy("width").agg(expr("sum(windows) AS windows_scored"))


def pieces(genome: DataFrame, size: int) -> DataFrame:
    """Split chunks at every multiple of ``size`` into ``chrom, bin, start, seq`` rows, with one byte per base."""
    ascii_seq = r"if(length(seq) = octet_length(seq), seq, regexp_replace(seq, r'\P{ASCII}', 'N'))"
    chunks = genome.selectExpr("chrom", "chunk_start", f"binary({ascii_seq}) AS seq")
    start = f"greatest(chunk_start, bin * {size})"
    return explode_bins(
        chunks, "chunk_start", "chunk_start + length(seq)", size
    ).selectExpr(
        "chrom",
        "bin",
        f"{start} AS start",
        f"substring(seq, int({start} - chunk_start + 1), int((bin + 1) * {size} - {start})) AS seq",
    )


def build_segments(genome: DataFrame, max_width: int) -> DataFrame:
    """Return ``chrom, start, seq`` segments such that exactly one owns each window of up to ``max_width`` bases.

    A segment owns the windows that start before its offset ``starts_before`` and end after ``ends_after``.
    Chunks are processed in place and own the windows inside them. Only their ends are shuffled, to build boundary
    segments: a chunk's last bases plus the bases that follow, which own the windows that cross the boundary.
    """
    chunks = pieces_to_segments(pieces(repartition_if_small(genome), SEGMENT_SPAN))
    return (
        chunks.unionByName(_build_boundary_segments(genome, max_width - 1))
        if max_width > 1
        else chunks
    )


def pieces_to_segments(chunks: DataFrame) -> DataFrame:
    """Convert :func:`pieces` rows to segments that own the windows inside them (see :func:`build_segments`)."""
    return chunks.selectExpr(
        "chrom", "start", "length(seq) AS starts_before", "0 AS ends_after", "seq"
    )


def _build_boundary_segments(genome: DataFrame, overlap: int) -> DataFrame:
    chunk_ends = pieces(genome, SEGMENT_SPAN).selectExpr(
        "chrom",
        f"""stack(2, true, start, string(substring(seq, 1, {overlap})),
                     false, start + length(seq), string(substring(seq, -least({overlap}, length(seq))))
            ) AS (is_head, position, letters)""",
    )
    range_start = f"if(is_head, greatest(position - {overlap}, 0), position)"
    following_heads = f"""
        collect_list(if(is_head, struct(position AS start, letters), NULL)) OVER (
            PARTITION BY bin, chrom ORDER BY position RANGE BETWEEN CURRENT ROW AND {overlap - 1} FOLLOWING)"""
    return (
        explode_bins(chunk_ends, range_start, "position + 1", SEGMENT_SPAN)
        .selectExpr("*", f"{following_heads} AS heads")
        .filter("NOT is_head AND size(heads) > 0")
        .selectExpr(
            "chrom",
            "position - length(letters) AS start",
            "length(letters) AS starts_before",
            "length(letters) AS ends_after",
            f"binary(letters || {concat_with_gaps_sql('heads', 'position')}) AS seq",
        )
    )


def concat_with_gaps_sql(parts: str, origin: str) -> str:
    """Return SQL that concatenates sorted ``(start, letters)`` parts starting at ``origin``, filling gaps with N."""
    previous_end = f"if(i = 0, {origin}, {parts}[i - 1].start + octet_length({parts}[i - 1].letters))"
    padded = f"repeat('N', int(part.start - {previous_end})) || part.letters"
    return f"concat_ws('', transform({parts}, (part, i) -> {padded}))"


def compute_min_window_widths(
    batch: pa.RecordBatch, encoded: EncodedSequences
) -> np.ndarray:
    """For each position in a batch of segments, return the minimum width of an owned window starting there."""
    positions = np.arange(len(encoded.codes), dtype=np.int32)
    starts_before, ends_after = (
        np.repeat(
            encoded.offsets[:-1].astype(np.int32) + batch[name].to_numpy(),
            np.diff(encoded.offsets),
        )
        for name in ("starts_before", "ends_after")
    )
    return np.where(
        positions < starts_before,
        np.maximum(ends_after - positions, 0) + 1,
        np.iinfo(np.int32).max,
    )


def build_genome_tiles(genome: DataFrame, size: int) -> DataFrame:
    """Return the genome as ``chrom, bin, letters`` tiles of up to ``size`` upper-case bases, filling gaps with N."""
    return (
        pieces(repartition_if_small(genome), size)
        .groupBy("bin", "chrom")
        .agg(
            expr(
                "sort_array(collect_list(struct(start, string(seq) AS letters))) AS parts"
            )
        )
        .selectExpr(
            "chrom",
            "bin",
            f"upper({concat_with_gaps_sql('parts', f'bin * {size}')}) AS letters",
        )
    )
