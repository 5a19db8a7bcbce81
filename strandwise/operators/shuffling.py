"""Generate controls by shuffling the condition sequences, ruling out length and composition as confounders.

Preserving dinucleotide counts retains biases such as CpG depletion, which a mononucleotide shuffle would report
as depleted motifs.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    lit,
    struct,
    to_json,
)

from strandwise.operators.enrichment import run_fisher_tests
from strandwise.operators.genome import Background
from strandwise.operators.scan import find_matches
from strandwise.schemas import REGION_KEY
from strandwise.settings import ScanSettings
from strandwise.sources.workspace import scratch_table

_SEQUENCE_VARIANTS = ("condition", "shuffled")


def shuffle_dinucleotides(sequence: bytes, rng: np.random.Generator) -> bytes:
    """Sample uniformly from the sequences with the same first base and dinucleotide counts.

    Each such sequence is an Eulerian path in the dinucleotide graph. The last outgoing edges of the bases form a
    random spanning tree rooted at the final base, sampled with Wilson's algorithm. The remaining edges are visited
    in random order (Kandel et al., 1996).
    """
    bases = np.frombuffer(sequence, np.uint8)
    edges = {
        base: bases[1:][bases[:-1] == base].tolist() for base in sorted(set(sequence))
    }
    in_tree, last_edge_idx = {sequence[-1]}, {}
    for origin in edges:
        base = origin
        while base not in in_tree:
            last_edge_idx[base] = int(rng.random() * len(edges[base]))
            base = edges[base][last_edge_idx[base]]
        while origin not in in_tree:
            in_tree.add(origin)
            origin = edges[origin][last_edge_idx[origin]]
    for base, successors in edges.items():
        last_edge = (
            [successors.pop(last_edge_idx[base])] if base in last_edge_idx else []
        )
        rng.shuffle(successors)
        successors[:0] = last_edge
    base = sequence[0]
    return bytes([base, *[base := edges[base].pop() for _ in sequence[1:]]])


def shuffle_sequence(seq_col: str, seed_key: Column) -> Column:
    """Shuffle each run of non-N bases in an uppercase sequence, seeded only by the string column ``seed_key``."""

    def shuffle_with_seed(sequence: str, seed: str) -> bytes:
        rng = np.random.default_rng(
            int.from_bytes(hashlib.sha256(seed.encode()).digest())
        )
        return re.sub(
            b"[^N]+",
            lambda match: shuffle_dinucleotides(match[0], rng),
            sequence.encode(),
        )

    @arrow_udf("string")
    def shuffle_udf(sequences: pa.Array, seed_keys: pa.Array) -> pa.Array:
        return pa.array(
            map(shuffle_with_seed, sequences.to_pylist(), seed_keys.to_pylist()),
            pa.string(),
        )

    return shuffle_udf(seq_col, seed_key)


def add_shuffled_sequences(sequences: DataFrame, seed: int) -> DataFrame:
    """Add ``shuffled_seq``, a shuffle of ``seq`` seeded independently for each comparison and region."""
    seed_key = to_json(struct(lit(seed), "comparison", *REGION_KEY))
    return sequences.withColumn("shuffled_seq", shuffle_sequence("seq", seed_key))


def compare_with_shuffles(
    sequences: DataFrame,
    catalog: DataFrame,
    background: Background,
    settings: ScanSettings,
) -> DataFrame:
    """Count the original and shuffled sequences that contain each motif, per comparison, and test the difference.

    ``sequences`` is the stored output of :func:`add_shuffled_sequences`. Motifs with no matches in the original
    sequences, or none in the shuffled ones, are not tested and have a null ``log10_fdr``.
    """
    # Scan each sequence as its own chromosome, encoding its comparison, variant and region key in the name.
    variants = sequences.selectExpr(
        "*", "posexplode(array(seq, shuffled_seq)) AS (version, letters)"
    )
    chrom_expr = (
        f"to_json(struct(comparison, version, {', '.join(REGION_KEY)})) AS chrom"
    )
    chromosomes = variants.selectExpr(chrom_expr, "0L AS chunk_start", "letters AS seq")
    matches = find_matches(chromosomes, catalog, settings, background)
    motif_counts = scratch_table(
        matches.select("chrom", "motif_id")
        .distinct()
        .selectExpr(
            "motif_id", "from_json(chrom, 'comparison string, version int') AS name"
        )
        .groupBy("name.comparison", "motif_id")
        .agg(
            *[
                expr(f"count_if(name.version = {i}) AS {variant}_withmotif")
                for i, variant in enumerate(_SEQUENCE_VARIANTS)
            ]
        )
    )

    motif_ids = catalog.agg(collect_list("motif_id")).scalar()
    region_counts = sequences.groupBy("comparison").agg(
        count("*").alias("region_count")
    )
    counts = region_counts.withColumn("ids", motif_ids).selectExpr(
        "comparison", "explode(ids) AS motif_id", "region_count"
    )
    counts = counts.join(motif_counts, ["comparison", "motif_id"], "left").fillna(0)

    cell_cols = [
        f"{variant}_{suffix}"
        for variant in _SEQUENCE_VARIANTS
        for suffix in ("withmotif", "nomotif")
    ]
    testable = motif_counts.filter(
        "condition_withmotif > 0 AND shuffled_withmotif > 0"
    ).join(region_counts, "comparison")
    contingency_tables = testable.selectExpr(
        "*",
        *[
            f"region_count - {variant}_withmotif AS {variant}_nomotif"
            for variant in _SEQUENCE_VARIANTS
        ],
    )
    test_results = run_fisher_tests(contingency_tables, cells=cell_cols).select(
        "comparison", "motif_id", "log10_fdr"
    )
    return counts.join(test_results, ["comparison", "motif_id"], "left")
