"""Unit tests for individual operators on synthetic data."""

import itertools
import math
import random

import pytest

from strandwise import schemas
from strandwise.functions import columns
from strandwise.operators import (
    distribution,
    enrichment,
    neighbours,
    profiles,
    scan,
    tiling,
)
from strandwise.operators.containment import BIN_SIZE, filter_hits_in_regions
from strandwise.operators.hits import union_hits
from strandwise.operators.intervals import TILE_SIZE
from strandwise.operators.regions import merge_regions
from strandwise.operators.sweep import containment_join
from strandwise.plans import hit_store_sql
from strandwise.settings import ScanSettings
from tests import naive
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows

INF = math.inf
LENIENT_SCAN_SETTINGS = ScanSettings(0.3, both_strands=True)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (columns.clean_motif_name, {"a/b&c{d}é": "a_b_c[d]é", "": "", None: None}),
        (columns.neg_log10, {0.01: 2.0, 1.0: 0.0, 0.0: INF}),
        (columns.log2_effect, {8.0: 3.0, 0.0: -INF, INF: INF, 1 - 1e-9: 0.0}),
        (
            columns.round_significant,
            {
                2.004: 2.0,
                0.3125: 0.312,
                -12351.0: -12400.0,
                9.996e-7: 1e-6,
                0.0: 0.0,
                -INF: -INF,
                None: None,
            },
        ),
    ],
)
def test_scalar_functions(spark, function, cases):
    results = (
        spark.createDataFrame([(value,) for value in cases], ["x"])
        .select("x", function("x"))
        .collect()
    )
    assert repr(dict(results)) == repr(cases)


def test_scan_matches_brute_force(odd, awkward, either_size):
    sequences = naive.assemble_chromosomes(awkward["genome"])
    catalog = odd.catalog
    expected = []
    for motif in catalog.collect():
        hits = naive.ScoreMatrix(
            motif.probs, motif.nsites, naive.background(sequences)
        ).hits(sequences, 0.3, "+-")
        for chrom, start, end, strand, pvalue, seq in hits:
            expected.append(
                (
                    chrom,
                    start,
                    end,
                    motif.motif_id,
                    -math.log10(pvalue),
                    strand,
                    motif.motif_alt_id,
                    seq,
                )
            )
    assert_same_rows(
        scan.scan_genome(odd["genome"], catalog, LENIENT_SCAN_SETTINGS), expected
    )


def test_reverse_complement_mirrors_hits(spark, odd, awkward):
    seq = naive.assemble_chromosomes(awkward["genome"])["chr10"]
    genome = spark.createDataFrame(
        [("f", 0, seq), ("r", 0, naive.reverse_complement(seq))], schemas.GENOME
    )
    hits = scan.scan_genome(genome, odd.catalog, ScanSettings(0.01, both_strands=True))
    invariant_cols = ["motif_id", "motif_logpval", "match_sequence"]
    mirrored = hits.filter("motif_chrom = 'r'").selectExpr(
        f"{len(seq)} - motif_end", "motif_strand = '-'", *invariant_cols
    )
    assert_same_rows(
        hits.filter("motif_chrom = 'f'").selectExpr(
            "motif_start", "motif_strand = '+'", *invariant_cols
        ),
        mirrored,
    )


def test_pvalue_filter_matches_rescan_at_stricter_threshold(odd):
    genome, catalog = odd["genome"], odd.catalog
    filtered = scan.matches_to_hits(
        scan.filter_matches_by_pvalue(
            scan.find_matches(genome, catalog, LENIENT_SCAN_SETTINGS), 0.001
        )
    )
    strict_settings = ScanSettings(0.001, both_strands=True)
    scans = [
        scan.scan_genome(genome, catalog.filter(predicate), strict_settings)
        for predicate in ("width < 9", "width >= 9")
    ]
    assert_same_rows(filtered, union_hits(*scans))


def test_merge_handles_nested_adjacent_and_very_long_regions(spark):
    spans = {
        "outer": (0, 100),
        "inner": (10, 20),
        "late inner": (50, 60),
        "touching": (100, TILE_SIZE),
        "at the border": (TILE_SIZE, TILE_SIZE + 5),
        "z": (2 * TILE_SIZE - 1, 2 * TILE_SIZE + 1),
        "y": (2 * TILE_SIZE, 9 * TILE_SIZE),
        None: (5 * TILE_SIZE, 5 * TILE_SIZE + 1),
        "one base": (9 * TILE_SIZE - 1, 9 * TILE_SIZE + 7),
    }
    rows = [
        ("c", *span, name, 3.0 if name == "y" else None, "+")
        for name, span in spans.items()
    ]
    rows += [
        ("c", 0, 5, "other strand", -1.0, "-"),
        ("c", 0, 5 * TILE_SIZE, "no strand", 9.0, "."),
    ]
    assert_same_rows(
        merge_regions(spark.createDataFrame(rows, schemas.BED6), groups=[]),
        [
            ("c", 0, 5, "other strand", -1.0, "-"),
            ("c", 0, 100, "outer,inner,late inner", None, "+"),
            ("c", 100, TILE_SIZE, "touching", None, "+"),
            ("c", TILE_SIZE, TILE_SIZE + 5, "at the border", None, "+"),
            ("c", 2 * TILE_SIZE - 1, 9 * TILE_SIZE + 7, "z,y,.,one base", 3.0, "+"),
        ],
    )


@pytest.mark.parametrize("marks", [256, 3])
def test_containment_join_matches_nested_loop_join(
    spark, either_size, monkeypatch, marks
):
    monkeypatch.setattr("strandwise.operators.balancing.MARKS_PER_RANGE", marks)
    rng = random.Random(5)

    def make_intervals(count, sizes):
        starts = [
            BIN_SIZE * rng.randrange(1, 6) + rng.randrange(-8, 8) for _ in range(count)
        ]
        return [
            (rng.choice("ab"), start, start + rng.choice(sizes)) for start in starts
        ]

    def is_contained(hit, region):
        return hit[0] == region[0] and region[1] <= hit[1] and hit[2] <= region[2]

    regions = (
        make_intervals(150, [1, 6, 9, 3 * BIN_SIZE])
        + [("a", BIN_SIZE, BIN_SIZE + 9)] * 70
    )
    hits = make_intervals(120, [1, 6, 2 * BIN_SIZE])
    regions_df = spark.createDataFrame(
        regions, "chrom string, region_start long, region_end long"
    )
    hits_df = spark.createDataFrame(
        hits, "motif_chrom string, motif_start long, motif_end long"
    )
    expected = [
        (*region, *hit)
        for region in regions
        for hit in [h for h in hits if is_contained(h, region)] or [[None] * 3]
    ]
    assert_same_rows(containment_join(regions_df, hits_df), expected)
    assert_same_rows(
        filter_hits_in_regions(regions_df, hits_df),
        [h for h in hits if any(is_contained(h, r) for r in regions)],
    )


def test_tied_pvalues_get_same_adjusted_value(spark):
    pvalues = [0.001, 0.008, 0.039, 0.041, 0.041, 0.6]
    rows = [("a", -math.log10(p)) for p in pvalues] + [("b", 5000.0), ("b", 0.0)]
    adjusted = enrichment.adjust_pvalues(
        spark.createDataFrame(rows, "comparison string, neg_log10_p double")
    )
    expected = [-math.log10(q) for q in (0.006, 0.024, 0.0492, 0.0492, 0.0492, 0.6)] + [
        5000 - math.log10(2),
        0.0,
    ]
    assert_same_rows(adjusted, [(*row, value) for row, value in zip(rows, expected)])


def test_ranks_ignore_numerical_noise(spark):
    rows = [
        ("c", "e", None, 5.0, 0.5, 1),
        ("c", "d", None, 2.0, INF, 1),
        ("c", "c", None, 2.0 + 1e-13, 3.0, 9),
        ("c", "B", "z", 2.0, 3.0 + 1e-13, 2),
        ("c", "a", None, 2.0, 3.0, 2),
        ("c", "a", "", 2.0 + 1e-12, 3.0 + 1e-12, 2),
    ]
    column_names = [
        "comparison",
        *schemas.MOTIF,
        "neg_log10_p",
        "odds_ratio",
        "condition_withmotif",
    ]
    ranked = enrichment.rank_motifs(spark.createDataFrame(rows, column_names))
    assert_same_rows(ranked, [(*row, rank) for rank, row in enumerate(rows, 1)])


def test_significance_cutoff_is_exclusive(spark):
    rows = [("a", None, 2.0, 3.0), ("b", "B", 2.01, -INF), ("c", None, 2.01, 0.0)]
    calls = enrichment.classify_motifs(
        spark.createDataFrame(rows, [*schemas.MOTIF, "log10_fdr", "log2_odds_ratio"])
    )
    assert [row[4:] for row in collect_sorted_rows(calls)] == [
        ("a", "not_significant"),
        ("B", "depleted"),
        ("c", "enriched"),
    ]


def test_region_hits_sort_by_score_with_nulls_last(odd):
    rows = (
        profiles.sort_by_region_score(odd.archive)
        .select(*schemas.GROUP_KEY, "region_score")
        .collect()
    )
    keys = [
        (comparison, grp == "control", INF if score is None else score)
        for comparison, grp, score in rows
    ]
    assert keys == sorted(keys) and INF in {key[2] for key in keys}


def test_motif_families_are_connected_components(spark):
    chain = random.Random(2).sample([f"m{i:03}" for i in range(200)], 200)
    edges = spark.createDataFrame(
        [*itertools.pairwise(chain), ("y", "x"), ("x", "y")], ["motif_a", "motif_b"]
    )
    motifs = spark.createDataFrame(
        [(name,) for name in [*chain, "x", "y", "alone", "alone"]], ["motif_id"]
    )
    expected = [(name, "m000", 200) for name in chain] + [
        ("x", "x", 2),
        ("y", "x", 2),
        ("alone", "alone", 1),
    ]
    assert_same_rows(neighbours.find_motif_families(motifs, edges), expected)


def test_neighbours_are_independent_of_slice_size(odd, awkward_dir, monkeypatch):
    monkeypatch.setattr(tiling, "PAIRS_PER_SLICE", 50)
    hits = distribution.repartition_if_small(odd["stored_hits"])
    assert_matches_sql(
        neighbours.compute_motif_spacing(hits), hit_store_sql.MOTIF_SPACING, awkward_dir
    )
    assert_matches_sql(
        neighbours.find_redundant_pairs(hits),
        hit_store_sql.REDUNDANT_PAIRS,
        awkward_dir,
    )
