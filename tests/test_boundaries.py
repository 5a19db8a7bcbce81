"""Boundary tests for the jobs, with expected values computed by hand rather than with SQL."""

import math
from datetime import UTC, datetime

import pytest

from strandwise.plans import (
    annotation,
    archive,
    comparison,
    hit_store,
    modelling,
    scanning,
)
from tests import naive
from tests.awkward import make_motif_matrix, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

WRITTEN_AT = datetime(2024, 1, 1, tzinfo=UTC)
GENOME = [("c", 0, "A" * 2000 + "G" * 2000)]
COMPARISONS = [
    ("x", "condition", "same", "a", 0, 0),
    ("x", "control", "same", "b", 0, 0),
]


@pytest.fixture
def run(spark, tmp_path):
    defaults = {"genome": GENOME, "comparisons": COMPARISONS}
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, defaults | tables))
    )


def make_hit(start, end, motif="m", strand="+", logp=4.0, chrom="c", word=None):
    return (
        chrom,
        start,
        end,
        motif,
        logp,
        strand,
        None,
        word or "A" * (end - start),
        1,
        WRITTEN_AT,
    )


def make_region(path, start, end, strand="+", chrom="c"):
    return path, chrom, start, end, None, None, strand


def make_archived_rows(grp, start, *hits, strand="+"):
    """Build the archive rows for a single 100 bp region."""
    region = ("x", grp, grp, "c", start, start + 100, "r", None, strand)
    return [
        region + hit[:8] for hit in hits or [(".", -1, -1, ".", -1.0, ".", ".", ".")]
    ]


def test_kmers_span_chunk_boundaries_but_not_gaps(run):
    rows = run(
        scanning.markov_background,
        genome=[("c", 0, "AC"), ("c", 2, "gNT"), ("c", 6, "T")],
    )
    assert {kmer: n for kmer, n, _ in rows if n} == {
        "A": 1,
        "C": 1,
        "G": 1,
        "T": 2,
        "AC": 1,
        "CG": 1,
        "ACG": 1,
    }
    assert {kmer: freq for kmer, _, freq in rows}["GT"] == pytest.approx(
        (0.5 + 0.1 / 16) / 2.1
    )


def test_expected_hits_count_only_windows_of_known_bases(run):
    genome = [
        ("c", 0, "GAC"),
        ("c", 3, "GTA"),
        ("c", 7, "gacgtaNGCAT"),
        ("d", 0, "CCCCTTTT"),
    ]
    motifs = [("db", 1, "m", None, 20.0, make_motif_matrix("GACGTA"))]
    rows = run(scanning.hit_false_discovery_rates, genome=genome, motifs=motifs)
    assert_same_rows([row[2:] for row in rows], [(4.0**-6, 5, 2, 5 / 4096, 2.5 / 4096)])


def test_group_overlap_excludes_adjacent_regions_and_ignores_strand(run):
    regions = [
        make_region("a", 0, 10),
        make_region("a", 5, 12, "-"),
        make_region("a", 30, 40),
        make_region("b", 10, 20),
        make_region("b", 40, 41),
    ]
    rows = run(annotation.group_overlap, regions=regions)
    assert rows == [("x", "condition", 3, 1, 22, 2), ("x", "control", 2, 1, 11, 2)]


def test_gc_adjusted_enrichment_excludes_single_group_strata(run):
    regions = [
        make_region(path, 100 * n, 100 * n + 50) for n, path in enumerate("aaabbb")
    ] + [make_region("a", 3000, 3050)]
    hits = [make_hit(start, start + 5) for start in (0, 100, 300, 3000)]
    rows = run(comparison.gc_adjusted_enrichment, regions=regions, stored_hits=hits)
    assert_same_rows(rows, [("x", "m", 1, 4.0, 0.25 / 0.45)])


def test_word_enrichment_counts_regions_shorter_than_kmer(run):
    regions = [
        make_region("a", 0, 6),
        make_region("a", 10, 15),
        make_region("a", 20, 30, "-"),
        make_region("b", 40, 60),
    ]
    assert run(comparison.word_enrichment, regions=regions) == [
        ("x", "AAAAAA", 1, 2, 1, 0, 0.0)
    ]


def test_longer_upstream_extension_adds_hits_and_merges_regions(run):
    regions = [
        make_region("a", 1000, 1001),
        make_region("a", 1201, 1202),
        make_region("b", 3000, 3001),
    ]
    rows = run(
        comparison.upstream_sweep,
        regions=regions,
        stored_hits=[make_hit(900, 905), make_hit(2950, 2955)],
    )
    assert [(row[0], *row[4:8]) for row in rows] == [
        (100, 1, 1, 1, 0),
        (200, 1, 1, 1, 0),
        (500, 1, 0, 1, 0),
    ]


def test_files_are_paired_in_code_point_order(run):
    regions = [
        make_region("a", 200, 201),
        make_region("B", 200, 201),
        make_region("B", 900, 901),
    ]
    regions += [
        make_region("out of reach", 201, 202),
        make_region("unstranded", 9, 10, "."),
    ]
    rows = run(
        comparison.all_pairs_enrichment, regions=regions, stored_hits=[make_hit(0, 5)]
    )
    assert rows == [("B", "a", "m", None, 1, 1, 1, 0, 0.0)]


def test_threshold_sweep_is_inclusive_and_counts_all_regions(run):
    rows = make_archived_rows(
        "condition", 0, make_hit(1, 2, logp=4.0)
    ) + make_archived_rows("condition", 200, make_hit(201, 202, logp=3.99))
    rows = run(
        archive.threshold_sweep,
        archived_region_hits=rows
        + make_archived_rows("control", 0, make_hit(1, 2, logp=9.0)),
    )
    assert [(row[0], *row[4:8]) for row in sorted(rows)] == [
        (3.5, 2, 0, 1, 0),
        (4.0, 1, 1, 1, 0),
    ]


def test_region_can_have_hits_in_both_orientations(run):
    rows = make_archived_rows(
        "condition", 0, make_hit(1, 2), make_hit(1, 2, strand="-")
    ) + make_archived_rows("condition", 200)
    rows += make_archived_rows("control", 0, make_hit(1, 2), strand="-")
    rows = run(archive.orientation_enrichment, archived_region_hits=rows)
    assert rows == [("x", "m", None, "antisense", 1, 1, 1, 0, 0.0)]


def test_relative_positions_at_region_boundaries(run):
    rows = make_archived_rows("condition", 0, make_hit(0, 7)) + make_archived_rows(
        "condition", 0, make_hit(93, 100), strand="-"
    )
    rows = run(
        archive.relative_positions,
        archived_region_hits=rows + make_archived_rows("control", 0),
    )
    assert [row[-2:] for row in rows] == [(None, None), (0, -7), (-7, 0)]


def test_position_density_is_mean_of_gaussian_kernels(run):
    rows = run(
        archive.position_density,
        archived_region_hits=make_archived_rows(
            "control", 0, make_hit(2, 6), make_hit(2, 6), make_hit(90, 91)
        ),
    )
    density = {row[3]: row[5] for row in rows}
    peak = 1 / (4 * math.sqrt(2 * math.pi))
    assert sorted(density) == list(range(-200, 1, 4)) and density[-200] == 0
    assert (density[-4], density[-92]) == pytest.approx(
        (2 * peak / 3, peak * math.exp(-(1.5**2) / 32) / 3)
    )


def test_verify_stored_hits_assigns_first_matching_category(run):
    hits = [
        make_hit(1, 4, word="cgt"),
        make_hit(0, 3, strand="-", word="CGT"),
        make_hit(3, 6, word="TAA"),
    ]
    hits += [make_hit(5, 7), make_hit(0, 1, chrom="C")]
    rows = run(
        hit_store.verify_stored_hits,
        genome=[("c", 0, "AC"), ("c", 2, "GT"), ("c", 5, "A")],
        stored_hits=hits,
    )
    assert rows == [(1, "m", 5, 1, 1, 2, 1, True)]


def test_coverage_track_merges_adjacent_hits(run):
    hits = [
        make_hit(0, 5),
        make_hit(0, 5),
        make_hit(5, 10),
        make_hit(9, 12, "n"),
        make_hit(13, 14),
    ]
    expected = [("c", 0, 9, 1), ("c", 9, 10, 2), ("c", 10, 12, 1), ("c", 13, 14, 1)]
    assert run(hit_store.hit_coverage_track, stored_hits=hits) == expected


def test_hit_clusters_span_gap_of_50_but_not_51(run):
    hits = [
        make_hit(0, 10),
        make_hit(60, 70, logp=6.0),
        make_hit(120, 130),
        make_hit(181, 190),
        make_hit(190, 200),
        make_hit(190, 200),
    ]
    assert run(hit_store.hit_clusters, stored_hits=hits) == [("m", "c", 0, 130, 3, 6.0)]


def test_nearest_hit_distances_at_0_200_201_and_long_range(run):
    regions = [
        make_region("a", start, start + 1) for start in (10, 10, 210, 211, 10**7 + 10)
    ] + [make_region("a", 0, 1, chrom="d")]
    rows = run(
        hit_store.nearest_hit_distances, regions=regions, stored_hits=[make_hit(0, 10)]
    )
    assert rows == [("a", "m", 4, 2, (401 + 10**7) / 4, 10**7)]


def test_motif_spacing_includes_gaps_of_0_and_50_but_not_51_or_overlaps(run):
    hits = [
        make_hit(100, 110, "n"),
        make_hit(110, 115),
        make_hit(160, 165, strand="-"),
        make_hit(161, 166),
        make_hit(109, 114),
        make_hit(45, 50),
    ]
    assert run(hit_store.motif_spacing, stored_hits=hits) == [("m", "n", 3, 2, 50, 2)]


def test_motifs_are_redundant_when_quarter_of_hits_overlap_by_half_of_narrower_hit(run):
    hits = [make_hit(start, start + 10) for start in (0, 100, 200, 300)]
    hits += [make_hit(start, start + 6, "n", "-") for start in (7, 108, 500, 600, 700)]
    assert run(hit_store.redundant_motif_pairs, stored_hits=hits) == [
        ("m", "n", 4, 1, 0.25)
    ]


def test_regions_without_hits_count_towards_lift(run):
    rows = make_archived_rows(
        "control", 0, make_hit(1, 2), make_hit(3, 4), make_hit(1, 2, "N")
    ) + make_archived_rows("control", 200, make_hit(201, 202))
    rows += make_archived_rows("control", 400) + make_archived_rows(
        "control", 600, make_hit(601, 602, "alone")
    )
    assert run(modelling.motif_cooccurrence, archived_region_hits=rows) == [
        ("x", "control", "N", "m", 1, 2, 1, 4, 2.0)
    ]


def test_preferred_distance_breaks_ties_by_first_window(run):
    rows = make_archived_rows(
        "control", 0, make_hit(69, 70), make_hit(69, 70, strand="-")
    )
    rows += make_archived_rows("control", 0, make_hit(39, 40), strand="-")
    rows = run(archive.preferred_motif_distances, archived_region_hits=rows)
    assert_same_rows(
        rows, [("x", "control", "m", 2, 20, 2, 0.4, 2 * math.log(5) - 1.6)]
    )


def test_motif_targets_are_evaluated_on_unmerged_intervals(run):
    regions = [make_region("ab"[n >= 12], 100 * n, 100 * n + 50) for n in range(24)]
    regions += [make_region("a", 12, 60, "-"), make_region("a", 40, 60)]
    hits = [make_hit(100 * n + 10, 100 * n + 15) for n in (*range(12), 20)] + [
        make_hit(20, 25, strand="-", logp=5.0)
    ] * 2
    assert naive.fisher_exact_pvalue(13, 0, 1, 11) < 0.01
    rows = run(comparison.enriched_motif_targets, regions=regions, stored_hits=hits)
    assert len(rows) == 13
    assert rows[0][4:] == (0, 50, None, "+", 2, 5.0, 20, False)
    assert rows[1][4:] == (12, 60, None, "-", 1, 5.0, 35, True)
