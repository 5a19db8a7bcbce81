"""Tests that best sites and refinement match brute-force references, and that discovery recovers planted motifs."""

import random

import pytest

from strandwise.models import refinement
from strandwise.operators import scan, sequences
from strandwise.operators.containment import filter_hits_in_regions
from strandwise.operators.hits import build_count_matrices
from strandwise.operators.motifs import build_motif_catalog
from strandwise.operators.scan import scan_genome
from strandwise.plans import annotation, modelling
from strandwise.plans.annotation_sql import MERGED_REGIONS
from strandwise.plans.inputs import DataFolder
from strandwise.schemas import GENOME, GROUP_NAMES
from strandwise.settings import ScanSettings
from strandwise.sources import meme
from strandwise.sources.workspace import materialize
from tests import naive
from tests.awkward import random_dna, write_tables
from tests.support import assert_same_rows, executed_plans, run_sql


def read_merged_regions(data_dir):
    rows = run_sql(MERGED_REGIONS, data_dir).fetchall()
    return [
        (comparison, grp, chrom, start, end, strand)
        for comparison, grp, chrom, start, end, _, _, strand in rows
    ]


@pytest.mark.parametrize("section", [sequences.SECTION, 16])
def test_best_sites_match_brute_force(
    spark, odd, awkward, awkward_dir, monkeypatch, section
):
    monkeypatch.setattr(sequences, "SECTION", section)
    chrom_seqs = naive.assemble_chromosomes(awkward["genome"])
    expected = []
    for motif in odd.catalog.collect():
        matrix = naive.ScoreMatrix(
            motif.probs, motif.nsites, naive.background(chrom_seqs)
        )
        for region in read_merged_regions(awkward_dir):
            chrom, start, end, strand = region[2:]
            seq = (
                chrom_seqs[chrom][start:end]
                if strand == "+"
                else naive.reverse_complement(chrom_seqs[chrom][start:end])
            )
            if windows := list(matrix.windows(seq)):
                offset, score, _ = max(windows, key=lambda window: window[1])
                expected.append(
                    (*region, motif.motif_id, score, offset, matrix.pvalues[score])
                )
    assert_same_rows(annotation.best_site_per_region(spark, awkward_dir), expected)


def test_refinement_matches_brute_force(
    spark, odd, awkward, awkward_dir, tmp_path, either_size
):
    chrom_seqs, expected_counts, expected_motifs = (
        naive.assemble_chromosomes(awkward["genome"]),
        [],
        {},
    )
    regions = [
        region[2:5]
        for region in read_merged_regions(awkward_dir)
        if region[1] == "condition"
    ]
    for motif in odd.catalog.collect():
        probs, nsites = motif.probs, motif.nsites
        for _ in range(3):
            hits = naive.ScoreMatrix(probs, nsites, naive.background(chrom_seqs)).hits(
                chrom_seqs, 0.0006, "+-"
            )
            sites = [
                kmer
                for chrom, start, end, _, _, kmer in hits
                if any(
                    chrom == region_chrom
                    and region_start <= start
                    and end <= region_end
                    for region_chrom, region_start, region_end in regions
                )
            ]
            counts = [
                [sum(kmer[pos] == base for kmer in sites) for base in "ACGT"]
                for pos in range(motif.width)
            ]
            if sites:
                probs = [[count / len(sites) for count in row] for row in counts]
                nsites = len(sites)
        expected_counts += [
            (motif.motif_id, pos, len(sites), *row) for pos, row in enumerate(counts, 1)
        ]
        expected_motifs[motif.motif_id] = nsites, probs

    assert_same_rows(
        modelling.refine_motifs(spark, awkward_dir, str(tmp_path)), expected_counts
    )
    assert {row[2] > 0 for row in expected_counts} == {True, False}
    written_motifs = meme.parse_motifs(
        meme.read_meme_files(spark, f"{tmp_path}/refined.meme")
    ).collect()
    assert {
        motif.motif_id: (motif.nsites, motif.probs) for motif in written_motifs
    } == expected_motifs


def test_refinement_counts_windows_in_overlapping_regions_once_without_joining_hits(
    spark, odd
):
    rng = random.Random(3)
    uniform_background = (0.25,) * 4
    lenient_settings = ScanSettings(0.9, both_strands=True)
    chunks = [
        ("chr1", start, random_dna(rng, 23))
        for start in range(1500, 4500, 23)
        if rng.random() < 0.95
    ]
    intervals = [
        ("chr1", start, start + rng.choice([3, 20, 45, 150]))
        for start in rng.choices(range(1400, 4500), k=90)
    ]
    intervals += [
        ("chr1", 2000, 2100),
        ("chr1", 2040, 2050),
        ("chr1", 4000, 4096),
        ("chr1", 4096, 4200),
    ] * 2
    genome_df = spark.createDataFrame(chunks, GENOME)
    catalog_df = materialize(odd.catalog)
    regions_df = materialize(
        spark.createDataFrame(
            intervals, "chrom string, region_start long, region_end long"
        )
    )
    with executed_plans() as plans:
        refined_df = refinement.refine_motifs(
            catalog_df,
            regions_df,
            genome_df,
            uniform_background,
            lenient_settings,
            passes=1,
        )
    [scan_plan] = [plan for plan in plans if "MapInArrow search" in plan]
    assert "region_start" not in scan_plan

    expected = build_count_matrices(
        filter_hits_in_regions(
            regions_df,
            scan_genome(genome_df, catalog_df, lenient_settings, uniform_background),
        )
    ).collect()
    assert {
        row.motif_id: row.counts for row in refined_df.collect() if row.counts
    } == dict(row[:2] for row in expected)
    assert expected


@pytest.mark.parametrize(
    "panel_positions", [scan.PANEL_POSITIONS, 42], ids=["one panel", "several panels"]
)
def test_discovery_finds_planted_motifs_and_nothing_in_noise(
    spark, tmp_path, monkeypatch, panel_positions
):
    monkeypatch.setattr(scan, "PANEL_POSITIONS", panel_positions)
    rng = random.Random(1)
    planted = {"TGACGTCAGC": 0.5, "CCAATGGG": 0.3}
    genome = [("unknown", 0, "N" * 200)]
    regions = [("planted", "unknown", 0, 100, None, None, "+")]
    sites = set()
    for i in range(1800):
        path = ("planted", "plain", "noise")[i % 3]
        strand = rng.choice("+-")
        seq = random_dna(rng, 80)
        for slot, (kmer, frequency) in enumerate(planted.items()):
            if path == "planted" and rng.random() < frequency:
                offset = 40 * slot + rng.randrange(5, 25)
                seq = seq[:offset] + kmer + seq[offset + len(kmer) :]
                sites.add((kmer, i))
        genome.append(
            (
                "chr1",
                100 * i,
                seq if strand == "+" else naive.reverse_complement(seq).lower(),
            )
        )
        regions.append((path, "chr1", 100 * i, 100 * i + 80, None, None, strand))
    pairs = {
        "a signal": ("planted", "plain"),
        "noise": ("noise", "plain"),
        "empty": ("planted", "none"),
    }
    comparisons = [
        (name, grp, grp, path, 0, 0)
        for name in pairs
        for grp, path in zip(GROUP_NAMES, pairs[name])
    ]
    data_dir = write_tables(
        tmp_path, {"genome": genome, "regions": regions, "comparisons": comparisons}
    )

    discovered_df = modelling.discover_motifs(spark, data_dir, f"{tmp_path}/out")
    significant_motifs = discovered_df.filter(
        "motif_pos = 1 AND log10_fdr > 3"
    ).collect()
    assert {motif.comparison for motif in significant_motifs} == {"a signal"}
    assert sorted(motif.motif_alt_id for motif in significant_motifs) == sorted(planted)

    catalog_df = build_motif_catalog(
        meme.parse_motifs(
            meme.read_meme_files(spark, f"{tmp_path}/out/discovered.meme")
        )
    )
    hits = scan_genome(
        DataFolder(spark, data_dir)["genome"],
        catalog_df,
        ScanSettings(1e-4, both_strands=True),
    ).collect()
    assert sites <= {(hit.motif_alt_id, hit.motif_start // 100) for hit in hits}


def test_discovery_does_not_limit_motif_count(spark, tmp_path):
    planted = "TGACGTCA CCAATGGG GATAAGAT CACGTGAC TTTCGCGC AGGTCAAA GCCTCCAG ATGCAAAT CTAGTTAC".split()
    rng, genome, regions = random.Random(2), [], []
    for i in range(3600):
        path, seq = ("planted", "plain", "noise")[i % 3], random_dna(rng, 100)
        for slot, kmer in enumerate(
            rng.sample(planted, 3) if path == "planted" else ()
        ):
            offset = 30 * slot + rng.randrange(8, 24)
            seq = seq[:offset] + kmer + seq[offset + len(kmer) :]
        genome.append(("chr1", 120 * i, seq))
        regions.append((path, "chr1", 120 * i, 120 * i + 100, None, None, "+"))
    pairs = {"signal": ("planted", "plain"), "noise": ("noise", "plain")}
    comparisons = [
        (name, grp, grp, path, 0, 0)
        for name in pairs
        for grp, path in zip(GROUP_NAMES, pairs[name])
    ]
    data_dir = write_tables(
        tmp_path, {"genome": genome, "regions": regions, "comparisons": comparisons}
    )

    discovered_motifs = (
        modelling.discover_motifs(spark, data_dir).filter("motif_pos = 1").collect()
    )
    assert {motif.comparison for motif in discovered_motifs} == {"signal"}
    assert set(planted) <= {
        motif.motif_alt_id for motif in discovered_motifs if motif.log10_fdr > 3
    }
