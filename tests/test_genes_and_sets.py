"""Tests for site-to-gene assignment and motif sets, using data with many ties."""

import random

import pytest

from strandwise.models import motif_sets
from strandwise.operators import enrichment, genes
from strandwise.plans import annotation, annotation_sql, modelling, modelling_sql
from strandwise.sources import bed
from strandwise.sources.lines import read_lines
from tests.awkward import write_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("tile", [16, 512])
def test_gene_assignment_matches_all_pairs_reference(
    spark, tmp_path, monkeypatch, request, tile
):
    monkeypatch.setattr(genes, "GENE_TILE", tile)
    if tile > 100:
        request.getfixturevalue("as_if_large")
    rng = random.Random(tile)

    def make_region(path, grid_step, lengths):
        start = grid_step * rng.randrange(3000 // grid_step)
        chrom = rng.choices(["dense", "sparse", path], [12, 1, 1])[0]
        return (
            path,
            chrom,
            start,
            start + rng.choice(lengths),
            rng.choice([None, "", "a", "B"]),
            0.0,
            rng.choice("++--."),
        )

    rows = [make_region(genes.GENE_FILE, 50, [1, 21, 101, 600]) for _ in range(120)]
    rows += [
        make_region(rng.choice(["a.bed", "b/c.bed"]), 5, [0, 1, 1, 2, 40])
        for _ in range(1500)
    ]
    rows += [
        (genes.GENE_FILE, "dense", 2900, 2**63 - 1, "endless", None, strand)
        for strand in "+-"
    ]
    rows += [("a.bed", "sparse", 10**15, 10**15 + 1, "far", None, "+"), *rows[::7]]
    rows += [
        (path, "late", start, start + 5, None, None, "+")
        for path, start in [("a.bed", 9), (genes.GENE_FILE, 99)]
    ]
    data_dir = write_tables(tmp_path, {"regions": rows})

    assigned_df = annotation.assign_sites_to_genes(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(assigned_df, annotation_sql.SITE_GENES, data_dir)
    assert {
        name for name, in collect_sorted_rows(assigned_df.select("site_class"))
    } == set(genes.SITE_CLASSES)
    written_df = bed.parse_regions(
        read_lines(
            spark, f"{tmp_path}/out/classes/file_path=b%2Fc.bed/site_class=antisense"
        )
    )
    columns = ["chrom", "region_start", "region_end", "region_strand"]
    assert_same_rows(
        written_df.select(columns),
        assigned_df.filter("file_path > 'b' AND site_class < 'b'").select(columns),
    )


def test_large_motif_sets_are_counted_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(motif_sets, "BLOCK_REGIONS", 300)
    rng, rows = random.Random(0), []
    for comparison, grp, num_regions in [
        ("x", "condition", 1500),
        ("x", "control", 901),
        ("lone", "control", 99),
    ]:
        for start in range(0, 100 * num_regions, 100):
            planted_motifs = (
                "aBcdeé"
                if rng.random() < (0.02 if grp == "condition" else 0.001)
                else ""
            )
            hits = [
                ("c", start, start + 1, motif, 4.0, "+", None, "A")
                for motif in [*planted_motifs, *rng.choices("aBcxyz", k=2)]
            ]
            hits = (
                hits
                if rng.random() < 0.6
                else [(".", -1, -1, ".", -1.0, ".", ".", ".")]
            )
            rows += [
                (
                    comparison,
                    grp,
                    "label",
                    "c",
                    start,
                    start + 50,
                    "id",
                    None,
                    "+",
                    *hit,
                )
                for hit in hits
            ]
    data_dir = write_tables(tmp_path, {"archived_region_hits": rows})
    motif_sets_df = modelling.enriched_motif_sets(spark, data_dir)
    assert_matches_sql(motif_sets_df, modelling_sql.MOTIF_SETS, data_dir)
    assert collect_sorted_rows(
        motif_sets_df.filter("set_size = 6").select("comparison", "motif_set")
    ) == [("x", "B a c d e é")]


def test_distributed_pvalue_adjustment_matches_standard_adjustment(spark, monkeypatch):
    monkeypatch.setattr(enrichment, "BANDS_PER_FOLD", 5)
    neg_log10_p_expr = "round(-log10(rand(1)) * (1 + id % 3), 1) AS neg_log10_p"
    pvalues_df = spark.createDataFrame(
        spark.range(900)
        .selectExpr("id", "string(id % 3) AS comparison", neg_log10_p_expr)
        .toArrow()
    )
    assert_same_rows(
        enrichment.adjust_pvalues_distributed(pvalues_df),
        enrichment.adjust_pvalues(pvalues_df),
    )
