"""End-to-end tests of a file-based study small enough to verify by hand."""

import gzip
import json
from pathlib import Path
from unittest.mock import patch

import pytest

from strandwise import cli, schemas
from strandwise.plans import publishing, study_inputs
from strandwise.sources import meme, tsv
from tests.support import Stopped, read_part_lines, collect_sorted_rows

FASTA = ">chrA test contig\nGGTATAAAGCGCTATAAATT\nTATACCGCNNTATAAAGGCC\n>chrB\nccgcgtataaagcgcgccgg"
MEME = """MEME version 4

MOTIF TATA/box{1} TBP&co
letter-probability matrix: alength= 4 w= 6 nsites= 20
0 0 0 1
1 0 0 0
0 0 0 1
1 0 0 0
1 0 0 0
1 0 0 0

MOTIF GCGC
letter-probability matrix: alength= 4 w= 4
0 0 1 0
0 1 0 0
0 0 1 0
0 1 0 0

MOTIF TATA&box{1}
letter-probability matrix:
1 0 0 0

MOTIF unfinished
"""
CONDITION_BED = """track name=sites
chrA 8 9 c1 5 +
chrA 12 13 c2 9 +
chrA 21 22 c3 1 +
chrA 29 30 c4 3 -
chrB 11 12 c5 2 +
chrB 15 16 c6 4 -
chrB 1e+01 16 unreadable 4 -
chrC 1 2 elsewhere 4 -
"""
CONTROL_BED = (
    "chrA 3 4 k1 0 +\nchrA 11 12 k2 0 -\nchrA 17 18 k3 0 +\nchrB 18 19 k4 0 +\n"
)
EXPECTED_ENRICHMENT_LINES = [
    "\t".join(schemas.ENRICHMENT_FILE.names),
    "TATA_box[1]\tTBP_co\t0.0\t0.519\t-4.19\t5.31\t3\t2\t0.6\t2\t2\t0.5",
    "GCGC\tNA\t0.0\t-0.368\t-7.03\t6.29\t1\t4\t0.2\t1\t3\t0.25",
]


def write_study(folder: Path) -> dict:
    (folder / "genome.fa.gz").write_bytes(gzip.compress(FASTA.encode()))
    (folder / "motifs.meme").write_text(MEME)
    for name, text in {
        "my sites.bed": CONDITION_BED,
        "control.bed": CONTROL_BED,
        "none.bed": "",
    }.items():
        (folder / name).write_text(text.replace(" ", "\t"))

    def make_group_config(name):
        return {"label": name, "path": str(folder / name), "upstream": 8, "dnstream": 0}

    return {
        "genome": {"fasta": str(folder / "genome.fa.gz")},
        "motif_databases": [str(folder / "motifs.meme")],
        "find-revcomp": False,
        "fimo-pval": 0.004,
        "enrichment-fdr": 0.01,
        "comparisons": {
            "main": {
                "condition": make_group_config("my sites.bed"),
                "control": make_group_config("control.bed"),
            },
            "awaited": {
                "condition": make_group_config("none.bed"),
                "control": make_group_config("control.bed"),
            },
        },
    }


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("study")
    return cli.run_configured_study(spark, write_study(folder), str(folder / "out"))


@pytest.fixture(scope="module")
def compared(study):
    return Path(dict(study.index.collect())["main"])


def test_hits_are_written_in_position_order(study):
    rows = [
        line.split("\t")
        for line in read_part_lines(f"{study.folders['scan']}/hits.bed")
    ]
    assert [" ".join(row[:4]) for row in rows] == [
        "chrA 2 8 TATA_box[1]",
        "chrA 8 12 GCGC",
        "chrA 12 18 TATA_box[1]",
        "chrA 30 36 TATA_box[1]",
        "chrB 5 11 TATA_box[1]",
        "chrB 11 15 GCGC",
        "chrB 13 17 GCGC",
    ]
    assert [float(row[4]) for row in rows[:2]] == pytest.approx(
        [3.52417, 2.46909], abs=1e-5
    )
    assert [row[5:] for row in rows[4:6]] == [
        ["+", "TBP_co", "TATAAA"],
        ["+", "", "GCGC"],
    ]


def test_motif_database_includes_genome_background(spark, study):
    path = f"{study.folders['database']}/motifs.meme"
    lines = read_part_lines(path)
    frequencies = lines[lines.index("Background letter frequencies") + 1].split()
    assert lines[0] == "MEME version 4" and frequencies[::2] == list("ACGT")
    assert list(map(float, frequencies[1::2])) == pytest.approx(
        [0.258606, 0.241394, 0.241394, 0.258606], abs=1e-6
    )
    motifs = meme.parse_motifs(meme.read_meme_files(spark, path))
    assert collect_sorted_rows(motifs.select(*schemas.MOTIF, "nsites")) == [
        ("GCGC", None, 20),
        ("TATA_box[1]", "TBP_co", 20),
    ]


def test_rejected_inputs_are_reported(spark, study, compared):
    def read_report(path, *columns):
        return collect_sorted_rows(spark.read.parquet(str(path)).select(*columns))

    dropped = read_report(
        f"{study.folders['motifs']}/dropped_motifs", "motif_no", "reason"
    )
    assert dropped == [(3, "id_taken"), (4, "no_matrix")]
    assert read_report(
        f"{study.folders['regions']}/rejected_lines", "line_no", "reason"
    ) == [(8, "bad_coordinate")]
    assert read_report(compared / "rejected_regions", "region_id", "problem") == [
        ("elsewhere", "unknown_chrom")
    ]


def test_region_hits_are_written_per_group(compared):
    header = "\t".join(schemas.REGION_HITS_FILE.names)
    merged = read_part_lines(
        compared / "merged_region_hits/comparison=main/grp=condition"
    )
    assert merged[0] == header
    assert [line.split("\t")[1:5] for line in merged[1:3]] == [
        ["0", "13", "c1,c2", "9.0"]
    ] * 2
    assert merged[3] == "chrA 13 22 c3 1.0 + . -1 -1 . -1 . . .".replace(" ", "\t")
    unmerged = read_part_lines(
        compared / "unmerged_region_hits/comparison=main/grp=control"
    )
    assert [line.split("\t")[3] for line in unmerged[1:]] == [
        "k1",
        "k3",
        "k2",
        "k4",
        "k4",
    ]
    assert read_part_lines(
        compared / "merged_region_hits/comparison=awaited/grp=condition"
    ) == [header]


def test_results_are_written_per_comparison(spark, study, compared):
    assert (
        read_part_lines(compared / "results/comparison=main")
        == EXPECTED_ENRICHMENT_LINES
    )
    assert (
        read_part_lines(compared / "results/comparison=awaited")
        == EXPECTED_ENRICHMENT_LINES[:1]
    )
    written = tsv.read_enrichment(spark, str(compared / "results"))
    assert collect_sorted_rows(written) == collect_sorted_rows(
        study.enrichment.drop("motif_rank")
    )
    calls = collect_sorted_rows(
        study.calls.select("motif_label", "verdict", "condition_label")
    )
    assert calls == [
        ("GCGC", "not_significant", "my sites.bed"),
        ("TBP_co", "not_significant", "my sites.bed"),
    ]


def test_compare_and_gather_accept_study_outputs(study, compared, tmp_path):
    group_paths = [
        str(compared / f"merged_region_hits/comparison=main/grp={grp}")
        for grp in ("condition", "control")
    ]
    cli.main(
        [
            "compare",
            *group_paths,
            "--name",
            "again",
            "--labels",
            "mine",
            "theirs",
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        read_part_lines(tmp_path / "results/comparison=again")
        == EXPECTED_ENRICHMENT_LINES
    )
    assert read_part_lines(tmp_path / "calls/comparison=again")[1].endswith(
        "\tnot_significant\tmine\ttheirs"
    )

    hits = read_part_lines(f"{study.folders['scan']}/hits.bed")
    (tmp_path / "scans").mkdir()
    for motif in ("GCGC", "TATA_box"):
        unsorted = [line for line in hits[::-1] if f"\t{motif}" in line]
        (tmp_path / f"scans/{motif}.bed").write_text("\n".join(unsorted))
    cli.main(["gather", str(tmp_path / "scans"), "--output", str(tmp_path)])
    assert read_part_lines(tmp_path / "hits.bed") == hits


def test_study_without_comparisons_stops_after_scan(spark, tmp_path, capsys):
    settings = write_study(tmp_path) | {"comparisons": None, "find-revcomp": True}
    (tmp_path / "study.json").write_text(json.dumps(settings))
    cli.main(["study", str(tmp_path / "study.json"), "--output", str(tmp_path / "out")])
    folders = dict(
        line.split("\t")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert set(folders) == {"genome", "motifs", "database", "scan"}
    reverse_hits = [
        line.split("\t")[:3]
        for line in read_part_lines(f"{folders['scan']}/hits.bed")
        if "\t-\t" in line
    ]
    assert reverse_hits == [
        ["chrA", "8", "12"],
        ["chrA", "18", "24"],
        ["chrB", "11", "15"],
        ["chrB", "13", "17"],
    ]


def test_rerun_recomputes_only_changed_stages(spark, tmp_path):
    settings, folders = write_study(tmp_path), {}

    def rerun():
        outputs = cli.run_configured_study(spark, settings, str(tmp_path / "out"))
        changed_comparisons = {
            name
            for name, folder in outputs.index.collect()
            if folders.get(name) != folder
        }
        folders.update(outputs.index.collect())
        return (
            outputs.redone,
            changed_comparisons,
            {row.comparison for row in outputs.enrichment.collect()},
        )

    all_stages = {
        "genome",
        "motifs",
        "database",
        "scan",
        "regions",
        "comparisons",
        "report",
    }
    assert rerun() == (all_stages, {"main", "awaited"}, {"main"})
    assert rerun() == (set(), set(), {"main"})

    settings["enrichment-fdr"] = 0.05
    assert rerun() == ({"report"}, set(), {"main"})

    (tmp_path / "none.bed").write_text("chrA\t8\t9\tnew\t0\t+\n")
    assert rerun() == (
        {"regions", "comparisons", "report"},
        {"awaited"},
        {"main", "awaited"},
    )

    # Truncate the result file to simulate corruption.
    next(Path(folders["main"]).glob("results/comparison=main/part-*")).write_text(
        "motif_id"
    )
    assert rerun() == ({"comparisons", "report"}, {"main"}, {"main", "awaited"})
    assert (
        read_part_lines(f"{folders['main']}/results/comparison=main")
        == EXPECTED_ENRICHMENT_LINES
    )

    settings["fimo-pval"] = 1e-9
    assert rerun() == ({"scan", "comparisons", "report"}, {"main", "awaited"}, set())


def test_corrupt_outputs_and_edited_inputs_are_reprocessed_incrementally(
    spark, tmp_path
):
    settings = write_study(tmp_path)
    output = str(tmp_path / "out")
    first = dict(cli.run_configured_study(spark, settings, output).index.collect())

    # Truncate the result file to simulate corruption.
    next(Path(first["awaited"]).glob("results/comparison=awaited/part-*")).write_text(
        "motif_id"
    )
    with (
        patch.object(study_inputs, "read_fasta_files", side_effect=AssertionError),
        patch.object(
            study_inputs, "read_named_lines", wraps=study_inputs.read_named_lines
        ) as read_bed,
    ):
        second = dict(cli.run_configured_study(spark, settings, output).index.collect())
        assert (
            second["main"] == first["main"]
            and second["awaited"] != first["awaited"]
            and not read_bed.called
        )
        (tmp_path / "none.bed").write_text("chrA\t8\t9\tnew\t0\t+\n")
        cli.run_configured_study(spark, settings, output)
        read_bed.assert_called_once_with(spark, [str(tmp_path / "none.bed")])

    manifest = {
        row["output_path"]: row["folder"]
        for row in tsv.parse_lines(Path(output, "manifest.tsv").read_text())
    }
    assert (
        len(manifest) == 12
        and read_part_lines(manifest["comparisons/main/main_results.tsv"])
        == EXPECTED_ENRICHMENT_LINES
    )


def test_publishes_complete_outputs_at_fixed_paths(spark, study, tmp_path):
    manifest = collect_sorted_rows(
        publishing.publish(spark, study.exports, str(tmp_path))
    )
    assert (
        "comparisons/main/main_condition_merged.tsv.gz",
        "main",
        "condition",
        6,
        2,
        2,
    ) in manifest
    assert all(
        read_part_lines(tmp_path / export.output_path) == read_part_lines(export.folder)
        for export in study.exports
    )
    manifest_text = (tmp_path / "manifest.tsv").read_text()
    hit_files = set(tmp_path.glob("motifs/*/part-*"))

    # Truncate a published file to simulate corruption.
    next(tmp_path.glob("comparisons/main/main_results.tsv/part-*")).write_text(
        "motif_id"
    )
    with (
        pytest.raises(Stopped),
        patch.object(publishing, "_count_records", side_effect=Stopped),
    ):
        publishing.publish(spark, study.exports, str(tmp_path))
    assert not (tmp_path / "manifest.tsv").exists()
    assert (
        collect_sorted_rows(publishing.publish(spark, study.exports, str(tmp_path)))
        == manifest
    )
    assert (
        (tmp_path / "manifest.tsv").read_text(),
        set(tmp_path.glob("motifs/*/part-*")),
    ) == (manifest_text, hit_files)


@pytest.mark.parametrize(
    "change", [{"fimo-pval": 1}, {"fimo-pval": 0}, {"enrichment-fdr": 1.5}]
)
def test_rejects_out_of_range_thresholds(spark, tmp_path, change):
    with pytest.raises(ValueError, match="between 0 and 1"):
        cli.run_configured_study(
            spark, write_study(tmp_path) | change, str(tmp_path / "out")
        )


def test_comparison_requires_condition_and_control(spark, tmp_path):
    settings = write_study(tmp_path)
    del settings["comparisons"]["main"]["control"]
    with pytest.raises(
        ValueError, match="'main' needs exactly one condition and one control"
    ):
        cli.run_configured_study(spark, settings, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
