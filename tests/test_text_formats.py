import itertools
import math
import random
import textwrap

import pytest
from py4j.protocol import Py4JJavaError

from strandwise import schemas
from strandwise.plans import annotation, archive, hit_store
from strandwise.sources import bed, meme, tsv
from strandwise.sources.region_hits import read_region_hits
from strandwise.sources.tables import load
from tests.support import (
    assert_same_rows,
    assert_same_table,
    configured,
    read_part_lines,
    collect_sorted_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_matrix_header_must_not_be_indented(spark):
    text = "MOTIF indented\n letter-probability matrix:\n1 0 0 0\n MOTIF fine\nletter-probability matrix:\n1 0 0 0"
    files = spark.createDataFrame([("db", text)], schemas.MEME_FILES)
    assert collect_sorted_rows(meme.parse_motifs(files).select("motif_id")) == [
        ("fine",)
    ]


def test_invalid_motif_entries_are_reported_with_reasons(spark, awkward_dir):
    assert collect_sorted_rows(
        meme.get_invalid_entries(load(spark, awkward_dir, "meme_files")).select(
            "motif_no", "reason"
        )
    ) == [
        (1, "no_id"),
        (2, "no_matrix"),
        (3, "no_id"),
        (4, "wrong_width"),
        (5, "probability_out_of_range"),
        (6, "nsites_not_positive"),
    ]


def test_gathered_hits_preserve_line_order_across_part_files(spark, data_dir, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        numbered_rows = collect_sorted_rows(
            hit_store.gather_hit_files(spark, data_dir, str(tmp_path))
        )
    assert len(list(tmp_path.glob("hits.bed/part-*"))) > 1
    expected = [
        "\t".join("" if value is None else str(value) for value in row[1:])
        for row in numbered_rows
    ]
    assert read_part_lines(tmp_path / "hits.bed") == expected


def test_coverage_track_is_written_in_position_order(spark, data_dir, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        runs = collect_sorted_rows(
            hit_store.hit_coverage_track(spark, data_dir, str(tmp_path))
        )
    assert read_part_lines(tmp_path / "coverage.bedgraph") == [
        "\t".join(map(str, run)) for run in runs
    ]


def test_malformed_hit_file_raises(spark, tmp_path):
    # The start coordinate is intentionally non-numeric.
    (tmp_path / "hits.bed").write_text("chr1\tfive\t9\tm\t3.5\t+\t\tACGT\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        bed.read_hits(spark, str(tmp_path)).collect()


def test_region_hit_files_contain_all_rows_in_position_order(spark, data_dir, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        region_hits = annotation.annotate_regions(spark, data_dir, str(tmp_path))
    written = read_region_hits(spark, f"{tmp_path}/region_hits", grouped=True)
    assert_same_table(written.toArrow(), region_hits.toArrow())
    group_dirs = list(tmp_path.glob("region_hits/*/grp=*"))
    assert len(group_dirs) == load(spark, data_dir, "comparisons").count()
    for group_dir in group_dirs:
        header, *rows = [line.split("\t") for line in read_part_lines(group_dir)]
        assert header == schemas.REGION_HITS_FILE.names
        assert rows == sorted(rows, key=lambda row: (row[0], int(row[1])))

    parts = max((sorted(group_dir.glob("part-*")) for group_dir in group_dirs), key=len)
    (tmp_path / "joined.tsv.gz").write_bytes(
        b"".join(part.read_bytes() for part in [*parts, parts[0]])
    )
    assert len(parts) > 2
    concatenated, from_parts = (
        read_region_hits(spark, str(path))
        for path in (tmp_path / "joined.tsv.gz", parts[0].parent)
    )
    assert_same_table(concatenated.toArrow(), from_parts.toArrow())


def test_region_hit_files_may_use_dots_for_missing_numbers(spark, tmp_path):
    lines = [" ".join(schemas.REGION_HITS_FILE.names), "c 1 9 r . + . -1 -1 . . . . ."]
    (tmp_path / "group.tsv").write_text("\n".join(lines).replace(" ", "\t"))
    assert collect_sorted_rows(read_region_hits(spark, str(tmp_path))) == [
        ("c", 1, 9, "r", None, "+", *[None] * 8)
    ]


def test_result_files_round_trip_unusual_names_and_infinities(
    spark, awkward_dir, tmp_path
):
    results = archive.compare_region_sets(spark, awkward_dir, str(tmp_path)).drop(
        "motif_rank"
    )
    assert {math.inf, -math.inf} <= {
        value for row in collect_sorted_rows(results) for value in row
    }
    assert_same_rows(tsv.read_enrichment(spark, f"{tmp_path}/results"), results)
    assert len(read_part_lines(tmp_path / "results/comparison=no control")) == 1
