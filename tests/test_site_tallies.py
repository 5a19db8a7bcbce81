"""Tests for per-partition best-site counts against per-motif, per-row results. All sequences are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strandwise.functions.letters import BASES, EncodedSequences
from strandwise.functions.matching import MatrixStack, SequenceWindows
from strandwise.operators import site_tallies
from strandwise.operators.scan import Panel
from strandwise.operators.sequences import find_best_windows
from tests.awkward import random_dna

UNIFORM_BACKGROUND = (0.25,) * 4
SEGMENT_SCHEMA = "id long, label string, region_strand string, seq string, section_offset long, whole boolean"


def make_panel(spark, width):
    rng = np.random.default_rng(0)
    motifs = [
        (f"m{i}", "ab"[i % 2], rng.integers(0, 4, (width, 4), np.int32))
        for i in range(6)
    ]
    return Panel(spark.sparkContext.broadcast(motifs), width)


@pytest.mark.parametrize(
    ("width", "top"), [(1, 1), (5, 2), (14, 100), (33, 100), (400, 3)]
)
def test_matrix_stack_matches_per_matrix_best_windows(width, top):
    rng = random.Random(width)
    np_rng = np.random.default_rng(width)
    sequences = [
        "".join(rng.choices("ACGTacgtN", [20] * 8 + [1], k=rng.randint(1, 200)))
        for _ in range(300)
    ]
    encoded = EncodedSequences(pa.array([*sequences, "A" * 99, "N" * 50]))
    matrices = [np_rng.integers(0, top + 1, (width, 4), np.int32) for _ in range(70)]
    for matrix, (row_indices, *best_windows) in zip(
        matrices, MatrixStack(matrices).best(encoded), strict=True
    ):
        np.testing.assert_array_equal(
            best_windows, SequenceWindows(encoded, width).best(matrix)
        )
        np.testing.assert_array_equal(row_indices, encoded.locate(best_windows[0])[0])


@pytest.mark.parametrize("held", [site_tallies.HELD_COUNTS, 0])
def test_counts_best_window_of_every_region(spark, monkeypatch, held):
    monkeypatch.setattr(site_tallies, "HELD_COUNTS", held)
    rng = random.Random(0)
    panel = make_panel(spark, 6)
    rows = [
        (
            i,
            "abc"[i % 3],
            rng.choice("+-"),
            random_dna(rng, rng.randint(1, 90)),
            0,
            True,
        )
        for i in range(300)
    ]
    rows += [
        (i, "a", "-", random_dna(rng, 40), offset, False)
        for i in (300, 301)
        for offset in (0, 35, 70)
    ]
    segments = spark.createDataFrame(rows, SEGMENT_SCHEMA)
    expected = defaultdict(lambda: [0, 0, [0] * 24])
    for site in find_best_windows(
        segments, panel, UNIFORM_BACKGROUND, "label", spelled=True
    ).collect():
        counts = expected[site.label, site.motif_id, site.total_score, site.pvalue]
        counts[site.id % 2] += 1
        for pos, base in enumerate(site.match_sequence):
            counts[2][4 * pos + BASES.index(base)] += site.id % 2

    predicates = {"even": "id % 2 = 0", "odd": "id % 2 = 1"}
    actual = site_tallies.count_best_windows(
        segments, panel, UNIFORM_BACKGROUND, "label", predicates, predicates["odd"], 6
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (*key, *counts) for key, counts in expected.items()
    )


def test_partial_aggregation_emits_one_row_per_motif_and_score(spark):
    regions = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "'a' AS label",
        "0 AS part_no",
        "true AS spelled",
        "'+' AS region_strand",
        "'GATTACAGATTACA' AS seq",
    )
    partial_counts = site_tallies._count_per_partition(
        regions, make_panel(spark, 6), UNIFORM_BACKGROUND, "label", 1, 6
    ).collect()
    assert [row.counts[0] for row in partial_counts] == [30_000] * 3
