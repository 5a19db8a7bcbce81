"""Tests for deduplicating hits by keeping the earliest report of each. All hits are synthetic."""

from itertools import groupby

from strandwise.operators import distribution
from strandwise.streaming.hits import get_earliest_hits
from tests.support import get_physical_plan


def make_hit_reports(spark, num_reports, start_expr):
    return spark.range(num_reports).selectExpr(
        "'chr1' AS motif_chrom",
        f"{start_expr} AS motif_start",
        "motif_start + 4 AS motif_end",
        "'m' || motif_start % 5 AS motif_id",
        "4D AS motif_logpval",
        "'+' AS motif_strand",
        "string(NULL) AS motif_alt_id",
        "'ACGT' AS match_sequence",
        "id AS scan_id",
        "timestamp_seconds(id) AS written_at",
    )


def test_deduplication_sorts_only_after_shuffle_and_clusters_by_motif(spark):
    earliest_df = get_earliest_hits(make_hit_reports(spark, 3000, "id % 1000"))
    [_, before_shuffle] = get_physical_plan(earliest_df).split("Exchange")
    assert "Sort" not in before_shuffle
    rows = earliest_df.collect()
    assert sorted(row.scan_id for row in rows) == list(range(1000))
    assert len(list(groupby(row.motif_id for row in rows))) == 5


def test_skewed_reports_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(distribution, "TASK_ROWS", 500)
    earliest_df = get_earliest_hits(
        make_hit_reports(spark, 3000, "if(id < 1000, id, 7)")
    )
    assert "partial_min" in get_physical_plan(earliest_df).partition("Union")[2]
    assert sorted(row.scan_id for row in earliest_df.collect()) == list(range(1000))
