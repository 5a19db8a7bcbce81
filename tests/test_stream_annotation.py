"""Tests for the shuffle cost of annotating a micro-batch of regions."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from strandwise.operators.delivery import HitTable
from strandwise.plans import annotation_sql
from strandwise.streaming import regions
from tests.support import assert_matches_sql, executed_plans


def test_large_batch_writes_join_output_without_shuffle(
    spark, odd, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(regions, "MIN_TASK_REGIONS", 1)
    annotator = regions.RegionAnnotator(spark, str(tmp_path), odd.design, odd.hits)
    with executed_plans() as plans:
        annotator.apply(odd["regions"], 0)
    [post_join_plan] = [
        plan.partition("MapInArrow sweep")[0]
        for plan in plans
        if "MapInArrow sweep" in plan
    ]
    assert "Exchange" not in post_join_plan
    assert_matches_sql(
        annotator.rows(), annotation_sql.UNMERGED_REGION_HITS, awkward_dir
    )


def test_packed_hits_are_smaller_than_raw_coordinates(spark):
    hits = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "'chr1' AS motif_chrom",
        "id * 9 AS motif_start",
        "id * 9 + 8 AS motif_end",
        "'motif ' || id % 7 AS motif_id",
    )
    packs, _ = HitTable.of(hits).packs(np.array([[0, 0, 10**6]], np.int32))
    [(num_rows, size_bytes)] = packs.select(
        F.sum("size"), F.sum(length("pack"))
    ).collect()
    assert num_rows == 50_000 and size_bytes < 16 * num_rows
