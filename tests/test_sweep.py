"""Tests for the sweep join of regions and hits: correctness, sort order and partition balance."""

import re
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from strandwise.operators import balancing
from strandwise.operators.containment import join_contained_hits
from strandwise.operators.delivery import HitTable
from strandwise.operators.distribution import get_task_count
from strandwise.operators.regions import merge_regions
from strandwise.operators.sweep import Sweep, containment_join
from strandwise.plans import annotation
from strandwise.session import execute
from strandwise.sources.hit_lines import format_hit_lines
from strandwise.sources.region_hits import GroupFileWriter
from strandwise.sources.workspace import materialize
from tests.support import (
    assert_same_table,
    configured,
    executed_plans,
    get_physical_plan,
    get_scratch_file_sizes,
)

# SQL expressions for the start positions of the skewed third of the hits.
SKEWED_START_EXPRS = {
    "in one kilobase": "5000000 + id % 1000",
    "on one base": "5000000",
}


def make_skewed_hits(spark, skew_expr):
    starts = spark.range(0, 150_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {skew_expr}, id * 67) AS motif_start"
    )
    return starts.selectExpr(
        "'chr1' AS motif_chrom", "motif_start", "motif_start + 8 AS motif_end"
    )


def make_regions_df(spark, count, start_expr, size_expr):
    df = spark.range(count).selectExpr(
        "'chr1' AS chrom",
        f"bigint({start_expr}) AS region_start",
        f"{size_expr} AS size",
    )
    return materialize(
        df.selectExpr("chrom", "region_start", "region_start + size AS region_end")
    )


def assert_join_correct_sorted_and_balanced(regions, hits):
    joined = (
        containment_join(regions, hits)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    matched = join_contained_hits(regions, hits)
    unmatched = regions.join(matched, regions.columns, "left_anti")
    assert_same_table(
        joined.drop("task"),
        matched.unionByName(unmatched, allowMissingColumns=True).toArrow(),
    )
    assert joined["region_start"] == joined["region_start"].sort()
    task_sizes = Counter(joined["task"].to_pylist()).values()
    assert (
        len(task_sizes) >= 6
        and max(task_sizes) <= 3 * median(task_sizes)
        and max(task_sizes) < len(joined) / 4
    )
    return len(task_sizes)


@pytest.mark.parametrize("pile", SKEWED_START_EXPRS.values(), ids=SKEWED_START_EXPRS)
def test_skewed_hits_in_one_region_are_balanced_across_tasks(spark, pile):
    assert_join_correct_sorted_and_balanced(
        make_regions_df(spark, 2000, "id * 5000 + 4995", "2000"),
        make_skewed_hits(spark, pile),
    )


def test_duplicate_and_enclosing_regions_are_balanced_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(balancing, "RANGE_ROWS", 40_000)
    size_expr = "if(id = 0, 20000000, if(id % 3 = 1, 3000, 9))"
    regions = make_regions_df(
        spark, 9000, "if(id % 3 = 1, 70000, id * 1000)", size_expr
    )
    assert (
        assert_join_correct_sorted_and_balanced(
            regions, make_skewed_hits(spark, "id * 67")
        )
        > 8
    )


def test_boundary_sample_size_is_bounded_with_many_partitions(spark):
    histogram = HitTable.of(make_skewed_hits(spark, "id * 67")).histogram
    regions = make_regions_df(spark, 99_000, "id * 99", "500")
    keyed = regions.repartition(48).selectExpr(
        "*", "monotonically_increasing_id() AS serial", "1D AS cost"
    )
    candidates = histogram.possible_borders(keyed)
    assert (
        len(candidates)
        <= balancing.SPARE_BORDERS * balancing.MARKS_PER_RANGE * get_task_count(spark)
        + 48
    )
    assert np.sum(candidates["weight"]) == pytest.approx(
        99_000 * (1 + 500 / 67), rel=0.05
    )


def test_boundary_candidates_are_unique_regardless_of_weight(spark):
    keyed = make_regions_df(spark, 40, "id * 100000", "9").selectExpr(
        "*", "region_start AS serial", "1000D AS cost"
    )
    candidates = HitTable.of(
        make_skewed_hits(spark, "id * 67")
    ).histogram.possible_borders(keyed)
    assert (
        len(set(zip(candidates["serial"].to_pylist(), candidates["cell"].to_pylist())))
        == len(candidates)
        >= 40
    )


def test_boundary_sampling_is_proportional_to_partition_workload(spark, monkeypatch):
    monkeypatch.setattr(balancing, "MARKS_PER_RANGE", 8)
    monkeypatch.setattr(balancing, "SPARE_BORDERS", 1)
    region_exprs = [
        "'chr1' AS chrom",
        "id * 2000 AS region_start",
        "id * 2000 + if(id < 100, 300000, 5) AS region_end",
    ]
    regions = materialize(
        spark.range(0, 4000, numPartitions=40).selectExpr(*region_exprs)
    )
    assert_join_correct_sorted_and_balanced(regions, make_skewed_hits(spark, "id * 67"))


def test_boundary_sampling_does_not_buffer_entire_partition(spark, monkeypatch):
    evenly_spaced = balancing._evenly_spaced

    def sample_with_row_limit(regions, *args):
        if len(regions) > 1000:
            raise MemoryError("too many regions are held at once")
        return evenly_spaced(regions, *args)

    monkeypatch.setattr(balancing, "PICK_ROWS", 500)
    monkeypatch.setattr(balancing, "_evenly_spaced", sample_with_row_limit)
    regions = materialize(make_regions_df(spark, 4000, "id * 2000", "100").coalesce(1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}):
        assert_join_correct_sorted_and_balanced(
            regions, make_skewed_hits(spark, "id * 67")
        )


def test_range_size_is_capped_at_about_one_million_rows(spark):
    for total_rows in (10**7, 10**9, 10**11):
        assert total_rows / balancing.range_count(spark.range(1), total_rows) < 1.1e6


def test_long_region_with_only_partial_overlaps_yields_one_unmatched_row(spark):
    hits = spark.range(50_000).selectExpr(
        "'chr1' AS motif_chrom", "id AS motif_start", "id + 60000 AS motif_end"
    )
    assert (
        containment_join(make_regions_df(spark, 2, "0", "55000"), hits).collect()
        == [("chr1", 0, 55000, *[None] * 3)] * 2
    )


def test_passthrough_columns_do_not_collide_with_internal_names(spark):
    regions = make_regions_df(spark, 1, "0", "10").selectExpr(
        "*", "'t' AS track", "array(1) AS cost", "7 AS serial"
    )
    joined = containment_join(
        regions,
        make_skewed_hits(spark, "id * 67").selectExpr(
            "*", "'c' AS cell", "'s' AS salt"
        ),
    )
    assert joined.select("track", "cost", "serial", "cell", "salt").collect() == [
        ("t", [1], 7, "c", "s")
    ]


def test_shuffle_limits_hit_replication_and_prunes_hits_for_sparse_regions(spark):
    def count_shuffled_hits(regions):
        return (
            Sweep.plan(regions, HitTable.of(make_skewed_hits(spark, "id * 67")))
            .packs.select(F.sum("size"))
            .first()[0]
        )

    assert (
        count_shuffled_hits(make_regions_df(spark, 20_000, "id * 500", "5000"))
        < 1.1 * 150_000
    )
    assert count_shuffled_hits(make_regions_df(spark, 100, "id * 100000", "200")) < 1000


def test_hits_per_range_stay_within_task_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(balancing, "RANGE_ROWS", 10_000)
    regions = make_regions_df(
        spark, 3000, "if(id < 200, id * 50000, 20000000 + id)", "9"
    )
    packs = Sweep.plan(regions, HitTable.of(make_skewed_hits(spark, "id * 67"))).packs
    assert (
        packs.groupBy("range_no").sum("size").agg(F.max("sum(size)")).first()[0]
        < 1.2 * 10_000
    )


def test_sweep_input_preserves_sorted_runs_of_merged_regions(spark):
    sites = make_regions_df(spark, 30_000, "pmod(hash(id), 9000000)", "200")
    strand_expr = "if(region_start % 2 = 0, '+', '-') AS region_strand"
    merged = merge_regions(
        sites.selectExpr("*", "'r' AS region_id", "1D AS region_score", strand_expr), []
    )
    pieces = Sweep.plan(merged, HitTable.of(make_skewed_hits(spark, "id * 67"))).pieces
    starts = pieces.filter("region_start div 65536 = region_end div 65536").toArrow()[
        "region_start"
    ]
    assert (
        len(starts) > 20_000
        and (np.diff(starts) < 0).sum() < merged.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(
    "job", [annotation.annotate_regions, annotation.annotate_merged_regions]
)
def test_export_and_result_share_one_scan_and_one_unsorted_shuffle(
    spark, data_dir, tmp_path, job
):
    scratch_before = get_scratch_file_sizes(spark)
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), executed_plans() as plans:
        result = job(spark, data_dir, str(tmp_path))
    assert (
        len(re.findall(r"FileScan.*match_sequence.*stored_hits", "\n".join(plans))) == 1
    )
    [sweep_plan] = [plan for plan in plans if "MapInArrow sweep" in plan]
    assert (
        sweep_plan.count("Exchange shufflepartitionidpassthrough") == 1
        and "Sort" not in sweep_plan
    )
    assert not any("rangepartitioning" in plan for plan in plans)
    assert not re.search("FileScan|Join|sweep", get_physical_plan(result))
    assert get_scratch_file_sizes(spark).keys() <= scratch_before.keys()


def test_task_retries_write_identical_bytes(spark, odd, tmp_path):
    region_sets = materialize(odd.design.extended_sets(odd["regions"]))
    writer = GroupFileWriter(spark, f"{tmp_path}/out")
    hit_lines = HitTable.of(format_hit_lines(odd.hits))
    plan = annotation.join_and_export_region_hits(
        region_sets, odd.design.groups_of_sets(), hit_lines, writer
    )

    def execute_and_read_files():
        execute(plan)
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    assert execute_and_read_files() == execute_and_read_files() != {}
