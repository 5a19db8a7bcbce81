"""Cluster scalability tests for physical plans, data skew and shared storage."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from strandwise.operators import distribution, scan
from strandwise.operators.containment import join_contained_hits
from strandwise.operators.genome import build_segments
from strandwise.operators.hits import compute_coverage_track
from strandwise.operators.sequences import find_best_windows
from strandwise.operators.tiling import pack_hits
from strandwise.plans import archive, comparison
from strandwise.plans.publishing import publish_study_outputs
from strandwise.sources.workspace import materialize, scratch_table, get_shared_folder
from strandwise.stores.regions import apply_updates
from tests.support import configured, get_physical_plan

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def largest_partition_fraction(df, *keys) -> float:
    counts = [row["count"] for row in df.groupBy(*keys).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    "job",
    [archive.contingency_tables, archive.compare_region_sets, archive.volcano_calls],
)
def test_archive_is_read_once(spark, awkward_dir, monkeypatch, job):
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget
    plans = []

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(record_plan(df)))
    )
    record_plan(job(spark, awkward_dir))
    assert "".join(plans).count("FileScan") == 1


def test_unscalable_plan_pattern_detects_global_window(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(
            spark.range(99).selectExpr("row_number() OVER (ORDER BY -id)")
        )
    )


def test_small_region_join_avoids_shuffle_and_prunes_columns(odd):
    plan = get_physical_plan(
        join_contained_hits(odd.merged_sets, odd["stored_hits"]).select(
            "region_start", "motif_id"
        )
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "match_sequence" not in plan


def test_very_long_regions_are_not_broadcast(spark, odd):
    regions = spark.range(3).selectExpr(
        "'chr1' AS chrom", "id AS region_start", "400000000L AS region_end"
    )
    assert re.search(
        r"SortMergeJoin \[bin#",
        get_physical_plan(join_contained_hits(regions, odd["stored_hits"])),
    )


def test_large_genome_shuffles_only_chunk_boundaries(odd, as_if_large):
    chunk_plan, boundary_plan = get_physical_plan(
        build_segments(odd["genome"], 30)
    ).split("FileScan")[:2]
    assert "Exchange" not in chunk_plan and boundary_plan.count("Exchange") == 1


def test_global_sort_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 30000, id) AS value"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = distribution.add_global_row_number(df, ["value"], "place")
    values, row_numbers = zip(*numbered.collect())
    assert list(values) == sorted(values) and list(row_numbers) == list(
        range(1, 60_001)
    )
    assert largest_partition_fraction(numbered, spark_partition_id()) < 0.2


def test_iterative_join_result_is_broadcast_based_on_actual_size(spark):
    df = spark.range(3)
    for _ in range(13):
        df = materialize(df.join(df.toDF("twin"), expr("id = twin")).drop("twin"))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**9).join(distribution.prepare_lookup(df), "id")
    )


def test_hot_join_key_is_salted(spark, monkeypatch):
    monkeypatch.setattr(distribution, "HOT_KEY_ROWS", 500)
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    skewed_df, lookup_df, join_keys = distribution.salt_hot_keys(
        skewed_df, spark.range(30_000).toDF("key"), ["key"]
    )
    assert largest_partition_fraction(skewed_df, *join_keys) < 0.03
    assert skewed_df.join(lookup_df, join_keys).count() == 30_000


def test_salting_has_no_limit_on_number_of_hot_keys(spark, either_size):
    skewed_df = spark.range(12_000 * 30).selectExpr("id % 12000 AS key", "id")
    skewed_df, lookup_df, join_keys = distribution.salt_hot_keys(
        skewed_df, spark.range(12_000).toDF("key"), ["key"], 5
    )
    assert skewed_df.groupBy(*join_keys).count().filter("count = 30").isEmpty()
    assert skewed_df.join(lookup_df, join_keys).count() == 12_000 * 30


def test_highly_compressed_updates_are_not_broadcast(spark, odd, tmp_path):
    source_df = (
        odd["region_updates"]
        .limit(1)
        .withColumn("update_id", explode(expr("sequence(1L, 60000L)")))
    )
    source_df = source_df.withColumn(
        "region_id", expr("concat(repeat('peak', 250), update_id)")
    )
    source_df.write.parquet(str(tmp_path / "updates"), compression="zstd")
    updates = spark.read.parquet(str(tmp_path / "updates"))
    assert distribution.estimate_size_bytes(updates) < 1 << 20
    plan = get_physical_plan(apply_updates(odd["regions"], updates))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_panels_are_bounded_and_push_down_comparison_filter(spark, monkeypatch):
    monkeypatch.setattr(scan, "PANEL_POSITIONS", 30)
    background = (0.25,) * 4
    comparison_expr = "'c' || id % 3 AS comparison"
    probs_expr = "array_repeat(array(0.7D, 0.1D, 0.1D, 0.1D), 6) AS probs"
    catalog = spark.range(15).selectExpr(
        "'m' || id AS motif_id", comparison_expr, "20D AS nsites", probs_expr
    )
    segments = spark.range(6).selectExpr(
        "id",
        comparison_expr,
        "'+' AS region_strand",
        "'CCAAAAAAG' AS seq",
        "0L AS section_offset",
        "true AS whole",
    )
    panels = scan.build_motif_panels(catalog, background, "comparison")
    segments = scratch_table(segments)

    assert panels.size == 3
    for i, panel in enumerate(map(panels.load, range(panels.size))):
        assert [label for _, label, _ in panel.motifs.value] == [f"c{i}"] * 5
        sites = find_best_windows(segments, panel, background, "comparison")
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            assert f"EqualTo(comparison,c{i})" in get_physical_plan(sites)
        assert [(site.comparison, site.site_offset) for site in sites.collect()] == [
            (f"c{i}", 2)
        ] * 10


def test_hits_are_deduplicated_before_shuffle(odd):
    duplicates = (
        odd["stored_hits"].limit(1).selectExpr("*", "explode(sequence(1, 100000))")
    )
    assert {len(pack.starts) for pack in pack_hits(duplicates).collect()} == {1}


@pytest.mark.parametrize("copies", [0, 3000])
def test_coverage_track_parallelism_scales_with_hit_count(spark, monkeypatch, copies):
    monkeypatch.setattr(distribution, "TASK_ROWS", 500)
    starts = spark.range(12_000 + copies).selectExpr(
        "if(id < 12000, id, 15) * 4096 AS motif_start"
    )
    literal_exprs = [
        "'chr1' AS motif_chrom",
        "'m' AS motif_id",
        "'+' AS motif_strand",
        "4D AS motif_logpval",
    ]
    hits = materialize(
        starts.selectExpr("*", "motif_start + 4100 AS motif_end", *literal_exprs)
    )
    runs = materialize(compute_coverage_track(hits))
    assert (
        runs.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 4 * 500
    )
    coverage_by_depth = runs.groupBy("depth").agg(
        count("*"), expr("sum(run_end - run_start)")
    )
    assert sorted(coverage_by_depth.collect()) == [
        (1, 12_000, 12_000 * 4100 - 8 * 11_999),
        (2, 11_999, 4 * 11_999),
    ]


def test_cluster_never_falls_back_to_local_storage():
    def make_mock_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session({}))
