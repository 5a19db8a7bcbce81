from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, reverse

from strandwise import schemas
from strandwise.operators import distribution
from strandwise.plans import (
    annotation_sql,
    hit_store,
    hit_store_sql,
    scanning,
    scanning_sql,
)
from strandwise.settings import BOTH_STRANDS
from strandwise.stores import rescans
from strandwise.stores.batches import BatchStore
from strandwise.stores.regions import RegionTable
from strandwise.stores.rescans import LatestHits
from strandwise.stores.results import ResultTable, get_stale_comparisons
from strandwise.stores.scans import ScanStore
from tests.awkward import write_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_sorted_rows,
    crash_before_commit,
)


def get_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_snapshot_supersedes_earlier_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    schema = spark.range(0).schema
    assert store.read("numbers", schema).count() == 0
    store.commit({"numbers": spark.range(0, 1)})
    store.commit({"numbers": spark.range(1, 2)}, snapshot=True)
    store.commit({"numbers": spark.range(2, 3)}, note={"why": "é"})
    assert collect_sorted_rows(store.read("numbers", schema)) == [(1, 2), (2, 3)]
    assert store.latest().note == {"why": "é"} and store.is_intact(store.latest())


def test_concurrent_commit_conflict_fails_slower_writer(spark, tmp_path):
    first = BatchStore(spark, str(tmp_path))
    second = BatchStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        first.commit_folder(
            lambda batch_dir: second.commit({"numbers": spark.range(1)}, note="second"),
            note="first",
        )
    assert [commit.note for commit in first.commits()] == ["second"]


def test_interrupted_scan_resumes_without_rewriting_committed_batches(
    spark, odd, awkward_dir, tmp_path
):
    genome, catalog = odd["genome"], odd.catalog
    steps = ScanStore(spark, str(tmp_path), genome).scan_in_steps(
        catalog, motifs_per_batch=3
    )
    next(steps)
    with pytest.raises(Stopped), crash_before_commit():
        next(steps)
    mtimes_before = get_file_mtimes(tmp_path)

    restarted = ScanStore(spark, str(tmp_path), genome)
    assert len(restarted.scan(catalog, motifs_per_batch=2)) == 2
    assert_matches_sql(
        restarted.hits().drop("version"), scanning_sql.FORWARD_HITS, awkward_dir
    )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert restarted.scan(catalog) == []
    with pytest.raises(ValueError, match="was scanned with"):
        ScanStore(spark, str(tmp_path), genome, BOTH_STRANDS)
    with pytest.raises(ValueError, match="was scanned with"):
        ScanStore(spark, str(tmp_path), genome.filter("chrom != 'chr2'"))


def test_scan_resume_rejects_changed_assembly_or_matrix(spark, odd, tmp_path):
    genome = odd["genome"]
    store = ScanStore(spark, str(tmp_path), odd["genome"])
    next(store.scan_in_steps(odd.catalog, motifs_per_batch=3))
    for column, expr in {
        "chrom": "'new ' || chrom",
        "chunk_start": "chunk_start + 1",
        "seq": "reverse(seq)",
    }.items():
        with pytest.raises(ValueError, match="was scanned with"):
            ScanStore(spark, str(tmp_path), genome.withColumn(column, F.expr(expr)))
    modified_catalog = odd.catalog.withColumn("probs", reverse("probs"))
    with pytest.raises(ValueError, match="another version of motif"):
        store.scan(modified_catalog)
    assert (
        store.add(
            modified_catalog.join(store.covered_motifs(), "motif_id", "left_semi")
        )
        == []
    )


def test_scan_split_across_overlapping_loads_matches_single_load(
    spark, odd, awkward_dir, tmp_path
):
    table = LatestHits(spark, str(tmp_path))
    for predicate in ("motif_start % 3 < 2", "motif_start % 3 > 0"):
        table.load(odd["stored_hits"].filter(predicate))
    assert_matches_sql(table.rows(), hit_store_sql.LATEST_SCAN_HITS, awkward_dir)


def test_compaction_tolerates_crash_and_concurrent_append(
    spark, odd, awkward_dir, tmp_path, monkeypatch
):
    scans = odd["stored_hits"]
    table = LatestHits(spark, str(tmp_path))
    original_write_table = rescans.write_table
    table.append(scans.filter("scan_id < 3"), "first")
    rows_before = collect_sorted_rows(table.rows())
    with pytest.raises(Stopped), crash_before_commit():
        table.compact()
    assert collect_sorted_rows(table.rows()) == rows_before

    def write_with_concurrent_append(df, path):
        table.append(scans.filter("scan_id >= 3"), "second")
        return original_write_table(df, path)

    monkeypatch.setattr(rescans, "write_table", write_with_concurrent_append)
    table.compact()
    assert [commit.note["run"] for commit in table.batches.superseded()] == ["first"]
    assert_matches_sql(table.rows(), hit_store_sql.LATEST_SCAN_HITS, awkward_dir)


def test_in_flight_append_commits_after_concurrent_compaction(
    spark, odd, awkward_dir, tmp_path, monkeypatch
):
    scans = odd["stored_hits"]
    loader = LatestHits(spark, str(tmp_path))
    compactor = LatestHits(spark, str(tmp_path))
    loader.append(scans.filter("scan_id < 3"), "first")
    original_usage = loader.batches._files.usage

    def compact_then_get_usage(path):
        compactor.compact("fold")
        return original_usage(path)

    monkeypatch.setattr(loader.batches._files, "usage", compact_then_get_usage)
    loader.append(scans.filter("scan_id >= 3"), "second")
    assert [commit.note["run"] for commit in compactor.batches.commits()] == [
        "fold",
        "second",
    ]
    assert all(map(compactor.batches.is_intact, compactor.batches.commits()))
    assert_matches_sql(compactor.rows(), hit_store_sql.LATEST_SCAN_HITS, awkward_dir)


def test_subsequent_compaction_reports_each_day_and_motif_once(
    spark, awkward, awkward_dir, tmp_path
):
    initial_data_dir = write_tables(
        tmp_path,
        {"stored_hits": [row for row in awkward["stored_hits"] if row[-1].day < 3]},
    )
    hit_store.compact_hit_store(spark, initial_data_dir, f"{tmp_path}/out")
    report = hit_store.compact_hit_store(
        spark, awkward_dir, f"{tmp_path}/out"
    ).collect()
    assert len({(row.batch_day, row.motif_id) for row in report}) == len(report)
    assert {row.removable_by for row in report} == {"compaction", "load-2025-03-03"}
    assert (
        sum(row.kept_rows for row in report)
        == LatestHits(spark, f"{tmp_path}/out/store").rows().count()
    )


def test_partitioning_by_day_bounds_rows_per_task(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(distribution, "TASK_ROWS", 500)
    monkeypatch.setattr(hit_store, "scratch_folder", lambda *_: f"{tmp_path}/days")
    scans = (
        odd["stored_hits"]
        .limit(1)
        .withColumn("motif_start", explode(F.expr("sequence(1L, 8000L)")))
    )
    table = LatestHits(spark, f"{tmp_path}/store")
    hit_store._load_by_day(table, scans)
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("days/*/part-*")
        )
        < 2 * 500
    )
    assert table.rows().count() == 8000


def test_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    first_report = collect_sorted_rows(
        hit_store.compact_hit_store(spark, awkward_dir, str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_rows(
            hit_store.compact_hit_store(spark, awkward_dir, str(tmp_path))
        )
        == first_report
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    superseded = dict(
        line.split("\t")
        for line in (tmp_path / "superseded.tsv").read_text().splitlines()[1:]
    )
    assert set(superseded.values()) == {row[2] for row in first_report} and all(
        Path(batch_dir).is_dir() for batch_dir in superseded
    )


def test_add_motif_database_is_idempotent(spark, data_dir, tmp_path):
    first_result = collect_sorted_rows(
        scanning.add_motif_database(spark, data_dir, str(tmp_path))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert {row[-1] for row in first_result} == {True, False}
    assert (
        collect_sorted_rows(scanning.add_motif_database(spark, data_dir, str(tmp_path)))
        == first_result
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_and_duplicate_scans_do_not_overwrite_latest_hits(
    spark, odd, awkward_dir, tmp_path
):
    scans = odd["stored_hits"]
    table = LatestHits(spark, str(tmp_path))
    for predicate in (
        "scan_id IN (5, 1)",
        "scan_id IN (0, 2, 5)",
        "scan_id > 2",
        "true",
    ):
        table.load(scans.filter(predicate))
    assert_matches_sql(table.rows(), hit_store_sql.LATEST_SCAN_HITS, awkward_dir)
    assert table.batches.read("rows", schemas.HITS, [table.batches.latest()]).isEmpty()

    table.compact()
    assert len(table.batches.commits()) == 1
    table.load(scans.filter("scan_id < 3"))
    assert_matches_sql(table.rows(), hit_store_sql.LATEST_SCAN_HITS, awkward_dir)


def test_merge_handles_out_of_order_updates_and_rewrites_only_affected_files(
    spark, odd, awkward_dir, tmp_path
):
    updates = odd["region_updates"]
    table = RegionTable(spark, str(tmp_path))
    table.load(odd["regions"])
    for predicate in (
        "day(updated_at) = 3",
        "day(updated_at) < 3",
        "day(updated_at) = 1",
    ):
        table.merge(updates.filter(predicate))
    assert_matches_sql(table.rows(), annotation_sql.UPDATED_REGIONS, awkward_dir)
    rewritten = table.batches.read("rows", schemas.REGIONS).filter("version > 1")
    assert collect_sorted_rows(
        rewritten.select("file_path").distinct()
    ) == collect_sorted_rows(updates.select("file_path").distinct())


def test_comparison_is_replaced_atomically(spark, tmp_path):
    def make_results(*keys):
        return spark.createDataFrame(
            [(*key.split(), *[None] * 12) for key in keys], schemas.ENRICHMENT
        )

    def get_stored_keys():
        return [" ".join(row[:2]) for row in collect_sorted_rows(table.rows())]

    table = ResultTable(spark, str(tmp_path))
    initial_keys = ["a old", "b old", "b older", "c old"]
    table.replace(make_results(*initial_keys), make_results(*initial_keys))
    with pytest.raises(Stopped), crash_before_commit():
        table.replace(make_results("b any"), make_results("b lost"))
    assert get_stored_keys() == initial_keys
    table.replace(make_results("b any", "c any"), make_results("b new"))
    assert get_stored_keys() == ["a old", "b new"]


def test_comparison_is_stale_if_either_file_was_updated(odd):
    stale = get_stale_comparisons(odd["comparisons"], odd["region_updates"])
    assert [row[0] for row in collect_sorted_rows(stale)] == ["half empty"] * 2 + [
        "two/é 50%"
    ] * 2
