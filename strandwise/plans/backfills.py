"""Streaming jobs backfilled from the historical tables in a data folder.

Each job replays one table through its stream in batches, stopping and restarting the query in between, and
returns the stored result. The same stream can then resume with live files from ``<output>/inbox``.
"""

from pyspark.sql import DataFrame, SparkSession

from strandwise.operators.distribution import repartition_if_small
from strandwise.plans.inputs import DataFolder
from strandwise.sources.workspace import output_folder
from strandwise.streaming.chunks import ChunkScanner
from strandwise.streaming.deliveries import backfill
from strandwise.streaming.hits import HitCollector, LiveContingency
from strandwise.streaming.regions import RegionAnnotator, RegionEdits, RegionMerger


def stream_hit_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest hit files into one store, deduplicating hits across retries, rescans and late-arriving files."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "hit-stream")
    collector = HitCollector(spark, f"{output}/store")
    backfill(data["stored_hits"], output, collector.writer)
    collector.compact()
    return collector.rows().drop("written_at")


def stream_scan_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan chunks as they arrive, including the windows that span chunks from different batches."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "chunk-stream")
    scanner = ChunkScanner(spark, f"{output}/store", data.catalog, data.background)
    backfill(repartition_if_small(data["genome"]), output, scanner.writer)
    return scanner.rows()


def stream_annotate_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Annotate incoming regions with stored hits, for every comparison that uses their file."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "annotation-stream")
    annotator = RegionAnnotator(spark, f"{output}/store", data.design, data.hits)
    backfill(data["regions"], output, annotator.writer)
    return annotator.rows()


def stream_contingency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each comparison's contingency tables as hits arrive from running scans."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "count-stream")
    contingency = LiveContingency(
        spark, f"{output}/store", data.design, data.merged_sets
    )
    backfill(data["stored_hits"], output, contingency.writer)
    return contingency.rows()


def stream_merge_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each group's merged regions as sites arrive."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "merge-stream")
    merger = RegionMerger(spark, f"{output}/store", data.design)
    backfill(data["regions"], output, merger.writer)
    return merger.rows()


def stream_region_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the region change feed and keep the latest state of each updated region."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "edit-stream")
    update_stream = RegionEdits(spark, f"{output}/store")
    backfill(data["region_updates"], output, update_stream.writer)
    update_stream.compact()
    return update_stream.rows()
