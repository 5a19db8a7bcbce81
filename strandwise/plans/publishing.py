"""Publish a study's text outputs to stable paths, with a manifest for downstream scripts.

Each path is a directory whose part files form one valid file when concatenated in name order. The manifest is
removed before any output changes and is written last, so it never references a partially written output.
Replaced outputs are archived under ``earlier``.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit

from strandwise.plans.study import Export, run_study
from strandwise.plans.study_inputs import StudyTables
from strandwise.session import execute
from strandwise.settings import FALSE_DISCOVERY_RATE, FORWARD, ScanSettings
from strandwise.sources import bed, meme, region_hits, tsv
from strandwise.sources.digests import value_digest
from strandwise.sources.files import FileSystem, create_folder
from strandwise.sources.lines import read_numbered_lines
from strandwise.sources.ranges import split_file_ranges, build_path_table
from strandwise.sources.storage import concat_files
from strandwise.sources.tables import create_small_table
from strandwise.sources.workspace import materialize, output_folder


def publish_study_outputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = FORWARD,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Run the study in ``<output>/study``, publish its outputs under ``output``, and return the manifest."""
    output = output_folder(spark, output, "published")
    return publish(
        spark,
        run_study(
            StudyTables(spark, data_dir), f"{output}/study", settings, fdr
        ).exports,
        output,
    )


def publish(spark: SparkSession, exports: Sequence[Export], root: str) -> DataFrame:
    """Copy the exports that are missing, damaged or out of date under ``root``, and write ``manifest.tsv`` there."""
    if any(".." in export.output_path.split("/") for export in exports):
        raise ValueError("a comparison's name must not lead out of its folder")
    fs = FileSystem(spark, root)
    manifest_path = f"{root}/manifest.tsv"
    archive_dir = f"{root}/earlier"

    def get_marker_name(export: Export, file_count: int, byte_count: int) -> str:
        """Return the empty marker file's name, a digest of the source path, file count and size at copy time."""
        return f"_receipt-{value_digest([export.folder, file_count, byte_count])}"

    def is_current(export: Export) -> bool:
        file_count, byte_count = fs.usage(target_dir := f"{root}/{export.output_path}")
        return fs.exists(
            f"{target_dir}/{get_marker_name(export, file_count - 1, byte_count)}"
        )

    if stale_exports := [export for export in exports if not is_current(export)]:
        staging_uri = create_folder(
            spark, staging_root := f"{root}/drafts/{uuid.uuid4().hex}"
        )
        execute(
            build_file_copy_plan(
                spark,
                [
                    (f"{staging_uri}/{index}", export.folder)
                    for index, export in enumerate(stale_exports)
                ],
            )
        )
        fs.withdraw(manifest_path, archive_dir)
        for index, export in enumerate(stale_exports):
            staging_dir, target_dir = (
                f"{staging_root}/{index}",
                f"{root}/{export.output_path}",
            )
            fs.write_text(
                f"{staging_dir}/{get_marker_name(export, *fs.usage(staging_dir))}", ""
            )
            fs.withdraw(target_dir, archive_dir)
            fs.publish(staging_dir, target_dir)

    manifest_df = materialize(_count_records(spark, exports, root))
    fs.publish_text(
        manifest_path,
        tsv.format_lines(manifest_df.columns, sorted(manifest_df.collect())),
        archive_dir,
    )
    return manifest_df


def build_file_copy_plan(
    spark: SparkSession, target_source_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a plan in which executors copy each source's part and index files to its target, byte for byte."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                concat_files(
                    [file["uri"]], f"{file['target']}/{file['uri'].rpartition('/')[2]}"
                )
            yield batch

    files_df = materialize(
        split_file_ranges(
            build_path_table(spark, target_source_pairs, ["target"]),
            split=False,
            hidden=".",
        )
    )
    return files_df.mapInArrow(copy_files, files_df.schema)


def _count_records(
    spark: SparkSession, exports: Sequence[Export], root: str
) -> DataFrame:
    """Build the manifest by reading back the published files and counting their records."""

    def get_named_paths(suffix: str) -> list[tuple[str, str]]:
        return [
            (export.output_path, f"{root}/{export.output_path}")
            for export in exports
            if export.output_path.endswith(suffix)
        ]

    def get_file_ranges(suffix: str) -> DataFrame:
        return split_file_ranges(
            build_path_table(spark, get_named_paths(suffix), ["file_path"])
        )

    result_lines = read_numbered_lines(get_file_ranges(".tsv")).filter("line_no > 1")
    dfs_by_name = {
        name: meme.parse_motifs(meme.read_meme_files(spark, path))
        for name, path in get_named_paths(".meme")
    }
    dfs_by_name |= {
        name: bed.read_hits(spark, path) for name, path in get_named_paths(".bed")
    }
    record_dfs = [
        region_hits.read_tagged_ranges(
            get_file_ranges(".tsv.gz"), ["file_path"], ["motif_id"]
        ),
        result_lines.selectExpr("file_path", r"substring_index(line_text, '\t', 1)"),
        *[df.select(lit(name), "motif_id") for name, df in dfs_by_name.items()],
    ]
    counts = (
        reduce(DataFrame.union, record_dfs)
        .groupBy(col("file_path").alias("output_path"), "motif_id")
        .count()
    )
    return (
        create_small_table(spark, exports, Export._fields[:3])
        .join(counts, "output_path", "left")
        .groupBy(*Export._fields[:3])
        .agg(
            expr("coalesce(sum(count), 0) AS record_count"),
            expr("coalesce(sum(if(motif_id IS NULL, count, 0)), 0) AS no_hit_records"),
            count_distinct("motif_id").alias("motif_count"),
        )
    )
