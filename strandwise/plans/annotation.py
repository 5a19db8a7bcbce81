"""Jobs that prepare each comparison's regions and annotate them with hits or sequences."""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from strandwise import schemas
from strandwise.functions.batches import split_on_key_change
from strandwise.functions.dna import orient_with_composition
from strandwise.operators import genes, hits, regions, sampling, sequences
from strandwise.operators.delivery import HitSource, HitTable
from strandwise.operators.distribution import (
    broadcast_if_small,
    prepare_lookup,
    sort_with_salt,
)
from strandwise.operators.regions import Design
from strandwise.operators.sweep import Sweep, SweptRange
from strandwise.plans.ingest import index_fasta
from strandwise.plans.inputs import DataFolder
from strandwise.plans.study_inputs import StudyFiles
from strandwise.schemas import GROUP_KEY, REGION_KEY, REGION_SET_KEY
from strandwise.session import execute, run_concurrently
from strandwise.sources import bed
from strandwise.sources.fasta import REGION_NAME, write_fasta
from strandwise.sources.fasta_index import FastaIndex
from strandwise.sources.files import Paths
from strandwise.sources.hit_lines import format_hit_lines, with_motif_columns
from strandwise.sources.region_hits import (
    REGION_TEXT_SQL,
    GroupFileWriter,
    read_region_hits,
)
from strandwise.sources.workspace import (
    materialize,
    output_folder,
    scratch_scope,
    write_table,
)
from strandwise.stores.hit_index import hit_file_source
from strandwise.stores.regions import RegionTable

# Typical line size in bytes, used to estimate cost. A region with a long id counts as several lines.
BYTES_PER_LINE = 100


def join_and_export_region_hits(
    region_sets: DataFrame,
    groups: DataFrame,
    hit_source: HitSource,
    writer: GroupFileWriter,
    counted: bool = False,
) -> DataFrame:
    """Build a plan that joins materialized region sets to hit lines and writes each group's output in the same tasks.

    ``groups`` comes from :meth:`~strandwise.operators.regions.Design.groups_of_sets`. Each region and hit is
    formatted once, before the join, and output is compressed once for all groups that share a region set.
    If ``counted`` is true, the plan also returns each line's ``region_set``, region and motif for counting.
    """
    formatted_regions = region_sets.selectExpr(
        *REGION_SET_KEY, *REGION_KEY, f"{REGION_TEXT_SQL} AS region_text"
    )
    cost_expr = f"greatest(1, octet_length(region_text) / {BYTES_PER_LINE})"
    sweep = Sweep.plan(formatted_regions, hit_source, cost_expr, track="region_set")
    sweep = replace(sweep, pieces=sweep.pieces.join(groups, list(REGION_SET_KEY)))
    columns = [*REGION_SET_KEY, *REGION_KEY, "hit_text"]

    def write_range(swept_range: SweptRange) -> Iterator[pa.RecordBatch]:
        hit_texts = swept_range.hits["hit_text"].combine_chunks()
        for region_set in split_on_key_change(swept_range.regions, REGION_SET_KEY):
            region_texts = region_set["region_text"].combine_chunks()
            text_pairs = (
                (region_texts.take(region_idx), hit_texts.take(hit_idx))
                for region_idx, hit_idx in swept_range.pairs(region_set)
            )
            writer.write_part(
                json.loads(region_set["groups"][0].as_py()),
                swept_range.number,
                text_pairs,
            )
            for pairs in swept_range.pairs(region_set) if counted else ():
                yield from swept_range.rows(region_set, pairs, columns)

    return with_motif_columns(sweep.run(write_range, sweep.schema_of(columns)))


def annotate(
    regions_df: DataFrame,
    load_design: Callable[[], Design],
    load_hits: Callable[[], HitSource],
    output: str,
    merge: bool,
) -> DataFrame:
    """Write ``region_hits`` and ``rejected_regions`` for ``regions_df``, and return the region hits.

    The regions and hit lines are prepared concurrently. The output files are lossless and splittable, so the
    result is read back from them to avoid recomputing the join.
    """
    spark = regions_df.sparkSession
    writer = GroupFileWriter(spark, f"{output}/region_hits")

    def prepare_regions() -> list:
        design = load_design()
        return [design] + run_concurrently(
            spark,
            lambda: (
                design.merged_sets(regions_df, with_members=True)
                if merge
                else materialize(design.extended_sets(regions_df))
            ),
            design.groups_of_sets,
        )

    with scratch_scope(spark):
        (design, region_sets, groups), hit_source = run_concurrently(
            spark, prepare_regions, load_hits
        )
        run_concurrently(
            spark,
            lambda: execute(
                join_and_export_region_hits(region_sets, groups, hit_source, writer)
            ),
            partial(writer.write_headers, design.comparisons),
            lambda: design.rejected(regions_df, for_merging=merge).write.parquet(
                f"{output}/rejected_regions"
            ),
        )
    return read_region_hits(spark, f"{output}/region_hits", grouped=True)


def annotate_files(
    inputs: StudyFiles,
    hit_files: Paths,
    output: str,
    merge: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Run :func:`annotate` on a study's BED files using existing hit files, without a motif scan.

    The FASTA is only used for chromosome sizes.
    """
    with scratch_scope(inputs.spark):
        return annotate(
            materialize(bed.parse_regions(inputs.bed_lines(sorted(inputs.bed_paths)))),
            lambda: Design(inputs.comparisons, prepare_lookup(inputs.chrom_sizes())),
            partial(
                hit_file_source, inputs.spark, hit_files, index or f"{output}/hit_index"
            ),
            output,
            merge,
        )


def validate_comparisons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each group's rejected regions by reason before a run, and write them to ``rejected_regions``."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "validation")
    data.design.rejected(data["regions"]).write.parquet(f"{output}/rejected_regions")
    return regions.summarize_rejected_regions(data.design, data["regions"])


def expand_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's unmodified regions with the group's label and extension distances."""
    data = DataFolder(spark, data_dir)
    group_regions = regions.expand_comparisons(data["regions"], data["comparisons"])
    return group_regions.selectExpr(*schemas.COMPARISONS.names, *schemas.BED6.names)


def extend_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each group's regions along their strand, clamped to the chromosome bounds."""
    data = DataFolder(spark, data_dir)
    return data.design.extended(data["regions"])


def merge_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group's extended regions per strand so that overlaps are not double-counted."""
    data = DataFolder(spark, data_dir)
    return data.design.per_group(
        data.design.merged_sets(data["regions"], with_members=True)
    )


def annotate_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored hits within each extended, unmerged region, and write them to ``region_hits``."""
    return _annotate_from_stored_hits(
        spark, data_dir, output_folder(spark, output, "unmerged"), merge=False
    )


def annotate_merged_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored hits within each merged region, which are the input to the statistical test."""
    return _annotate_from_stored_hits(
        spark, data_dir, output_folder(spark, output, "merged"), merge=True
    )


def _annotate_from_stored_hits(
    spark: SparkSession, data_dir: str, output: str, merge: bool
) -> DataFrame:
    data = DataFolder(spark, data_dir)

    def load_hits() -> HitSource:
        return HitTable.of(format_hit_lines(data.hits))

    return annotate(data["regions"], lambda: data.design, load_hits, output, merge)


def annotate_from_hit_file(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: Sequence[str] = (),
    merge: bool = False,
    index: str | None = None,
) -> DataFrame:
    """Like :func:`annotate_regions`, but read sorted BED6+2 ``files`` in place to avoid shuffling the hits.

    Without ``files``, the stored hits are first exported to ``hits.bed``. Later runs that pass that file and the
    same ``index`` folder read only the ranges that overlap their regions.
    """
    data, output = DataFolder(spark, data_dir), output_folder(
        spark, output, "from-hit-file"
    )

    def load_hits() -> HitSource:
        if not files:
            bed.write_hits(data["stored_hits"], f"{output}/hits.bed")
        return hit_file_source(
            spark, files or f"{output}/hits.bed", index or f"{output}/hit_index"
        )

    return annotate(data["regions"], lambda: data.design, load_hits, output, merge)


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each comparison's two groups, which the test assumes are disjoint."""
    data = DataFolder(spark, data_dir)
    return regions.compute_group_overlap(
        data.design.per_group(data.merged_sets), data["comparisons"]
    )


def region_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged region's strand-oriented DNA sequence and GC content."""
    data = DataFolder(spark, data_dir)
    return data.design.per_group(
        sequences.region_sequences(data.merged_sets, data["genome"])
    )


def fetch_region_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`region_sequences`, but parse raw BED lines and fetch sequences from indexed FASTA ``files``.

    The files are indexed with :func:`~strandwise.plans.ingest.index_fasta` instead of being loaded in full.
    The sequences are also written as FASTA under ``sequences``, partitioned by comparison and group.
    """
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "sequences")
    chrom_sizes = index_fasta(spark, data_dir, output, files).select(
        "chrom", "chrom_size"
    )
    with scratch_scope(spark):
        design = Design(data["comparisons"], broadcast_if_small(chrom_sizes))
        fetched_df = FastaIndex(spark, f"{output}/index").fetch(
            design.merged_sets(bed.parse_regions(data["bed_lines"]))
        )
        ascii_df = fetched_df.withColumn(
            "seq", regexp_replace("seq", r"\P{ASCII}", "N")
        )
        oriented_df = ascii_df.withColumn(
            "read", orient_with_composition("seq", "region_strand")
        )
        sequences_df = oriented_df.select(*REGION_SET_KEY, *REGION_KEY, "read.*")
        result_df = write_table(
            design.per_group(sequences_df), f"{output}/region_sequences"
        )
    write_fasta(
        result_df.selectExpr(*GROUP_KEY, f"{REGION_NAME} AS name", "seq"),
        f"{output}/sequences",
        *GROUP_KEY,
    )
    return result_df


def best_site_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each motif's best match in every merged region, with no threshold so that weak sites are included."""
    data = DataFolder(spark, data_dir)
    merged_sets, background = run_concurrently(
        spark, lambda: data.merged_sets, lambda: data.background
    )
    return data.design.per_group(
        sequences.find_best_sites(merged_sets, data["genome"], data.catalog, background)
    )


def region_motif_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse region-by-motif matrix of hit counts and best scores."""
    data = DataFolder(spark, data_dir)
    merged_sets, hits_df = run_concurrently(
        spark, lambda: data.merged_sets, lambda: data.hits
    )
    return data.design.per_group(hits.build_region_motif_matrix(merged_sets, hits_df))


def sample_matched_controls(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample control regions that match the condition's GC content, to reduce GC bias."""
    data = DataFolder(spark, data_dir)
    stratified = data.design.per_group(
        sequences.add_gc_stratum(data.merged_sets, data["genome"])
    )
    return sampling.sample_matched_controls(materialize(stratified), seed)


def assign_sites_to_genes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gene_file: str = genes.GENE_FILE,
    genic_distance: int = genes.GENIC_DISTANCE,
) -> DataFrame:
    """Assign each site to a gene and classify it as genic, intragenic, antisense or intergenic.

    The sites are also written as BED6 under ``classes/file_path=<file>/site_class=<class>``. Each partition
    directory can be used as the region file of a comparison group.
    """
    output = output_folder(spark, output, "site-classes")
    with scratch_scope(spark):
        assigned_df = genes.assign_sites(
            DataFolder(spark, data_dir)["regions"], gene_file, genic_distance
        )
        assigned_df = write_table(assigned_df, f"{output}/sites")
    partition_cols = ["file_path", "site_class"]
    sorted_df = sort_with_salt(
        assigned_df.selectExpr("*", "NULL AS region_score"),
        [*partition_cols, *REGION_KEY],
    )
    sorted_df.selectExpr(*partition_cols, bed.REGION_LINE_SQL).write.partitionBy(
        *partition_cols
    ).text(f"{output}/classes")
    return assigned_df


def apply_region_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the region table, initializing it from ``regions`` if it is new."""
    data = DataFolder(spark, data_dir)
    table = RegionTable(spark, output_folder(spark, output, "region-table"))
    if not table.batches.latest():
        table.load(data["regions"])
    table.merge(data["region_updates"])
    return table.rows()
