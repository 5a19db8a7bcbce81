"""Jobs that consolidate, maintain, validate and analyze the stored hits from previous scans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from strandwise.operators import hits, neighbours
from strandwise.operators.distribution import repartition_by_range
from strandwise.plans.inputs import DataFolder
from strandwise.sources import bed, tsv
from strandwise.sources.files import FileSystem, get_partition_folders
from strandwise.sources.tables import create_small_table
from strandwise.sources.workspace import (
    materialize,
    output_folder,
    scratch_folder,
    scratch_scope,
    write_table,
)
from strandwise.stores.rescans import LatestHits

# UTC date of written_at, independent of the session time zone.
_BATCH_DAY_EXPR = "string(date_from_unix_date(int(floor(unix_seconds(written_at) / 86400)))) AS batch_day"


def gather(scan_hits: DataFrame, output: str) -> DataFrame:
    """Write hits as one position-sorted ``hits.bed``, and return them with their line numbers."""
    numbered_hits = hits.sort_and_number_hits(scan_hits)
    bed.write_presorted(numbered_hits.drop("line_no"), f"{output}/hits.bed")
    return numbered_hits


def gather_hit_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: Sequence[str] = (),
) -> DataFrame:
    """Merge the outputs of separate scans, from ``stored_hits`` or from BED6+2 ``files``, into one sorted file."""
    scan_hits = (
        bed.read_hits(spark, files)
        if files
        else DataFolder(spark, data_dir)["stored_hits"]
    )
    return gather(scan_hits, output_folder(spark, output, "gathered"))


def export_hit_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored hits as BED6+2, and return the rows read back from the file."""
    path = f"{output_folder(spark, output, 'hit-file')}/hits.bed"
    bed.write_hits(DataFolder(spark, data_dir)["stored_hits"], path)
    return bed.read_hits(spark, path)


def upsert_rescanned_hits(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Upsert scans into a hit table, keeping only the latest scan per motif and chromosome.

    The backlog is split into at most ``num_batches`` scan ID ranges, each committed separately.
    """
    scan_hits = DataFolder(spark, data_dir)["stored_hits"]
    table = LatestHits(spark, output_folder(spark, output, "latest-hits"))
    [(min_scan_id, max_scan_id)] = scan_hits.selectExpr(
        "coalesce(min(scan_id), 0)", "coalesce(max(scan_id), 0)"
    ).collect()
    ids_per_batch = (max_scan_id - min_scan_id) // num_batches + 1
    for start_id in range(min_scan_id, max_scan_id + 1, ids_per_batch):
        table.load(
            scan_hits.filter(
                f"scan_id BETWEEN {start_id} AND {start_id + ids_per_batch - 1}"
            )
        )
    return table.rows()


def compact_hit_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact a hit store's daily batches into one, and reconcile row counts per source batch and motif.

    Days (UTC) of ``stored_hits`` missing from the store are loaded first, each as run ``load-<day>``. Nothing
    is deleted: ``superseded.tsv`` lists each superseded folder with the run that wrote it, and only that run
    may delete it. The result covers the inputs of the latest compaction. If those include the output of an
    earlier compaction, it is broken down by day.
    """
    output = output_folder(spark, output, "compaction")
    table = LatestHits(spark, f"{output}/store")
    with scratch_scope(spark):
        _load_by_day(table, DataFolder(spark, data_dir)["stored_hits"])
        table.compact("compaction")

    superseded_commits = table.batches.superseded()
    active_commits = table.batches.commits()
    manifest = tsv.format_lines(
        ["folder", "removable_by"],
        [
            (table.batches.folder(commit), commit.note["run"])
            for commit in superseded_commits
        ],
    )
    FileSystem(spark, output).publish_text(
        f"{output}/superseded.tsv", manifest, f"{output}/earlier"
    )

    batch_owners = create_small_table(
        spark,
        [(str(commit.version), commit.note["run"]) for commit in superseded_commits],
        ["version", "removable_by"],
    )
    retained_stats = table.stored_rows(
        [commit for commit in active_commits if commit.folds]
    ).groupBy(expr(_BATCH_DAY_EXPR), "motif_id")
    retained_stats = retained_stats.agg(
        count("*").alias("kept_rows"), avg("motif_logpval").alias("mean_logpval")
    )
    return (
        table.mark_current(table.stored_rows(table.last_folded()))
        .groupBy(expr(_BATCH_DAY_EXPR), "motif_id", col("version").cast("string"))
        .agg(
            count("*").alias("stored_rows"),
            expr("count_if(NOT is_current) AS replaced_rows"),
        )
        .join(batch_owners, "version")
        .join(retained_stats, ["batch_day", "motif_id"], "left")
        .fillna({"kept_rows": 0})
        .selectExpr(
            "batch_day",
            "motif_id",
            "removable_by",
            "stored_rows",
            "replaced_rows",
            "kept_rows",
            "stored_rows - replaced_rows - kept_rows AS repeated_rows",
            "mean_logpval",
        )
    )


def _load_by_day(table: LatestHits, scan_hits: DataFrame) -> None:
    spark = scan_hits.sparkSession
    dated_hits = scan_hits.selectExpr("*", _BATCH_DAY_EXPR)
    # Each task sorts all its rows before writing them to the daily partition folders.
    repartitioned_hits = repartition_by_range(
        dated_hits, ["batch_day", "scan_id", "motif_start"]
    )
    repartitioned_hits.write.partitionBy("batch_day").parquet(
        staging_dir := scratch_folder(spark, "days")
    )
    staged_hits = spark.read.schema(dated_hits.schema).parquet(staging_dir)
    committed_runs = {
        commit.note["run"]
        for commit in table.batches.superseded() + table.batches.commits()
    }
    for day in sorted(
        get_partition_folders(FileSystem(spark, staging_dir), staging_dir)
    ):
        if f"load-{day}" not in committed_runs:
            table.append(staged_hits.filter(col("batch_day") == day), f"load-{day}")


def verify_stored_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate hits against the genome to find stale scans, quarantining invalid hits in ``unconfirmed_hits``."""
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "verified")
    invalid_hits = hits.find_invalid_hits(data["stored_hits"], data["genome"])
    return hits.summarize_scan_health(
        data["stored_hits"], write_table(invalid_hits, f"{output}/unconfirmed_hits")
    )


def hit_coverage_track(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """How many hits cover each position, also written as ``coverage.bedgraph`` for a genome browser."""
    coverage = materialize(
        hits.compute_coverage_track(DataFolder(spark, data_dir)["stored_hits"])
    )
    bed.write_sorted(
        coverage, f"{output_folder(spark, output, 'coverage')}/coverage.bedgraph"
    )
    return coverage


def hit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of hits for each motif, which indicate repeats or clustered binding sites."""
    return hits.find_hit_clusters(DataFolder(spark, data_dir)["stored_hits"])


def site_count_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each motif's base counts and information content from its matched sequences."""
    return hits.build_site_count_matrices(DataFolder(spark, data_dir)["stored_hits"])


def approx_hit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ``motif_logpval`` quantiles for each motif, for setting per-motif thresholds."""
    return hits.approx_logpval_quantiles(DataFolder(spark, data_dir)["stored_hits"])


def frequent_match_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matched sequences, typically repeats, that account for a large fraction of all hits."""
    return hits.find_frequent_words(
        DataFolder(spark, data_dir)["stored_hits"]
    ).withColumnRenamed("row_count", "approx_rows")


def nearest_hit_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distances from each file's sites to the nearest hit of each motif, with no distance cutoff."""
    data = DataFolder(spark, data_dir)
    return neighbours.compute_nearest_hit_distances(
        data["regions"], data["stored_hits"]
    )


def motif_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each motif pair's preferred spacing, an indicator of transcription factor co-binding."""
    return neighbours.compute_motif_spacing(DataFolder(spark, data_dir)["stored_hits"])


def redundant_motif_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find motif pairs whose hits overlap, making their results redundant."""
    return neighbours.find_redundant_pairs(DataFolder(spark, data_dir)["stored_hits"])


def motif_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redundant motifs into families so that results can be reviewed per family."""
    stored_hits = DataFolder(spark, data_dir)["stored_hits"]
    return neighbours.find_motif_families(
        stored_hits, neighbours.find_redundant_pairs(stored_hits)
    )
