"""End-to-end motif enrichment jobs for the configured comparisons."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from strandwise.operators import robustness, sequences, shuffling
from strandwise.operators.counting import (
    build_contingency_tables,
    count_regions_from_hits,
)
from strandwise.operators.distribution import prepare_lookup, get_task_count
from strandwise.operators.enrichment import (
    classify_motifs,
    build_enrichment_table,
    run_fisher_tests,
)
from strandwise.operators.regions import Design
from strandwise.operators.scan import scan_genome
from strandwise.operators.targets import find_motif_targets
from strandwise.plans.inputs import DataFolder
from strandwise.schemas import COMPARISONS, GROUP_KEY, MOTIF, REGION_SET_KEY
from strandwise.session import run_concurrently
from strandwise.settings import BOTH_STRANDS, FALSE_DISCOVERY_RATE, ScanSettings
from strandwise.sources import tsv
from strandwise.sources.fasta import REGION_NAME, write_fasta
from strandwise.sources.workspace import (
    materialize,
    output_folder,
    scratch_scope,
    scratch_table,
    write_table,
)
from strandwise.stores.batches import BatchStore
from strandwise.stores.regions import apply_updates
from strandwise.stores.results import ResultTable, get_stale_comparisons


def compute_enrichment(
    design: Design, merged_sets: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compute ranked enrichment results for each comparison from merged regions and genome-wide hits."""
    return compute_enrichment_from_counts(
        design, count_regions_from_hits(merged_sets, hits, REGION_SET_KEY)
    )


def compute_enrichment_from_counts(design: Design, counts: DataFrame) -> DataFrame:
    """Compute ranked enrichment results for each comparison from region counts per motif and region set."""
    return build_enrichment_table(
        build_contingency_tables(design.per_group(counts).repartition("comparison"))
    )


def export_enrichment(
    enrichment: DataFrame, comparisons: DataFrame, path: str
) -> DataFrame:
    """Write one result file per comparison and return the rows."""
    enrichment = materialize(enrichment)
    tsv.write_enrichment(enrichment, comparisons, path)
    return enrichment


def enrichment_from_genome(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = BOTH_STRANDS,
) -> DataFrame:
    """Run the full pipeline on typed tables: scan once, then extend, merge, count, test and rank all comparisons."""
    data, output = DataFolder(spark, data_dir), output_folder(
        spark, output, "enrichment"
    )

    def scan_and_write_hits() -> DataFrame:
        return write_table(
            scan_genome(data["genome"], data.catalog, settings), f"{output}/hits"
        )

    return _compare_and_export(spark, data, scan_and_write_hits, output)


def enrichment_from_stored_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the configured comparisons against existing hits, without scanning again."""
    data = DataFolder(spark, data_dir)
    return _compare_and_export(
        spark, data, lambda: data.hits, output_folder(spark, output, "enrichment")
    )


def _compare_and_export(
    spark: SparkSession,
    data: DataFolder,
    get_hits: Callable[[], DataFrame],
    output: str,
) -> DataFrame:
    merged_sets, hits = run_concurrently(spark, lambda: data.merged_sets, get_hits)
    enrichment, _ = run_concurrently(
        spark,
        lambda: export_enrichment(
            compute_enrichment(data.design, merged_sets, hits),
            data["comparisons"],
            f"{output}/results",
        ),
        lambda: data.design.rejected(data["regions"]).write.parquet(
            f"{output}/rejected_regions"
        ),
    )
    return enrichment


def enriched_motif_targets(
    spark: SparkSession, data_dir: str, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return candidate targets: the original condition sites that contain each enriched motif."""
    data = DataFolder(spark, data_dir)
    merged_sets, hits = run_concurrently(
        spark, lambda: data.merged_sets, lambda: data.hits
    )
    enriched_motifs = classify_motifs(
        compute_enrichment(data.design, merged_sets, hits), fdr
    ).filter("verdict = 'enriched'")
    return find_motif_targets(data.design, data["regions"], hits, enriched_motifs)


def refresh_stale_comparisons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute only the comparisons whose region files were updated, using the stored hits.

    The stale comparisons are first recorded under ``stale``. If the ``results`` store is new, it is
    initialized with results for the original regions before the stale results are replaced.
    """
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "refresh")
    design = data.design
    hits = data.hits
    updates = data["region_updates"]
    results = ResultTable(spark, f"{output}/results")
    stale_store = BatchStore(spark, f"{output}/stale")
    stale_store.commit(
        {"comparisons": get_stale_comparisons(design.comparisons, updates)},
        snapshot=True,
    )
    stale_design = replace(
        design, comparisons=stale_store.read("comparisons", COMPARISONS)
    )

    def initialize_results() -> None:
        if not results.batches.latest():
            results.replace(
                design.comparisons, compute_enrichment(design, data.merged_sets, hits)
            )

    def recompute_stale_results() -> DataFrame:
        return materialize(
            compute_enrichment(
                stale_design,
                stale_design.merged_sets(apply_updates(data["regions"], updates)),
                hits,
            )
        )

    _, refreshed_results = run_concurrently(
        spark, initialize_results, recompute_stale_results
    )
    results.replace(stale_design.comparisons, refreshed_results)
    refresh_flags = prepare_lookup(
        stale_design.comparisons.selectExpr(
            "comparison", "true AS refreshed"
        ).distinct()
    )
    return (
        results.rows()
        .join(refresh_flags, "comparison", "left")
        .fillna({"refreshed": False})
    )


def upstream_sweep(
    spark: SparkSession, data_dir: str, distances: Sequence[int] = (50, 100, 200, 500)
) -> DataFrame:
    """Run each comparison at several upstream distances to measure how enrichment varies with distance."""
    data = DataFolder(spark, data_dir)
    distance_col = explode(lit(sorted(set(distances))).cast("array<bigint>"))
    design = Design.of(
        data["comparisons"].withColumn("upstream", distance_col), data["genome"]
    )
    counts = design.per_group(
        _count_per_region_set(spark, data, design), ["upstream", *GROUP_KEY]
    )
    tables = build_contingency_tables(
        counts.repartition("upstream", "comparison"), ["upstream", "comparison", *MOTIF]
    )
    return run_fisher_tests(tables, ["upstream", "comparison"]).drop("neg_log10_p")


def all_pairs_enrichment(
    spark: SparkSession, data_dir: str, upstream: int = 200, dnstream: int = 0
) -> DataFrame:
    """Test enrichment for every pair of region files, without requiring configured comparisons."""
    data = DataFolder(spark, data_dir)
    files = (
        data["regions"]
        .selectExpr("file_path", f"{upstream}L AS upstream", f"{dnstream}L AS dnstream")
        .distinct()
    )
    design = Design.of(files, data["genome"])
    return robustness.run_file_pair_tests(
        design.per_group(_count_per_region_set(spark, data, design), ["file_path"])
    )


def _count_per_region_set(
    spark: SparkSession, data: DataFolder, design: Design
) -> DataFrame:
    merged_sets, hits = run_concurrently(
        spark, lambda: design.merged_sets(data["regions"]), lambda: data.hits
    )
    return count_regions_from_hits(merged_sets, hits, REGION_SET_KEY)


def gc_adjusted_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each motif stratified by GC content, so that base composition is not mistaken for enrichment."""
    data = DataFolder(spark, data_dir)
    stratum_key = [*REGION_SET_KEY, "gc_stratum"]
    stratified_regions, hits = run_concurrently(
        spark,
        lambda: materialize(sequences.add_gc_stratum(data.merged_sets, data["genome"])),
        lambda: data.hits,
    )
    motif_counts = count_regions_from_hits(
        stratified_regions, hits, stratum_key, ["motif_id"]
    )
    region_totals = stratified_regions.groupBy(*stratum_key).agg(
        expr("count(*) AS group_regions")
    )
    return robustness.run_stratified_tests(
        data.design.per_group(motif_counts), data.design.per_group(region_totals)
    )


def enrichment_against_shuffles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = 0,
    settings: ScanSettings = BOTH_STRANDS,
) -> DataFrame:
    """Test each condition's sequences against dinucleotide-preserving shuffles instead of a control file.

    The shuffled sequences are written as FASTA under ``shuffled``, named ``chrom:start-end(strand)``.
    Temporary scan files are removed once the ``enrichment`` table is written.
    """
    data = DataFolder(spark, data_dir)
    output = output_folder(spark, output, "shuffles")

    def build_sequence_pairs() -> DataFrame:
        design = Design.of(
            data["comparisons"].filter("grp = 'condition'"), data["genome"]
        )
        region_seqs = design.per_group(
            sequences.region_sequences(
                design.merged_sets(data["regions"]), data["genome"]
            )
        )
        return scratch_table(
            shuffling.add_shuffled_sequences(
                region_seqs.repartition(get_task_count(spark)), seed
            )
        )

    with scratch_scope(spark):
        sequence_pairs, background = run_concurrently(
            spark, build_sequence_pairs, lambda: data.background
        )
        name_expr = f"{REGION_NAME} AS name"
        write_fasta(
            sequence_pairs.selectExpr("comparison", name_expr, "shuffled_seq AS seq"),
            f"{output}/shuffled",
            "comparison",
        )
        enrichment = shuffling.compare_with_shuffles(
            sequence_pairs, data.catalog, background, settings
        )
        return write_table(enrichment, f"{output}/enrichment")


def word_enrichment(spark: SparkSession, data_dir: str, length: int = 6) -> DataFrame:
    """Test every k-mer between condition and control to find signals that no database motif describes."""
    data = DataFolder(spark, data_dir)
    word_counts = sequences.count_words(
        sequences.split_into_sections(data.merged_sets, data["genome"], length),
        REGION_SET_KEY,
        length,
    )
    region_totals = data.merged_sets.groupBy(*REGION_SET_KEY).agg(
        expr("count(*) AS group_regions")
    )
    counts = data.design.per_group(
        word_counts.join(region_totals, list(REGION_SET_KEY))
    ).repartition(get_task_count(spark), "comparison")
    tables = build_contingency_tables(counts, ["comparison", "word"], unit="word")
    return run_fisher_tests(tables, cells=tables.columns[2:]).drop("neg_log10_p")
