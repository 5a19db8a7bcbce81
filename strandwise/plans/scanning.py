"""Jobs that compute genome statistics, score motifs and scan a genome for hits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strandwise import schemas
from strandwise.operators import genome, motifs, repeats, sampling, scan
from strandwise.operators.distribution import prepare_lookup
from strandwise.plans.inputs import DataFolder
from strandwise.session import run_concurrently
from strandwise.settings import BOTH_STRANDS, FORWARD, PVALUE_THRESHOLD, ScanSettings
from strandwise.sources import bed
from strandwise.sources.workspace import output_folder, scratch_scope, write_table
from strandwise.stores.scans import ScanStore

# Default motif IDs for scan_selected_motifs, in sanitized form.
SELECTED_MOTIFS = ("KV0002.2", "KV0003.3_b", "KV_mirror", "KV_wide", "KV_absent")


def export_hits(hits: DataFrame, output: str) -> DataFrame:
    """Write and return the ``hits`` table, and also export it as ``hits.bed``, sorted by position."""
    stored_hits = write_table(hits, f"{output}/hits")
    bed.write_hits(stored_hits, f"{output}/hits.bed")
    return stored_hits


def chrom_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each chromosome, used to clamp extended regions."""
    return genome.chrom_sizes(DataFolder(spark, data_dir)["genome"])


def background_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the background base frequencies used to score motifs."""
    return genome.build_background_model(DataFolder(spark, data_dir)["genome"])


def markov_background(
    spark: SparkSession, data_dir: str, max_length: int = 6
) -> DataFrame:
    """Compute the higher-order Markov background: strand-averaged k-mer frequencies for k up to ``max_length``."""
    return genome.build_markov_background(
        DataFolder(spark, data_dir)["genome"], max_length
    )


def mask_simple_repeats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: repeats.RepeatSettings = repeats.RepeatSettings(),
) -> DataFrame:
    """Return the intervals of homopolymers and short tandem repeats, and write them to ``repeats.bed``.

    The N-masked genome is written to ``genome.parquet``, which can be scanned like any other genome.
    """
    chunks, output = DataFolder(spark, data_dir)["genome"], output_folder(
        spark, output, "masked"
    )
    with scratch_scope(spark):
        masks = write_table(repeats.find_repeats(chunks, settings), f"{output}/repeats")
        run_concurrently(
            spark,
            lambda: bed.write_sorted(masks, f"{output}/repeats.bed"),
            lambda: repeats.mask_genome(chunks, masks).write.parquet(
                f"{output}/genome.parquet"
            ),
        )
    return masks


def motif_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the motifs from all databases, deduplicated by sanitized ID, with ID collisions flagged."""
    return DataFolder(spark, data_dir).catalog.drop("motif_no", "probs")


def score_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-odds and integer score for each motif, position and base."""
    data = DataFolder(spark, data_dir)
    return motifs.explode_score_matrices(
        motifs.add_score_matrices(data.catalog, data.background)
    )


def score_pvalues(
    spark: SparkSession, data_dir: str, pvalue_threshold: float = PVALUE_THRESHOLD
) -> DataFrame:
    """Compute the exact p-value of each possible total score per motif, and flag the scores that count as hits."""
    data = DataFolder(spark, data_dir)
    return motifs.compute_score_pvalues(
        motifs.add_score_matrices(data.catalog, data.background),
        data.background,
        pvalue_threshold,
    )


def scan_genome(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = FORWARD,
) -> DataFrame:
    """Find all motif occurrences and write them to the ``hits`` table and a sorted ``hits.bed``."""
    data = DataFolder(spark, data_dir)
    return export_hits(
        scan.scan_genome(data["genome"], data.catalog, settings),
        output_folder(spark, output, "scan"),
    )


def scan_both_strands(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pvalue_threshold: float = PVALUE_THRESHOLD,
) -> DataFrame:
    """Run :func:`scan_genome` with reverse-complement matching enabled."""
    return scan_genome(
        spark, data_dir, output, ScanSettings(pvalue_threshold, both_strands=True)
    )


def scan_selected_motifs(
    spark: SparkSession,
    data_dir: str,
    motif_ids: Sequence[str] = SELECTED_MOTIFS,
    settings: ScanSettings = BOTH_STRANDS,
) -> DataFrame:
    """Return the raw matches for ``motif_ids``, with their scores and p-values."""
    data = DataFolder(spark, data_dir)
    return scan.find_matches(
        data["genome"], motifs.select_motifs(data.catalog, motif_ids), settings
    )


def hit_false_discovery_rates(
    spark: SparkSession, data_dir: str, settings: ScanSettings = FORWARD
) -> DataFrame:
    """Compute a q-value for each motif and hit score, to help choose per-motif thresholds."""
    data = DataFolder(spark, data_dir)
    return scan.compute_false_discovery_rates(data["genome"], data.catalog, settings)


def scan_into_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ScanSettings = FORWARD,
) -> DataFrame:
    """Start or resume a scan into the store at ``output``, and return a per-motif summary of the store."""
    data = DataFolder(spark, data_dir)
    store = ScanStore(
        spark, output_folder(spark, output, "scan-store"), data["genome"], settings
    )
    store.scan(data.catalog)
    return store.summary()


def add_motif_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    new_database: str | None = None,
) -> DataFrame:
    """Update the store with the other databases, then incrementally scan the motifs that ``new_database`` adds.

    ``new_database`` defaults to the last database by name. Hits for the added motifs are flagged ``newly_added``.
    """
    data = DataFolder(spark, data_dir)
    if new_database is None:
        [(new_database,)] = data["motifs"].select(F.max("db_path")).collect()
    entries = data["motifs"].withColumn("is_new", col("db_path") == new_database)

    store = ScanStore(spark, output_folder(spark, output, "scan-store"), data["genome"])
    store.scan(motifs.build_motif_catalog(entries.filter("NOT is_new")))
    store.add(motifs.build_motif_catalog(entries.filter("is_new")))

    new_motif_flags = (
        motifs.clean_names(entries)
        .groupBy("motif_id")
        .agg(expr("every(is_new) AS newly_added"))
    )
    return (
        store.hits()
        .join(prepare_lookup(new_motif_flags), "motif_id")
        .selectExpr(*schemas.HITS.names, "newly_added")
    )


def sample_control_sites(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int = 6000,
    seed: int = 0,
) -> DataFrame:
    """Sample random single-base sites as a control group, and write them to ``control_sites.bed``."""
    sites = sampling.sample_sites(
        DataFolder(spark, data_dir)["genome"], sample_size, seed
    )
    bed_regions = sites.selectExpr(
        "*", "chrom || ':' || region_start AS region_id", "0 AS region_score"
    )
    bed.write_regions(
        bed_regions, f"{output_folder(spark, output, 'controls')}/control_sites.bed"
    )
    return sites
