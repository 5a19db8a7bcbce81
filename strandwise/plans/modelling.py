"""Jobs that model motifs jointly or learn motifs from the regions."""

from pyspark.sql import DataFrame, SparkSession

from strandwise.models import (
    classifier,
    clusters,
    cooccurrence,
    discovery,
    motif_sets,
    permutation,
    refinement,
    score_regression,
    stepwise,
)
from strandwise.operators.motifs import explode_matrix_rows
from strandwise.operators.regions import Design
from strandwise.plans.inputs import DataFolder
from strandwise.session import run_concurrently
from strandwise.settings import FALSE_DISCOVERY_RATE
from strandwise.sources.meme import write_meme
from strandwise.sources.workspace import materialize, output_folder


def motif_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often motif pairs co-occur in regions, relative to the rate expected under independence."""
    return cooccurrence.compute_motif_cooccurrence(DataFolder(spark, data_dir).archive)


def enriched_motif_sets(
    spark: SparkSession,
    data_dir: str,
    min_regions: int = motif_sets.MIN_REGIONS,
    min_support_divisor: int = motif_sets.MIN_SUPPORT_DIVISOR,
) -> DataFrame:
    """Find frequently co-occurring motif sets and test each between condition and control."""
    return motif_sets.find_frequent_motif_sets(
        DataFolder(spark, data_dir).archive, min_regions, min_support_divisor
    )


def permutation_adjusted_tests(
    spark: SparkSession, data_dir: str, num_permutations: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute permutation-based family-wise p-values, which remain valid when motifs are correlated."""
    return permutation.run_permutation_tests(
        DataFolder(spark, data_dir).archive, num_permutations, seed
    )


def stepwise_motif_selection(
    spark: SparkSession, data_dir: str, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Find each comparison's independently significant motifs by stepwise selection, strongest first."""
    return stepwise.select_motifs_stepwise(DataFolder(spark, data_dir).archive, fdr)


def score_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of each motif's presence on region score, which the count-based test ignores."""
    return score_regression.regress_on_scores(DataFolder(spark, data_dir).archive)


def condition_classifier(
    spark: SparkSession, data_dir: str, holdout_filter: str = "region_start % 5 = 0"
) -> DataFrame:
    """Train a condition vs. control classifier and score the held-out regions matching ``holdout_filter``."""
    archive = DataFolder(spark, data_dir).archive
    weights = classifier.train_classifier(archive.filter(f"NOT ({holdout_filter})"))
    return classifier.score_regions(archive.filter(holdout_filter), weights)


def cluster_regions(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster each comparison's condition regions by motif content."""
    return clusters.cluster_regions(DataFolder(spark, data_dir).archive, k)


def refine_motifs(
    spark: SparkSession, data_dir: str, output: str | None = None, passes: int = 3
) -> DataFrame:
    """Rebuild each database motif from its hits in the condition regions, and write ``refined.meme``."""
    data = DataFolder(spark, data_dir)
    condition_design = Design.of(
        data["comparisons"].filter("grp = 'condition'"), data["genome"]
    )
    regions, background = run_concurrently(
        spark,
        lambda: condition_design.merged_sets(data["regions"]),
        lambda: data.background,
    )
    refined_motifs = refinement.refine_motifs(
        data.catalog, regions, data["genome"], background, passes=passes
    )
    write_meme(
        refined_motifs,
        background,
        f"{output_folder(spark, output, 'refined')}/refined.meme",
    )
    return refinement.explode_site_counts(refined_motifs)


def discover_motifs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: discovery.DiscoverySettings = discovery.DiscoverySettings(),
) -> DataFrame:
    """Discover motifs de novo for each comparison and write them to ``discovered.meme`` for later scans.

    Return one row per motif and position, with the motif's counts and significance on held-out regions.
    """
    data = DataFolder(spark, data_dir)
    merged_sets, background = run_concurrently(
        spark, lambda: data.merged_sets, lambda: data.background
    )
    discovered_motifs = materialize(
        discovery.discover_motifs(
            data.design.per_group(merged_sets), data["genome"], background, settings
        )
    )
    write_meme(
        discovered_motifs,
        background,
        f"{output_folder(spark, output, 'discovered')}/discovered.meme",
    )
    return explode_matrix_rows(discovered_motifs)
