"""Statistical jobs on archived region hits (merged regions joined to the hits they contain)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strandwise.operators import counting, enrichment, profiles, robustness
from strandwise.plans.comparison import export_enrichment
from strandwise.plans.inputs import DataFolder
from strandwise.schemas import CONTINGENCY_COLUMNS, GROUP_KEY, MOTIF, REGION_KEY
from strandwise.session import run_concurrently
from strandwise.settings import FALSE_DISCOVERY_RATE, check_probability
from strandwise.sources import tsv
from strandwise.sources.fields import MISSING
from strandwise.sources.files import FileSystem, folder_name
from strandwise.sources.region_hits import (
    GROUP_LIST_COLUMNS,
    read_region_hits,
    union_groups,
    write_region_hits,
)
from strandwise.sources.tables import create_small_table
from strandwise.sources.workspace import materialize, output_folder


def compare_region_hits(region_hits: DataFrame, output: str) -> DataFrame:
    """Rank each comparison's motifs and write one result file per comparison under ``results``."""
    counts = materialize(counting.count_regions_with_totals(region_hits))
    return export_enrichment(
        _build_ranked_enrichment(counts), counts, f"{output}/results"
    )


def compare_region_files(
    spark: SparkSession,
    groups: Sequence[Sequence[str]],
    output: str,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Test all comparisons in ``groups`` in one pass, and write ``results`` and labelled ``calls`` for each.

    Each group is a row of values for ``GROUP_LIST_COLUMNS``. Its path is a 14-column TSV file or a directory of
    part files, optionally gzipped. An empty or ``NA`` alt id is treated as null, whether or not it is quoted.
    """
    check_probability("fdr", fdr)
    counts = _count_labelled_regions(
        union_groups(spark, groups, [*REGION_KEY, *MOTIF]).replace(
            ["", MISSING], None, "motif_alt_id"
        )
    )

    groups_df = create_small_table(spark, groups, GROUP_LIST_COLUMNS)
    calls = materialize(
        enrichment.build_labelled_calls(
            _build_ranked_enrichment(counts), groups_df, fdr
        )
    )
    run_concurrently(
        spark,
        lambda: tsv.write_enrichment(calls, groups_df, f"{output}/results"),
        lambda: tsv.write_enrichment(
            calls, groups_df, f"{output}/calls", enrichment.CALL_COLUMNS
        ),
    )
    return calls


def compare_group_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fdr: float = FALSE_DISCOVERY_RATE,
    group_list: str | None = None,
) -> DataFrame:
    """Test every comparison from separate condition and control files, returning a labelled call per motif.

    ``group_list`` is the path of a TSV manifest with the columns in ``GROUP_LIST_COLUMNS``. If it is omitted,
    the archive is first exported as per-group files with a manifest.
    """
    check_probability("fdr", fdr)
    output = output_folder(spark, output, "group-files")
    group_list = group_list or export_group_files(
        DataFolder(spark, data_dir).archive, output
    )
    groups = tsv.parse_lines(FileSystem(spark, group_list).read_text(group_list))
    return compare_region_files(
        spark,
        [[group[name] for name in GROUP_LIST_COLUMNS] for group in groups],
        output,
        fdr,
    )


def export_group_files(archive: DataFrame, output: str) -> str:
    """Write a directory of gzipped TSV files for each labelled group, and return the path of their manifest."""
    fs = FileSystem(archive.sparkSession, output)
    region_hits_dir = f"{output}/region_hits"
    write_region_hits(archive, region_hits_dir)
    groups = sorted(archive.select(*GROUP_LIST_COLUMNS[:-1]).distinct().collect())
    rows = [
        (*group, "/".join([region_hits_dir, *map(folder_name, GROUP_KEY, group)]))
        for group in groups
    ]
    fs.write_text(f"{output}/groups.tsv", tsv.format_lines(GROUP_LIST_COLUMNS, rows))
    return f"{output}/groups.tsv"


def _count_labelled_regions(region_hits: DataFrame) -> DataFrame:
    return materialize(
        counting.count_regions_with_totals(region_hits, [*GROUP_KEY, "group_label"])
    )


def _build_ranked_enrichment(counts: DataFrame) -> DataFrame:
    return enrichment.build_enrichment_table(
        counting.build_contingency_tables(counts.repartition("comparison"))
    )


def compare_region_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the enriched and depleted motifs of each archived comparison."""
    return compare_region_hits(
        DataFolder(spark, data_dir).archive, output_folder(spark, output, "comparison")
    )


def export_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as gzipped TSV partitioned by comparison and group, and read it back."""
    path = f"{output_folder(spark, output, 'archive')}/region_hits"
    write_region_hits(DataFolder(spark, data_dir).archive, path)
    return read_region_hits(spark, path, grouped=True)


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total length of each group's regions (the test's denominators)."""
    return counting.compute_region_totals(DataFolder(spark, data_dir).archive)


def count_regions_with_motif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions in each group that contain each motif, including motifs that cannot be tested."""
    return counting.count_regions(DataFolder(spark, data_dir).archive)


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the condition and control regions with and without each motif."""
    return counting.build_contingency_tables(count_regions_with_motif(spark, data_dir))


def one_group_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find motifs that occur in only one group, which the test skips regardless of effect size."""
    return counting.find_single_group_motifs(DataFolder(spark, data_dir).archive)


def fisher_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sided Fisher's exact tests with Benjamini-Hochberg correction, at full precision."""
    return enrichment.run_fisher_tests(contingency_tables(spark, data_dir))


def odds_ratios(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute conditional maximum-likelihood odds ratios with exact confidence intervals, at full precision."""
    return enrichment.add_odds_ratios(
        contingency_tables(spark, data_dir), confidence
    ).drop(*CONTINGENCY_COLUMNS)


def volcano_calls(
    spark: SparkSession, data_dir: str, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Classify each tested motif as enriched, depleted or not significant, for a volcano plot."""
    counts = _count_labelled_regions(DataFolder(spark, data_dir).archive)
    return enrichment.build_volcano_calls(_build_ranked_enrichment(counts), counts, fdr)


def motif_recurrence(
    spark: SparkSession, data_dir: str, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Count the comparisons in which each motif is tested, enriched and depleted."""
    return enrichment.count_motif_recurrence(contingency_tables(spark, data_dir), fdr)


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (3.5, 4.0, 5.0)
) -> DataFrame:
    """Rerun every test at stricter hit thresholds to identify results that depend on weak matches."""
    return robustness.run_threshold_sweep(
        DataFolder(spark, data_dir).archive, thresholds
    )


def orientation_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test sense and antisense hits separately to find orientation-specific motifs."""
    return robustness.run_orientation_tests(DataFolder(spark, data_dir).archive)


def relative_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hit's offsets from the upstream edge of its region."""
    positions = profiles.add_relative_positions(DataFolder(spark, data_dir).archive)
    return positions.selectExpr(
        *GROUP_KEY, *REGION_KEY, "motif_id", "motif_logpval", "rel_start", "rel_end"
    )


def position_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed density of each motif's positions within each group's regions."""
    return profiles.compute_position_density(DataFolder(spark, data_dir).archive)


def preferred_motif_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distance from the regions' downstream end at which each motif's hits are overrepresented."""
    return profiles.find_preferred_distances(DataFolder(spark, data_dir).archive)


def rank_regions_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions for a hit heatmap: condition before control, then by score."""
    return profiles.rank_regions(DataFolder(spark, data_dir).archive)


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many regions contain each motif, as a fast screen that shuffles only sketches."""
    return profiles.approx_region_counts(DataFolder(spark, data_dir).archive)
