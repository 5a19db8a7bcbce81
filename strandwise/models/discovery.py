"""De novo discovery of motifs that separate a comparison's condition sequences from its control sequences.

All significantly enriched k-mers become seed matrices. Each iteration finds every region's best site, picks
the score cutoff that best separates the groups, and rebuilds the matrix from the condition sites that meet it,
including their flanks (after Bailey 2021). A motif has converged when rebuilding no longer improves the separation.
Some regions are held out from training and used only to test the final motifs.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from strandwise.functions.letters import BASES
from strandwise.operators.distribution import broadcast_if_small, prepare_lookup
from strandwise.operators.enrichment import run_fisher_tests
from strandwise.operators.genome import Background
from strandwise.operators.motifs import DEFAULT_NSITES
from strandwise.operators.scan import for_each_panel, build_motif_panels
from strandwise.operators.sequences import count_words, split_into_sections
from strandwise.operators.site_tallies import count_best_windows
from strandwise.schemas import CONTINGENCY_COLUMNS, GROUP_KEY, REGION_KEY, GROUP_NAMES
from strandwise.settings import FALSE_DISCOVERY_RATE, check_probability
from strandwise.sources.workspace import materialize, scratch_table

SEED_BASE_PROBABILITY = 0.85
# Two k-mers seed the same motif if they match after a shift of up to this many positions, or differ in one base.
MAX_SEED_SHIFT = 1
MIN_EDGE_BITS = 0.3
# A rebuilt matrix counts as an improvement if its separation has grown by this factor.
MIN_IMPROVEMENT_RATIO = 1.01
# A motif is kept alongside a similar, higher-ranked one if its mean information content is this many bits higher.
INFORMATION_MARGIN_BITS = 0.3

_MOTIF_KEY = ["comparison", "motif_id"]
_SPLIT_FILTERS = {
    f"{grp}_{split}": f"grp = '{grp}' AND {predicate}"
    for grp in GROUP_NAMES
    for split, predicate in (("train", "NOT held_out"), ("test", "held_out"))
}


@dataclass(frozen=True)
class DiscoverySettings:
    """Settings for motif discovery, which extends k-mers of ``seed_length`` into motifs of up to ``max_width``.

    ``significance`` is the probability that a comparison with no signal still yields a seed (the family-wise error rate).
    """

    significance: float = FALSE_DISCOVERY_RATE
    seed_length: int = 6
    max_width: int = 14
    held_out_share: float = 0.25
    random_seed: int = 0

    def __post_init__(self) -> None:
        check_probability("significance", self.significance)
        check_probability("held_out_share", self.held_out_share)
        if self.max_width < self.seed_length:
            raise ValueError("max_width must be no less than seed_length")


def discover_motifs(
    regions: DataFrame,
    genome: DataFrame,
    background: Background,
    settings: DiscoverySettings = DiscoverySettings(),
) -> DataFrame:
    """Return a catalog of de novo motifs for the merged ``regions`` of each comparison.

    ``motif_alt_id`` is the consensus and ``pvalue_threshold`` is the scan threshold that best separates the groups.
    The four contingency counts and ``log10_fdr`` use only held-out regions, so overfitting does not bias them.
    """
    uniform_hash_sql = (
        f"xxhash64({settings.random_seed}L, {', '.join(REGION_KEY)}) / pow(2, 64) + 0.5"
    )
    regions = regions.selectExpr(
        *GROUP_KEY,
        *REGION_KEY,
        f"{uniform_hash_sql} < {settings.held_out_share} AS held_out",
    )
    # Sort by comparison so that each motif panel reads only the data pages for its own comparisons.
    sections = scratch_table(
        split_into_sections(regions, genome, settings.max_width).sortWithinPartitions(
            "comparison"
        )
    )
    train_df = sections.filter("NOT held_out")
    split_sizes = prepare_lookup(
        regions.groupBy("comparison").agg(*_split_count_columns("all"))
    )

    seeds = _build_seed_matrices(_find_seed_words(train_df, split_sizes, settings))
    motifs = _refine_seeds(seeds, train_df, split_sizes, background, settings.max_width)
    contingency_tables = _find_best_cutoffs(
        _count_best_windows(sections, motifs, background), split_sizes
    ).selectExpr(
        *_MOTIF_KEY,
        "separation",
        "pvalue AS pvalue_threshold",
        *[f"with_{grp}_test AS {grp}_withmotif" for grp in GROUP_NAMES],
        *[f"all_{grp}_test - with_{grp}_test AS {grp}_nomotif" for grp in GROUP_NAMES],
    )
    return run_fisher_tests(
        _deduplicate_motifs(
            motifs.join(contingency_tables, _MOTIF_KEY), settings.seed_length
        )
    ).selectExpr(
        "comparison",
        "url_encode(comparison) || '-' || motif_id AS motif_id",
        "consensus AS motif_alt_id",
        "nsites",
        "pvalue_threshold",
        *CONTINGENCY_COLUMNS,
        "log10_fdr",
        "probs",
    )


def _refine_seeds(
    seeds: DataFrame,
    train_df: DataFrame,
    split_sizes: DataFrame,
    background: Background,
    width: int,
) -> DataFrame:
    """Rebuild each motif until it stops improving and keep its best matrix. Separation is bounded, so this terminates."""
    active_motifs = materialize(
        seeds.selectExpr("*", "motif_id AS consensus", "0D AS to_beat")
    )
    iterations = []
    while True:
        site_counts = materialize(
            _count_best_windows(
                train_df,
                _pad_matrices(active_motifs, width, background),
                background,
                width,
            )
        )
        cutoffs = _find_best_cutoffs(site_counts, split_sizes).selectExpr(
            *_MOTIF_KEY, "total_score AS cutoff", "separation"
        )
        iterations.append(materialize(active_motifs.join(cutoffs, _MOTIF_KEY)))
        improved = iterations[-1].filter("separation > to_beat")
        if improved.isEmpty():
            best_matrix = expr(
                "max_by(struct(nsites, probs, consensus), struct(separation, to_beat)) AS best"
            )
            best_motifs = (
                reduce(DataFrame.unionByName, iterations)
                .groupBy(*_MOTIF_KEY)
                .agg(best_matrix)
            )
            return materialize(best_motifs.select(*_MOTIF_KEY, "best.*"))
        thresholds = broadcast_if_small(
            improved.selectExpr(
                *_MOTIF_KEY,
                "cutoff",
                f"separation * {MIN_IMPROVEMENT_RATIO}D AS to_beat",
            )
        )
        active_motifs = materialize(
            _trim_matrices(
                _rebuild_matrices(
                    site_counts.join(thresholds, _MOTIF_KEY).filter(
                        "total_score >= cutoff"
                    ),
                    width,
                )
            )
        )


def _count_best_windows(
    sections: DataFrame, motifs: DataFrame, background: Background, width: int = 0
) -> DataFrame:
    """Find each region's best window for each motif of its comparison, and count the windows by motif and score.

    Each row has the region count for each split and the base counts at ``width`` positions of the condition sites.
    """
    count_filters = {
        f"at_{split}": predicate for split, predicate in _SPLIT_FILTERS.items()
    }
    base_count_filter = "grp = 'condition'"
    return for_each_panel(
        build_motif_panels(motifs, background, label="comparison"),
        lambda panel: count_best_windows(
            sections,
            panel,
            background,
            "comparison",
            count_filters,
            base_count_filter,
            width,
        ),
    )


def _split_count_columns(prefix: str) -> list[Column]:
    return [
        expr(f"count_if({predicate}) AS {prefix}_{split}")
        for split, predicate in _SPLIT_FILTERS.items()
    ]


def _z_score_sql(a: str, c: str) -> str:
    """Return SQL for the two-proportion z-score of ``a`` condition regions versus ``c`` control regions in the training set."""
    n1 = "double(all_condition_train)"
    n2 = "double(all_control_train)"
    variance = f"{n1} * {n2} * ({a} + {c}) * (1 - try_divide({a} + {c}, {n1} + {n2}))"
    return f"try_divide({a} * {n2} - {c} * {n1}, sqrt({variance}))"


def _shares_substring_sql(word: str, other: str, length: int) -> str:
    """Return SQL that checks whether ``other`` contains a ``length``-character substring of ``word``, or all of a shorter ``word``."""
    starts = f"sequence(1, greatest(1, length({word}) - {length - 1}))"
    return f"exists({starts}, i -> contains({other}, substring({word}, i, {length})))"


def _find_seed_words(
    train_df: DataFrame, split_sizes: DataFrame, settings: DiscoverySettings
) -> DataFrame:
    """Find each comparison's significantly enriched k-mers, skipping those similar to a higher-ranked seed."""
    is_shifted = "startswith(word, substring(other, shift + 1)) OR startswith(other, substring(word, shift + 1))"
    is_similar = f"levenshtein(other, word) <= 1 OR exists(sequence(1, {MAX_SEED_SHIFT}), shift -> {is_shifted})"
    is_redundant = f"exists(kept, other -> {is_similar})"
    z_threshold = -NormalDist().inv_cdf(
        settings.significance / len(BASES) ** settings.seed_length
    )
    seeds_sql = f"aggregate(ranked, slice(ranked, 1, 0), (kept, word) -> if({is_redundant}, kept, kept || array(word)))"
    return (
        count_words(train_df, GROUP_KEY, settings.seed_length)
        .repartition("comparison")
        .groupBy("comparison", "word")
        .agg(
            *[
                expr(f"sum(if(grp = '{grp}', regions_with_motif, 0)) AS {grp}")
                for grp in GROUP_NAMES
            ]
        )
        .join(split_sizes, "comparison")
        .selectExpr("comparison", "word", f"{_z_score_sql(*GROUP_NAMES)} AS separation")
        .filter(f"separation > {z_threshold!r}D")
        .groupBy("comparison")
        .agg(
            expr(
                "sort_array(collect_list(struct(separation, word)), false).word AS ranked"
            )
        )
        .selectExpr("comparison", f"explode({seeds_sql}) AS motif_id")
    )


def _build_seed_matrices(seed_words: DataFrame) -> DataFrame:
    row_sql = ", ".join(
        f"if(letter = '{base}', {SEED_BASE_PROBABILITY}D, {(1 - SEED_BASE_PROBABILITY) / 3}D)"
        for base in BASES
    )
    probs_sql = f"transform(split(motif_id, ''), letter -> array({row_sql}))"
    return seed_words.selectExpr(
        "*", f"{DEFAULT_NSITES}D AS nsites", f"{probs_sql} AS probs"
    )


def _pad_matrices(motifs: DataFrame, width: int, background: Background) -> DataFrame:
    """Pad each matrix to ``width`` with background frequencies on both sides, so it can grow in either direction."""
    background_row = (
        f"array({', '.join(f'{frequency!r}D' for frequency in background)})"
    )
    pad_width = f"{width} - size(probs)"
    left_pad, right_pad = (
        f"array_repeat({background_row}, int(({pad_width} + {round_up}) div 2))"
        for round_up in (0, 1)
    )
    return motifs.withColumn("probs", expr(f"concat({left_pad}, probs, {right_pad})"))


def _find_best_cutoffs(site_counts: DataFrame, split_sizes: DataFrame) -> DataFrame:
    """Find the score cutoff that best separates the training regions for each motif, and count the regions that meet it."""
    partition_clause = f"PARTITION BY {', '.join(_MOTIF_KEY)}"
    cumulative_counts = [
        f"sum(at_{split}) OVER ({partition_clause} ORDER BY total_score DESC) AS with_{split}"
        for split in _SPLIT_FILTERS
    ]
    return (
        site_counts.selectExpr("*", *cumulative_counts)
        .join(split_sizes, "comparison")
        .selectExpr(
            "*",
            f"{_z_score_sql('with_condition_train', 'with_control_train')} AS separation",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY separation DESC, total_score DESC) AS place",
        )
        .filter("place = 1 AND separation > 0")
    )


def _rebuild_matrices(site_counts: DataFrame, width: int) -> DataFrame:
    """Re-estimate matrices from the condition sites in rows from :func:`_count_best_windows`, with pseudocounts totalling one site."""
    cells = [
        f"(sum(bases[{cell}]) + 0.25D) / (sum(at_condition_train) + 1)"
        for cell in range(width * len(BASES))
    ]
    rows = [f"array({', '.join(row)})" for row in batched(cells, len(BASES))]
    nsites = expr("double(sum(at_condition_train)) AS nsites")
    return site_counts.groupBy(*_MOTIF_KEY, "to_beat").agg(
        nsites, expr(f"array({', '.join(rows)}) AS probs")
    )


def _trim_matrices(motifs: DataFrame) -> DataFrame:
    """Trim low-information positions from both ends and add the ``consensus`` column."""
    is_informative = f"aggregate(probs[i - 1], 2D, (bits, p) -> bits + p * log2(p)) >= {MIN_EDGE_BITS}"
    consensus_base = (
        f"substring('{BASES}', int(array_position(row, array_max(row))), 1)"
    )
    return (
        motifs.selectExpr(
            "*", f"filter(sequence(1, size(probs)), i -> {is_informative}) AS core"
        )
        .filter("size(core) > 0")
        .selectExpr(
            *_MOTIF_KEY,
            "to_beat",
            "nsites",
            "slice(probs, core[0], array_max(core) - core[0] + 1) AS probs",
        )
        .selectExpr(
            "*",
            f"array_join(transform(probs, row -> {consensus_base}), '') AS consensus",
        )
    )


def _deduplicate_motifs(motifs: DataFrame, min_overlap: int) -> DataFrame:
    """Drop motifs that share a consensus substring with a higher-ranked one, since seeds can converge to the same motif.

    A mixture of two similar motifs separates better than either alone, so a motif with a different consensus and
    much higher information content is kept.
    """
    information_sql = "aggregate(flatten(probs), 0D, (bits, p) -> bits + p * log2(p)) / size(probs) AS sharpness"
    higher_ranked_sql = """collect_list(struct(consensus, sharpness)) OVER (
        PARTITION BY comparison ORDER BY separation DESC, motif_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    is_similar = _shares_substring_sql("consensus", "other.consensus", min_overlap)
    is_below_margin = f"sharpness < other.sharpness + {INFORMATION_MARGIN_BITS}"
    is_duplicate = f"exists(better, other -> other.consensus = consensus OR ({is_similar} AND {is_below_margin}))"
    return (
        motifs.selectExpr("*", information_sql)
        .selectExpr("*", f"{higher_ranked_sql} AS better")
        .filter(f"NOT {is_duplicate}")
    )
