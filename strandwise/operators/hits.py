"""Combine, validate and summarise the hits of genome-wide scans."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

from strandwise import schemas
from strandwise.functions.columns import orient_to_strand
from strandwise.functions.letters import BASES
from strandwise.operators.containment import join_contained_hits
from strandwise.operators.distribution import (
    aggregate_by_key,
    prepare_lookup,
    add_global_row_number,
    salt_hot_keys,
)
from strandwise.operators.genome import chrom_sizes, build_genome_tiles
from strandwise.operators.intervals import TILE_SIZE, merge_intervals, explode_bins
from strandwise.schemas import HIT_KEY

VALIDATION_TILE_SIZE = 1024
HIT_BUCKET_SIZE = 1 << 20
COUNT_COLUMNS = tuple(f"count_{base}" for base in BASES.lower())


def union_hits(*scans: DataFrame) -> DataFrame:
    """Union the eight hit columns of several scans, keeping duplicates."""
    return reduce(
        DataFrame.unionByName, [hits.selectExpr(*schemas.HITS.names) for hits in scans]
    )


def sort_and_number_hits(*scans: DataFrame) -> DataFrame:
    """Sort all hits by position and number them in ``line_no``. Chromosomes sort lexicographically."""
    return add_global_row_number(
        union_hits(*scans), schemas.HITS.names, "line_no"
    ).selectExpr("line_no", *schemas.HITS.names)


def deduplicate_hits(hits: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate hits across scans, keeping the highest score as ``best_logpval``.

    Rows that differ in any of the ``extra_keys`` columns are not treated as duplicates.
    """
    return hits.groupBy(*extra_keys, *HIT_KEY).agg(
        expr("max(motif_logpval) AS best_logpval")
    )


def aggregate_by_hit(
    hits: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate each hit's rows with :func:`~strandwise.operators.distribution.aggregate_by_key`, keyed on ``stretch``.

    A motif's neighbouring hits share a partition, so they compress about as well in the shuffle as in the scan file.
    """
    bucket_key = (
        f"xxhash64(motif_id, motif_chrom, motif_start div {HIT_BUCKET_SIZE}) AS stretch"
    )
    return aggregate_by_key(
        hits.selectExpr(bucket_key, "*"), ["stretch"], aggregate
    ).drop("stretch")


def find_invalid_hits(hits: DataFrame, genome: DataFrame) -> DataFrame:
    """Return the distinct rows whose sequence does not match the genome, with their ``copies`` and ``problem``.

    Hits are compared tile by tile, and only the mismatched parts are shuffled again to regroup them by hit.
    """
    overlap_start = f"greatest(motif_start, bin * {VALIDATION_TILE_SIZE})"
    overlap_length = (
        f"int(least(motif_end, (bin + 1) * {VALIDATION_TILE_SIZE}) - {overlap_start})"
    )
    oriented_hits = hits.withColumn(
        "_claimed",
        orient_to_strand("upper(match_sequence)", "motif_strand").cast("binary"),
    )
    binned_hits, genome_tiles, join_keys = salt_hot_keys(
        explode_bins(oriented_hits, "motif_start", "motif_end", VALIDATION_TILE_SIZE),
        build_genome_tiles(genome, VALIDATION_TILE_SIZE).selectExpr(
            "chrom AS motif_chrom", "bin", "binary(letters) AS letters"
        ),
        ["bin", "motif_chrom"],
    )
    invalid_hits = (
        binned_hits.join(genome_tiles.hint("merge"), join_keys, "left")
        .filter(
            f"""substring(letters, int({overlap_start} % {VALIDATION_TILE_SIZE} + 1), {overlap_length})
                   IS DISTINCT FROM substring(_claimed, int({overlap_start} - motif_start + 1), {overlap_length})"""
        )
        .groupBy(*hits.columns)
        .agg(expr("count(*) div count(DISTINCT bin) AS copies"))
    )
    size_lookup = prepare_lookup(
        chrom_sizes(genome).selectExpr("chrom AS motif_chrom", "chrom_size")
    )
    return invalid_hits.join(size_lookup, "motif_chrom", "left").selectExpr(
        *hits.columns,
        "copies",
        """CASE WHEN chrom_size IS NULL THEN 'unknown_chrom' WHEN motif_end > chrom_size THEN 'past_end'
                ELSE 'mismatched' END AS problem""",
    )


def summarize_scan_health(hits: DataFrame, invalid_hits: DataFrame) -> DataFrame:
    """Count confirmed rows and rows with each problem per scan and motif, and flag any with problems as ``stale``."""
    problems = ("unknown_chrom", "past_end", "mismatched")
    hit_rows = hits.selectExpr(
        "scan_id", "motif_id", "1L AS copies", "'hit_rows' AS problem"
    )
    return (
        hit_rows.unionByName(invalid_hits.selectExpr(*hit_rows.columns))
        .groupBy("scan_id", "motif_id")
        .agg(
            *[
                expr(f"sum(if(problem = '{name}', copies, 0)) AS {name}")
                for name in ("hit_rows", *problems)
            ]
        )
        .selectExpr(
            "* EXCEPT (mismatched)",
            f"hit_rows - {' - '.join(problems)} AS confirmed",
            "mismatched",
            f"{' + '.join(problems)} > 0 AS stale",
        )
    )


def compute_coverage_track(hits: DataFrame) -> DataFrame:
    """Return the maximal runs of positions covered by the same number of distinct hits.

    Depth is a running sum of starts minus ends, computed within each tile. One summary row per tile supplies its
    initial depth and the position of the next change after it. Each hit is shuffled once, to the tiles of its two ends.
    """

    def deduplicate_per_tile(tiled_hits: DataFrame) -> DataFrame:
        return deduplicate_hits(tiled_hits, ["tile"]).withColumnRenamed(
            "best_logpval", "motif_logpval"
        )

    # A non-nullable tile stops the join from adding a null filter to only one side, so both sides reuse one shuffle.
    start_tile, end_tile = (
        f"coalesce({endpoint} div {TILE_SIZE}, 0)"
        for endpoint in ("motif_start", "motif_end")
    )
    endpoint_tiles = f"explode(if({start_tile} = {end_tile}, array({start_tile}), array({start_tile}, {end_tile}))) AS tile"
    depth_changes = (
        aggregate_by_key(
            hits.selectExpr(*HIT_KEY, "motif_logpval", endpoint_tiles),
            ["tile", "motif_chrom"],
            deduplicate_per_tile,
        )
        .selectExpr(
            "tile",
            "motif_chrom AS chrom",
            "stack(2, motif_start, 1, motif_end, -1) AS (position, step)",
        )
        .filter(f"coalesce(position div {TILE_SIZE}, 0) = tile")
        .groupBy("tile", "chrom", "position")
        .agg(expr("sum(step) AS step"))
        .filter("step != 0")
    )
    chrom_window = "PARTITION BY chrom ORDER BY tile"
    tile_window = "PARTITION BY tile, chrom ORDER BY position"
    tile_summaries = (
        depth_changes.groupBy("tile", "chrom")
        .agg(expr("sum(step) AS step"), expr("min(position) AS position"))
        .selectExpr(
            "tile",
            "chrom",
            f"sum(step) OVER ({chrom_window}) - step AS base",
            f"lead(position) OVER ({chrom_window}) AS beyond",
        )
    )
    local_depths = depth_changes.selectExpr(
        "*",
        f"sum(step) OVER ({tile_window} ROWS UNBOUNDED PRECEDING) AS rise",
        f"lead(position) OVER ({tile_window}) AS next",
    )
    return (
        local_depths.join(tile_summaries.hint("merge"), ["tile", "chrom"])
        .selectExpr(
            "chrom",
            "position AS run_start",
            "coalesce(next, beyond) AS run_end",
            "base + rise AS depth",
        )
        .filter("depth > 0")
    )


def find_hit_clusters(
    hits: DataFrame, max_gap: int = 50, min_hits: int = 3
) -> DataFrame:
    """Return clusters of at least ``min_hits`` distinct hits of one motif, with gaps of at most ``max_gap`` bases."""
    padded = deduplicate_hits(hits).selectExpr(
        "motif_id",
        "motif_chrom AS chrom",
        "motif_start AS cluster_start",
        f"motif_end + {max_gap + 1} AS cluster_end",
        "1L AS hit_count",
        "best_logpval",
    )
    aggregations = {"hit_count": "sum(hit_count)", "best_logpval": "max(best_logpval)"}
    clusters = merge_intervals(
        padded,
        ["motif_id", "chrom"],
        "cluster_start",
        "cluster_end",
        aggregations,
        f"hit_count >= {min_hits}",
        piled=False,
    )
    return clusters.withColumn("cluster_end", expr(f"cluster_end - {max_gap + 1}"))


def count_bases_by_position(
    sites: DataFrame, keys: Sequence[str] = ("motif_id",)
) -> DataFrame:
    """Count each base per key and ``motif_pos``. The ``match_sequence`` values must be upper case."""
    return (
        sites.groupBy(*keys, "match_sequence")
        .count()
        .selectExpr(
            *keys, "count", "posexplode(split(match_sequence, '')) AS (place, letter)"
        )
        .selectExpr("*", "place + 1 AS motif_pos")
        .groupBy(*keys, "motif_pos")
        .agg(
            *[
                expr(f"sum(if(letter = '{base}', count, 0)) AS {name}")
                for base, name in zip(BASES, COUNT_COLUMNS)
            ]
        )
    )


def build_count_matrices(
    sites: DataFrame, keys: Sequence[str] = ("motif_id",)
) -> DataFrame:
    """Aggregate :func:`count_bases_by_position` into one ``counts`` matrix per key, with its ``site_count``."""
    matrix_row = f"struct(motif_pos, array({', '.join(COUNT_COLUMNS)}) AS counts)"
    return (
        count_bases_by_position(sites, keys)
        .groupBy(*keys)
        .agg(
            expr(f"sort_array(collect_list({matrix_row})).counts AS counts"),
            expr(f"max({' + '.join(COUNT_COLUMNS)}) AS site_count"),
        )
    )


def build_site_count_matrices(hits: DataFrame) -> DataFrame:
    """Compute each motif's base counts, consensus and information content from the distinct sites it matched."""
    sites = hits.selectExpr(
        "motif_id",
        "motif_chrom",
        "motif_start",
        "motif_strand",
        "upper(match_sequence) AS match_sequence",
    ).distinct()
    counts = f"array({', '.join(COUNT_COLUMNS)})"
    total = f"({' + '.join(COUNT_COLUMNS)})"
    return count_bases_by_position(sites).selectExpr(
        "*",
        f"substring('{BASES}', int(array_position({counts}, array_max({counts}))), 1) AS consensus",
        f"""aggregate({counts}, 2D, (bits, n) -> bits + if(n = 0, 0D, n / {total} * log2(n / {total})))
            AS information_bits""",
    )


def approx_logpval_quantiles(
    hits: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate ``motif_logpval`` quantiles per motif with a mergeable sketch, to within ``rank_error`` in rank."""
    quantiles = percentile_approx(
        "motif_logpval", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        hits.groupBy("motif_id")
        .agg(
            expr("count(*) AS hit_rows"),
            quantiles.alias("approx_logpval"),
            lit(list(percentiles)).alias("pct"),
        )
        .selectExpr("motif_id", "hit_rows", "inline(arrays_zip(pct, approx_logpval))")
        .selectExpr("motif_id", "pct", "hit_rows", "approx_logpval")
    )


def find_frequent_words(hits: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the matched sequences that make up at least ``min_share`` of all rows, with their ``row_count``."""
    counts = hits.groupBy(expr("upper(match_sequence) AS word")).agg(
        expr("count(*) AS row_count")
    )
    return counts.filter(
        col("row_count") / hits.select(count("*")).scalar() >= min_share
    )


def build_region_motif_matrix(regions: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the distinct hit count, sense-strand hit count and best score per region and motif.

    Hits are deduplicated after the join, so those outside all regions are never shuffled for deduplication.
    """
    return (
        join_contained_hits(regions, hits)
        .groupBy(
            *regions.columns, "motif_id", "motif_start", "motif_end", "motif_strand"
        )
        .agg(expr("max(motif_logpval) AS best_logpval"))
        .groupBy(*regions.columns, "motif_id")
        .agg(
            expr("count(*) AS hit_count"),
            expr("count_if(motif_strand = region_strand) AS sense_hits"),
            expr("max(best_logpval) AS best_logpval"),
        )
    )
