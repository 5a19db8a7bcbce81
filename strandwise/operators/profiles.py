"""Descriptive statistics for region hits: motif positions, region rankings and region counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, asc_nulls_last, expr, xxhash64

from strandwise.functions.columns import zero_below
from strandwise.operators.counting import filter_matched_rows
from strandwise.operators.distribution import (
    add_row_number_per_key,
    sort_with_salt,
    get_task_count,
)
from strandwise.schemas import GROUP_KEY, REGION_KEY

# At this many bandwidths a Gaussian kernel is below 1e-22, far less than the minimum reported density.
KERNEL_RADIUS = 10
MIN_DENSITY = 1e-9
# Bias scores below this are set to zero. It is also the tolerance for treating scores as tied.
MIN_BIAS = 1e-6


def add_relative_positions(region_hits: DataFrame) -> DataFrame:
    """Add ``rel_start`` and ``rel_end``, the non-positive offsets from the region's upstream edge."""

    def offset_sql(position_col: str) -> str:
        return f"CASE region_strand WHEN '+' THEN region_start - {position_col} WHEN '-' THEN {position_col} - region_end END"

    return region_hits.selectExpr(
        "*",
        f"{offset_sql('motif_start')} AS rel_start",
        f"{offset_sql('motif_end')} AS rel_end",
    )


def sort_by_region_score(region_hits: DataFrame) -> DataFrame:
    """Sort by comparison, group (condition before control) and ascending score, with null scores last."""
    return sort_with_salt(
        region_hits, [*GROUP_KEY, asc_nulls_last("region_score"), *REGION_KEY]
    )


def rank_regions(region_hits: DataFrame) -> DataFrame:
    """Return one row per region, with a per-comparison ``region_index`` in :func:`sort_by_region_score` order."""
    regions = region_hits.groupBy(*GROUP_KEY, *REGION_KEY, "group_label").agg(
        expr("max(region_score) AS region_score"),
        expr("count(motif_start) AS hit_rows"),
    )
    return add_row_number_per_key(
        regions,
        ["comparison"],
        ["grp", asc_nulls_last("region_score"), *REGION_KEY],
        "region_index",
    )


def compute_position_density(
    region_hits: DataFrame, span: int = 200, step: int = 4, bandwidth: float = 4.0
) -> DataFrame:
    """Compute the Gaussian kernel density of hit midpoints per group and motif, on a grid from ``-span`` to 0."""
    # Clamp midpoints beyond the kernel radius to a single position to bound the size of each histogram.
    midpoint = f"greatest((rel_start + rel_end) / 2, {-span - KERNEL_RADIUS * bandwidth}D) AS position"
    kernel = f"exp(-0.5D * pow((grid_pos - bar.position) / {bandwidth}D, 2))"
    return (
        add_relative_positions(filter_matched_rows(region_hits))
        .groupBy(*GROUP_KEY, "motif_id", expr(midpoint))
        .agg(expr("count(*) AS hits"))
        .repartition(get_task_count(region_hits.sparkSession), *GROUP_KEY, "motif_id")
        .groupBy(*GROUP_KEY, "motif_id")
        .agg(
            expr("sum(hits) AS hit_rows"),
            expr("sort_array(collect_list(struct(position, hits))) AS bars"),
        )
        .selectExpr("*", f"explode(sequence({-span}, 0, {step})) AS grid_pos")
        .selectExpr(
            *GROUP_KEY,
            "motif_id",
            "grid_pos",
            "hit_rows",
            f"""aggregate(bars, 0D, (mass, bar) -> mass + bar.hits * {kernel})
                / (hit_rows * {bandwidth}D * sqrt(2 * pi())) AS density""",
        )
        .withColumn("density", zero_below("density", MIN_DENSITY))
    )


def approx_region_counts(
    region_hits: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count hit rows per group and motif id, and estimate the number of distinct regions with HyperLogLog."""
    approx_regions = approx_count_distinct(xxhash64(*REGION_KEY), relative_error)
    return (
        filter_matched_rows(region_hits)
        .groupBy(*GROUP_KEY, "motif_id")
        .agg(expr("count(*) AS hit_rows"), approx_regions.alias("approx_regions"))
    )


def find_preferred_distances(
    region_hits: DataFrame, step: int = 5, steps_per_window: int = 4
) -> DataFrame:
    """Find the window of distances from the downstream end with the greatest excess of hits, per group and motif.

    Under the null model a hit is equally likely at each of its ``num_positions`` possible positions in the region.
    Hits are aggregated by containing window for the observed counts, and by ``num_positions`` in bins of ``step``
    to derive each window's expected count.
    """
    motif_keys = [*GROUP_KEY, "motif_id"]
    window_steps = steps_per_window
    distance = (
        "if(region_strand = '+', region_end - motif_end, motif_start - region_start)"
    )
    num_positions = "(region_end - region_start - (motif_end - motif_start) + 1)"
    window_bins = f"sequence(greatest({distance} div {step} - {window_steps - 1}, 0), {distance} div {step})"
    observed = (
        f"transform({window_bins}, bin -> struct(bin AS bin, 1 AS hits, 0D AS density))"
    )
    events = f"inline({observed} || array(struct({num_positions} div {step} AS bin, 0 AS hits, 1 / {num_positions} AS density)))"
    motif_partition = f"PARTITION BY {', '.join(motif_keys)}"
    within_window = (
        f"{motif_partition} ORDER BY bin DESC RANGE {window_steps - 1} PRECEDING"
    )
    beyond_window = f"{motif_partition} ORDER BY bin DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {window_steps} PRECEDING"
    # A hit whose possible positions extend past the window can fall anywhere in it; otherwise only up to its last position.
    expected = f"""{window_steps * step} * coalesce(sum(density) OVER ({beyond_window}), 0)
                   + sum(endings) OVER ({within_window}) - bin * {step} * sum(density) OVER ({within_window})"""
    log_likelihood_ratio = (
        "window_hits * ln(window_hits / expected_hits) - window_hits + expected_hits"
    )
    return (
        filter_matched_rows(region_hits)
        .select(*motif_keys, *REGION_KEY, "motif_start", "motif_end")
        .distinct()
        .selectExpr(*motif_keys, events)
        .groupBy(*motif_keys, "bin")
        .agg(
            F.sum("hits").alias("hits"),
            expr("count_if(hits = 0) AS endings"),
            F.sum("density").alias("density"),
        )
        .selectExpr(
            *motif_keys,
            f"sum(endings) OVER ({motif_partition}) AS hit_count",
            f"bin * {step} AS window_start",
            "hits AS window_hits",
            f"{expected} AS expected_hits",
        )
        .filter("window_hits > 0")
        .withColumn(
            "bias_score",
            expr(
                f"if(window_hits > expected_hits AND {log_likelihood_ratio} >= {MIN_BIAS}, {log_likelihood_ratio}, 0D)"
            ),
        )
        .withColumn(
            "is_top",
            expr(
                f"bias_score >= max(bias_score) OVER ({motif_partition}) - {MIN_BIAS}"
            ),
        )
        .filter("is_top")
        .groupBy(*motif_keys, "hit_count")
        .agg(
            expr(
                "min(struct(window_start, window_hits, expected_hits, bias_score)) AS best"
            )
        )
        .select(*motif_keys, "hit_count", "best.*")
    )
