"""Binned joins and tiled merges of half-open intervals on chromosomes of any length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strandwise.operators.distribution import fits_broadcast, salt_hot_keys
from strandwise.sources.workspace import materialize

TILE_SIZE = 1 << 16
# Bins are generated in batches of this size to bound the array built for a long interval.
BINS_PER_STEP = 1 << 16


def explode_bins(
    df: DataFrame, start_col: str, end_col: str, bin_size: int, bin_col: str = "bin"
) -> DataFrame:
    """Explode each non-empty interval into one row per overlapping bin of ``bin_size`` positions."""
    first_bin = f"({start_col}) div {bin_size}"
    last_bin = f"(({end_col}) - 1) div {bin_size}"
    steps = df.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin}, {BINS_PER_STEP})) AS _step"
    )
    bin_expr = f"explode(sequence(_step, least(_step + {BINS_PER_STEP - 1}, {last_bin}))) AS {bin_col}"
    return steps.selectExpr("* EXCEPT (_step)", bin_expr)


def join_bins(
    left: DataFrame,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    bin_size: int,
    condition: str,
    how: str = "inner",
    piled: bool = True,
) -> DataFrame:
    """Join rows keyed by ``chrom`` and ``bin`` to the intervals that overlap the bin and satisfy ``condition``.

    The binned intervals are broadcast if they are small enough, which avoids shuffling ``left``.
    Otherwise both sides are shuffled, and bins that are skewed on either side are salted. Pass
    ``piled=False`` to skip the skew check on ``left`` if it cannot be skewed. ``how`` is ``inner`` or ``left_semi``.
    """
    binned, join_keys = explode_bins(intervals, start_col, end_col, bin_size), [
        "bin",
        "chrom",
    ]
    if fits_broadcast(
        intervals,
        copies=f"({end_col} - 1) div {bin_size} - {start_col} div {bin_size} + 1",
    ):
        binned = broadcast(binned)
    else:
        if how == "inner":
            binned, left, join_keys = salt_hot_keys(binned, left, join_keys)
        if piled:
            left, binned, join_keys = salt_hot_keys(left, binned, join_keys)
        binned = binned.hint("merge")
    key_condition = " AND ".join(f"{key} = _{key}" for key in join_keys)
    binned = binned.withColumnsRenamed({key: f"_{key}" for key in join_keys})
    return left.join(binned, expr(f"{key_condition} AND {condition}"), how)


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    measures: Mapping[str, str] | None = None,
    having: str = "true",
    piled: bool = True,
) -> DataFrame:
    """Transitively merge overlapping intervals per key. Intervals that are only adjacent are not merged.

    ``measures`` maps a column to its SQL aggregate. The aggregate is also applied to partial results,
    so it must be associative and ignore nulls, like ``max(score)`` or ``sum(members)``. Only merged
    intervals whose measures satisfy ``having`` are returned.

    Intervals with the same start are pre-aggregated before the shuffle, which bounds a tile's row count
    by its width regardless of skew. Pass ``piled=False`` to skip this when few intervals can share a start.
    Tiles are merged independently, and only runs that cross a tile boundary (at most two per tile) are
    then merged across tiles. The result is materialized.
    """
    measures = dict(measures or {})
    tile_start = f"_tile * {TILE_SIZE}"
    tiled = explode_bins(df, start_col, end_col, TILE_SIZE, "_tile").selectExpr(
        *keys,
        "_tile",
        f"greatest({start_col}, {tile_start}) AS _start",
        f"{end_col} AS _end",
        f"{start_col} < {tile_start} OR {end_col} > {tile_start} + {TILE_SIZE} AS _crosses",
        *[
            f"if({start_col} >= {tile_start}, {name}, NULL) AS {name}"
            for name in measures
        ],
    )
    aggregates = {"_end": "max(_end)", "_crosses": "max(_crosses)", **measures}
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    if piled:
        tiled = tiled.groupBy("_start", "_tile", *keys).agg(*agg_exprs)

    def merge_overlapping(
        intervals: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _start"
        prev_max_end = f"max(_end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            intervals.selectExpr(
                "*", f"if(_start < {prev_max_end}, NULL, _start) AS _opens"
            )
            .selectExpr("*", f"max(_opens) OVER ({window}) AS _run")
            .groupBy("_run", *partition_cols)
            .agg(*agg_exprs)
            .selectExpr(*keys, "_run AS _start", *aggregates)
        )

    runs = materialize(
        merge_overlapping(tiled, ["_tile", *keys]).filter(f"_crosses OR {having}")
    )
    merged = runs.filter("NOT _crosses").unionByName(
        materialize(merge_overlapping(runs.filter("_crosses"), keys).filter(having))
    )
    return merged.selectExpr(
        *keys, f"_start AS {start_col}", f"_end AS {end_col}", *measures
    )


def ordered_concat_sql(column: str) -> str:
    """Return a :func:`merge_intervals` aggregate that comma-joins ``column``, ordered by start, end and value."""
    members = (
        f"collect_list(if({column} IS NULL, NULL, struct(_start, _end, {column})))"
    )
    return f"if(count({column}) = 0, NULL, array_join(sort_array({members}).{column}, ','))"
