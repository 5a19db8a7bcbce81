"""Partitioning and skew handling: size-checked broadcasts, salted joins, sorts and row numbering."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import AtomicType, BinaryType, StringType

from strandwise.sources.workspace import materialize

# Settings tables with an estimated size up to this limit are broadcast without being measured.
TRIVIAL_BYTES = 64 << 10
BROADCAST_BYTES = 48 << 20
SPLIT_BYTES = 128 << 20
HOT_KEY_ROWS = 20_000
SALTS_PER_TASK = 4
# Approximate maximum number of rows that one task should sort or aggregate.
TASK_ROWS = 1 << 19


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input, which Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to limit each task to about ``TASK_ROWS`` rows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, a poor proxy for the memory that hits use,
    and it never exceeds the session's shuffle partition count for a sort or an aggregation.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / TASK_ROWS))


def estimate_size_bytes(rows: DataFrame) -> float:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    statistics = rows._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes()
    except ValueError:
        # Every join multiplies the estimate, so after many passes it has more digits than Python will parse.
        return math.inf


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input only if it is too small to give every core a row group. Use before expensive work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * SPLIT_BYTES
        else rows
    )


def repartition_if_underutilized(table: DataFrame) -> DataFrame:
    """Repartition a materialized table only if most cores would be idle.

    Use before work that costs little more than a shuffle.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        materialize(table.repartition(cores))
        if 2 * table.rdd.getNumPartitions() < cores
        else table
    )


def fits_broadcast(rows: DataFrame, copies: str = "1") -> bool:
    """Measure whether the rows, each replicated ``copies`` times, are small enough to broadcast."""
    size_exprs = [str(8 + 8 * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(f"coalesce(octet_length(string({field.name})), 0)")
    [(total_bytes,)] = rows.selectExpr(
        f"sum(double({copies}) * ({' + '.join(size_exprs)}))"
    ).collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small enough, otherwise a sort-merge join."""
    return (
        broadcast(materialized)
        if fits_broadcast(materialized)
        else materialized.hint("merge")
    )


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its measured size allows.

    A large lookup table reaches the join through a plain shuffle, which AQE requires in order to split
    a skewed partition.
    """
    return broadcast_if_small(materialize(rows))


def prepare_settings_lookup(settings: DataFrame) -> DataFrame:
    """Apply :func:`prepare_lookup` to a settings table, or broadcast it directly if it comes from a tiny file."""
    return (
        broadcast(settings)
        if estimate_size_bytes(settings) <= TRIVIAL_BYTES
        else prepare_lookup(settings)
    )


def get_skew_threshold(rows: DataFrame) -> int:
    """Return the number of rows one key may have before it skews a shuffle."""
    return rows.count() // (SALTS_PER_TASK * get_task_count(rows.sparkSession)) + 1


def hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return a lookup of keys with more than ``rows_per_salt`` rows and their ``salts`` count, or ``None`` if empty.

    Skew is detected from row counts, because duplicate rows compress too well to show up in the shuffle sizes
    that AQE monitors.
    """
    counts = rows.groupBy(*keys).count().filter(f"count > {rows_per_salt}")
    salt_counts = materialize(
        counts.selectExpr(*keys, f"ceil(count / {rows_per_salt}) AS salts")
    )
    return None if salt_counts.isEmpty() else broadcast_if_small(salt_counts)


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, with a salt column added if ``skewed`` has hot keys.

    Rows of a hot key are distributed over several salts, and matching rows in ``other`` are replicated per salt.
    """
    keys, salt_col = list(keys), f"salt_{len(keys)}"
    salt_counts = hot_keys(skewed, keys, rows_per_salt or HOT_KEY_ROWS)
    if salt_counts is None:
        return skewed, other, keys

    def add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        return (
            rows.join(salt_counts, keys, "left")
            .withColumn(salt_col, expr(salt_expr))
            .drop("salts")
        )

    # Cap the salt count: more salts do not help once a key has several per task.
    num_salts = f"least(coalesce(salts, 1), {SALTS_PER_TASK * get_task_count(skewed.sparkSession)})"
    salted = add_salt(
        skewed,
        f"if(salts IS NULL, 0, pmod(xxhash64(*) div 2 + spark_partition_id(), {num_salts}))",
    )
    return (
        salted,
        add_salt(other, f"explode(sequence(0L, {num_salts} - 1))"),
        [*keys, salt_col],
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size and apply ``aggregate``. The input is read twice.

    This suits data with few duplicates, where map-side aggregation would hold a whole input split in memory for
    no gain. Only keys too large for one task are also pre-aggregated, so ``aggregate`` must preserve the columns
    and accept its own output. Its grouping columns must include ``keys``.
    """
    keys = list(keys)
    [(row_count, max_key_rows)] = (
        rows.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").collect()
    )
    if row_count and max_key_rows > TASK_ROWS:
        skewed_keys = hot_keys(rows, keys, TASK_ROWS)
        rows = rows.join(skewed_keys, keys, "left_anti").unionByName(
            aggregate(rows.join(skewed_keys, keys, "left_semi"))
        )
    return aggregate(
        rows.repartition(
            get_task_count_for_rows(rows.sparkSession, row_count or 0), *keys
        )
    )


def sort_with_salt(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally, salting with the input partition ID so that tied rows can be spread over many tasks."""
    return (
        rows.withColumn("_split", spark_partition_id())
        .orderBy(*order_by, "_split")
        .drop("_split")
    )


def repartition_by_range(materialized: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition materialized rows by ``order_by`` so one task can sort each range, regardless of compression."""
    num_partitions = get_task_count_for_rows(
        materialized.sparkSession, materialized.count()
    )
    salted = materialized.withColumn("_split", spark_partition_id())
    return salted.repartitionByRange(num_partitions, *order_by, "_split").drop("_split")


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Sort the rows and number them from 1. Only one count per partition is collected to the driver."""
    sorted_rows = materialize(sort_with_salt(rows, order_by))
    partition_sizes = dict(sorted_rows.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (partition_sizes.get(pid, 0) for pid in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    local_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return sorted_rows.selectExpr("*", f"{partition_offset} + {local_index} AS {name}")


def add_row_number_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add ``row_number()`` per key without shuffling all rows of a key into one partition."""
    numbered = add_global_row_number(rows, [*keys, *order_by], name)
    key_offsets = numbered.groupBy(*keys).agg(expr(f"min({name}) AS _first"))
    joined = numbered.join(prepare_lookup(key_offsets), list(keys))
    return joined.selectExpr(*rows.columns, f"{name} - _first + 1 AS {name}")
