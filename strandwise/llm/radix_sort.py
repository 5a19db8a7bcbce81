"""Rank rows by integer keys with a distributed least-significant-digit (LSD) radix sort.

The keys are concatenated into one number, and each pass sorts by one of its digits. Rows are partitioned into
equal-sized blocks of consecutive positions. A row's next position is the number of rows with a smaller digit, plus
those with the same digit in earlier blocks, plus those with the same digit earlier in its own block. Each pass is
therefore stable, and tasks stay balanced under key skew: there is no sampling, and rows are never partitioned by key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from strandwise.operators.distribution import get_task_count
from strandwise.sources.workspace import scratch_table

# Each pass collects and broadcasts one total per digit value.
DIGIT_BITS = 15
BLOCK_ROWS = 1 << 22


def radix_rank(
    df: DataFrame,
    keys: Sequence[Column],
    output_col: str = "rank",
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Add each row's 1-based rank as ``output_col``, in ascending order of the non-null integer ``keys``.

    Rows with equal keys get consecutive ranks. All columns are shuffled in every pass, so keep the input narrow.
    Each pass is materialized, which limits recomputation after an executor is lost.
    """
    key_names = [f"key_{i}" for i in range(len(keys))]
    keyed_df = df.select(
        struct("*"), monotonically_increasing_id(), *[key.cast("long") for key in keys]
    )
    positioned_df = scratch_table(keyed_df.toDF("row", "position", *key_names))
    ranges = [
        f"array(coalesce(min({key}), 0), coalesce(max({key}), 0))" for key in key_names
    ]
    [(n_rows, *ranges)] = positioned_df.selectExpr("count(*)", *ranges).collect()

    n_blocks = max(get_task_count(df.sparkSession), -(-n_rows // BLOCK_ROWS))
    # The first pass can start from any order, so its blocks are hash-partitioned.
    block_expr = f"pmod(xxhash64(position), {n_blocks})"
    for digit_expr in _iter_digit_expressions(
        [_to_unsigned_sql(key, *bounds) for key, bounds in zip(key_names, ranges)],
        digit_bits,
    ):
        positioned_df = scratch_table(
            _counting_sort_pass(positioned_df, digit_expr, block_expr, n_blocks)
        )
        block_expr = f"position div {n_rows // n_blocks + 1}"
    return positioned_df.select(
        col("row").withField(output_col, col("position") + 1).alias("row")
    ).select("row.*")


def _to_unsigned_sql(key: str, min_value: int, max_value: int) -> tuple[str, int]:
    """Return SQL for an order-preserving unsigned encoding of ``key``, and its width in bits."""
    bits = (max_value - min_value).bit_length()
    return (
        f"({key} ^ shiftleft(1L, 63))" if bits == 64 else f"({key} - ({min_value}L))"
    ), bits


def _iter_digit_expressions(
    fields: Sequence[tuple[str, int]], max_bits: int
) -> Iterator[str]:
    """Yield a SQL expression for each digit of the concatenated fields, starting at the last field's lowest bits."""
    total_bits = max(sum(bits for _, bits in fields), 1)
    n_passes = -(-total_bits // max_bits)
    digit_width = -(-total_bits // n_passes)
    for digit_start in range(0, total_bits, digit_width):
        parts, field_start = ["0"], 0
        for field, bits in reversed(fields):
            start = max(digit_start, field_start)
            end = min(digit_start + digit_width, field_start + bits)
            if start < end:
                part = f"shiftrightunsigned({field}, {start - field_start}) & {2 ** (end - start) - 1}"
                parts.append(f"shiftleft({part}, {start - digit_start})")
            field_start += bits
        yield " | ".join(parts)


def _counting_sort_pass(
    df: DataFrame, digit_expr: str, block_expr: str, n_blocks: int
) -> DataFrame:
    """Update each row's ``position`` with a stable counting sort on ``digit_expr``."""
    bucketed_df = df.selectExpr(
        "*", f"int({block_expr}) AS block", f"int({digit_expr}) AS digit"
    )
    histogram = bucketed_df.groupBy("digit").count().toArrow().sort_by("digit")
    digit_counts = histogram["count"].to_numpy()
    # Each digit has at most one count per block. Partition the digits so that tasks sum similar numbers of counts.
    max_blocks = np.minimum(digit_counts, n_blocks)
    partition_ids = (
        (np.cumsum(max_blocks) - max_blocks)
        // max(n_blocks, max_blocks.sum() // n_blocks + 1)
    ).astype(np.int32)
    digit_offsets = pa.table(
        {
            "digit": histogram["digit"],
            "smaller": np.cumsum(digit_counts) - digit_counts,
            "share": partition_ids,
        }
    )
    prefix_sum_expr = (
        "sum(count) OVER (PARTITION BY share, digit ORDER BY block) - count"
    )
    offsets_df = (
        bucketed_df.groupBy("digit", "block")
        .count()
        .join(broadcast(df.sparkSession.createDataFrame(digit_offsets)), "digit")
        .repartitionById(int(partition_ids.max(initial=0)) + 1, "share")
        .selectExpr("block", "digit", f"smaller + {prefix_sum_expr} AS offset")
    )
    # Offset rows have a null position, so each sorts just before the data rows that are numbered from it.
    window_spec = "PARTITION BY block, digit ORDER BY position NULLS FIRST ROWS UNBOUNDED PRECEDING"
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(n_blocks, "block")
        .withColumn(
            "position",
            expr(
                f"first(offset) OVER ({window_spec}) + count(position) OVER ({window_spec}) - 1"
            ),
        )
        .filter("offset IS NULL")
        .select(*df.columns)
    )
