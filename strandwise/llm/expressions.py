"""Expression helpers for logic implemented with Spark's higher-order functions."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    from_json,
    get,
    inline,
    lit,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def literal(value: Any, data_type: str) -> Column:
    """Build a large nested literal. It is sent to Spark as one JSON string, which the optimizer constant-folds."""
    return from_json(
        lit(json.dumps(value, separators=(",", ":"))), data_type, {"mode": "FAILFAST"}
    )


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame that, unlike one created from a Python list, needs no Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(literal(rows, f"array<struct<{schema}>>"))
    )


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return an array's prefix scan (running sum, max, etc.). Stride doubling is O(n log n); appending is O(n^2)."""
    strides = expr("transform(sequence(0, 30), power -> shiftleft(1, power))")

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    return let(
        values,
        lambda initial: aggregate(
            F.filter(strides, lambda stride: stride < size(initial)),
            initial,
            apply_stride,
        ),
    )
