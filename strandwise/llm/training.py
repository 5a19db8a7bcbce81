"""Size-bounded sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length, xxhash64

from strandwise.llm.texts import to_utf8_bytes
from strandwise.sources.workspace import scratch_table

ROWS_PER_LABEL = 3_000
MAX_SAMPLE_BYTES = 32 << 20
NUM_FOLDS = 5


class Sample(NamedTuple):
    """Untruncated texts as bytes, and a mask of those with label 1."""

    texts: pa.Array
    positive: np.ndarray


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the held-out test fold, one of ``NUM_FOLDS``. Null ids are never held out."""
    return expr(f"coalesce(crc32(binary(string({id_col}))) % {NUM_FOLDS} = 0, false)")


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_label: int = ROWS_PER_LABEL,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> Sample:
    """Collect up to ``rows_per_label`` documents per ``label`` value (0 and 1), and up to ``max_bytes`` of text in total.

    Each class gets half the byte budget plus whatever the other leaves unused, so a rare class keeps its share.
    Sampling uses a hash of ``doc_id``, so it does not depend on partitioning or row order. Null ids and null or
    other label values are skipped, and an id with both labels counts as 1. If several texts share an id,
    the first in sort order is used.
    """
    valid_df = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    hashed_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    neg_df, pos_df = (
        hashed_df.filter(col("label") == value).orderBy("draw").limit(rows_per_label)
        for value in (0, 1)
    )
    texts_df = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        broadcast(neg_df.union(pos_df)), "doc_id"
    )
    sample_df = (
        texts_df.groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("size", length("text"))
    )
    sample_df = scratch_table(sample_df.filter(col("size") <= max_bytes))

    sizes = sample_df.select("draw", "label", "size").toArrow().sort_by("draw")
    id_hashes, label_values, sizes = (column.to_numpy() for column in sizes.columns)
    for value in (0, 1):
        in_class = label_values == value
        over_budget = id_hashes[in_class][
            np.cumsum(sizes[in_class])
            > max(max_bytes // 2, max_bytes - sizes[~in_class].sum())
        ]
        if len(over_budget):
            sample_df = sample_df.filter(
                (col("label") != value) | (col("draw") < int(over_budget[0]))
            )
    table = sample_df.toArrow().sort_by("draw")
    return Sample(table["text"].combine_chunks(), table["label"].to_numpy() == 1)
