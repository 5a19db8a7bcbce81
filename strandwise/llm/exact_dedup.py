"""Skew-resistant exact deduplication that never sends a large group of duplicates to a single task.

Duplicates are aggregated in three stages: map-side, per salted digest, and across salts. The text is part of
the grouping key at every stage, so a hash collision never merges two different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, unhex

from strandwise.operators.distribution import (
    get_skew_threshold,
    hot_keys,
    prepare_lookup,
    salt_hot_keys,
)
from strandwise.sources.workspace import scratch_table


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def exact_duplicate_groups(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    keep_id_agg: Callable[[str], Column] = F.max,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for every row.

    Texts are duplicates if they are identical after ``normalize``; null is treated as empty. ``keep_id_agg`` is
    ``F.max`` or ``F.min`` and selects the ``doc_id`` to keep. A null ID is kept only if its group has no other ID.
    Identical rows all count towards ``group_size`` and all get the same result. Other columns are
    ignored, and empty input gives empty output.
    """
    df = docs.select("doc_id", normalize(coalesce("text", lit(""))).alias("text"))
    df = df.withColumns({"digest": digest(col("text")), "witness": lit("")})
    members, groups = _group_duplicates(df, keep_id_agg)

    # Members join to their group on the digest. For colliding digests, the text is added to the join key as ``witness``.
    collisions = groups.groupBy("digest").count().filter("count > 1")
    if not collisions.isEmpty():
        df = df.join(prepare_lookup(collisions), "digest", "left").withColumn(
            "witness", expr("if(count > 1, text, '')")
        )
        members, groups = _group_duplicates(df.drop("count"), keep_id_agg)

    members, groups, join_keys = salt_hot_keys(
        members, groups, ["digest", "witness"], get_skew_threshold(members)
    )
    joined = members.join(groups, join_keys)
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def _group_duplicates(
    df: DataFrame, keep_id_agg: Callable[[str], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the member rows and their duplicate groups, both backed by scratch tables and without ``text``."""
    members = scratch_table(df.drop("text"))
    hot_digests = hot_keys(members, ["digest"], get_skew_threshold(members))
    df = (
        df.withColumn("salts", lit(None).cast("long"))
        if hot_digests is None
        else df.join(hot_digests, "digest", "left")
    )
    salted = df.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), salts) AS salt",
        "doc_id AS keep_id",
        "1L AS group_size",
    )
    agg_exprs = [
        keep_id_agg("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]

    # This aggregation runs map-side first, then again on each salted group after the shuffle.
    partial_groups = salted.groupBy("digest", "witness", "salt", "text").agg(*agg_exprs)
    # Unsalted digests are already fully aggregated, so null out their text to avoid moving it again.
    partial_groups = scratch_table(
        partial_groups.withColumn("text", expr("if(salt IS NULL, NULL, text)"))
    )
    hot_groups = (
        partial_groups.filter("salt IS NOT NULL")
        .groupBy("digest", "witness", "text")
        .agg(*agg_exprs)
    )
    groups = partial_groups.filter("salt IS NULL").drop("salt").unionByName(hot_groups)
    return members, groups.drop("text")
