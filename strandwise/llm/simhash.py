"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints within Hamming distance *d* match in at least 8 - *d* of their eight bytes. An inverted
index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs that reach
this minimum become candidates and are verified by their exact Hamming distance.

A single index over the whole corpus has only 2,048 posting lists, so its cost would be quadratic. It is
therefore sharded on a few byte positions, chosen so that every pair within distance *d* shares a shard.
Larger corpora use longer shard keys to keep shards small.
"""

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from strandwise.llm.components import connected_components, find_local_roots
from strandwise.llm.texts import bounded_slices, document_key, map_texts, ragged_range
from strandwise.operators.distribution import (
    get_skew_threshold,
    hot_keys,
    salt_hot_keys,
    get_task_count,
)
from strandwise.sources.workspace import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Larger shards are salted into parts of about this size, and each pair of parts forms a tile.
PART_FINGERPRINTS = 256
PAIRS_PER_SLICE = 1 << 19
SHINGLES_PER_SLICE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a long, by bitwise majority vote over its shingle hashes.

    Text is split on ASCII whitespace and ASCII-lowercased, and shingles are weighted by frequency. A text
    with fewer than ``shingle_words`` words is one shingle. Null text or text without words hashes to zero.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_SLICE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_SLICE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_texts(text, hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Rows with a null id are included; the component id is null only
    if all ids in the component are. Other columns are ignored, and empty input yields empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "first.component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. Ties are broken by a hash of the row's content.
    """
    keys_df = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("key = first.key")
        .select("key.*")
        .distinct()
    )
    tie_break = xxhash64(struct("*").dropFields("text").cast("string"))
    rows_df = docs.select(
        document_key(docs).alias("key"),
        struct("*").alias("row"),
        tie_break.alias("tie_break"),
    )
    # Grouping and joining on the same top-level columns means the texts are shuffled only once.
    deduped = rows_df.select("key.*", "row", "tie_break").groupBy(*keys_df.columns)
    deduped = deduped.agg(min_by("row", "tie_break").alias("row"))
    return deduped.join(keys_df.hint("merge"), keys_df.columns, "left_semi").select(
        "row.*"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its component's canonical document as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < 8:
        raise ValueError(
            "a shingle needs a word, and linked fingerprints must share one of their eight bytes"
        )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_df = docs.select("doc_id", document_key(docs).alias("key"), fingerprint_col)
    members_df = scratch_table(hashed_df)
    canonical_doc = expr("min(struct(key, doc_id AS component_id)) AS first")
    distinct_df = scratch_table(members_df.groupBy("fingerprint").agg(canonical_doc))
    roots_df = connected_components(
        spanning_links(distinct_df.select("fingerprint"), max_distance)
    )
    rooted_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted_df = scratch_table(
        rooted_df.withColumn("root", coalesce("root", "fingerprint"))
    )

    canonical_df = rooted_df.groupBy("root").agg(F.min("first").alias("first"))
    nodes_df, canonical_df, join_keys = salt_hot_keys(
        rooted_df.drop("first"), canonical_df, ["root"], get_skew_threshold(rooted_df)
    )
    labels_df = nodes_df.join(canonical_df, join_keys).select("fingerprint", "first")
    members_df, labels_df, join_keys = salt_hot_keys(
        members_df, labels_df, ["fingerprint"], get_skew_threshold(members_df)
    )
    return members_df.join(labels_df, join_keys)


def shard_masks(max_distance: int, num_fingerprints: int = 0) -> list[int]:
    """Return byte masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    At least half of such a pair's matching bytes lie in the same half of the fingerprint. If keys of that length
    give oversized shards for ``num_fingerprints``, longer keys are chosen by greedy set cover of all possible matches.
    """
    min_shared = 8 - max_distance
    key_len = math.ceil(math.log(num_fingerprints / PART_FINGERPRINTS + 1, 256))
    half = math.ceil(min_shared / 2)
    shard_keys = (
        [*combinations(range(4), half), *combinations(range(4, 8), half)]
        if key_len <= half
        else []
    )
    uncovered = (
        set() if shard_keys else set(map(frozenset, combinations(range(8), min_shared)))
    )
    candidates = list(combinations(range(8), min(key_len, min_shared)))
    while uncovered:
        coverage = {
            key: {positions for positions in uncovered if positions.issuperset(key)}
            for key in candidates
        }
        shard_keys.append(max(coverage, key=lambda candidate: len(coverage[candidate])))
        uncovered -= coverage[shard_keys[-1]]
    return [
        int.from_bytes([0xFF * (pos in key) for pos in range(8)], "little", signed=True)
        for key in shard_keys
    ]


def spanning_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` with the same connectivity as all near-duplicate pairs.

    ``fingerprints`` must be distinct. Each tile emits a spanning forest instead of all its pairs,
    so the number of edges is linear in the size of a near-duplicate cluster.
    """
    masks = explode(
        lit(shard_masks(max_distance, fingerprints.count())).cast("array<long>")
    )
    entries_df = fingerprints.withColumn("mask", masks).withColumn(
        "shard", expr("fingerprint & mask")
    )
    hot_shards_df = hot_keys(entries_df, ["mask", "shard"], PART_FINGERPRINTS)
    if hot_shards_df is not None:
        entries_df = (
            entries_df.join(hot_shards_df, ["mask", "shard"], "left")
            .withColumn("part", expr("pmod(xxhash64(fingerprint), salts)"))
            .withColumn(
                "other",
                expr("explode_outer(array_remove(sequence(0L, salts - 1), part))"),
            )
            .selectExpr(
                "fingerprint",
                "mask",
                "shard",
                "least(part, other) * salts + greatest(part, other) AS tile",
            )
        )
    tile_cols = entries_df.drop("fingerprint").columns
    tiles_df = (
        entries_df.repartition(get_task_count(entries_df.sparkSession), *tile_cols)
        .groupBy(*tile_cols)
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .filter("size(fingerprints) > 1")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["fingerprints"].value_lengths().to_numpy().astype(np.int64)
            for batch_slice in bounded_slices(sizes**2, PAIRS_PER_SLICE):
                yield _link_tiles(batch[batch_slice], max_distance)

    return tiles_df.select("mask", "fingerprints").mapInArrow(
        build_edges, "node long, parent long"
    )


def _link_tiles(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tile_ids = np.repeat(
        np.arange(len(tiles)), tiles["fingerprints"].value_lengths().to_numpy()
    )
    values = tiles["fingerprints"].flatten().to_numpy()
    values = values[np.lexsort((values, tile_ids))]
    masks = tiles["mask"].to_numpy()[tile_ids]

    left, right, shared_bytes = _count_shared_bytes(tile_ids, values, masks)
    is_candidate = shared_bytes >= 8 - max_distance
    left = left[is_candidate]
    right = right[is_candidate]
    is_match = (
        np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= max_distance
    )

    roots = values[find_local_roots(len(values), left[is_match], right[is_match])]
    return pa.record_batch(
        {"node": values[roots != values], "parent": roots[roots != values]}
    )


def _count_shared_bytes(
    tile_ids: np.ndarray, values: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pairs of entries that share a posting list within a tile, and their matching byte counts.

    Shard key bytes are constant within a tile, so they are counted without being indexed.
    """
    is_key_byte = masks.view(np.uint8).reshape(-1, 8) != 0
    # A one-byte shard key must still be indexed, since it may be the only byte a pair shares.
    is_key_byte &= is_key_byte.sum(axis=1, keepdims=True) > 1
    entry, position = np.nonzero(~is_key_byte)
    posting_list = (tile_ids[entry] * 8 + position) * 256 + values.view(
        np.uint8
    ).reshape(-1, 8)[entry, position]
    order = np.argsort(posting_list, kind="stable")
    entry = entry[order]
    posting_list = posting_list[order]
    indices = np.arange(len(order))
    num_following = (
        np.searchsorted(posting_list, posting_list, side="right") - indices - 1
    )
    right_entries = entry[
        np.repeat(indices + 1, num_following) + ragged_range(num_following)
    ]
    pairs, counts = np.unique(
        np.repeat(entry, num_following) * len(values) + right_entries,
        return_counts=True,
    )
    left, right = np.divmod(pairs, len(values))
    return left, right, counts + is_key_byte.sum(axis=1)[left]
