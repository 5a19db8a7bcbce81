"""Line-level deduplication across documents, to remove boilerplate such as menus, notices and signatures.

Only line hashes are sorted, and the results are joined back as one compressed bitmap per document. The
range partitioning key also includes the document and line position, so a line that occurs in every document
is spread over many tasks instead of causing skew.
"""

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    replace,
    size,
    spark_partition_id,
    struct,
    when,
)

from strandwise.llm.texts import document_key, map_texts
from strandwise.operators.distribution import prepare_lookup
from strandwise.sources.workspace import scratch_table

MIN_LINE_LENGTH = 10

# A line is identified by the first 128 bits of the SHA-256 of its normalized text.
_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_length: int = MIN_LINE_LENGTH
) -> DataFrame:
    """Remove the duplicate lines found by :func:`build_keep_bitmaps` from each row's ``text``.

    Adds ``n_lines`` (the original line count) and ``n_dropped`` (the number removed), replacing existing columns
    with those names. All other columns pass through. Null or empty text counts as one empty line and is unchanged.
    Text that loses every line becomes empty, and empty input gives empty output. IDs may be integers or strings.
    """
    keyed_docs = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    joined = keyed_docs.join(
        prepare_lookup(build_keep_bitmaps(docs, min_length)), "key", "left"
    )
    text = col("row.text").cast("string")
    count_columns = {
        "n_lines": coalesce(
            octet_length(text) - octet_length(replace(text, lit("\n"))), lit(0)
        )
        + 1,
        "n_dropped": coalesce("n_dropped", lit(0)),
    }
    row = col("row").withField("text", filter_lines(text, col("keep")))
    for name, value in count_columns.items():
        row = row.withField(name, value.cast("long"))
    return joined.select(inline(array(row)))


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_LINE_LENGTH) -> DataFrame:
    """Return ``key``, ``n_dropped`` and a ``keep`` bitmap for each document that has lines to drop.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_length`` code points is kept only in the smallest ``doc_id`` that contains it, where
    all its occurrences are kept. Rows that share an ID count as one document, and null IDs sort last.

    ``key`` is :func:`~strandwise.llm.texts.document_key`. ``keep`` is zlib-compressed and has one bit per line,
    most significant bit first. It ends with the byte containing the last dropped line; all later lines are kept.
    """
    hashes = map_texts(
        "text",
        lambda texts: _hash_lines(texts, min_length),
        "array<struct<position: int, high: long, low: long>>",
    )
    lines = docs.select(document_key(docs).alias("key"), hashes.alias("lines")).select(
        "key.*", inline("lines")
    )
    # Range partitioning samples its input first, so materialize it to avoid reading and hashing the texts twice.
    lines = scratch_table(lines.withColumn("reader", spark_partition_id()))
    sort_keys = [*_HASH_COLUMNS, "id", "position", "text_hash"]
    partitioned = lines.repartitionByRange(*sort_keys, "reader").select(*sort_keys)
    schema = partitioned.schema.toNullable().add("repeats", "boolean")
    flagged = scratch_table(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            _stream_first_occurrences, schema
        )
    )

    # At most two hashes per partition touch a boundary, so the table of their owners is small enough to broadcast.
    boundary_rows = flagged.filter("NOT repeats")
    owners = broadcast(
        boundary_rows.groupBy(*_HASH_COLUMNS).agg(F.min("id").alias("owner"))
    )
    dropped = flagged.filter("repeats").unionByName(
        boundary_rows.join(owners, _HASH_COLUMNS).filter("id > owner").drop("owner")
    )
    positions = dropped.groupBy(struct("id", "text_hash").alias("key")).agg(
        collect_set("position").alias("gone")
    )
    return positions.select(
        "key", size("gone").alias("n_dropped"), _build_bitmap(col("gone")).alias("keep")
    )


def filter_lines(text: Column, keep_bitmap: Column) -> Column:
    """Return the lines kept by the bitmap, joined by line feeds. A null bitmap leaves the text unchanged."""

    def apply_bitmap(content: bytes, bitmap: bytes) -> bytes:
        lines = content.split(b"\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
        return b"\n".join(
            [line for line, keep in zip(lines, bits) if keep] + lines[len(bits) :]
        )

    @arrow_udf("binary")
    def apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        pairs = zip(texts, bitmaps.to_pylist())
        return pa.array(
            (
                bitmap and apply_bitmap(content.as_py(), bitmap)
                for content, bitmap in pairs
            ),
            pa.binary(),
        )

    return coalesce(
        apply_bitmaps(
            when(keep_bitmap.isNotNull(), text).cast("binary"), keep_bitmap
        ).cast("string"),
        text,
    )


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    positions, digests, offsets = [], [], [0]
    for text in texts.to_pylist():
        for position, line in enumerate(text.lower().split(b"\n")):
            normalized = line.strip()
            if (
                len(normalized) >= 4 * min_length
                or len(normalized.decode(errors="replace")) >= min_length
            ):
                positions.append(position)
                digests.append(sha256(normalized).digest())
        offsets.append(len(positions))
    hash_words = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)
    lines = pa.StructArray.from_arrays(
        [pa.array(positions, pa.int32()), *hash_words.T[:2]],
        ["position", *_HASH_COLUMNS],
    )
    return pa.ListArray.from_arrays(offsets, lines)


def _stream_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag duplicates in one sorted partition, carrying only the current hash's first occurrence between batches.

    Occurrences in a later document are emitted with ``repeats`` set to true. The first hash may have started in an
    earlier partition, so its other occurrences are emitted unresolved, with ``repeats`` set to false. So is the
    first occurrence of the last hash, which identifies the owning document for later partitions.
    """
    carryover = first_hash = None
    for batch in filter(len, batches):
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        high, low, ids = (np.asarray(batch[name]) for name in (*_HASH_COLUMNS, "id"))
        first_hash = first_hash or (high[0], low[0])
        is_first = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        first_indices = np.flatnonzero(is_first)
        is_duplicate = ids != ids[first_indices][np.cumsum(is_first) - 1]
        emit_mask = is_duplicate | ((high == first_hash[0]) & (low == first_hash[1]))
        yield batch.append_column("repeats", pa.array(is_duplicate)).filter(emit_mask)
        carryover = batch.take(first_indices[-1:])
    if carryover is not None:
        yield carryover.append_column("repeats", pa.array([False]))


def _build_bitmap(dropped_positions: Column) -> Column:
    def encode_bitmap(positions: np.ndarray) -> bytes:
        keep_mask = np.ones(8 * (positions.max() // 8 + 1), bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask))

    @arrow_udf("binary")
    def compress_bitmaps(position_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                encode_bitmap(positions.values.to_numpy())
                for positions in position_lists
            ],
            pa.binary(),
        )

    return compress_bitmaps(dropped_positions)
