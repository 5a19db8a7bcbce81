"""Byte-level byte-pair encoding with a given vocabulary.

Each task dictionary-encodes the words of its documents in a streaming pass. Spark's higher-order functions
apply the ranked merges to each new word, and the documents are then reassembled from the results.
There is no shuffle, so neither skew from frequent words nor an ever-growing word list can slow a job down.
"""

import base64
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    arrow_udf,
    crc32,
    get,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from strandwise.llm.bpe_words import SPLIT_PATTERN, WordSplitter
from strandwise.llm.expressions import let, literal
from strandwise.llm.texts import limit_arrow_batches, text_slices, to_utf8_bytes
from strandwise.operators.distribution import SPLIT_BYTES, estimate_size_bytes
from strandwise.schemas import INT, LONG, struct

# A task resets its word dictionary once it holds more than this many distinct words.
KNOWN_WORDS = 1 << 21
# Splitting uses dozens of bytes of memory per byte of text, so it runs on small slices.
BYTES_PER_SPLIT = 1 << 18
# Spark map lookups are linear scans, so the rank map is split into this many hash buckets.
RANK_BUCKETS = 1 << 15
OUTPUTS = {
    "token_ids": ArrayType(INT),
    "n_tokens": LONG,
    "packed_ids": BinaryType(),
    "decoded": BinaryType(),
}

# Spark expressions represent byte arrays as strings in this encoding, with one character per byte.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the pre-tokenization pattern that splits text into words."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pieces(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unassigned ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids",),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's full ``text`` without special tokens, and return its ``carry`` columns and the ``outputs``.

    The available outputs are ``token_ids``, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the ids decoded back to bytes, for a round-trip check in the same pass).

    A word that is already a token is not split. In other words, the adjacent pair with the lowest rank merges
    first, with ties going to the leftmost pair. A null or empty text has no tokens. Each input row produces one
    output row, regardless of its id or duplicates, and empty input gives empty output. Other columns are ignored,
    and an output replaces a ``carry`` column of the same name.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    input_df = docs.select(
        F.struct(*carry).alias("row"), to_utf8_bytes("text").alias("text")
    )
    # Coalesce small partitions: the more text a task reads, the higher the hit rate of its word dictionary.
    if (size_bytes := estimate_size_bytes(docs)) < 2**31 * SPLIT_BYTES:
        input_df = input_df.coalesce(
            max(spark.sparkContext.defaultParallelism, size_bytes // SPLIT_BYTES)
        )

    carry_schema = input_df.schema["row"].dataType
    block_schema = struct(
        known=INT,
        words=ArrayType(BinaryType()),
        rows=ArrayType(carry_schema),
        slots=ArrayType(BinaryType()),
    )
    blocks_df = input_df.mapInArrow(
        lambda batches: _dictionary_encode_words(batches, vocabulary), block_schema
    )

    words = transform("words", lambda word: F.decode(word, _SINGLE_BYTE_CHARSET))
    token_ids = let(
        _build_rank_map(vocabulary),
        lambda rank_map: transform(words, lambda word: _apply_merges(word, rank_map)),
    )

    output_schema = struct(
        **{field.name: field.dataType for field in carry_schema}
        | {name: OUTPUTS[name] for name in outputs}
    )
    pieces = vocabulary.pieces()
    return blocks_df.withColumn("words", token_ids).mapInArrow(
        lambda batches: _assemble_documents(batches, pieces, outputs), output_schema
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids decode to U+FFFD, and a null array returns null."""
    pieces = vocabulary.pieces()

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(
            id_lists.is_valid(), _concatenate_pieces(id_lists, pieces), None
        )

    return decode_ids(token_ids)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    buckets = [{} for _ in range(RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        key = token.decode(_SINGLE_BYTE_CHARSET)
        buckets[zlib.crc32(key.encode()) % RANK_BUCKETS][key] = rank
    return literal(buckets, "array<map<string, int>>")


def _apply_merges(word: Column, rank_map: Column) -> Column:
    """Apply BPE merges to one word and return its token ids.

    The aggregation state holds ``cuts``, the start position of each piece followed by the end of the word,
    and ``ranks``, the rank each piece would have if merged with the next.
    """

    def lookup_rank(piece: Column) -> Column:
        return let(
            piece,
            lambda key: rank_map[
                crc32(key.cast("binary")).bitwiseAND(RANK_BUCKETS - 1)
            ][key],
        )

    def get_span(
        boundaries: Column, start: Column, index: Column, num_pieces: int
    ) -> Column:
        return substring(word, start, get(boundaries, index + num_pieces) - start)

    def init_state(boundaries: Column) -> Column:
        ranks = transform(
            boundaries, lambda start, i: lookup_rank(get_span(boundaries, start, i, 2))
        )
        return F.struct(boundaries.alias("cuts"), ranks.alias("ranks"))

    def merge_pair(boundaries: Column, ranks: Column, removed_index: Column) -> Column:
        def update_ranks(new_boundaries: Column) -> Column:
            new_ranks = transform(
                new_boundaries,
                lambda start, i: when(i >= removed_index, ranks[i + 1])
                .when(i < removed_index - 2, ranks[i])
                .otherwise(lookup_rank(get_span(new_boundaries, start, i, 2))),
            )
            return F.struct(new_boundaries.alias("cuts"), new_ranks.alias("ranks"))

        return let(array_remove(boundaries, boundaries[removed_index]), update_ranks)

    def merge_step(state: Column, _: Column) -> Column:
        def merge_best_pair(ranks: Column) -> Column:
            best_position = array_position(ranks, array_min(ranks)).cast("int")
            return let(
                best_position,
                lambda position: when(position.isNull(), state).otherwise(
                    merge_pair(state["cuts"], ranks, position)
                ),
            )

        return let(state["ranks"], merge_best_pair)

    def to_token_ids(state: Column) -> Column:
        boundaries = state["cuts"]
        return transform(
            F.slice(boundaries, 1, size(boundaries) - 1),
            lambda start, i: lookup_rank(get_span(boundaries, start, i, 1)),
        )

    merged_ids = let(
        sequence(lit(1), length(word) + 1),
        lambda boundaries: aggregate(
            boundaries, init_state(boundaries), merge_step, to_token_ids
        ),
    )
    return when(lookup_rank(word).isNull(), merged_ids).otherwise(
        array(lookup_rank(word))
    )


def _dictionary_encode_words(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: the new dictionary ``words`` after the first ``known``, and each document's word ids."""
    splitter = WordSplitter(vocabulary.pattern, vocabulary.ranks)
    known_words = pa.array([], pa.binary())
    for batch in batches:
        known_words = (
            known_words if len(known_words) <= KNOWN_WORDS else known_words[:0]
        )
        documents = pa.concat_arrays(
            [
                splitter.split(texts)
                for texts in text_slices(batch["text"], BYTES_PER_SPLIT)
            ]
        )
        words = documents.flatten().dictionary_encode()
        # Look up the known words in the batch dictionary, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(known_words, words.dictionary)
        word_ids = np.full(len(words.dictionary), -1, np.int32)
        word_ids[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_indices = np.flatnonzero(word_ids < 0)
        word_ids[new_indices] = len(known_words) + np.arange(len(new_indices))

        packed_word_ids = _pack_token_ids(
            _regroup_like(pa.array(word_ids).take(words.indices), documents)
        )
        columns = {
            "words": words.dictionary.take(new_indices),
            "rows": batch["row"],
            "slots": packed_word_ids,
        }
        block = {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
        yield pa.record_batch(
            {"known": pa.array([len(known_words)], pa.int32())} | block
        )
        known_words = pa.concat_arrays([known_words, columns["words"]])
        pa.default_memory_pool().release_unused()


def _assemble_documents(
    batches: Iterable[pa.RecordBatch], pieces: pa.Array, outputs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebuild documents from in-order :func:`_dictionary_encode_words` blocks whose ``words`` are now token id lists."""
    column_builders = {
        "token_ids": lambda ids: ids,
        "n_tokens": lambda ids: ids.value_lengths().cast(pa.int64()),
        "packed_ids": _pack_token_ids,
        "decoded": lambda ids: _concatenate_pieces(ids, pieces),
    }
    dictionary = pa.array([], pa.list_(pa.int32()))
    for block in (block for batch in batches for block in batch.to_struct_array()):
        dictionary = pa.concat_arrays(
            [
                dictionary[: block["known"].as_py()],
                block["words"].values.cast(dictionary.type),
            ]
        )
        packed_word_ids = block["slots"].as_py()
        word_tokens = dictionary.take(np.frombuffer(b"".join(packed_word_ids), "<i4"))
        ids = pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.cumsum([0, *map(len, packed_word_ids)]) // 4),
            word_tokens.values,
        )
        rows = block["rows"].values
        yield pa.record_batch(
            dict(zip(rows.type.names, rows.flatten()))
            | {name: column_builders[name](ids) for name in outputs}
        )
        pa.default_memory_pool().release_unused()


def _concatenate_pieces(id_lists: pa.Array, pieces: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    token_bytes = pieces.take(
        pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(pieces))), ids, None
        )
    )
    return pc.binary_join(
        _regroup_like(
            token_bytes.fill_null("\N{REPLACEMENT CHARACTER}".encode()), id_lists
        ),
        b"",
    )


def _regroup_like(values: pa.Array, lists: pa.Array) -> pa.Array:
    """Group ``values`` into lists with the same lengths as ``lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lists.value_lengths().fill_null(0))), values
    )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )
