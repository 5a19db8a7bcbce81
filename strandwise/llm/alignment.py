"""Token alignment between two tokenizers, as needed for distillation between models with different vocabularies.

Each text is split into byte ranges, and each range produces a :class:`~strandwise.llm.fragments.Fragment`. A text
that fits in one range is aligned without a shuffle. The ranges of a longer text are repartitioned across the
cluster and their fragments are merged with a tree reduction, which balances tokenization across tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    first,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
)
from pyspark.sql.types import StructType

from strandwise.llm import texts
from strandwise.llm.fragments import Fragment, Groups
from strandwise.llm.tokenizer_pair import PairEncoder, TokenizerPair
from strandwise.operators.distribution import get_task_count
from strandwise.sources.workspace import scratch_table

CHUNK_BYTES = 1 << 15
FAN_IN = 16
# Tokens use roughly 20 times as much memory as their source text.
SLICE_BYTES = 1 << 20

OUTPUTS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_ends": "array<int>",
    "b_ends": "array<int>",
    "byte_ends": "array<int>",
    "listing": "string",
    "links": "binary",
}
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_Batches = Iterator[pa.RecordBatch]


def align(
    docs: DataFrame,
    pair: TokenizerPair,
    outputs: Sequence[str] = ("a_ids", "b_ids", "a_ends", "b_ends", "byte_ends"),
    keep_columns: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Align the two tokenizations of each row's full text, prefixed with a space.

    Returns one row per input row, containing ``keep_columns`` and the selected ``OUTPUTS``. ``a_ends``, ``b_ends``
    and ``byte_ends`` are the end offsets of each group in ``a_ids``, ``b_ids`` and the text bytes. ``listing``
    formats the groups as ``a1,a2|b1;a3|b2,b3``. ``links`` packs the pairs of ids that end at the same offset, one
    per group, for :func:`count_links` and :func:`score_links`.

    A text has no tokens if it is null or empty, or if either tokenizer does not round-trip it byte for byte.
    Duplicate rows and ids are aligned independently, and empty input gives empty output. An output replaces a kept
    column of the same name, and other columns are ignored. The result does not depend on ``chunk_bytes`` or
    ``fan_in``. A span with no word boundary, such as one repeated letter, is tokenized in a single task because
    splitting it could change its tokens.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be at least 1, and fan_in at least 2")
    spark = docs.sparkSession
    texts.limit_arrow_batches(spark)
    pair_broadcast = spark.sparkContext.broadcast(tuple(pair))
    prefixed_text = concat(lit(" "), nullif(col("text").cast("string"), lit("")))
    input_df = docs.select(
        struct(*keep_columns).alias("row"),
        texts.to_utf8_bytes(prefixed_text).alias("text"),
    )

    def build_outputs(
        source_df: DataFrame, get_fragments: Callable[[_Batches], Iterator]
    ) -> DataFrame:
        def build_output_batches(batches: _Batches) -> _Batches:
            builder = _OutputBuilder(TokenizerPair(*pair_broadcast.value))
            for batch, fragments in get_fragments(batches):
                groups = [fragment.groups() for fragment in fragments]
                yield pa.record_batch(
                    [batch["row"], *builder.columns(groups, outputs)], ["row", *outputs]
                )

        output_ddl = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
        return source_df.mapInArrow(
            build_output_batches, _extend_schema(source_df.select("row"), output_ddl)
        )

    def encode_chunks(
        batches: _Batches,
    ) -> Iterator[tuple[pa.RecordBatch, list[Fragment]]]:
        encoder = PairEncoder(TokenizerPair(*pair_broadcast.value))
        for chunks in _slice_batches(batches):
            yield chunks, list(_build_fragments(encoder, chunks))
            pa.default_memory_pool().release_unused()

    def encode_and_pack(batches: _Batches) -> _Batches:
        for chunks, fragments in encode_chunks(batches):
            yield chunks.select(_CHUNK_POSITION_COLUMNS).append_column(
                "fragment", pa.array(map(Fragment.pack, fragments), pa.binary())
            )

    def unpack_fragments(
        batches: _Batches,
    ) -> Iterator[tuple[pa.RecordBatch, list[Fragment]]]:
        return (
            (batch, list(map(Fragment.unpack, batch["fragment"].to_pylist())))
            for batch in batches
        )

    is_long = length("text") > chunk_bytes
    aligned_df = build_outputs(
        input_df.filter(~is_long).selectExpr("*", "0 AS low", "length(text) AS high"),
        encode_chunks,
    )
    chunks_df = scratch_table(
        _split_into_chunks(input_df.filter(is_long), pair_broadcast, chunk_bytes)
    )
    [(max_parts,)] = chunks_df.select(F.max("parts")).collect()
    if max_parts:
        repartitioned_df = chunks_df.repartition(
            get_task_count(spark), "row_no", "part"
        )
        fragments_df = repartitioned_df.mapInArrow(
            encode_and_pack,
            _extend_schema(
                repartitioned_df.select(_CHUNK_POSITION_COLUMNS), "fragment binary"
            ),
        )
        aligned_df = aligned_df.union(
            build_outputs(
                _tree_reduce(fragments_df, max_parts, fan_in), unpack_fragments
            )
        )

    output_row = reduce(
        lambda acc, name: acc.withField(name, col(name)), outputs, col("row")
    )
    return aligned_df.select(output_row.alias("row")).select("row.*")


def count_links(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Aggregate ``links`` into a ``count`` per ``a_id`` and ``b_id``.

    ``is_best`` marks the most frequent links for each B id. When two tokens end at the same offset, one is a suffix
    of the other, so the result is bounded to about one row per vocabulary byte regardless of corpus size.
    """
    link_dtype = _link_dtype(pair)
    b_vocab_size = len(pair.b_bytes)

    def count_per_batch(batches: _Batches) -> _Batches:
        for batch in batches:
            links, counts = np.unique(
                texts.flatten_bytes(batch["links"])[0].view(link_dtype),
                return_counts=True,
            )
            yield pa.record_batch({"link": links.astype(np.int64), "size": counts})

    link_counts = (
        aligned_df.select("links")
        .mapInArrow(count_per_batch, "link long, size long")
        .groupBy("link")
    )
    link_counts = link_counts.agg(F.sum("size").alias("count"))
    id_pairs_df = link_counts.selectExpr(
        f"link div {b_vocab_size} AS a_id", f"link % {b_vocab_size} AS b_id", "count"
    )
    return id_pairs_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are the most frequent for their B id) and ``count_sum`` to each row.

    ``counts_df`` comes from :func:`count_links`, whose bounded size makes it safe to broadcast. Links missing from
    it have a count of 0.
    """
    link_dtype = _link_dtype(pair)
    lookup_table = counts_df.selectExpr(
        f"a_id * {len(pair.b_bytes)} + b_id AS link", "is_best", "count"
    ).toArrow()
    keys, *value_columns = (
        column.to_numpy() for column in lookup_table.sort_by("link").columns
    )
    keys = np.append(keys.astype(link_dtype), link_dtype.type(np.iinfo(link_dtype).max))
    lookup_broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        (keys, *[np.append(values, 0) for values in value_columns])
    )

    @arrow_udf(", ".join(f"{name} long" for name in _SCORE_COLUMNS))
    def score(packed_links: pa.Array) -> pa.Array:
        (keys, *value_columns), (data, byte_offsets) = (
            lookup_broadcast.value,
            texts.flatten_bytes(packed_links),
        )
        links = data.view(link_dtype)
        link_offsets = byte_offsets // link_dtype.itemsize
        indices = np.searchsorted(keys, links)
        indices[keys[indices] != links] = -1
        sums = [
            np.diff(np.append(0, values[indices].cumsum())[link_offsets])
            for values in value_columns
        ]
        return pa.StructArray.from_arrays(
            [np.diff(link_offsets), *sums], _SCORE_COLUMNS
        )

    scores = score("links")
    return aligned_df.withColumns({name: scores[name] for name in _SCORE_COLUMNS})


# Columns that identify the source row of a chunk or fragment and its position among that row's ``parts``.
_CHUNK_POSITION_COLUMNS = ["row", "row_no", "part", "parts"]


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _link_dtype(pair: TokenizerPair) -> np.dtype:
    """Return the narrowest dtype for ``a_id * b_vocab_size + b_id`` that leaves its maximum free as a sentinel."""
    return np.min_scalar_type(len(pair.a_bytes) * len(pair.b_bytes))


def _slice_batches(batches: _Batches) -> _Batches:
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy() + texts.ROW_OVERHEAD_BYTES
        )
        yield from (
            batch[row_slice]
            for row_slice in texts.bounded_slices(row_sizes, SLICE_BYTES)
            if batch.num_rows
        )


def _split_into_chunks(df: DataFrame, pair: Broadcast, chunk_bytes: int) -> DataFrame:
    """Return one row per byte range: the whole words it overlaps (``text``) and its ``low`` and ``high`` offsets in them."""

    def split_rows(batches: _Batches) -> _Batches:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            data, offsets = texts.flatten_bytes(row["text"])
            word_starts = TokenizerPair(*pair.value).word_starts(data, offsets)
            boundaries = np.arange(0, len(data), chunk_bytes)
            # Keep only the first chunk boundary within each word, so that no word is tokenized more than twice.
            word_indices, first_indices = np.unique(
                np.searchsorted(word_starts, boundaries, "right") - 1, return_index=True
            )
            lows, highs, chunk_starts = (
                boundaries[first_indices],
                np.append(boundaries[first_indices][1:], len(data)),
                word_starts[word_indices],
            )
            chunks = [
                data[start:end].tobytes()
                for start, end in zip(
                    chunk_starts, word_starts[np.searchsorted(word_starts, highs)]
                )
            ]
            source_rows = row.select(["row", "row_no"]).take(np.zeros(len(chunks), int))
            position_columns = [
                *source_rows.columns,
                np.arange(len(chunks)),
                np.full(len(chunks), len(chunks)),
            ]
            yield pa.record_batch(
                [*position_columns, chunks, lows - chunk_starts, highs - chunk_starts],
                [*_CHUNK_POSITION_COLUMNS, "text", "low", "high"],
            )

    numbered_df = df.withColumn("row_no", monotonically_increasing_id())
    columns_ddl = "part long, parts long, text binary, low long, high long"
    return numbered_df.mapInArrow(
        split_rows, _extend_schema(numbered_df.select("row", "row_no"), columns_ddl)
    )


def _build_fragments(
    encoder: PairEncoder, chunks: pa.RecordBatch
) -> Iterator[Fragment]:
    a, b, offsets = encoder.encode(chunks["text"])
    b_count_by_end = np.zeros(offsets[-1] + 1, np.int32)
    b_count_by_end[b.ends] = np.arange(1, len(b.ids) + 1)
    a_group_ends = np.flatnonzero(b_count_by_end[a.ends]) + 1
    group_byte_ends = a.ends[a_group_ends - 1]
    b_group_ends = b_count_by_end[group_byte_ends]

    byte_ranges = offsets[:-1, None] + np.stack([chunks["low"], chunks["high"]], axis=1)
    index_ranges = [
        np.searchsorted(ends, byte_ranges, "right").tolist()
        for ends in (a.ends, b.ends, group_byte_ends)
    ]
    for size, (a_low, a_high), (b_low, b_high), (low, high) in zip(
        np.diff(offsets), *index_ranges
    ):
        fragment_args = (
            a.ids[a_low:a_high],
            b.ids[b_low:b_high],
            a_group_ends[low:high] - a_low,
            b_group_ends[low:high] - b_low,
        )
        yield Fragment.of(*fragment_args) if size else Fragment(faithful=False)


def _tree_reduce(level_df: DataFrame, max_parts: int, fan_in: int) -> DataFrame:
    """Merge ``fan_in`` adjacent fragments at a time until each text has one. Fully merged texts skip later levels."""

    @arrow_udf("binary")
    def merge_fragments(fragment_lists: pa.Array) -> pa.Array:
        merged = (
            reduce(Fragment.then, map(Fragment.unpack, fragments.as_py()))
            for fragments in fragment_lists
        )
        return pa.array(map(Fragment.pack, merged), pa.binary())

    level_df = (
        level_df.groupBy(
            "row_no",
            expr(f"part div {fan_in} AS node"),
            expr(f"ceil(parts / {fan_in}) AS nodes"),
        )
        .agg(
            first("row").alias("row"),
            expr("sort_array(collect_list(struct(part, fragment))).fragment AS run"),
        )
        .select("row", "row_no", "node", "nodes", merge_fragments("run"))
        .toDF(*_CHUNK_POSITION_COLUMNS, "fragment")
    )
    if max_parts <= fan_in:
        return level_df
    level_df = scratch_table(level_df)
    return level_df.filter("parts = 1").union(
        _tree_reduce(level_df.filter("parts > 1"), -(-max_parts // fan_in), fan_in)
    )


class _OutputBuilder:
    """Builds the ``OUTPUTS`` columns from the alignment groups of complete texts."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair

    def columns(
        self, groups_per_text: list[Groups], names: Sequence[str]
    ) -> list[pa.Array]:
        groups = Groups().then(*groups_per_text)
        sizes = np.array(
            [
                (0, 0, 0),
                *[(len(g.a), len(g.b), len(g.a_sizes)) for g in groups_per_text],
            ]
        )
        a_offsets, b_offsets, group_offsets = sizes.cumsum(axis=0).T
        a_ends = groups.a_sizes.cumsum()
        b_ends = groups.b_sizes.cumsum()

        def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.astype(np.int32)
            )

        def to_relative_ends(ends: np.ndarray) -> pa.Array:
            return to_list_array(
                ends
                - np.repeat(
                    np.append(0, ends)[group_offsets[:-1]], np.diff(group_offsets)
                ),
                group_offsets,
            )

        column_builders = {
            "n_a": lambda: pa.array(np.diff(a_offsets)),
            "n_b": lambda: pa.array(np.diff(b_offsets)),
            "n_groups": lambda: pa.array(np.diff(group_offsets)),
            "a_ids": lambda: to_list_array(groups.a, a_offsets),
            "b_ids": lambda: to_list_array(groups.b, b_offsets),
            "a_ends": lambda: to_relative_ends(a_ends),
            "b_ends": lambda: to_relative_ends(b_ends),
            "byte_ends": lambda: to_relative_ends(
                self._a_lengths[groups.a].cumsum()[a_ends - 1]
            ),
            "listing": lambda: self._listing(
                groups, a_ends, b_ends, a_offsets + b_offsets
            ),
            "links": lambda: self._links(
                groups.a[a_ends - 1], groups.b[b_ends - 1], group_offsets
            ),
        }
        return [column_builders[name]() for name in names]

    @cached_property
    def _a_lengths(self) -> np.ndarray:
        return pc.binary_length(self._pair.a_bytes).to_numpy()

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = pa.array(np.arange(max(len(self._pair.a_bytes), len(self._pair.b_bytes))))
        return pc.binary_join_element_wise(ids.cast(pa.string()), "", ",")

    def _listing(
        self,
        groups: Groups,
        a_ends: np.ndarray,
        b_ends: np.ndarray,
        token_offsets: np.ndarray,
    ) -> pa.Array:
        """Write each id with a trailing comma, then replace the last comma of each group side with its delimiter."""
        is_a = np.repeat(
            np.tile([True, False], len(a_ends)),
            np.stack([groups.a_sizes, groups.b_sizes], 1).ravel(),
        )
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = groups.a, groups.b
        data, offsets = texts.flatten_bytes(self._numerals.take(ids))
        data = data.copy()
        data[offsets[a_ends + b_ends - groups.b_sizes] - 1] = ord("|")
        data[offsets[a_ends + b_ends] - 1] = ord(";")
        return pc.binary_slice(
            texts.unflatten_bytes(data, offsets[token_offsets]), 0, -1
        ).cast(pa.string())

    def _links(
        self, a_ids: np.ndarray, b_ids: np.ndarray, group_offsets: np.ndarray
    ) -> pa.Array:
        """Pack the links, sorted within each text for better compression and faster lookups."""
        links = (a_ids.astype(np.int64) * len(self._pair.b_bytes) + b_ids).astype(
            _link_dtype(self._pair)
        )
        for start, end in pairwise(group_offsets):
            links[start:end].sort()
        return texts.unflatten_bytes(
            links.view(np.uint8), group_offsets * links.itemsize
        ).cast(pa.binary())
