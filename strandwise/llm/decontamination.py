"""Find document passages that overlap a benchmark, so that a model is not evaluated on its training data.

All benchmark windows (word n-grams) are compiled into one Aho-Corasick automaton, which scans each document once.
Texts are compared as words: runs of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased.

The automaton operates on integer word IDs, so its size does not depend on word length. Each distinct benchmark
word has a unique ID, which keeps matching exact.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from strandwise.functions.positions import expand_ranges
from strandwise.llm import texts
from strandwise.llm.automaton import NO_WORD, Automaton
from strandwise.llm.texts import document_key, to_utf8_bytes
from strandwise.operators.distribution import prepare_lookup
from strandwise.sources.workspace import scratch_table

WINDOW_WORDS = 10
# Maximum nodes per automaton. At this size it uses 200 MB in each Python worker.
MAX_AUTOMATON_NODES = 12 << 20
# This many bytes of item text and IDs count as one extra node, so the limit also bounds the memory used by long words.
BYTES_PER_NODE = 16

_MATCHES_SCHEMA = """struct<n_words: long, n_hit: long, item_ids: array<string>,
                      spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""
_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"


class _BenchmarkMatcher(NamedTuple):
    """An ``automaton`` over ``vocabulary`` indices. ``window_nodes`` is sorted and parallel to ``window_items``."""

    vocabulary: pa.Array
    automaton: tuple
    window_nodes: np.ndarray
    window_items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_nodes: int = MAX_AUTOMATON_NODES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every row of ``docs``.

    ``fields`` are the benchmark's text columns, such as question and answer. A window is ``window_words``
    consecutive words of one field, or the whole field if it is shorter. A document word is a hit if it falls
    within a match of any window. ``spans`` are the maximal runs of hits, each given as half-open ranges
    of word indices and of code points in the original text. ``item_ids`` are sorted strings.

    Null text has no words, in either input. An item with a null ``item_id`` still matches but is not listed.
    Duplicate documents are preserved, and duplicate items count once. Existing columns with an output column's name
    are overwritten, and all others pass through. An empty benchmark matches nothing, and empty ``docs`` gives no rows.

    A single automaton and pass can handle a benchmark of over a million windows. A benchmark that needs more than
    ``automaton_nodes`` nodes is split into shards that are scanned in one pass each, with the same result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("long")
    node_cost = greatest(n_words - window_words + 1, lit(1)) * least(
        n_words, lit(window_words)
    )
    node_cost += octet_length(concat_ws("", "text", "item_id")) / BYTES_PER_NODE
    items = scratch_table(items.filter(n_words > 0).distinct())
    [(estimated_nodes,)] = items.select(F.sum(node_cost)).collect()
    num_shards = math.ceil((estimated_nodes or 1) / automaton_nodes)
    keyed_docs = docs.select(
        struct("*").alias("row"),
        document_key(docs).alias("key"),
        to_utf8_bytes("text").alias("text"),
    )

    scanned = keyed_docs.withColumn("found", lit(None).cast(_MATCHES_SCHEMA))
    for shard_index in range(num_shards):
        if shard_index:
            prior_matches = (
                scratch_table(scanned.select("key", "found"))
                .filter("found.n_hit > 0")
                .dropDuplicates(["key"])
            )
            scanned = keyed_docs.join(prepare_lookup(prior_matches), "key", "left")
        shard = items.filter(
            pmod(xxhash64("text", "item_id"), num_shards) == shard_index
        )
        scanned = scanned.withColumn(
            "found", _scan_text(col("text"), col("found"), shard, window_words)
        )

    row = col("row")
    for name in ("n_words", "n_hit", "item_ids", "spans"):
        row = row.withField(name, col("found")[name])
    return scanned.select(row.alias("row")).select("row.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that have no hits, unchanged. ``options`` are passed to :func:`find_contamination`."""
    wrapped_docs = docs.select("doc_id", "text", struct("*").alias("original"))
    return (
        find_contamination(wrapped_docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("original.*")
    )


def _scan_text(
    text: Column, prior_matches: Column, items: DataFrame, window_words: int
) -> Column:
    """Match the windows of ``items`` against ``text`` and merge the result with ``prior_matches``."""
    texts.limit_arrow_batches(items.sparkSession)
    matcher_broadcast = items.sparkSession.sparkContext.broadcast(
        tuple(_build_matcher(items.toArrow(), window_words))
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def scan_texts(text_batch: pa.Array, prior_batch: pa.Array) -> pa.Array:
        matches, prior = [], prior_batch.to_pylist()
        for text_slice in texts.text_slices(text_batch):
            matches += _scan_slice(
                text_slice,
                prior[len(matches) : len(matches) + len(text_slice)],
                _BenchmarkMatcher(*matcher_broadcast.value),
            )
        return pa.array(matches, prior_batch.type)

    return scan_texts(text, prior_matches)


def _build_matcher(items: pa.Table, window_words: int) -> _BenchmarkMatcher:
    words = texts.extract_lowercase_words(items["text"].combine_chunks())
    word_counts = np.diff(words.bounds)
    item_indices, starts = expand_ranges(
        words.bounds[:-1], np.maximum(word_counts - window_words + 1, 1)
    )
    automaton, nodes = Automaton.build(
        words.ids, starts, np.minimum(word_counts, window_words)[item_indices]
    )
    order = np.argsort(nodes)
    windows = nodes[order].astype(np.int32), item_indices[order].astype(np.int32)
    return _BenchmarkMatcher(
        words.distinct, tuple(automaton), *windows, items["item_id"].combine_chunks()
    )


def _scan_slice(
    text_slice: pa.Array, prior_matches: list[dict | None], matcher: _BenchmarkMatcher
) -> list[dict]:
    """Scan all texts in a slice as one sequence, with a separator after each so that no match spans two texts."""
    words = texts.extract_lowercase_words(text_slice)
    # Look up the vocabulary in the slice's words, since they make the smaller hash table to build.
    positions = pc.index_in(matcher.vocabulary, words.distinct)
    word_ids = np.full(len(words.distinct), NO_WORD, np.int32)
    word_ids[positions.drop_null().to_numpy()] = np.flatnonzero(positions.is_valid())
    starts, ends, nodes = Automaton(*matcher.automaton).search(
        np.insert(word_ids[words.ids], words.bounds[1:], NO_WORD)
    )

    word_counts = np.diff(words.bounds).tolist()
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    matches = [
        prior or {"n_words": count, "n_hit": 0, "item_ids": [], "spans": []}
        for prior, count in zip(prior_matches, word_counts)
    ]
    order = np.argsort(starts)
    bounds = np.searchsorted(starts[order], doc_offsets)
    for i in np.flatnonzero(np.diff(bounds)):
        doc_hits = order[bounds[i] : bounds[i + 1]]
        offset = doc_offsets[i]
        item_ids = sorted(
            {*matches[i]["item_ids"], *_holders(matcher, nodes[doc_hits])}
        )
        hit_spans = _build_hit_spans(
            text_slice[i].as_py(),
            starts[doc_hits] - offset,
            ends[doc_hits] - offset,
            matches[i]["spans"],
        )
        matches[i] |= hit_spans | {"item_ids": item_ids}
    return matches


def _holders(matcher: _BenchmarkMatcher, nodes: np.ndarray) -> list[str]:
    nodes = np.unique(nodes).astype(matcher.window_nodes.dtype)
    starts, ends = (
        np.searchsorted(matcher.window_nodes, nodes, side) for side in ("left", "right")
    )
    item_indices = np.unique(
        matcher.window_items[expand_ranges(starts, ends - starts)[1]]
    )
    return matcher.item_ids.take(item_indices).drop_null().to_pylist()


def _build_hit_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, prior_spans: list[dict]
) -> dict:
    """Merge matched word ranges with ``prior_spans`` and return ``n_hit`` and ``spans``, with code point offsets."""
    data = np.frombuffer(text, np.uint8)
    byte_offsets = _find_true_runs(texts.BYTE_CLASSES[data] == texts.WORD)
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(byte_offsets) + 1)
        for indices in (starts, ends)
    )
    is_hit = np.cumsum(start_counts - end_counts) > 0
    for span in prior_spans:
        is_hit[span["first_word"] : span["end_word"]] = True
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    spans = [
        {
            "first_word": start,
            "end_word": end,
            "start": char_offsets[start, 0],
            "end": char_offsets[end - 1, 1],
        }
        for start, end in _find_true_runs(is_hit)
    ]
    return {"n_hit": is_hit.sum(), "spans": spans}


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values, one run per row."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
