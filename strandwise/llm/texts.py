"""Utilities for applying Arrow UDFs to size-bounded slices of texts and for tokenizing them."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit
from pyspark.sql.types import IntegralType

BATCH_BYTES = 2 << 20
SLICE_BYTES = 3 << 20
# Added to each text's byte length so that slices of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 256

SPACE, WORD, SYMBOL = range(3)
# Words consist of ASCII letters, ASCII digits and all non-ASCII bytes.
BYTE_CLASSES = np.full(256, WORD, np.int8)
BYTE_CLASSES[[*range(ord(" ") + 1), 0x7F]] = SPACE
BYTE_CLASSES[list(string.punctuation.encode())] = SYMBOL


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless already configured; Spark's default is too large for text."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key(docs: DataFrame) -> Column:
    """Build a non-null composite key of ``doc_id`` and text hash, to distinguish documents that share an id.

    The key sorts by id, nulls last. Non-integer ids are compared as strings.
    """
    is_integer = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    id_expr = (
        f"coalesce(bigint(doc_id), {2**63 - 1})"
        if is_integer
        else r"coalesce(string(doc_id), '\U0010FFFF')"
    )
    return expr(f"struct({id_expr} AS id, xxhash64(string(text)) AS text_hash)")


def bounded_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices that each cost at most ``limit``, excluding their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(costs)])
    )


def text_slices(texts: pa.Array, max_bytes: int | None = None) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` (default ``SLICE_BYTES``) without splitting any text."""
    costs = pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    return (texts[part] for part in bounded_slices(costs, max_bytes or SLICE_BYTES))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of a text column, passed as binary arrays without nulls."""

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(part) for part in text_slices(texts)])
        pa.default_memory_pool().release_unused()
        return results

    limit_arrow_batches(SparkSession.active())
    return apply_to_slices(to_utf8_bytes(text))


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Those of text ``i`` are ``distinct[ids[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> Tokens:
    """Extract each text's maximal runs of bytes selected by ``mask``, verbatim, from :func:`flatten_bytes` output."""
    prev_selected = np.append(False, mask)
    prev_selected[offsets] = False
    is_start = mask & ~prev_selected[:-1]
    runs = unflatten_bytes(
        data[mask], np.flatnonzero(np.append(is_start[mask], True))
    ).dictionary_encode()
    return Tokens(
        runs.dictionary,
        runs.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
    )


def extract_lowercase_words(texts: pa.Array) -> Tokens:
    """Extract the words of each text, lowercasing ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    return extract_byte_runs(
        np.frombuffer(data.tobytes().lower(), np.uint8),
        offsets,
        BYTE_CLASSES[data] == WORD,
    )


def tokenize(texts: pa.Array, symbols: bool = False) -> Tokens:
    """Split each text into lowercase words, including runs of punctuation if ``symbols`` is set."""
    tokens, counts = zip(*[_split_tokens(part, symbols) for part in text_slices(texts)])
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate([[0], *counts]).cumsum(),
    )


def _split_tokens(texts: pa.Array, symbols: bool) -> tuple[pa.Array, np.ndarray]:
    lowercased = [
        f"{text.decode(errors='replace').lower()} ".encode()
        for text in texts.to_pylist()
    ]
    data = np.frombuffer(b"".join(lowercased), np.uint8)
    classes = BYTE_CLASSES[data]
    in_token = classes != SPACE if symbols else classes == WORD
    is_start = in_token & (np.diff(classes, prepend=np.int8(SPACE)) != 0)
    offsets = np.flatnonzero(np.append(is_start[in_token], True))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_token])]
    ends = np.searchsorted(
        np.flatnonzero(is_start), np.cumsum([len(text) for text in lowercased])
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), np.diff(
        ends, prepend=0
    )
