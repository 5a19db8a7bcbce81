"""Encode DNA sequences from Arrow batches as NumPy arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASES = "ACGT"
UNKNOWN = 4
SLAB_LETTERS = 1 << 20

_BYTE_TO_CODE = bytes(
    "ACGTacgt".find(chr(b)) % 4 if chr(b) in "ACGTacgt" else UNKNOWN for b in range(256)
)
_CODE_TO_BYTE = np.frombuffer(b"ACGTN", np.uint8)


class EncodedSequences:
    """A column of sequences concatenated into one array, with A, C, G and T encoded as 0 to 3 (case-insensitive).

    If ``strands`` is given, rows on the ``-`` strand are reverse-complemented.
    """

    def __init__(self, column: pa.Array, strands: pa.Array | None = None):
        if strands is not None:
            is_minus = pc.equal(strands, "-").fill_null(False)
            column = pc.if_else(
                is_minus, pc.binary_reverse(column.cast(pa.large_binary())), column
            )
        offsets = _get_offsets(column)
        self.offsets = offsets - offsets[0]
        raw_bytes = column.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        self.codes = np.frombuffer(raw_bytes.translate(_BYTE_TO_CODE), np.uint8)
        if strands is not None:
            complement_mask = np.repeat(np.asarray(is_minus), np.diff(offsets)) & (
                self.codes != UNKNOWN
            )
            self.codes = self.codes ^ (complement_mask * np.uint8(3))

    @cached_property
    def room(self) -> np.ndarray:
        """The maximum window width at each position: the distance to the next unknown base or the end of the row."""
        positions = np.arange(len(self.codes), dtype=np.int32)
        stops = np.repeat(self.offsets[1:].astype(np.int32), np.diff(self.offsets))
        np.copyto(stops, positions, where=self.codes == UNKNOWN)
        return np.minimum.accumulate(stops[::-1])[::-1] - positions

    def words(self, length: int, padding: int = 0) -> np.ndarray:
        """Return the base-4 code of the k-mer at each position. Only the first ``room`` bases of each are valid."""
        size = len(self.codes) + padding
        digits = np.pad(self.codes & 3, (0, padding + length))
        kmers = np.zeros(size, np.min_scalar_type(4**length - 1))
        for offset in range(length):
            kmers *= 4
            kmers += digits[offset : offset + size]
        return kmers

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each position and its offset within that row."""
        rows = np.searchsorted(self.offsets, positions, side="right") - 1
        return rows, positions - self.offsets[rows]

    def text(self, starts: np.ndarray, width: int, reverse: bool = False) -> pa.Array:
        """Decode the windows at ``starts`` as upper-case strings, reverse-complemented if ``reverse`` is set."""
        codes = self.codes[starts[:, None] + np.arange(width)]
        data = np.ascontiguousarray(
            _CODE_TO_BYTE[3 - codes[:, ::-1] if reverse else codes]
        )
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def rows(self) -> pa.Array:
        """Decode all rows as upper-case strings, with N for unknown bases."""
        offsets = pa.py_buffer(self.offsets.astype(np.int32))
        data = pa.py_buffer(_CODE_TO_BYTE[self.codes])
        return pa.StringArray.from_buffers(len(self.offsets) - 1, offsets, data)


def _get_offsets(column: pa.Array) -> np.ndarray:
    binary = column.cast(pa.large_binary())
    return np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]


def iter_encoded_batches(
    batches: Iterable[pa.RecordBatch], strand: str | None = None
) -> Iterator[tuple[pa.RecordBatch, EncodedSequences]]:
    """Split batches into chunks that fit in the CPU cache, and yield each with its encoded ``seq`` column.

    If ``strand`` names a column, each sequence is oriented to the strand in that column.
    """
    for batch in batches:
        chunk_ids = _get_offsets(batch["seq"])[:-1] // SLAB_LETTERS
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            chunk = batch.slice(start, size)
            yield chunk, EncodedSequences(
                chunk["seq"], chunk[strand] if strand else None
            )


def compute_kmer_scores(scores: np.ndarray, length: int) -> np.ndarray:
    """Score every k-mer of ``length`` bases against the first ``length`` rows of a score matrix."""
    rows = [*scores[:length], *[np.zeros(4, scores.dtype)] * (length - len(scores))]
    return reduce(lambda acc, row: np.add.outer(row, acc).ravel(), rows[::-1])
