"""Sorting and binary search for rows keyed by chromosome and integer columns."""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


class SortedPlaces(NamedTuple):
    """Sorted rows encoded as fixed-width, order-preserving byte keys."""

    chroms: list[str]
    keys: np.ndarray

    @classmethod
    def of(cls, chrom: pa.Array, *key_columns: ArrayLike) -> "SortedPlaces":
        """Build an index from the columns of already sorted rows."""
        chroms = chrom.unique().to_pylist()
        return cls(chroms, _keys(chroms, chrom, key_columns))

    def before(self, chrom: pa.Array, *key_columns: ArrayLike) -> np.ndarray:
        """Count the indexed rows that are less than each query row."""
        return np.searchsorted(self.keys, _keys(self.chroms, chrom, key_columns))

    def up_to(self, chrom: pa.Array, *key_columns: ArrayLike) -> np.ndarray:
        """Count the indexed rows that are less than or equal to each query row."""
        return np.searchsorted(
            self.keys, _keys(self.chroms, chrom, key_columns), "right"
        )


def argsort_positions(
    chrom: pa.Array, *key_columns: ArrayLike, track: ArrayLike | None = None
) -> np.ndarray:
    """Return the indices that stably sort rows by ``track`` (if given), chromosome and ``key_columns``.

    Rows are first grouped by track and chromosome, then Timsort merges the presorted runs within each group.
    This avoids re-sorting data that was already sorted upstream, regardless of how many tasks produced it.
    """
    codes = _encode_chromosomes(sorted(chrom.unique().to_pylist()), chrom)
    group_keys = [codes] if track is None else [np.asarray(track), codes]
    group_order = np.lexsort(group_keys[::-1])
    return group_order[
        np.argsort(
            _to_sortable_bytes([*group_keys, *key_columns])[group_order], kind="stable"
        )
    ]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode integer ranges into two arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + counts - np.cumsum(counts))[range_ids],
    )


def _keys(
    chroms: list[str], chrom: pa.Array, key_columns: tuple[ArrayLike, ...]
) -> np.ndarray:
    return _to_sortable_bytes([_encode_chromosomes(chroms, chrom), *key_columns])


def _encode_chromosomes(chroms: list[str], chrom: pa.Array) -> np.ndarray:
    """Encode known chromosomes as odd integers, and unknown ones as the even integer between their neighbours."""
    names = chrom.unique()
    codes = np.array(
        [
            bisect_left(chroms, name) + bisect_right(chroms, name)
            for name in names.to_pylist()
        ],
        np.int64,
    )
    return codes[np.asarray(pc.index_in(chrom, names))]


def _to_sortable_bytes(key_columns: list[ArrayLike]) -> np.ndarray:
    stacked = np.column_stack(key_columns).astype(np.int64, copy=False)
    return (
        (stacked ^ np.iinfo(np.int64).min)
        .astype(">i8")
        .view(f"S{8 * stacked.shape[1]}")
        .ravel()
    )
