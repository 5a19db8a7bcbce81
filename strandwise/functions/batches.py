"""Small helpers for the Arrow batches and arrays that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Join batches until each has ``min_rows``; only the last may have fewer."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= min_rows:
            yield pa.concat_batches(waiting)
            waiting, count = [], 0
    if count:
        yield pa.concat_batches(waiting)


def split_batches_by_column(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has a single value in ``column``, which holds no nulls."""
    for batch in batches:
        for value in batch[column].unique():
            yield batch.filter(pc.equal(batch[column], value))


def split_on_key_change[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, columns: Sequence[str]
) -> Iterator[Rows]:
    """Cut rows wherever one of the ``columns``, which hold no nulls, changes."""
    changes = np.any(
        [pc.not_equal(rows[name][1:], rows[name][:-1]) for name in columns], axis=0
    )
    return (
        rows[start:end]
        for start, end in pairwise([0, *np.flatnonzero(changes) + 1, len(rows)])
        if start < end
    )


def sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Non-negative integers in order, each once. Sorting beats the hashing in ``np.unique`` when few repeat."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) > 0]
