"""Read any number of text files through a single DataFrame of fixed byte ranges.

Unlike Spark's input splits, ranges are deterministic across reads and independent of line boundaries. One pass can
therefore measure the ranges and a later pass can read them at known offsets, without copying the text. Uncompressed
and block gzip files are splittable. Ordinary gzip can only be decompressed from the start, so a few tasks each
decompress the whole file and divide up the parsing, which is far more expensive.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandwise import schemas
from strandwise.operators.distribution import get_task_count
from strandwise.sources.block_gzip import find_first_block, is_block_gzip, read_blocks
from strandwise.sources.files import resolve
from strandwise.sources.storage import list_files_recursive, open_file
from strandwise.sources.tables import create_small_table

# Uncompressed bytes that a task processes at a time.
BLOCK_BYTES = 1 << 20
MIN_RANGE_BYTES = 2 << 20
# Assumed compression ratio when splitting a compressed file into ranges.
GZIP_EXPANSION_FACTOR = 4
GZIP_LANES = 8

RANGE = schemas.struct(
    uri=schemas.STRING, size=schemas.LONG, step=schemas.LONG, number=schemas.LONG
)
_Batches = Iterator[pa.RecordBatch]


class FileRange(NamedTuple):
    """The range at index ``number`` when a file of ``size`` stored bytes is split every ``step`` bytes."""

    uri: str
    size: int
    step: int
    number: int


class RangeReader:
    """Read a file from the start of a range onward, decompressing it if needed.

    The task is assigned every ``lanes``-th block, from block ``lane`` to the end of the range.
    """

    def __init__(self, place: FileRange):
        self.place = place
        self._file = open_file(place.uri)
        if self._file.size() != place.size:
            raise OSError(f"{place.uri} has changed since it was listed")
        self.is_plain = self._file.read_at(2, 0) != b"\x1f\x8b"
        self.is_split = self.is_plain or is_block_gzip(self._file)
        if self.is_split:
            self.start = place.number * place.step
            self.lane = 0
            self.lanes = 1
            self.end = min(self.start + place.step, place.size)
        else:
            self.start, self.end = 0, place.size
            self.lane = place.number
            self.lanes = min(GZIP_LANES, -(-place.size // place.step))
        self._unread = self.blocks()
        self._held = bytearray()
        self._held_from = 0

    def close(self) -> None:
        self._file.close()

    def takes(self, block_index: int) -> bool:
        return block_index % self.lanes == self.lane

    def blocks(self) -> Iterator[tuple[bool, bytes]]:
        """Yield ``(in_range, data)`` for each non-empty block up to the end of the file."""
        if self.is_plain:
            for in_range, start, end in (
                (True, self.start, self.end),
                (False, self.end, self.place.size),
            ):
                for offset in range(start, end, BLOCK_BYTES):
                    yield in_range, self._file.read_at(
                        min(BLOCK_BYTES, end - offset), offset
                    )
        elif self.is_split:
            members = read_blocks(
                self._file, find_first_block(self._file, self.place.uri, self.start)
            )
            for in_range, group in groupby(
                members, lambda member: member[0] < self.end
            ):
                yield from (
                    (in_range, chunk)
                    for chunk in _coalesce_chunks(
                        (data for _, data in group), BLOCK_BYTES * in_range
                    )
                )
        elif self.lane < self.lanes:
            self._file.seek(0)
            with gzip.GzipFile(fileobj=self._file, mode="rb") as gzip_file:
                yield from (
                    (True, chunk)
                    for chunk in iter(partial(gzip_file.read, BLOCK_BYTES), b"")
                )

    def read(self, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes at ``offset`` from the range start. Offsets must not decrease between calls."""
        if self.is_plain:
            return self._file.read_at(size, self.start + offset)
        while True:
            bytes_to_skip = min(offset - self._held_from, len(self._held))
            del self._held[:bytes_to_skip]
            self._held_from += bytes_to_skip
            if len(self._held) >= size or not (block := next(self._unread, None)):
                return bytes(self._held[:size])
            self._held += block[1]


def build_path_table(
    spark: SparkSession,
    rows: Iterable[Sequence[str | None]],
    tag_columns: Sequence[str] = (),
) -> DataFrame:
    """Expand ``(*tag_values, path)`` rows to one row per resolved ``uri``. A path may be a file, folder or glob."""
    resolved_rows = [
        (*tag_values, uri) for *tag_values, path in rows for uri in resolve(spark, path)
    ]
    return create_small_table(spark, resolved_rows, [*tag_columns, "uri"])


def split_file_ranges(
    paths_df: DataFrame, split: bool = True, hidden: str = "_."
) -> DataFrame:
    """Split all files at or under each ``uri`` into byte ranges, assigned round-robin to ``task`` partitions.

    Other columns are passed through as tags, and folders are listed on the executors. A range holds at most
    ``spark.sql.files.maxPartitionBytes`` of text, or less if cores would otherwise be idle. If ``split`` is false,
    each file is a single range.
    """
    spark = paths_df.sparkSession
    tag_schema = paths_df.drop("uri").schema
    task_count = get_task_count(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    schema = schemas.struct(tag_schema, RANGE, task=schemas.INT)

    def split_files(uri: str) -> Iterator[FileRange]:
        for file in list_files_recursive(uri, hidden):
            expansion_factor = (
                GZIP_EXPANSION_FACTOR if file.uri.endswith(("gz", ".bgzf")) else 1
            )
            step = min(
                max_partition_bytes // expansion_factor,
                max(file.size // task_count + 1, MIN_RANGE_BYTES // expansion_factor),
            )
            step = max(step if split else file.size, 1)
            yield from (
                FileRange(file.uri, file.size, step, range_index)
                for range_index in range(-(-file.size // step) or 1)
            )

    def list_ranges(batches: _Batches) -> _Batches:
        task_counter = count(TaskContext.get().partitionId())
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            if file_ranges := list(split_files(row["uri"][0].as_py())):
                task_ids = np.fromiter(
                    task_counter, np.int32, len(file_ranges)
                ) % np.int32(task_count)
                columns = [
                    *_repeat_row(row.select(tag_schema.names), len(file_ranges)),
                    *map(pa.array, zip(*file_ranges)),
                    task_ids,
                ]
                yield pa.record_batch(columns, schema.names)

    return paths_df.mapInArrow(list_ranges, schema).repartitionById(task_count, "task")


def read_ranges(
    ranges_df: DataFrame,
    read_fn: Callable[[RangeReader], _Batches],
    schema: StructType,
    tag_columns: Sequence[str],
) -> DataFrame:
    """Apply ``read_fn`` to each range and prepend the range's ``tag_columns`` to the resulting rows."""
    schema = schemas.struct(ranges_df.select(*tag_columns).schema, schema)

    def read_partition(batches: _Batches) -> _Batches:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            reader = RangeReader(
                FileRange(*[row[name][0].as_py() for name in FileRange._fields])
            )
            try:
                for rows in read_fn(reader):
                    yield pa.record_batch(
                        [
                            *_repeat_row(row.select(tag_columns), rows.num_rows),
                            *rows.columns,
                        ],
                        schema.names,
                    )
            except Exception as error:
                error.add_note(
                    f"while reading {reader.place.uri} from byte {reader.start}"
                )
                raise
            finally:
                reader.close()

    return ranges_df.mapInArrow(read_partition, schema)


def _repeat_row(row: pa.RecordBatch, num_rows: int) -> list[pa.Array]:
    return [pa.repeat(column[0], num_rows) for column in row.columns]


def _coalesce_chunks(chunks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    """Merge consecutive chunks into larger, non-empty ones. Only the last may be smaller than ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + len(chunk)) > min_bytes:
            yield b"".join(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield b"".join(buffer)
