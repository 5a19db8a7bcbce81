"""Route hits to the sweep join tasks that need them.

A task serializes its rows for a range into an Arrow IPC buffer (a *pack*), which shuffles much faster than individual
rows. ``routes`` is the routing table: each row has a range number and the first and last cell of a run of histogram
cells that the range needs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strandwise import schemas
from strandwise.functions.batches import rebatch
from strandwise.operators.balancing import HitHistogram
from strandwise.operators.containment import BIN_SIZE, filter_hits_in_regions
from strandwise.operators.distribution import fits_broadcast
from strandwise.schemas import HIT_LOCATION

ROWS_PER_PACK = 1 << 18

# Runs in a task: takes a range's packs and regions, and returns its hits with a ``cell`` column, sorted by position.
Unpacker = Callable[[pa.ChunkedArray, pa.Table], pa.Table]
_Batches = Iterator[pa.RecordBatch]


class HitSource(ABC):
    """A source of hits with a ``schema`` and a ``histogram`` of their positions."""

    schema: StructType
    histogram: HitHistogram

    def narrowed(
        self, regions: DataFrame, estimated_rows: float
    ) -> tuple["HitSource", float]:
        """Return a source with at least the hits inside ``regions``, and its estimated hit count.

        ``estimated_rows`` is the approximate number of rows that joining ``regions`` will produce.
        """
        return self, self.histogram.count

    @abstractmethod
    def packs(self, routes: np.ndarray) -> tuple[DataFrame, Unpacker]:
        """Return rows of ``range_no``, ``size`` (row count) and ``pack``, and a function to unpack a range's hits."""


@dataclass(frozen=True)
class HitTable(HitSource):
    """Unsorted hits. Each hit is shuffled once per range that needs it, rather than once per region."""

    rows: DataFrame
    histogram: HitHistogram

    @classmethod
    def of(cls, hits: DataFrame) -> "HitTable":
        return cls(hits, HitHistogram.of(hits))

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def narrowed(
        self, regions: DataFrame, estimated_rows: float
    ) -> tuple["HitTable", float]:
        if 2 * estimated_rows < self.histogram.count and fits_broadcast(
            regions, f"(region_end - region_start) div {BIN_SIZE} + 2"
        ):
            return (
                replace(
                    self,
                    rows=filter_hits_in_regions(
                        regions.where("region_start < region_end"), self.rows
                    ),
                ),
                estimated_rows,
            )
        return self, self.histogram.count

    def packs(self, routes: np.ndarray) -> tuple[DataFrame, Unpacker]:
        histogram = self.histogram
        schema = schemas.struct(self.schema, cell=schemas.INT)
        # Break ties on the string columns so that a task's output does not depend on pack arrival order.
        sort_columns = dict.fromkeys(
            [
                "cell",
                *HIT_LOCATION,
                *[name for name, dtype in self.rows.dtypes if dtype == "string"],
            ]
        )

        def assign_cells(
            hits: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
            cells = histogram.cells_of_hits(
                hits["motif_chrom"], hits["motif_start"], hits["salt"]
            )
            return (
                hits.drop_columns("salt").append_column("cell", pa.array(cells)),
                cells,
                cells,
            )

        def unpack_and_sort(packs: pa.ChunkedArray, _: pa.Table) -> pa.Table:
            return (
                unpack(packs, schema)
                .combine_chunks()
                .sort_by([(name, "ascending") for name in sort_columns])
            )

        # Offset the salt by the golden ratio per partition to evenly spread duplicates from different partitions.
        salt = expr(
            f"(hash(*) / {2**32}D + 0.5D + spark_partition_id() * 0.618034D) % 1"
        )
        return (
            pack_for_ranges(
                self.rows.withColumn("salt", salt), assign_cells, schema, routes
            ),
            unpack_and_sort,
        )


def pack_for_ranges(
    df: DataFrame,
    assign_cells: Callable[[pa.RecordBatch], tuple],
    schema: StructType,
    routes: np.ndarray,
) -> DataFrame:
    """Serialize rows into packs by range. ``assign_cells`` returns the batch to pack and each row's first and last cell."""
    pack_schema = to_arrow_schema(schema.toNullable())

    def pack_partition(batches: _Batches) -> _Batches:
        for batch, first, last in map(assign_cells, rebatch(batches, ROWS_PER_PACK)):
            order = np.argsort(first, kind="stable")
            batch, first, last = (
                batch.cast(pack_schema).take(order),
                first[order],
                last[order],
            )
            starts = np.searchsorted(np.maximum.accumulate(last), routes[:, 1])
            ends = np.searchsorted(first, routes[:, 2], "right")
            matched = np.flatnonzero(starts < ends)
            slices = [
                batch[starts[i] : ends[i]].filter(
                    last[starts[i] : ends[i]] >= routes[i, 1]
                )
                for i in matched
            ]
            packs = pa.array(
                [_compress_rows(batch_slice) for batch_slice in slices], pa.binary()
            )
            sizes = pa.array(map(len, slices), pa.int64())
            yield pa.record_batch(
                [routes[matched, 0], sizes, packs], ["range_no", "size", "pack"]
            )

    return df.mapInArrow(pack_partition, "range_no int, size long, pack binary")


def unpack(packs: pa.ChunkedArray, schema: StructType) -> pa.Table:
    pack_schema = to_arrow_schema(schema.toNullable())
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = (
        pa.ipc.open_stream(pack.as_buffer(), options=options).read_next_batch()
        for pack in packs
    )
    return pa.Table.from_batches(
        [batch.cast(pack_schema) for batch in batches], pack_schema
    )


def _compress_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch as a pack. Repetitive strings are dictionary-encoded because their offsets compress poorly."""

    def maybe_dictionary_encode(column: pa.Array) -> pa.Array:
        if pa.types.is_string(column.type) and 2 * len(
            (encoded := column.dictionary_encode()).dictionary
        ) < len(column):
            return encoded
        return column

    batch = pa.record_batch(
        list(map(maybe_dictionary_encode, batch.columns)), batch.schema.names
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()
