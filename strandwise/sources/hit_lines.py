"""Hits represented by their location and full BED6+2 line, which is all that joins and exports need."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strandwise import schemas
from strandwise.schemas import HIT_LOCATION, MOTIF
from strandwise.sources import fields
from strandwise.sources.lines import iter_line_blocks
from strandwise.sources.ranges import RangeReader, read_ranges

HIT_LINES = schemas.struct(schemas.HITS[: len(HIT_LOCATION)], hit_text=schemas.STRING)


def format_hit_lines(hits_df: DataFrame) -> DataFrame:
    """Convert rows with the eight hit columns to the ``HIT_LINES`` schema."""
    return hits_df.selectExpr(
        *HIT_LOCATION, f"{fields.tsv_line_sql(schemas.HITS)} AS hit_text"
    )


def read_hit_lines(ranges_df: DataFrame) -> DataFrame:
    """Read file ranges into a DataFrame with the ``HIT_LINES`` schema."""

    def read_range(reader: RangeReader) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for block in iter_line_blocks(reader)
            for batch in parse_hit_lines(block.text)[0].to_batches()
        )

    return read_ranges(ranges_df, read_range, HIT_LINES, ())


def with_motif_columns(df: DataFrame) -> DataFrame:
    """Replace ``hit_text`` with the motif key columns extracted from it."""
    motif_columns = {
        name: expr(rf"split_part(hit_text, '\t', {schemas.HITS.names.index(name) + 1})")
        for name in MOTIF
    }
    return (
        df.withColumns(motif_columns)
        .withColumns({name: expr(fields.decode_sql(name)) for name in MOTIF})
        .drop("hit_text")
    )


def parse_hit_lines(block: bytes) -> tuple[pa.Table, np.ndarray]:
    """Parse a block of complete lines on an executor.

    Return a ``HIT_LINES`` table and an array of line start offsets, followed by the end offset of the last line.
    Empty lines are skipped. A line without exactly eight fields, or with non-integer coordinates, raises an error.
    """
    locations = csv.read_csv(
        pa.BufferReader(block or b"\n"),
        csv.ReadOptions(
            column_names=schemas.HITS.names,
            use_threads=False,
            block_size=len(block) + 2,
        ),
        csv.ParseOptions(delimiter="\t", quote_char=False),
        csv.ConvertOptions(
            column_types=dict(zip(HIT_LOCATION, [pa.string(), pa.int64(), pa.int64()])),
            include_columns=HIT_LOCATION,
            null_values=[],
        ),
    )
    data = np.frombuffer(block, np.uint8)
    is_line_break = (data == ord("\n")) | (data == ord("\r"))
    offsets = np.append(
        np.flatnonzero(~is_line_break & np.append(True, is_line_break)[:-1]), len(block)
    )
    lines = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(block)
    )

    chroms = fields.decode(
        locations["motif_chrom"].combine_chunks(), "motif_chrom"
    ).fill_null("")
    return (
        pa.table(
            [chroms, *locations.columns[1:], pc.ascii_rtrim(lines, "\r\n")],
            HIT_LINES.names,
        ),
        offsets,
    )
