"""Read and write text files as DataFrames of numbered lines. Lines are delimited by line feeds."""

import codecs
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from strandwise import schemas
from strandwise.operators.distribution import get_task_count
from strandwise.sources.files import Paths, create_folder, normalize_paths, resolve
from strandwise.sources.ranges import (
    RangeReader,
    split_file_ranges,
    build_path_table,
    read_ranges,
)
from strandwise.sources.storage import concat_files, list_files_recursive
from strandwise.sources.workspace import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

# A decimal number, with an optional sign and exponent.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


class LineBlock(NamedTuple):
    """A block of complete lines (``text``) with its line offset (``lines``) and byte offset (``position``) in the range."""

    lines: int
    position: int
    text: bytes


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read plain or gzipped files, folders or globs as ``file_path`` (a URI), 1-based ``line_no`` and ``line_text``."""
    return read_numbered_lines(get_ranges_by_uri(spark, paths))


def read_named_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like :func:`read_lines`, but ``file_path`` is the original input path, as written in the configuration."""
    return read_numbered_lines(
        split_file_ranges(build_path_table(spark, zip(paths, paths), ["file_path"]))
    )


def get_ranges_by_uri(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the byte ranges of files, folders or globs, with each file's URI as its ``file_path``."""
    return split_file_ranges(
        build_path_table(spark, zip(normalize_paths(paths)))
    ).withColumn("file_path", col("uri"))


def read_numbered_lines(ranges_df: DataFrame) -> DataFrame:
    """Read numbered lines from ranges tagged with ``file_path``, in one scan regardless of the file count.

    Only files with multiple ranges need an extra pass first, to count the lines in each range.
    """

    def count_lines(reader: RangeReader) -> Iterator[pa.RecordBatch]:
        blocks = iter_line_blocks(reader) if reader.end < reader.place.size else ()
        yield pa.record_batch(
            {"lines": [sum(block.text.count(b"\n") for block in blocks)]}
        )

    def split_lines(reader: RangeReader) -> Iterator[pa.RecordBatch]:
        for line_offset, _, block in iter_line_blocks(reader):
            lines = (
                pc.split_pattern(pa.array([block[:-1]]), b"\n")
                .flatten()
                .view(pa.string())
            )
            yield pa.record_batch(
                {"line_no": line_offset + 1 + np.arange(len(lines)), "line_text": lines}
            )

    counts_df = read_ranges(
        ranges_df, count_lines, schemas.struct(lines=schemas.LONG), ranges_df.columns
    )
    offsets_df = counts_df.selectExpr(
        "*",
        "sum(lines) OVER (PARTITION BY file_path, uri ORDER BY number) - lines AS before",
    )
    offsets_df = materialize(
        offsets_df.repartitionById(get_task_count(ranges_df.sparkSession), "task")
    )
    lines_df = read_ranges(
        offsets_df, split_lines, schemas.LINES[1:], ["file_path", "before"]
    )
    return lines_df.selectExpr("file_path", "before + line_no AS line_no", "line_text")


def iter_line_blocks(reader: RangeReader) -> Iterator[LineBlock]:
    """Yield the part of a file assigned to a task as blocks of complete lines.

    A line belongs to the range that contains the preceding line feed. Every range except the first therefore skips
    through its first line feed, and a range reads past its end to complete its last line.
    """
    pending_chunks = []
    line_count = 0
    skip_first_line = reader.start > 0
    block_index = 0
    bytes_read = 0
    for block_index, (in_range, block) in enumerate(reader.blocks()):
        bytes_read += len(block)
        if reader.start == block_index == 0:
            block = block.removeprefix(codecs.BOM_UTF8)
        if skip_first_line:
            if not in_range:
                return
            _, line_feed, block = block.partition(b"\n")
            skip_first_line = not line_feed
        head, line_feed, tail = (
            block.rpartition(b"\n") if in_range else block.partition(b"\n")
        )
        if not line_feed:
            pending_chunks.append(block)
            continue
        if reader.takes(block_index):
            complete_lines = b"".join([*pending_chunks, head, line_feed])
            yield LineBlock(
                line_count, bytes_read - len(tail) - len(complete_lines), complete_lines
            )
        if not in_range:
            return
        pending_chunks = [tail]
        line_count = line_count + head.count(b"\n") + 1
    if any(pending_chunks) and reader.takes(block_index):
        yield LineBlock(
            line_count,
            bytes_read - sum(map(len, pending_chunks)),
            b"".join([*pending_chunks, b"\n"]),
        )


def write_text_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write one uncompressed file per ``file_path`` to a new folder, and return each file's ``uri``.

    Lines are sorted and written as part files in parallel. The final task for each file only concatenates their bytes.
    """
    spark = lines_df.sparkSession
    name_column = expr(safe_file_name_sql("file_path"))
    files_df = lines_df.select("file_path").distinct().withColumn("name", name_column)
    files_df = files_df.withColumn(
        "uri", concat_ws("/", lit(create_folder(spark, folder)), "name")
    )
    with scratch_scope(spark):
        sorted_df = lines_df.select(
            name_column.alias("name"), "line_no", "line_text"
        ).orderBy("name", "line_no")
        sorted_df.drop("line_no").write.partitionBy("name").text(
            parts_folder := scratch_folder(spark, "lines")
        )
        [parts_folder] = resolve(spark, parts_folder)

        def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    part_uris = [
                        part.uri
                        for part in list_files_recursive(
                            f"{parts_folder}/name={file['name']}"
                        )
                    ]
                    concat_files(sorted(part_uris, key=len), file["uri"])
                yield batch

        written_df = files_df.repartition(get_task_count(spark)).mapInArrow(
            concat_parts, files_df.schema
        )
        return write_table(written_df.drop("name"), f"{folder}/_files/list")


def safe_file_name_sql(path_sql: str) -> str:
    """Return SQL for a portable file name: a hash of the full path followed by its sanitized suffix."""
    return f"left(sha2({path_sql}, 256), 16) || '-' || regexp_replace(right({path_sql}, 80), '[^A-Za-z0-9._-]', '_')"
