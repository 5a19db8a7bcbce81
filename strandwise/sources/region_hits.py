"""Read and write region hits as 14-column block gzip TSV, partitioned by group: ``comparison=<name>/grp=control``.

Concatenating a folder's part files in name order gives one valid, position-sorted gzip file with a single header.
An empty group contains only the header. Fields are encoded as in :mod:`strandwise.sources.fields`, so every value
round-trips unchanged.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from strandwise import schemas
from strandwise.functions.batches import split_on_key_change
from strandwise.operators.distribution import sort_with_salt
from strandwise.schemas import GROUP_KEY
from strandwise.session import execute, run_concurrently
from strandwise.sources import fields
from strandwise.sources.block_gzip import write_blocks
from strandwise.sources.files import (
    DEFAULT_PARTITION_NAME,
    Paths,
    folder_name,
    create_folder,
    normalize_paths,
)
from strandwise.sources.lines import NUMBER_PATTERN, iter_line_blocks
from strandwise.sources.ranges import (
    RangeReader,
    split_file_ranges,
    build_path_table,
    read_ranges,
)

COLUMNS = tuple(schemas.REGION_HITS_FILE.names)
GROUP_LIST_COLUMNS = (*GROUP_KEY, "group_label", "path")
# Placeholder values for the eight hit fields of a region with no hits.
NO_HIT_PLACEHOLDER = "\t".join([".", "-1", "-1", ".", "-1", ".", ".", "."])

# SQL for the region fields and the hit fields of an output line.
REGION_TEXT_SQL = fields.tsv_line_sql(schemas.BED6)
HIT_TEXT_SQL = fields.tsv_line_sql(schemas.HITS)

_HEADER_LINE = re.compile(rb'^[^\t\n]*\t"?region_start"?\t.*\n', re.MULTILINE)
_QUOTED_FIELD = re.compile(rb'(?<![^\t\n])"(?:[^"\n]|"")*+"(?=[\t\r\n])')


class GroupFileWriter:
    """Write numbered part files from tasks to a new folder partitioned by group. Part 0 holds the header."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = create_folder(spark, path)

    def write_part(
        self,
        groups: Iterable[dict],
        part_index: int,
        text_pairs: Iterable[tuple[pa.Array, pa.Array]],
    ) -> None:
        """Write the same lines as one part file in each group. Runs on an executor.

        ``text_pairs`` holds arrays produced by ``REGION_TEXT_SQL`` and ``HIT_TEXT_SQL``, with null for a missing hit.
        """
        write_blocks(
            (_format_lines(*pair) for pair in text_pairs),
            [self._part(group, part_index + 1) for group in groups],
        )

    def write_headers(self, groups_df: DataFrame) -> None:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in batch.to_pylist():
                    write_blocks(
                        ["\t".join(COLUMNS).encode() + b"\n"], [self._part(group, 0)]
                    )
                yield batch

        groups_df = groups_df.select(*GROUP_KEY)
        execute(groups_df.mapInArrow(write_partition, groups_df.schema))

    def _part(self, group: dict, part_number: int) -> str:
        return "/".join(
            [
                self._root,
                *[folder_name(name, group[name]) for name in GROUP_KEY],
                f"part-{part_number:07d}.tsv.gz",
            ]
        )


def write_region_hits(region_hits_df: DataFrame, path: str) -> None:
    """Sort and write rows containing the group key and the 14 file columns. Null hit columns mean no hit."""
    writer = GroupFileWriter(region_hits_df.sparkSession, path)
    sorted_df = sort_with_salt(
        region_hits_df,
        [*GROUP_KEY, *schemas.REGION_KEY, "motif_start", "motif_end", "motif_id"],
    )
    formatted_df = sorted_df.selectExpr(
        *GROUP_KEY,
        f"{REGION_TEXT_SQL} AS region",
        f"if(motif_start IS NULL, NULL, {HIT_TEXT_SQL}) AS hit",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_on_key_change(batch, GROUP_KEY)
        )
        for group, group_chunks in groupby(
            chunks, lambda chunk: chunk.select(GROUP_KEY)[:1].to_pylist()
        ):
            writer.write_part(
                group,
                TaskContext.get().partitionId(),
                ((chunk["region"], chunk["hit"]) for chunk in group_chunks),
            )
        yield from ()

    run_concurrently(
        region_hits_df.sparkSession,
        partial(execute, formatted_df.mapInArrow(write_partition, formatted_df.schema)),
        partial(writer.write_headers, region_hits_df.select(*GROUP_KEY).distinct()),
    )


def read_region_hits(
    spark: SparkSession,
    paths: Paths,
    grouped: bool = False,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Read one group's files or, if ``grouped``, a partitioned folder with its ``comparison`` and ``grp`` columns.

    Files may be uncompressed, gzip or block gzip, and large files are read in parallel. Header lines are skipped
    wherever they appear, non-numeric scores become null, and any other malformed line raises an error.
    """
    ranges_df = split_file_ranges(build_path_table(spark, zip(normalize_paths(paths))))
    tag_columns = GROUP_KEY if grouped else ()
    for name in tag_columns:
        partition_value_sql = f"replace(regexp_extract(uri, '(?s).*/{name}=([^/]*)/'), '{DEFAULT_PARTITION_NAME}')"
        ranges_df = ranges_df.withColumn(
            name, expr(f"url_decode(replace({partition_value_sql}, '+', '%2B'))")
        )
    return read_tagged_ranges(ranges_df, tag_columns, columns)


def union_groups(
    spark: SparkSession,
    groups: Iterable[Sequence[str]],
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Read all ``groups`` in a single scan, tagging each row with its group key and label.

    Each group is a row of ``GROUP_LIST_COLUMNS``. Tags come from these rows and are never inferred from paths. A file
    may belong to several groups, and groups with the same label remain separate.
    """
    return read_tagged_ranges(
        split_file_ranges(build_path_table(spark, groups, GROUP_LIST_COLUMNS[:-1])),
        GROUP_LIST_COLUMNS[:-1],
        columns,
    )


def read_tagged_ranges(
    ranges_df: DataFrame, tag_columns: Sequence[str], columns: Sequence[str] = COLUMNS
) -> DataFrame:
    """Read ``columns`` from file ranges, along with each range's ``tag_columns``. Unused fields are not converted."""
    schema = schemas.struct(
        **{
            name: schemas.REGION_HITS_FILE[name].dataType
            for name in [*columns, "motif_start"]
        }
    )
    arrow_schema = to_arrow_schema(schema)

    def read_range(reader: RangeReader) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for block in iter_line_blocks(reader)
            for batch in _parse_block(block.text, arrow_schema).to_batches()
        )

    return read_ranges(ranges_df, read_range, schema, tag_columns).select(
        *tag_columns, *columns
    )


def decode_missing_hits(region_hits_df: DataFrame) -> DataFrame:
    """Replace the placeholder hit fields with nulls for regions that have no hits."""
    hit_columns = [
        name for name in schemas.HITS.names if name in region_hits_df.columns
    ]
    return region_hits_df.withColumns(
        {name: expr(f"if(motif_start >= 0, {name}, NULL)") for name in hit_columns}
    )


def _format_lines(regions: pa.Array, hits: pa.Array) -> pa.Buffer:
    lines = pc.binary_join_element_wise(
        regions, "\t", hits.fill_null(NO_HIT_PLACEHOLDER), "\n", ""
    )
    _, offsets, data = lines.buffers()
    return data[: np.frombuffer(offsets, np.int32)[len(lines)]]


def _parse_block(block: bytes, schema: pa.Schema) -> pa.Table:
    if b"region_start" in block:
        block = _HEADER_LINE.sub(b"", block)
    column_types = dict(zip(schema.names, schema.types)) | {"region_score": pa.string()}
    read_tsv = partial(
        csv.read_csv,
        read_options=csv.ReadOptions(
            column_names=COLUMNS, use_threads=False, block_size=3 * len(block) + 2
        ),
        parse_options=csv.ParseOptions(delimiter="\t", quote_char=False),
        convert_options=csv.ConvertOptions(
            column_types=column_types,
            include_columns=schema.names,
            null_values=["", ".", fields.MISSING],
            check_utf8=False,
        ),
    )
    try:
        table = read_tsv(pa.BufferReader(block or b"\n"))
    except pa.ArrowInvalid:
        # Other tools write literal tabs inside quoted fields, so escape them and retry.
        table = read_tsv(
            pa.BufferReader(
                _QUOTED_FIELD.sub(lambda match: match[0].replace(b"\t", b"%09"), block)
            )
        )
    has_hit = pc.greater_equal(table["motif_start"], 0)

    def convert_column(name: str, values: pa.Array) -> pa.Array:
        if values.type == pa.string():
            values = (
                _parse_scores(values)
                if name == "region_score"
                else fields.decode(values, name)
            )
        return (
            pc.if_else(has_hit, values, None) if name in schemas.HITS.names else values
        )

    return pa.table(
        {
            name: convert_column(name, table[name].combine_chunks())
            for name in schema.names
        }
    )


def _parse_scores(raw_scores: pa.Array) -> pa.Array:
    dict_encoded = raw_scores.dictionary_encode()
    is_number = pc.match_substring_regex(
        dict_encoded.dictionary, f"^(?i:{NUMBER_PATTERN}|-?inf(?:inity)?|nan)$"
    )
    return (
        pc.if_else(is_number, dict_encoded.dictionary, None)
        .cast(pa.float64())
        .take(dict_encoded.indices)
    )
