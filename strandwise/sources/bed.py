"""Readers and writers for headerless, tab-separated interval files: BED6 regions, BED6+2 hits and coverage tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strandwise import schemas
from strandwise.operators.distribution import sort_with_salt
from strandwise.sources import fields
from strandwise.sources.files import Paths, normalize_paths
from strandwise.sources.lines import NUMBER_PATTERN

# SQL for a BED6 line, with "." for a missing id, score or strand. BED does not support quoting.
REGION_LINE_SQL = r" || '\t' || ".join(
    fields.escape_control_chars_sql(f"coalesce(string({name}), '.')")
    for name in schemas.BED6.names
)

_IGNORED_LINE = r"^(?:[ \t]*\r?\z|#|(?:track|browser)(?:[ \t]|\r?\z))"
_COORDINATE = r"^[0-9]{1,18}\z"


def parse_regions(lines_df: DataFrame) -> DataFrame:
    """Parse the first six fields of each valid line into typed columns. Non-numeric or non-finite scores become null."""
    score_sql = f"if(fields[4] RLIKE r'^{NUMBER_PATTERN}\\z', try_cast(fields[4] AS DOUBLE), NULL)"
    return (
        _validate_lines(lines_df)
        .filter("reason IS NULL")
        .selectExpr(
            "file_path",
            "fields[0] AS chrom",
            "try_cast(fields[1] AS BIGINT) AS region_start",
            "try_cast(fields[2] AS BIGINT) AS region_end",
            "nullif(fields[3], '') AS region_id",
            f"if(abs({score_sql}) < double('inf'), {score_sql}, NULL) AS region_score",
            "nullif(fields[5], '') AS region_strand",
        )
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw data lines that :func:`parse_regions` rejects, with the rejection ``reason``."""
    return (
        _validate_lines(lines_df)
        .filter("reason IS NOT NULL")
        .selectExpr(*schemas.LINES.names, "reason")
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    line_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    # Use explode() to split each line only once; the optimizer would inline a plain projection into every filter.
    split_df = lines_df.filter(f"line_text NOT RLIKE r'{_IGNORED_LINE}'").selectExpr(
        "*",
        rf"explode(array(concat(split({line_sql}, '\t', 7), array_repeat(string(NULL), 5)))) AS fields",
    )
    return split_df.selectExpr(
        "*",
        f"""CASE WHEN fields[5] IS NULL THEN 'too_few_fields'
                 WHEN fields[0] = '' THEN 'empty_chrom'
                 WHEN fields[1] NOT RLIKE r'{_COORDINATE}' OR fields[2] NOT RLIKE r'{_COORDINATE}' THEN 'bad_coordinate'
                 WHEN try_cast(fields[2] AS BIGINT) < try_cast(fields[1] AS BIGINT) THEN 'end_before_start'
            END AS reason""",
    )


def write_sorted(intervals_df: DataFrame, path: str) -> None:
    """Sort intervals by all columns, left to right, and write them.

    The leading columns must be chromosome, start and end. Concatenating the part files in name order gives one
    sorted file.
    """
    write_presorted(sort_with_salt(intervals_df, intervals_df.columns), path)


def write_presorted(intervals_df: DataFrame, path: str) -> None:
    """Write intervals that are already sorted."""
    intervals_df.selectExpr(fields.tsv_line_sql(intervals_df.schema)).write.text(path)


def write_regions(regions_df: DataFrame, path: str) -> None:
    """Write position-sorted BED6."""
    sort_with_salt(regions_df, schemas.BED6.names).selectExpr(
        REGION_LINE_SQL
    ).write.text(path)


def write_hits(hits_df: DataFrame, path: str) -> None:
    """Write position-sorted BED6+2."""
    write_sorted(hits_df.selectExpr(*schemas.HITS.names), path)


def read_hits(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read BED6+2 files, folders or globs without deduplicating. Malformed lines raise an error."""
    raw_df = (
        spark.read.options(**fields.CSV_OPTIONS, recursiveFileLookup=True)
        .schema(schemas.HITS)
        .csv(normalize_paths(paths))
    )
    decoded_columns = {
        name: expr(fields.decode_sql(name))
        for name, dtype in raw_df.dtypes
        if dtype == "string"
    }
    return raw_df.withColumns(decoded_columns).fillna("", ["motif_chrom", "motif_id"])
