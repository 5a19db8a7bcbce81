"""Read and write motif databases in the MEME text format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strandwise import schemas
from strandwise.functions.letters import BASES
from strandwise.sources.files import Paths, normalize_paths
from strandwise.sources.lines import NUMBER_PATTERN

PREAMBLE = "MEME version 4\n\nALPHABET= ACGT\n\nstrands: + -\n\nBackground letter frequencies\n{frequencies}\n"

_WHITESPACE = r"[ \t\r]"
_ENTRY_START = rf"\n{_WHITESPACE}*MOTIF(?![^ \t\r\n])"
_MATRIX_HEADER = r"(?s)\nletter-probability matrix([^\n]*)(.*)"
_MATRIX_ROW = rf"^{_WHITESPACE}*{NUMBER_PATTERN}(?:{_WHITESPACE}+{NUMBER_PATTERN}){{3}}{_WHITESPACE}*\z"


def read_meme_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or globs as one row per file, with columns ``db_path`` and ``file_text``."""
    files_df = spark.read.text(
        normalize_paths(paths), wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS db_path", "value AS file_text")


def parse_motifs(files_df: DataFrame) -> DataFrame:
    """Parse the valid motif entries from all files, preserving their original names."""
    return (
        _parse_entries(files_df)
        .filter("reason IS NULL")
        .selectExpr(*schemas.MOTIFS.names)
    )


def get_invalid_entries(files_df: DataFrame) -> DataFrame:
    """Return the entries that :func:`parse_motifs` rejects, with the rejection ``reason``."""
    return (
        _parse_entries(files_df)
        .filter("reason IS NOT NULL")
        .selectExpr("db_path", "motif_no", *schemas.MOTIF, "reason")
    )


def _parse_entries(files_df: DataFrame) -> DataFrame:
    def tokenize_sql(line_sql: str) -> str:
        return rf"regexp_extract_all({line_sql}, r'[^ \t\r]+', 0)"

    def header_value_sql(key: str) -> str:
        return rf"try_cast(regexp_extract(header, r'\b{key}={_WHITESPACE}*({NUMBER_PATTERN})') AS DOUBLE)"

    entries_df = files_df.selectExpr(
        "db_path",
        rf"posexplode(split('\n' || file_text, r'{_ENTRY_START}')) AS (motif_no, entry)",
    ).filter("motif_no > 0")
    # Use inline() to evaluate each field only once; the optimizer would copy a plain projection into every filter.
    sections_df = entries_df.selectExpr(
        "db_path",
        "bigint(motif_no) AS motif_no",
        rf"""inline(array(struct(
                {tokenize_sql("substring_index(entry, chr(10), 1)")} AS names,
                regexp_extract(entry, r'{_MATRIX_HEADER}', 1) AS header,
                filter(split(regexp_extract(entry, r'{_MATRIX_HEADER}', 2), '\n'),
                       line -> line RLIKE r'[^ \t\r]') AS body)))""",
    )
    row_count_sql = f"array_position(array_append(transform(body, line -> line RLIKE r'{_MATRIX_ROW}'), false), false) - 1"
    parsed_df = sections_df.selectExpr(
        "db_path",
        "motif_no",
        f"""inline(array(struct(
                get(names, 0) AS motif_id,
                get(names, 1) AS motif_alt_id,
                {header_value_sql("w")} AS stated_width,
                {header_value_sql("nsites")} AS nsites,
                transform(slice(body, 1, int({row_count_sql})),
                          line -> CAST({tokenize_sql("line")} AS ARRAY<DOUBLE>)) AS probs)))""",
    )
    return parsed_df.selectExpr(
        "*",
        """CASE WHEN motif_id IS NULL THEN 'no_id'
                WHEN size(probs) = 0 THEN 'no_matrix'
                WHEN exists(flatten(probs), p -> p < 0 OR p > 1) THEN 'probability_out_of_range'
                WHEN stated_width != size(probs) THEN 'wrong_width'
                WHEN nsites <= 0 THEN 'nsites_not_positive' END AS reason""",
    )


def write_meme(catalog_df: DataFrame, background: Sequence[float], path: str) -> None:
    """Write a motif database sorted by id. Concatenating the part files in name order gives one MEME file."""
    frequencies = " ".join(
        f"{base} {frequency!r}" for base, frequency in zip(BASES, background)
    )
    preamble_df = catalog_df.sparkSession.range(1, numPartitions=1).select(
        lit(PREAMBLE.format(frequencies=frequencies)).alias("text")
    )
    entries_df = catalog_df.selectExpr(
        "motif_id",
        r"""concat_ws(' ', 'MOTIF', motif_id, motif_alt_id)
            || '\nletter-probability matrix: alength= 4 w= ' || size(probs)
            || ' nsites= ' || regexp_replace(string(nsites), r'\.0$', '') || '\n'
            || array_join(transform(probs, row -> array_join(CAST(row AS ARRAY<STRING>), ' ')), '\n')
            || '\n' AS text""",
    )
    entries_df.unionByName(preamble_df, allowMissingColumns=True).orderBy(
        "motif_id"
    ).select("text").write.text(path)
