"""A study's input tables, stored as Parquet in a single directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandwise import schemas

SCHEMAS = {
    "archived_region_hits": schemas.ARCHIVED_REGION_HITS,
    "bed_lines": schemas.LINES,
    "comparisons": schemas.COMPARISONS,
    "fasta_lines": schemas.LINES,
    "genome": schemas.GENOME,
    "meme_files": schemas.MEME_FILES,
    "motifs": schemas.MOTIFS,
    "region_updates": schemas.REGION_UPDATES,
    "regions": schemas.REGIONS,
    "stored_hits": schemas.STORED_HITS,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[str | None]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of string columns whose size is known to Spark, e.g. for settings or a file list."""
    arrays = {
        name: pa.array([row[index] for row in rows], pa.string())
        for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(arrays))
