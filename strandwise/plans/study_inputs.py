"""Raw study inputs from tables or files. Each input has a fingerprint that is cheaper to compute than a full import."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from strandwise import schemas
from strandwise.plans.inputs import DataFolder
from strandwise.sources.digests import ROWS_DIGEST_SQL, table_digest, value_digest
from strandwise.sources.fasta import ParsedFasta, parse_fasta
from strandwise.sources.fasta_files import FastaLayout, read_fasta_files
from strandwise.sources.files import Paths, list_files
from strandwise.sources.lines import get_ranges_by_uri, read_named_lines
from strandwise.sources.meme import read_meme_files


class Group(NamedTuple):
    """A row of the ``comparisons`` table."""

    comparison: str
    grp: str
    group_label: str
    file_path: str
    upstream: int
    dnstream: int


class StudyTables:
    """Study inputs from the raw text tables in a data directory, fingerprinted by content hash."""

    def __init__(
        self, spark: SparkSession, data_dir: str, with_comparisons: bool = True
    ):
        self.spark = spark
        self._data = DataFolder(spark, data_dir)
        self.comparisons = self._data["comparisons"] if with_comparisons else None

    def fasta(self) -> ParsedFasta:
        return parse_fasta(self._data["fasta_lines"])

    def meme_files(self) -> DataFrame:
        return self._data["meme_files"]

    def fingerprint(self, table_name: str) -> str:
        return table_digest(self._data[table_name])

    def bed_lines(self, paths: Sequence[str]) -> DataFrame:
        return self._data["bed_lines"].filter(col("file_path").isin(paths))

    def bed_fingerprints(self) -> dict[str, str]:
        return dict(
            self._data["bed_lines"]
            .groupBy("file_path")
            .agg(expr(ROWS_DIGEST_SQL))
            .collect()
        )


class StudyFiles:
    """FASTA, MEME and BED inputs, fingerprinted by path, size and mtime so that unchanged files are never opened."""

    def __init__(
        self,
        spark: SparkSession,
        fasta: Paths,
        motif_databases: Paths,
        groups: Sequence[Group] = (),
    ):
        self.spark = spark
        self._paths = {"fasta_lines": fasta, "meme_files": motif_databases}
        self.bed_paths = {group.file_path for group in groups}
        self.comparisons = (
            spark.createDataFrame(groups, schemas.COMPARISONS) if groups else None
        )

    def fasta(self) -> ParsedFasta:
        return read_fasta_files(self.spark, self._paths["fasta_lines"])

    def chrom_sizes(self) -> DataFrame:
        return FastaLayout.survey(
            get_ranges_by_uri(self.spark, self._paths["fasta_lines"])
        ).chrom_sizes()

    def meme_files(self) -> DataFrame:
        return read_meme_files(self.spark, self._paths["meme_files"])

    def fingerprint(self, table_name: str) -> str:
        return value_digest(list_files(self.spark, self._paths[table_name]))

    def bed_lines(self, paths: Sequence[str]) -> DataFrame:
        return read_named_lines(self.spark, paths)

    def bed_fingerprints(self) -> dict[str, str]:
        return {
            path: value_digest(list_files(self.spark, path)) for path in self.bed_paths
        }


StudyInputs = StudyTables | StudyFiles
