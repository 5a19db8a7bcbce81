"""Access to the stored and derived input tables of a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strandwise import schemas
from strandwise.operators.distribution import repartition_if_underutilized
from strandwise.operators.genome import Background, compute_base_frequencies
from strandwise.operators.motifs import build_motif_catalog
from strandwise.operators.regions import Design
from strandwise.sources.region_hits import decode_missing_hits
from strandwise.sources.tables import load


class DataFolder:
    """Load stored tables by name, e.g. ``folder["genome"]``. Derived inputs are computed on first access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def __getitem__(self, table_name: str) -> DataFrame:
        return load(self._spark, self._path, table_name)

    @cached_property
    def catalog(self) -> DataFrame:
        """Motifs from all databases in ``motifs``, deduplicated by cleaned ID."""
        return build_motif_catalog(self["motifs"])

    @cached_property
    def background(self) -> Background:
        """The base frequencies of ``genome``."""
        return compute_base_frequencies(self["genome"])

    @cached_property
    def design(self) -> Design:
        """The study design, built from ``comparisons`` and the assembly in ``genome``."""
        return Design.of(self["comparisons"], self["genome"])

    @cached_property
    def merged_sets(self) -> DataFrame:
        """The extended and merged ``regions`` of each region set that the design uses."""
        return self.design.merged_sets(self["regions"])

    @cached_property
    def hits(self) -> DataFrame:
        """The eight hit columns of ``stored_hits``, repartitioned if needed for joining to regions."""
        return repartition_if_underutilized(
            self["stored_hits"].selectExpr(*schemas.HITS.names)
        )

    @cached_property
    def archive(self) -> DataFrame:
        """``archived_region_hits``, with null hit columns for regions that have no hits."""
        return decode_missing_hits(self["archived_region_hits"])
