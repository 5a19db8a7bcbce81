"""Stored enrichment results, overwritten per comparison."""

from pyspark.sql import DataFrame, SparkSession

from strandwise import schemas
from strandwise.stores.claimed import GroupOverwriteTable


def get_stale_comparisons(comparisons: DataFrame, updates: DataFrame) -> DataFrame:
    """Return both configuration rows of every comparison that uses a file referenced in ``updates``."""
    affected = comparisons.join(
        updates.select("file_path").distinct(), "file_path", "left_semi"
    )
    return comparisons.join(affected.select("comparison"), "comparison", "left_semi")


class ResultTable(GroupOverwriteTable):
    """Enrichment results with atomic overwrites: an interrupted write never mixes a comparison's old and new rows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.ENRICHMENT, ["comparison"])

    def replace(self, comparisons: DataFrame, enrichment: DataFrame) -> None:
        """Overwrite the results of ``comparisons`` with ``enrichment``, clearing any comparison with no new rows."""
        self._replace(comparisons.select("comparison").distinct(), enrichment)
