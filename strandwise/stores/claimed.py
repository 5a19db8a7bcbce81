"""A table that overwrites whole groups of rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from strandwise.operators.distribution import prepare_lookup
from strandwise.stores.batches import BatchStore


class GroupOverwriteTable:
    """A table in which each group's rows come from the latest batch that overwrote the group.

    Each batch lists the keys it overwrites in a ``claims`` table, so it can replace or empty a group without
    reading it. The ``keys`` columns identify a group; ``claim_schema`` may add metadata columns to each claim.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        claim_schema: StructType | None = None,
    ):
        self.batches = BatchStore(spark, root)
        self._keys = list(keys)
        self._schemas = {
            "rows": schema,
            "claims": claim_schema or StructType([schema[key] for key in keys]),
        }

    def rows(self) -> DataFrame:
        """Return the current rows of every group."""
        return self._current("rows")

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot, so readers no longer scan overwritten rows."""
        self.batches.commit(
            {table: self._current(table) for table in self._schemas}, snapshot=True
        )

    def _replace(self, claims: DataFrame, df: DataFrame) -> None:
        self.batches.commit({"claims": claims, "rows": df})

    def _current(self, table: str) -> DataFrame:
        commits = self.batches.commits()
        df = self.batches.read(table, self._schemas[table], commits)
        if len(commits) > 1:
            claims = self.batches.read("claims", self._schemas["claims"], commits)
            latest_versions = claims.groupBy(*self._keys).agg(
                expr("max(version) AS version")
            )
            df = df.join(
                prepare_lookup(latest_versions), [*self._keys, "version"], "left_semi"
            )
        return df.selectExpr(*self._schemas[table].names)
