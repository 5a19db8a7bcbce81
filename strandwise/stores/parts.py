"""Partitioned outputs that are written in batches, but validated and recomputed per partition."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandwise.sources.files import FileSystem, get_partition_folders
from strandwise.stores.batches import BatchStore, Commit


class PartitionedStore:
    """A batch store whose tables are all partitioned by ``partition_col``. Its values are the partition names.

    Each commit records the input fingerprint, file counts and byte counts of every partition it wrote.
    Partition names come from the study's settings, so this metadata stays small.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str):
        self._batches = BatchStore(spark, root)
        self._files = FileSystem(spark, root)
        self._column = partition_col
        self._holders: dict[str, Commit] = {}

    def update(
        self,
        fingerprints: Mapping[str, str],
        write_partitions: Callable[[list[str], str], Any],
    ) -> list[str]:
        """Write all stale partitions to one new batch with ``write_partitions``, and return their names.

        A partition is stale unless it has intact files with the expected fingerprint.
        """
        self._holders = {}
        for commit in self._batches.commits():
            for name, entry in commit.note.items():
                if entry["fingerprint"] == fingerprints.get(name) and self._is_intact(
                    commit, name
                ):
                    self._holders[name] = commit
        stale = sorted(fingerprints.keys() - self._holders.keys())

        def build_metadata(batch_dir: str) -> dict:
            metadata = {
                name: {"fingerprint": fingerprints[name], "tables": {}}
                for name in stale
            }
            for table in self._files.names(batch_dir):
                for name, subdir in get_partition_folders(
                    self._files, f"{batch_dir}/{table}"
                ).items():
                    metadata[name]["tables"][table] = [
                        subdir,
                        *self._files.usage(f"{batch_dir}/{table}/{subdir}"),
                    ]
            return metadata

        if stale:
            commit = self._batches.commit_folder(
                lambda batch_dir: write_partitions(stale, batch_dir), build_metadata
            )
            self._holders |= dict.fromkeys(stale, commit)
        return stale

    def folders(self) -> dict[str, str]:
        """Map each partition name to the directory of its batch, older batches first."""
        return {
            name: self._batches.folder(commit) for name, commit in self._holders.items()
        }

    def part(self, name: str, table: str) -> str | None:
        """Return the directory of partition ``name`` in ``table``, or ``None`` if it has no rows."""
        commit = self._holders[name]
        entry = commit.note[name]["tables"].get(table)
        return entry and f"{self._batches.folder(commit)}/{table}/{entry[0]}"

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the current rows of a Parquet table across all partitions."""
        paths_by_base = defaultdict(list)
        df = self._batches.read(table, schema, []).drop("version")
        for name, batch_dir in self.folders().items():
            if partition_dir := self.part(name, table):
                paths_by_base[f"{batch_dir}/{table}"].append(partition_dir)
        for base_path, paths in paths_by_base.items():
            batch = (
                self._batches.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            df = df.union(batch.fillna("", [self._column]).select(*schema.names))
        return df

    def _is_intact(self, commit: Commit, name: str) -> bool:
        batch_dir = self._batches.folder(commit)
        tables = commit.note[name]["tables"].items()
        return all(
            list(self._files.usage(f"{batch_dir}/{table}/{subdir}")) == usage
            for table, (subdir, *usage) in tables
        )
