"""Parquet tables updated through atomic batch commits.

Each batch is written to its own directory and then published with a small commit file. Nothing is
overwritten, so a job can safely stop at any point: readers never see uncommitted directories.
If two writers conflict, the slower one fails, unless its batch is independent of earlier batches. ::

    <root>/_commits/3.json
    <root>/version=3/attempt=<id>/<table>/part-*.parquet
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandwise import schemas
from strandwise.session import run_concurrently
from strandwise.sources.files import FileSystem


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed batch.

    A ``snapshot`` supersedes all earlier batches. A compaction supersedes those up to and including version ``folds``.
    """

    version: int
    attempt: str
    snapshot: bool
    note: Any
    file_count: int
    byte_count: int
    folds: int = 0


class BatchStore:
    """A versioned store of committed batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._files = FileSystem(spark, root)

    def latest(self) -> Commit | None:
        version = self._last_version()
        return self._read_commit(version) if version else None

    def commits(self) -> list[Commit]:
        """Return the active (not superseded) commits, oldest first."""
        active = []
        version = self._last_version()
        superseded_version = 0
        while version > superseded_version:
            active.append(commit := self._read_commit(version))
            version -= 1
            superseded_version = (
                version if commit.snapshot else max(superseded_version, commit.folds)
            )
        return active[::-1]

    def superseded(self) -> list[Commit]:
        """Return the superseded commits. Their directories remain until the store's owner deletes them."""
        return [
            self._read_commit(version)
            for oldest in self.commits()[:1]
            for version in range(1, oldest.version)
        ]

    def folder(self, commit: Commit) -> str:
        return self._folder(commit.version, commit.attempt)

    def is_intact(self, commit: Commit) -> bool:
        """Return whether the batch's file count and total size still match its commit."""
        return self._files.usage(self.folder(commit)) == (
            commit.file_count,
            commit.byte_count,
        )

    def commit_folder(
        self,
        write_batch: Callable[[str], Any],
        note: Any = None,
        snapshot: bool = False,
        folds: int = 0,
    ) -> Commit:
        """Call ``write_batch`` with a new batch directory, then commit it.

        ``note`` is JSON-serializable metadata, or a function that computes it from the written directory.
        """
        version = self._last_version() + 1
        attempt = f"a{uuid.uuid4().hex[:12]}"
        batch_dir = self._folder(version, attempt)
        write_batch(batch_dir)
        note = note(batch_dir) if callable(note) else note
        commit = Commit(
            version, attempt, snapshot, note, *self._files.usage(batch_dir), folds
        )
        self._files.write_text(
            staging_path := f"{self.root}/_announcing/{attempt}",
            json.dumps(asdict(commit)),
        )
        self._files.publish(staging_path, f"{self.root}/_commits/{version}.json")
        return commit

    def commit_in_any_order(
        self, write_batch: Callable[[str], Any], note: Any = None, folds: int = 0
    ) -> Commit:
        """Like :meth:`commit_folder`, but stage the batch first and retry with the next free version on conflict."""
        write_batch(staging_dir := f"{self.root}/_drafts/{uuid.uuid4().hex}")

        def move_staged_batch(batch_dir: str) -> None:
            nonlocal staging_dir
            self._files.publish(staging_dir, batch_dir)
            staging_dir = batch_dir

        while True:
            last_seen_version = self._last_version()
            try:
                return self.commit_folder(move_staged_batch, note, folds=folds)
            except FileExistsError:
                if self._last_version() == last_seen_version:
                    raise

    def commit(
        self, tables: Mapping[str, DataFrame], note: Any = None, snapshot: bool = False
    ) -> Commit:
        """Atomically append rows to multiple tables."""
        return self.commit_folder(partial(self.write_tables, tables), note, snapshot)

    def write_tables(self, tables: Mapping[str, DataFrame], batch_dir: str) -> None:
        run_concurrently(
            self.spark,
            *[
                partial(df.write.parquet, f"{batch_dir}/{name}")
                for name, df in tables.items()
            ],
        )

    def read(
        self,
        table: str,
        schema: StructType,
        commits: Sequence[Commit] | None = None,
        folders: str | None = None,
    ) -> DataFrame:
        """Read a table from ``commits`` (default: all active commits), adding each row's batch ``version``.

        If the ``folders`` glob is given, only matching partitions are listed and read.
        """
        schema = schemas.struct(schema, version=schemas.INT)
        commits = self.commits() if commits is None else commits
        paths = [f"{self.folder(commit)}/{table}" for commit in commits]
        if folders:
            paths = [
                glob
                for path in paths
                if self._files.has_match(glob := f"{path}/{folders}")
            ]
        if not paths:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.range(1).selectExpr(*null_columns).filter("false")
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths).selectExpr(*schema.names)

    def _folder(self, version: int, attempt: str) -> str:
        return f"{self.root}/version={version}/attempt={attempt}"

    def _last_version(self) -> int:
        return self._files.count_entries(f"{self.root}/_commits")

    def _read_commit(self, version: int) -> Commit:
        return Commit(
            **json.loads(self._files.read_text(f"{self.root}/_commits/{version}.json"))
        )
