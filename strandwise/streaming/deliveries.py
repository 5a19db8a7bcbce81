"""Streaming Parquet file sources and the commit logic shared by all stored streams."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strandwise.sources.files import FileSystem
from strandwise.stores.batches import BatchStore, Commit

BATCH_BYTES = 1 << 30
MIN_BATCHES_TO_COMPACT = 8
MAX_LIVE_BATCHES = 64


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` recursively, limiting batches to ``max_files`` or ``BATCH_BYTES``."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(input_dir)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    history: DataFrame,
    root: str,
    job: Callable[[DataFrame], DataStreamWriter],
    instalments: int = 3,
) -> None:
    """Replay an existing table through a streaming job in ``instalments`` parts, stopping the job after each.

    Rows are distributed round-robin, so duplicates arrive separately, as they would with retries. An
    interrupted backfill resumes where it stopped. Live files can then be added to ``<root>/inbox``.
    """
    spark = history.sparkSession
    input_dir = f"{root}/inbox"
    fs = FileSystem(spark, root)
    backlog = BatchStore(spark, f"{root}/backlog")
    split_df = history.withColumn(
        "instalment", expr(f"monotonically_increasing_id() % {instalments}")
    )
    staging_dir = backlog.folder(
        backlog.latest()
        or backlog.commit_folder(split_df.write.partitionBy("instalment").parquet)
    )
    fs.make_folder(input_dir)
    writer = job(read_input_stream(spark, input_dir, history.schema))
    for index in range(instalments):
        if fs.exists(f"{staging_dir}/instalment={index}"):
            fs.publish(
                f"{staging_dir}/instalment={index}", f"{input_dir}/history-{index}"
            )
        run_until_caught_up(writer)


class StoredStream(ABC):
    """A stream that commits each micro-batch exactly once to a store, which also holds its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.batches = BatchStore(spark, root)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the writer for ``stream``. The caller sets a trigger and starts the query."""
        return stream.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.batches.root}/_stream"
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch idempotently, skipping the write if it was committed before a restart."""
        last_commit = self.batches.latest()
        if last_commit and last_commit.note > batch_id:
            raise ValueError(
                f"{self.batches.root} is ahead of its stream's checkpoint, which must have been lost"
            )
        if last_commit and last_commit.note == batch_id:
            # Consume the batch anyway so that upstream stateful operators update their state.
            rows.count()
            return
        self.batches.commit_folder(
            lambda batch_dir: self._write(rows, batch_dir), batch_id
        )

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the combined result of all committed batches."""

    @abstractmethod
    def _write(self, rows: DataFrame, batch_dir: str) -> None:
        """Write the output tables for one micro-batch."""


class CompactingStream(StoredStream):
    """A stored stream whose later batches update earlier ones, with periodic compaction into a snapshot."""

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        super().apply(rows, batch_id)
        if _should_compact(self.batches.commits()):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot batch."""
        commits = self.batches.commits()
        if len(commits) > 1:
            self.batches.commit_folder(
                self._write_snapshot, commits[-1].note, snapshot=True
            )

    @abstractmethod
    def _write_snapshot(self, batch_dir: str) -> None:
        """Write the tables for a snapshot that supersedes all committed batches."""


def _should_compact(commits: list[Commit]) -> bool:
    """Return whether to compact. Waiting for the deltas to reach the base size keeps total rewrite cost linear."""
    size_threshold_met = (
        sum(commit.byte_count for commit in commits[1:]) >= commits[0].byte_count
    )
    return len(commits) >= (
        MIN_BATCHES_TO_COMPACT if size_threshold_met else MAX_LIVE_BATCHES
    )
