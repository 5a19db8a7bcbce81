"""Shared storage for intermediate results that must survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from strandwise.session import is_local
from strandwise.sources.files import FileSystem

_Folders = list[tuple[FileSystem, str]]


class _ScratchRegistry:
    """Tracks this process's scratch directories: ``current`` for the innermost scope, ``unscoped`` for no scope."""

    def __init__(self) -> None:
        self.unscoped: _Folders = []
        self.current = ContextVar("scratch folders", default=self.unscoped)

    def __reduce__(self) -> tuple:
        # Task code is pickled by value and may capture this registry. Tasks own no directories, so it unpickles empty.
        return _ScratchRegistry, ()


_scratch_registry = _ScratchRegistry()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="strandwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared directory."""
    return output or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints created inside the block.

    Outputs and the scratch directories of other threads or runs are not affected. Data needed after the block
    must be written with :func:`write_table` or to files. Scratch tables created outside any scope are deleted
    at process exit.
    """
    scratch_dirs: _Folders = []
    token = _scratch_registry.current.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_registry.current.reset(token)
        _remove_scratch_folders(scratch_dirs)


def _remove_scratch_folders(scratch_dirs: _Folders) -> None:
    for filesystem, path in scratch_dirs:
        filesystem.remove_scratch(path)


@atexit.register
def _remove_unscoped_folders() -> None:
    # If the JVM has already shut down, the directories are left behind.
    with suppress(Py4JError, ConnectionError):
        _remove_scratch_folders(_scratch_registry.unscoped)


def scratch_folder(spark: SparkSession, prefix: str = "scratch") -> str:
    """Return a unique path in the shared directory, registered for cleanup by the current :func:`scratch_scope`."""
    path = output_folder(spark, None, prefix)
    _scratch_registry.current.get().append((FileSystem(spark, path), path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (
        scratch_dirs := _scratch_registry.current.get()
    ) is not _scratch_registry.unscoped:
        checkpoint_dir = (
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        scratch_dirs.append(
            (FileSystem(rows.sparkSession, checkpoint_dir), checkpoint_dir)
        )
    return checkpointed


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not exist yet, and return the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared directory.

    Unlike :func:`materialize`, this provides compression, column pruning and accurate size statistics.
    """
    return write_table(rows, scratch_folder(rows.sparkSession))
