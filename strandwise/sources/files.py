"""Small-file I/O and folder listing on any file system that Spark can access."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from strandwise.sources.storage import StoredFile, list_files_recursive

Paths = str | Sequence[str]

# Spark's partition folder naming: the placeholder for an empty value, and the characters it percent-encodes.
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def normalize_paths(paths: Paths) -> list[str]:
    """Convert one or more file, folder or glob paths to a list for Spark's readers."""
    return [paths] if isinstance(paths, str) else list(paths)


def resolve(spark: SparkSession, path: str) -> list[str]:
    """Resolve a path or glob to URIs that executors can open. Raise ``FileNotFoundError`` if nothing matches."""
    return FileSystem(spark, path).resolve(path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. Raise ``FileExistsError`` if the path already exists."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.make_folder(path)
    return fs.resolve(path)[0]


def list_files(spark: SparkSession, paths: Paths) -> list[StoredFile]:
    """Recursively list the data files for the given files, folders or globs, sorted by name."""
    return sorted(
        file
        for path in normalize_paths(paths)
        for uri in resolve(spark, path)
        for file in list_files_recursive(uri)
    )


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def has_match(self, glob: str) -> bool:
        return bool(self._fs.globStatus(self._path(glob)))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def count_entries(self, folder: str) -> int:
        return (
            len(self._fs.listStatus(self._path(folder))) if self.exists(folder) else 0
        )

    def names(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def resolve(self, path: str) -> list[str]:
        """Resolve a path or glob to fully qualified URIs, since tasks lack the mount table and working directory."""
        if self._fs.exists(hadoop_path := self._path(path)):
            hadoop_paths = [hadoop_path]
        elif matches := self._fs.globStatus(hadoop_path):
            hadoop_paths = [
                match.getPath()
                for match in matches
                if not match.getPath().getName().startswith(("_", "."))
            ]
        else:
            raise FileNotFoundError(path)
        return [
            self._fs.resolvePath(hadoop_path).toString() for hadoop_path in hadoop_paths
        ]

    def remove_scratch(self, folder: str) -> None:
        """Recursively delete a folder. Only :mod:`strandwise.sources.workspace` may call this, on folders it created."""
        self._fs.delete(self._path(folder), True)

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under ``folder``."""
        if not self.exists(folder):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file, failing if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Move a completed file or folder to its final path, failing if the target exists."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot publish {source} as {target}")

    def withdraw(self, path: str, archive_folder: str) -> None:
        """Move ``path``, if it exists, to a unique name in ``archive_folder`` so a new version can be published."""
        if self.exists(path):
            self.publish(path, f"{archive_folder}/{uuid.uuid4().hex}")

    def publish_text(self, path: str, text: str, archive_folder: str) -> None:
        """Write ``text`` to ``path`` via a staging file, so readers never see a partial write.

        An existing file with different content is moved to ``archive_folder``.
        """
        if not self.exists(path) or self.read_text(path) != text:
            self.write_text(
                staging_path := f"{archive_folder}/{uuid.uuid4().hex}", text
            )
            self.withdraw(path, archive_folder)
            self.publish(staging_path, path)


def folder_name(column: str, value: str) -> str:
    """Return the folder name that Spark uses for a partition column value."""
    return f"{column}={_UNSAFE_PATH_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value) or DEFAULT_PARTITION_NAME}"


def get_partition_folders(fs: FileSystem, table_path: str) -> dict[str, str]:
    """Map each value of a table's first partition column to the name of the folder Spark wrote for it."""
    folder_names = [name for name in fs.names(table_path) if "=" in name]
    return {
        unquote(name.partition("=")[2]).replace(DEFAULT_PARTITION_NAME, ""): name
        for name in folder_names
    }
