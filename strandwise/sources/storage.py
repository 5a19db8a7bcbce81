"""Opening files inside tasks, through Arrow's file systems: local or mounted, HDFS, S3, GCS and Azure.

Every ``uri`` here has its scheme, as :func:`strandwise.sources.files.resolve` gives it, and is not percent-encoded.
"""

import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

COPY_BUFFER_BYTES = 4 << 20

# Arrow's names for the schemes that Hadoop calls otherwise.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


class StoredFile(NamedTuple):
    uri: str
    size: int
    modified: int


def open_file(uri: str) -> pa.NativeFile:
    """The file's bytes as stored, for reading at any offset."""
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


def is_file(uri: str) -> bool:
    system, path = _resolve_uri(uri)
    return system.get_file_info(path).is_file


def list_files_recursive(uri: str, hidden: str = "_.") -> list[StoredFile]:
    """The file itself, or a folder's files at any depth in name order, less what starts with a ``hidden`` sign."""
    system, path = _resolve_uri(uri)
    found = system.get_file_info(path)
    entries = (
        [found]
        if found.is_file
        else system.get_file_info(fs.FileSelector(path, recursive=True))
    )
    below = {entry.path[len(path) :]: entry for entry in entries if entry.is_file}
    visible = sorted(
        name for name in below if not any(f"/{sign}" in name for sign in hidden)
    )
    return [
        StoredFile(uri + name, below[name].size, below[name].mtime_ns)
        for name in visible
    ]


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that takes its name only once it is whole, so that a task may be lost or run twice."""
    system, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    system.create_dir(folder)
    with system.open_output_stream(
        draft := f"{folder}/.draft-{uuid.uuid4().hex}", compression=None
    ) as stream:
        yield stream
    system.move(draft, path)


def concat_files(sources: Iterable[str], target: str) -> None:
    """Make one file of some others, end to end."""
    with created(target) as copy:
        for source in sources:
            with open_file(source) as original:
                shutil.copyfileobj(original, copy, COPY_BUFFER_BYTES)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if (scheme, authority) not in _filesystem_cache:
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
        )
    system, root = _filesystem_cache[scheme, authority]
    return system, root.rstrip("/") + path
