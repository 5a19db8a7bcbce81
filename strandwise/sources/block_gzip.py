"""Block gzip (BGZF, from the SAM specification): a splittable gzip format made of small, independent members.

Any gzip reader can read it, and concatenated files form one valid file. The index is the standard ``.gzi``: an entry
count, then the compressed and uncompressed offset of every block except the first, all as little-endian 64-bit integers.
"""

import re
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa

from strandwise.sources.storage import created, is_file, open_file

BLOCK_TEXT_BYTES = 0xFF00
MAX_BLOCK_BYTES = 1 << 16
COMPRESSION_LEVEL = 1

# A gzip header with one extra field, "BC". It is followed by two bytes holding the block size minus one.
_HEADER = bytes.fromhex("1f8b 08 04 00000000 00 ff 0600 4243 0200")
_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00(..)", re.DOTALL)
_HEADER_BYTES = len(_HEADER) + 2
_TRAILER_BYTES = 8


def write_blocks(chunks: Iterable[bytes | pa.Buffer], uris: Sequence[str]) -> None:
    """Compress the chunks once, in order, and write the result and its index to each of the ``uris``."""
    offsets = []
    compressed_offset = 0
    uncompressed_offset = 0
    with ExitStack() as stack:
        streams = [stack.enter_context(created(uri)) for uri in uris]
        for data in _split_into_blocks(chunks):
            block = _compress(data)
            for stream in streams:
                stream.write(block)
            offsets += (
                [compressed_offset, uncompressed_offset]
                if uncompressed_offset and data
                else []
            )
            compressed_offset, uncompressed_offset = compressed_offset + len(
                block
            ), uncompressed_offset + len(data)
    for uri in uris:
        with created(get_index_uri(uri)) as index_file:
            index_file.write(
                struct.pack(f"<{len(offsets) + 1}Q", len(offsets) // 2, *offsets)
            )


def get_index_uri(uri: str) -> str:
    """Return the URI of a file's index. The leading underscore excludes it from data file listings."""
    folder, _, name = uri.rpartition("/")
    return f"{folder}/_{name}.gzi"


def is_block_gzip(file: pa.NativeFile) -> bool:
    """Return whether a file starts with a BGZF block and ends with the empty EOF marker block."""
    eof_marker = _compress(b"")
    return (
        bool(_read_block_size(file, 0))
        and file.read_at(len(eof_marker), max(file.size() - len(eof_marker), 0))
        == eof_marker
    )


def find_first_block(file: pa.NativeFile, uri: str, start: int) -> int:
    """Return the offset of the first data block at or after ``start``, or the file size if there is none."""
    if start == 0:
        return 0
    if is_file(get_index_uri(uri)):
        return _lookup_block_offset(get_index_uri(uri), start) or file.size()
    for header in _HEADER_PATTERN.finditer(
        file.read_at(MAX_BLOCK_BYTES + _HEADER_BYTES, start)
    ):
        # Compressed data can match the header pattern, so check that another block or EOF follows.
        next_offset = start + header.start() + int.from_bytes(header[1], "little") + 1
        if next_offset == file.size() or _read_block_size(file, next_offset):
            return start + header.start()
    return file.size()


def read_blocks(file: pa.NativeFile, offset: int) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed data of each block from ``offset`` onward, verifying its CRC."""
    while offset < file.size():
        if not (block_size := _read_block_size(file, offset)):
            raise ValueError(
                f"no gzip block at byte {offset}: the file is damaged, or joined with ordinary gzip"
            )
        yield offset, zlib.decompress(
            file.read_at(block_size, offset), wbits=31, bufsize=MAX_BLOCK_BYTES
        )
        offset += block_size


def _split_into_blocks(chunks: Iterable[bytes | pa.Buffer]) -> Iterator[memoryview]:
    for chunk in map(memoryview, chunks):
        yield from (
            chunk[start : start + BLOCK_TEXT_BYTES]
            for start in range(0, len(chunk), BLOCK_TEXT_BYTES)
        )
    yield memoryview(b"")


def _compress(data: bytes | memoryview) -> bytes:
    compressed = zlib.compress(data, COMPRESSION_LEVEL, wbits=-15)
    size_field = struct.pack("<H", _HEADER_BYTES + len(compressed) + _TRAILER_BYTES - 1)
    return (
        _HEADER
        + size_field
        + compressed
        + struct.pack("<2I", zlib.crc32(data), len(data))
    )


def _read_block_size(file: pa.NativeFile, offset: int) -> int:
    """Return the size of the block at ``offset``, or 0 if no block starts there."""
    header = offset < file.size() and _HEADER_PATTERN.match(
        file.read_at(_HEADER_BYTES, offset)
    )
    return int.from_bytes(header[1], "little") + 1 if header else 0


def _lookup_block_offset(index_uri: str, start: int) -> int | None:
    with open_file(index_uri) as index_file:

        def read_offset(position: int) -> int:
            return int.from_bytes(index_file.read_at(8, position), "little")

        entry_positions = range(8, index_file.size(), 16)
        entry_index = bisect_left(entry_positions, start, key=read_offset)
        return (
            read_offset(entry_positions[entry_index])
            if entry_index < len(entry_positions)
            else None
        )
