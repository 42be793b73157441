"""Helpers for listing, reading and writing a folder's raw files from within Spark tasks.

Spark's file sources skip empty files and names that start with `_` or `.`. Branches send both, so
these helpers use Arrow file systems instead. Each holds at most one batch in memory.
"""

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LISTING_SCHEMA = "stored_as string, modified_at timestamp, size bigint"

_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 << 20


def list_files(folder: str) -> Iterator[pa.RecordBatch]:
    """List the folder's files non-recursively, in batches. A missing folder yields nothing."""
    files = (
        entry
        for entry in _iter_entries(*fs.FileSystem.from_uri(folder))
        if entry.is_file
    )
    while batch := list(islice(files, _FILES_PER_BATCH)):
        names = pa.array([file.base_name for file in batch], pa.string())
        mtimes = pa.array(
            [file.mtime_ns // 1_000 for file in batch], pa.timestamp("us", "UTC")
        )
        sizes = pa.array([file.size for file in batch], pa.int64())
        yield pa.record_batch(
            {"stored_as": names, "modified_at": mtimes, "size": sizes}
        )


def read_files(
    folder: str, listing: Iterable[pa.RecordBatch], chunk_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Read each file's `content`, whole or in line-aligned chunks that start at `first_line`."""
    system, root = fs.FileSystem.from_uri(folder)
    for batch in listing:
        buffer, buffered_bytes = [], 0
        for row_index, name in enumerate(batch["stored_as"].to_pylist()):
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                chunks = (
                    _iter_line_chunks(stream, chunk_bytes)
                    if chunk_bytes
                    else [(1, stream.read())]
                )
                for first_line, content in chunks:
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield _with_content(batch, buffer)
                        buffer, buffered_bytes = [], 0
                    buffer.append((row_index, first_line, content))
                    buffered_bytes += len(content)
        if buffer:
            yield _with_content(batch, buffer)


def write_files(
    folder: str, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write each `content` to the file named by `stored_as`."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{root}/unfinished")
    temp_path = f"{root}/unfinished/{uuid.uuid4().hex}"
    for batch in files:
        for name, content in zip(batch["stored_as"].to_pylist(), batch["content"]):
            with system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            system.move(temp_path, f"{root}/{name}")
        yield batch.select(["stored_as"])


class FolderListingSource(DataSource):
    """A streaming source that emits a full listing of `path` whenever its file names change."""

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingReader(self.options["path"])


class _ListingReader(DataSourceStreamReader):
    """A stream reader whose offset is a file name checksum, so it does not grow with file count."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"names": "0"}

    def latestOffset(self) -> dict:
        checksum = 0
        for batch in list_files(self._folder):
            for name in batch["stored_as"].to_pylist():
                checksum ^= int.from_bytes(hashlib.sha256(name.encode()).digest())
        return {"names": f"{checksum:x}"}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_files(partition.value)


def _iter_entries(system: fs.FileSystem, root: str) -> Iterator[fs.FileInfo]:
    if system.get_file_info(root).type != fs.FileType.Directory:
        return
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(root) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(fs.FileSelector(root))


def _iter_line_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[int, bytes]]:
    first_line, buffer = 1, stream.read(chunk_bytes)
    while next_block := stream.read(chunk_bytes):
        # Do not split on a trailing CR, which may be the first half of a CRLF.
        split_at = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        if lines := buffer[:split_at]:
            yield first_line, lines
            first_line += lines.count(b"\n") + lines.count(b"\r") - lines.count(b"\r\n")
        buffer = buffer[split_at:] + next_block
    yield first_line, buffer


def _with_content(listing: pa.RecordBatch, chunks: list[tuple]) -> pa.RecordBatch:
    row_indices, first_lines, contents = zip(*chunks)
    return (
        listing.drop_columns("stored_as")
        .take(list(row_indices))
        .append_column("first_line", pa.array(first_lines, pa.int32()))
        .append_column("content", pa.array(contents, pa.binary()))
    )
