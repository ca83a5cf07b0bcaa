"""Streaming file I/O inside Spark tasks, for formats that Spark has no reader or writer for.

Paths may point to a mounted file system shared by all executors, or any store that ``pyarrow.fs`` supports.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tierline.functions.columns import as_schema
from tierline.llm.tasks import map_batches
from tierline.sources.files import HadoopFileSystem, escape_glob

BUFFER_BYTES, BATCH_BYTES = 1 << 20, 4 << 20

_GZIP_MAGIC = b"\x1f\x8b"


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    filesystem = HadoopFileSystem(spark, path)
    if filesystem.names(path):
        raise FileExistsError(f"{path} is not empty")
    filesystem.make_folder(path)
    return filesystem.address(path)


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each matching file without opening it. Partitions are balanced by file size."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(escape_glob(directory)).select("path")


def read_files(
    files: DataFrame, parse_file: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    """Parse each listed file with ``parse_file`` and stream the rows to Spark in size-bounded batches."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in parse_file(path)
        ):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return map_batches(files, read_partition, schema)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", address)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", address))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random access; on a mounted file system it is memory-mapped."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def open_unzipped(address: str) -> Iterator[io.BufferedReader]:
    """Stream a plain or gzipped file. Corrupt gzip data ends the stream, with the error in ``stream.raw.damage``."""
    with open_file(address) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        yield io.BufferedReader(
            _CorruptionTolerantReader(
                gzip.GzipFile(fileobj=file, mode="rb").read1
                if is_gzipped
                else file.read
            )
        )


class _CorruptionTolerantReader(io.RawIOBase):
    def __init__(self, read: Callable[[int], bytes]) -> None:
        self._read = read
        self.damage: str | None = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            content = b"" if self.damage else self._read(len(buffer))
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            content, self.damage = b"", str(error)
        buffer[: len(content)] = content
        return len(content)


def read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that an incorrect length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
