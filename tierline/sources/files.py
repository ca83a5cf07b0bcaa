"""File system operations that Spark's readers and writers do not provide. None of them deletes data."""

from __future__ import annotations

import json
import posixpath
from typing import Any

from pyspark.sql import SparkSession

# By default a file stream silently skips files that are a week older than the newest it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# A directory published by an atomic rename needs no _SUCCESS marker to show that it is complete.
STAGED_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopFileSystem:
    """Wrapper for the Hadoop-compatible file system containing ``root``. Intended for small metadata, not table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``directory`` that start with ``prefix``; empty if the directory is missing."""
        return [
            status.getPath().getName() for status in self._matches(directory, prefix)
        ]

    def last_name(self, directory: str, prefix: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        matches = self._matches(directory, prefix)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def numbers(self, directory: str, label: str) -> list[int]:
        """Return the sorted numeric suffixes of entries in ``directory`` named like ``label=7``."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(directory, f"{label}=")
        )

    def last_number(self, directory: str, label: str, default: int) -> int:
        """Return the highest number among entries in ``directory`` named by ``format_numbered_name``, or ``default``."""
        name = self.last_name(directory, f"{label}=")
        return int(name.partition("=")[2]) if name else default

    def folder_times(self, directory: str) -> dict[str, float]:
        """Return each visible subdirectory's modification time in epoch seconds; empty if any visible entry is a file."""
        mtimes = {}
        for status in self._matches(directory, "[!._]"):
            if not status.isDirectory():
                return {}
            mtimes[status.getPath().getName()] = status.getModificationTime() / 1000
        return mtimes

    def has_subfolders(self, directory: str) -> bool:
        return (
            self._system.getContentSummary(self._path(directory)).getDirectoryCount()
            > 1
        )

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def read_bytes(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_folder(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists."""
        self.make_folder(posixpath.dirname(target))
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        # If a concurrent writer created the target after the check, Hadoop has moved the source inside it.
        if self.exists(f"{target}/{posixpath.basename(source)}"):
            raise FileExistsError(target)

    def _matches(self, directory: str, prefix: str) -> Any:
        return (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{prefix}*"))
            or []
        )


def format_numbered_name(label: str, number: int) -> str:
    """Return a name like ``label=00000007``, zero-padded so that names sort in numeric order."""
    return f"{label}={number:08d}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
