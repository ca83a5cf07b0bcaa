"""Incremental file listing that lets ingestion skip unchanged batch directories."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tierline.sources.files import HadoopFileSystem, escape_glob, format_numbered_name

# On these file systems, adding a file updates its directory's mtime. Others are always listed in full.
_DIR_MTIME_SCHEMES = ("file:", "hdfs:")

# A directory's mtime is trusted only once it is this old, to allow for coarse timestamps and clock skew.
_MTIME_GRACE_SECONDS = 900


@contextmanager
def unfinished_folders(
    spark: SparkSession, landing: str, record: str
) -> Iterator[str | None]:
    """Yield a glob pattern for the directories in ``landing`` that may contain new files, or None if there are none.

    When the block succeeds, the mtimes of batch directories without subdirectories are checkpointed under
    ``record``. Later runs skip those directories until a late-arriving file changes their mtime.
    """
    landing_fs = HadoopFileSystem(spark, landing)
    checkpoint_fs = HadoopFileSystem(spark, record)
    mtimes = (
        landing_fs.folder_times(landing)
        if landing_fs.address(landing).startswith(_DIR_MTIME_SCHEMES)
        else {}
    )
    version = checkpoint_fs.last_number(record, "finished", default=0)
    checkpoint_mtimes = (
        checkpoint_fs.read_json(
            f"{record}/{format_numbered_name('finished', version)}/times.json"
        )
        if version
        else {}
    )
    unchanged_mtimes = dict(mtimes.items() & checkpoint_mtimes.items())
    pending_dirs = sorted(mtimes.keys() - unchanged_mtimes.keys())
    stable_dirs = [
        name
        for name in pending_dirs
        if mtimes[name] < time.time() - _MTIME_GRACE_SECONDS
    ]

    if not unchanged_mtimes:
        yield escape_glob(landing)
    else:
        escaped_names = ",".join(
            escape_glob(name).replace(",", "\\,") for name in pending_dirs
        )
        yield f"{escape_glob(landing)}/{{{escaped_names}}}" if pending_dirs else None

    if leaf_mtimes := {
        name: mtimes[name]
        for name in stable_dirs
        if not landing_fs.has_subfolders(f"{landing}/{name}")
    }:
        staging_path = f"{record}/draft-{time.time_ns()}"
        checkpoint_fs.write_json(
            f"{staging_path}/times.json", unchanged_mtimes | leaf_mtimes
        )
        checkpoint_fs.move_folder(
            staging_path, f"{record}/{format_numbered_name('finished', version + 1)}"
        )
