"""Versioned Parquet tables with atomic commits.

A plain Parquet directory exposes partial writes to readers and cannot be updated in place.
A ``Table`` is a partitioned Parquet dataset, read and written by Spark, with a directory layout
that solves both problems::

    <table>/g0001/definition.json             table ID, initial schema and partitioning
    <table>/g0001/_commit_version=00000007/   one commit, published by a single directory rename
        commit.json                           schema, active file groups, and writer progress
        _kind=added/_partition=202403/        appended rows
        _kind=carried/_partition=202402/      rows copied from file groups that the commit replaces
        _kind=entered/_partition=202402/      inserts and update postimages from the rewrite
        _kind=left/_partition=-1/             deletes and update preimages, for the change feed only

Files are never overwritten or deleted, so earlier versions stay readable. Dropping a table only
closes its generation (``g0001``); the next one starts empty and has a new table ID.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from tierline.errors import ChangeFeedUnavailableError, TableNotFoundError
from tierline.functions.columns import create_empty_df, quote, with_missing_columns
from tierline.sources.files import (
    FILE_STREAM_OPTIONS,
    STAGED_WRITE_OPTIONS,
    HadoopFileSystem,
    escape_glob,
    format_numbered_name,
)
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.schemas import merge_types

logger = logging.getLogger(__name__)

COMMIT_VERSION = "_commit_version"
CHANGE_TYPE = "_change_type"
KIND = "_kind"
PARTITION = "_partition"
_STAGED_BATCH = "_staged_batch"
SYSTEM_COLUMNS = (COMMIT_VERSION, CHANGE_TYPE, KIND, PARTITION, _STAGED_BATCH)

# Partition columns that Spark discovers from the directory names.
PARTITION_SCHEMA = (
    StructType().add(COMMIT_VERSION, "long").add(KIND, "string").add(PARTITION, "long")
)

ADDED = "added"
CARRIED = "carried"
ENTERED = "entered"
LEFT = "left"
_REMOVED_ROWS_PARTITION = -1

# SQL predicate for change records that add a row to the table rather than remove one.
ADDED_ROWS_FILTER = f"{CHANGE_TYPE} IN ('insert', 'update_postimage')"
_ROW_KIND_EXPR = f"CASE WHEN {CHANGE_TYPE} IS NULL THEN '{CARRIED}' WHEN {ADDED_ROWS_FILTER} THEN '{ENTERED}' ELSE '{LEFT}' END"

# Rewrites that change feed consumers should ignore.
MAINTENANCE_OPERATIONS = ("expire", "compact")

NO_COMMIT = -1


class FileGroup(NamedTuple):
    """The files that one commit wrote for one partition, which are read, retained or replaced as a unit."""

    version: int
    kind: str
    partition: int

    @property
    def path(self) -> str:
        return f"{_format_commit_name(self.version)}/{KIND}={self.kind}/{PARTITION}={self.partition}"


class StagedWrite(NamedTuple):
    """Rows that have been written to a staging directory but not yet committed."""

    path: str
    schema: StructType


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata that a writer commits atomically with its rows.

    ``progress`` maps each of the writer's inputs to the offset consumed; a commit whose progress
    is already recorded is skipped, which makes replays idempotent. ``effective_at`` is the effective
    time of a backfilled commit, in epoch seconds, and defaults to now. ``facts`` are table
    properties that persist until a later commit changes them.
    """

    progress: Mapping[str, int] = field(default_factory=dict)
    effective_at: float | None = None
    facts: Mapping[str, Any] = field(default_factory=dict)


EMPTY_COMMIT_METADATA = CommitMetadata()


class Table:
    """A table at ``path``. ``partitioning`` and ``change_feed`` apply when this object creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str = SINGLE_PARTITION,
        change_feed: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark, path)
        self.partitioning = partitioning
        self.change_feed = change_feed

    def exists(self) -> bool:
        return self._current_generation()[1] is not None

    def create_if_missing(self, schema: StructType) -> Snapshot:
        """Create an empty table if none exists, and return the latest snapshot. Creation adds no commit."""
        if not self.exists():
            definition = {
                "table_id": uuid.uuid4().hex,
                "schema": schema.toNullable().jsonValue(),
                "partitioning": self.partitioning,
                "change_feed": self.change_feed,
            }
            self._start_generation(definition)
        return self.snapshot()

    def drop(self) -> None:
        """Drop the table and its writers' progress. Its files remain until the data lake's owner removes them."""
        if self.exists():
            self._start_generation(None)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at commit ``version``, by default the latest."""
        generation_path, definition = self._current_generation()
        if definition is None:
            raise TableNotFoundError(f"there is no table at {self.path}")
        latest_version = self.files.last_number(
            generation_path, COMMIT_VERSION, NO_COMMIT
        )
        if version is not None and not NO_COMMIT <= version <= latest_version:
            raise TableNotFoundError(f"{self.path} has no version {version}")
        return Snapshot(
            self,
            generation_path,
            definition,
            latest_version if version is None else version,
        )

    def as_of(self, timestamp: datetime) -> Snapshot:
        """Return the highest version in effect at ``timestamp``, or the empty table if there is none."""
        snapshot = self.snapshot()
        while (
            snapshot.version != NO_COMMIT
            and snapshot.effective_at > timestamp.timestamp()
        ):
            snapshot = snapshot.at(snapshot.version - 1)
        return snapshot

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def blank(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, for deriving downstream schemas."""
        return create_empty_df(self.spark, self.snapshot().schema)

    def append(
        self, rows: DataFrame, note: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> Snapshot:
        """Append ``rows`` in one commit, creating the table or adding columns as needed."""
        return self.create_if_missing(rows.schema).append(rows, note)

    def staging_folder(self) -> str:
        """Return a unique staging path that is not visible to readers."""
        return f"{self.path}/_staging/{uuid.uuid4().hex}"

    def publish(self, staging_path: str, commit_path: str) -> None:
        """Make a staged commit visible. Raises ``FileExistsError`` if a concurrent writer committed first."""
        self.files.move_folder(staging_path, commit_path)

    def _current_generation(self) -> tuple[str, dict[str, Any] | None]:
        name = self.files.last_name(self.path, "g[0-9]")
        generation_path = f"{self.path}/{name or 'g0000'}"
        return generation_path, (
            self.files.read_json(f"{generation_path}/definition.json") if name else None
        )

    def _start_generation(self, definition: dict[str, Any] | None) -> None:
        next_generation = int(self._current_generation()[0].rpartition("/g")[2]) + 1
        staging_path = self.staging_folder()
        self.files.write_json(f"{staging_path}/definition.json", definition)
        self.files.move_folder(staging_path, f"{self.path}/g{next_generation:04d}")


class Snapshot:
    """One version of a table. Commits made through it fail if a newer version already exists."""

    def __init__(
        self,
        table: Table,
        generation_path: str,
        definition: dict[str, Any],
        version: int,
    ) -> None:
        self.table = table
        self.home = generation_path
        self.version = version
        self._definition = definition
        commit = (
            {}
            if version == NO_COMMIT
            else table.files.read_json(
                f"{generation_path}/{_format_commit_name(version)}/commit.json"
            )
        )
        self.table_id: str = definition["table_id"]
        self.partitioning: str = definition["partitioning"]
        self.change_feed: bool = definition["change_feed"]
        self.schema = StructType.fromJson(commit.get("schema", definition["schema"]))
        self.folders = [FileGroup(*group) for group in commit.get("folders", [])]
        self.progress: dict[str, int] = commit.get("progress", {})
        self.operation: str = commit.get("operation", "create")
        self.effective_at: float | None = commit.get("effective_at")
        self.facts: dict[str, Any] = commit.get("facts", {})
        self._last_versions: dict[str, int] = commit.get("last_versions", {})
        self.expired_partitions: set[int] = set(commit.get("expired_partitions", []))
        feed = commit.get("feed", [])
        self.feed = None if feed is None else [FileGroup(*group) for group in feed]

    def at(self, version: int) -> Snapshot:
        """Return the snapshot of the same table at ``version``."""
        return Snapshot(self.table, self.home, self._definition, version)

    def history(self, since: int = 0) -> list[Snapshot]:
        """Return the snapshots from version ``since`` through this one, oldest first."""
        return [self.at(version) for version in range(max(since, 0), self.version + 1)]

    def last_version_of(self, *operations: str) -> int:
        """Return the latest version committed by any of ``operations``, or ``NO_COMMIT`` if there is none."""
        return max(
            self._last_versions.get(operation, NO_COMMIT) for operation in operations
        )

    def covers(self, note: CommitMetadata) -> bool:
        """Return whether ``note`` has progress offsets and all of them are already committed."""
        offsets = note.progress.items()
        return bool(offsets) and all(
            self.progress.get(name, NO_COMMIT) >= offset for name, offset in offsets
        )

    def read(self, folders: Iterable[FileGroup] | None = None) -> DataFrame:
        """Read this snapshot, optionally restricted to the given file groups."""
        return self._scan(
            self.folders if folders is None else folders, self.schema
        ).drop(*PARTITION_SCHEMA.names)

    def folders_in(self, partitions: Collection[int]) -> list[FileGroup]:
        return [group for group in self.folders if group.partition in partitions]

    def located(self) -> DataFrame:
        """Read this snapshot with the ``PARTITION_SCHEMA`` columns that identify each row's file group."""
        return self._scan(self.folders, self.schema)

    def folders_holding(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        among: DataFrame | None = None,
    ) -> list[FileGroup]:
        """Return the file groups with rows that match ``filter_rows``. Only the columns it references are scanned.

        ``among`` restricts the search to a subset of the rows returned by ``located``.
        """
        if not self.folders:
            return []
        matched_groups_df = (
            filter_rows(self.located() if among is None else among)
            .select(*PARTITION_SCHEMA.names)
            .distinct()
        )
        return sorted(FileGroup(*row) for row in matched_groups_df.collect())

    def changes(self, since: int) -> DataFrame:
        """Read the change feed from version ``since`` onward, with each row's change type and commit version."""
        file_groups = []
        for commit in self.history(since):
            # Changes committed before an erasure would expose the erased rows.
            if commit.feed is None or commit.version < self.last_version_of("erase"):
                raise ChangeFeedUnavailableError(
                    f"version {commit.version} of {self.table.path} has no change feed"
                )
            file_groups += commit.feed
        changes_df = self._scan(
            file_groups, StructType(list(self.schema)).add(CHANGE_TYPE, "string")
        ).drop(KIND, PARTITION)
        return changes_df.withColumn(
            CHANGE_TYPE, expr(f"coalesce({CHANGE_TYPE}, 'insert')")
        )

    def stream(self, after: int = NO_COMMIT) -> DataFrame:
        """Stream the rows appended from version ``after`` (exclusive) through this one. Rewrites are excluded.

        Only those commits are listed, so a run's cost does not grow with the table's history.
        """
        commits = ",".join(
            _format_commit_name(version)
            for version in range(after + 1, self.version + 1)
        )
        reader = self.table.spark.readStream.schema(self.schema).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(f"{escape_glob(self.home)}/{{{commits}}}/{KIND}={ADDED}")

    def append(
        self, rows: DataFrame, note: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> Snapshot:
        """Append ``rows`` in one commit. The data files also serve as its change feed."""
        if self.covers(note):
            return self
        return self.append_staged(self.stage(rows), note)

    def stage(self, rows: DataFrame, beside: StagedWrite | None = None) -> StagedWrite:
        """Stage ``rows`` for ``append_staged``. They can extend the staged write ``beside`` if they have all its columns."""
        return self._stage(rows, f"'{ADDED}'", beside=beside)

    def stage_batches(self, rows: DataFrame, batch: str) -> dict[int, StagedWrite]:
        """Stage ``rows`` for one ``append_staged`` call per value of the integer column ``batch``, in ascending order.

        This lets a multi-batch backfill read its input once instead of once per commit.
        """
        path, schema = self._stage(rows, f"'{ADDED}'", batch=batch)
        batch_ids = self.table.files.numbers(path, _STAGED_BATCH)
        return {
            batch_id: StagedWrite(f"{path}/{_STAGED_BATCH}={batch_id}", schema)
            for batch_id in batch_ids
        }

    def append_staged(
        self, staged: StagedWrite, note: CommitMetadata = EMPTY_COMMIT_METADATA
    ) -> Snapshot:
        """Commit a staged write as an append."""
        added_groups = self._staged_folders(staged, ADDED)
        return self._commit(
            staged, "append", self.folders + added_groups, added_groups, note
        )

    def replace(
        self,
        folders: Collection[FileGroup],
        rows: DataFrame,
        operation: str,
        note: CommitMetadata = EMPTY_COMMIT_METADATA,
        clustered: bool = False,
    ) -> Snapshot:
        """Replace the file groups in ``folders`` with ``rows``; all others are retained without being read.

        If the change feed is enabled, ``rows`` includes both added and removed rows, tagged with a
        ``CHANGE_TYPE``, so that one pass writes both. ``MAINTENANCE_OPERATIONS`` need no change feed.
        ``clustered`` indicates that the rows come directly from partition directories and need no shuffle.
        """
        if self.covers(note):
            return self
        has_changes = CHANGE_TYPE in rows.columns
        staged = self._stage(
            rows, _ROW_KIND_EXPR if has_changes else f"'{CARRIED}'", clustered=clustered
        )
        copied, upserted, removed = (
            self._staged_folders(staged, kind) for kind in (CARRIED, ENTERED, LEFT)
        )
        active_groups = sorted(set(self.folders) - set(folders)) + copied + upserted
        feed = (
            upserted + removed
            if has_changes or operation in MAINTENANCE_OPERATIONS
            else None
        )
        return self._commit(staged, operation, active_groups, feed, note)

    def record(self, note: CommitMetadata) -> Snapshot:
        """Write a metadata-only commit for input that changed no rows."""
        if (not note.progress or self.covers(note)) and self.facts == {
            **self.facts,
            **note.facts,
        }:
            return self
        return self._commit(
            StagedWrite(self.table.staging_folder(), self.schema),
            "progress",
            self.folders,
            [],
            note,
        )

    def _scan(self, folders: Iterable[FileGroup], data_schema: StructType) -> DataFrame:
        spark = self.table.spark
        schema = StructType([*data_schema, *PARTITION_SCHEMA])
        paths = [f"{escape_glob(self.home)}/{group.path}" for group in folders]
        if not paths:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).option("basePath", self.home).parquet(*paths)

    def _stage(
        self,
        rows: DataFrame,
        kind_expr: str,
        batch: str | None = None,
        clustered: bool = False,
        beside: StagedWrite | None = None,
    ) -> StagedWrite:
        schema = merge_types(
            self.schema,
            StructType(
                [column for column in rows.schema if column.name != CHANGE_TYPE]
            ),
        )
        partition_exprs = {_STAGED_BATCH: batch} if batch else {}
        partition_exprs |= {
            KIND: kind_expr,
            PARTITION: f"IF({kind_expr} = '{LEFT}', {_REMOVED_ROWS_PARTITION}, {self.partitioning})",
        }
        columns = [
            *map(quote, rows.columns),
            *[f"{sql} AS {name}" for name, sql in partition_exprs.items()],
        ]
        output_df = with_missing_columns(rows, [self.partitioning]).selectExpr(*columns)
        if self.partitioning != SINGLE_PARTITION and not clustered:
            # Rebalance to avoid small files and split skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *partition_exprs)
        path, mode = (
            (beside.path, "append")
            if beside
            else (self.table.staging_folder(), "error")
        )
        output_df.write.options(**STAGED_WRITE_OPTIONS).partitionBy(
            *partition_exprs
        ).parquet(path, mode)
        return StagedWrite(path, schema)

    def _staged_folders(self, staged: StagedWrite, kind: str) -> list[FileGroup]:
        partitions = self.table.files.numbers(f"{staged.path}/{KIND}={kind}", PARTITION)
        return [
            FileGroup(self.version + 1, kind, partition) for partition in partitions
        ]

    def _commit(
        self,
        staged: StagedWrite,
        operation: str,
        folders: list[FileGroup],
        feed: list[FileGroup] | None,
        note: CommitMetadata,
    ) -> Snapshot:
        expired_groups = (
            set(self.folders) - set(folders) if operation == "expire" else set()
        )
        commit = {
            "operation": operation,
            "effective_at": (
                time.time() if note.effective_at is None else note.effective_at
            ),
            "last_versions": {**self._last_versions, operation: self.version + 1},
            "facts": {**self.facts, **note.facts},
            "expired_partitions": sorted(
                self.expired_partitions | {group.partition for group in expired_groups}
            ),
            "progress": {**self.progress, **note.progress},
            "schema": merge_types(self.schema, staged.schema).jsonValue(),
            "folders": folders,
            "feed": feed,
        }
        self.table.files.write_json(f"{staged.path}/commit.json", commit)
        self.table.publish(
            staged.path, f"{self.home}/{_format_commit_name(self.version + 1)}"
        )
        logger.info(
            "%s: committed version %d (%s)",
            self.table.path,
            self.version + 1,
            operation,
        )
        return self.at(self.version + 1)


def filter_by_file_groups(df: DataFrame, folders: Iterable[FileGroup]) -> DataFrame:
    """Filter rows from ``Snapshot.located`` to the given file groups and drop the ``PARTITION_SCHEMA`` columns."""
    in_file_groups = concat_ws("/", *PARTITION_SCHEMA.names).isin(
        ["/".join(map(str, group)) for group in folders]
    )
    return df.filter(in_file_groups).drop(*PARTITION_SCHEMA.names)


def _format_commit_name(version: int) -> str:
    return format_numbered_name(COMMIT_VERSION, version)
