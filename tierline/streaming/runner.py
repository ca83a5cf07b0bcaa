"""Write a stream's available input to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tierline.errors import IncompleteSourceError, CheckpointMismatchError
from tierline.sources.files import HadoopFileSystem, format_numbered_name
from tierline.sources.table import (
    MAINTENANCE_OPERATIONS,
    NO_COMMIT,
    CommitMetadata,
    Snapshot,
    Table,
)

# Commits one micro-batch and its metadata on top of the given snapshot of the target table.
Sink = Callable[[Snapshot, DataFrame, CommitMetadata], object]

# This prefix plus a source's table ID is the progress key for the last append consumed from that source.
SOURCE_OFFSET_PREFIX = "reached:"

# Table property holding the version of the last commit that loaded a source from which rows had already expired.
PARTIAL_LOAD = "partial_load"

_REWRITE_OPERATIONS = ("merge", "erase", *MAINTENANCE_OPERATIONS)


def run_available_now(
    stream_df: DataFrame,
    target: Table,
    checkpoint: str,
    sink: Sink,
    writer_name: str = "",
) -> None:
    """Write all available data from ``stream_df`` to ``sink`` and stop. ``target`` must exist.

    Spark replays any micro-batch whose completion it did not checkpoint. The batch ID is therefore
    committed with the rows, and a replay of a committed batch is skipped. The checkpoint is scoped to
    the table ID, so a table that is dropped and recreated starts from the beginning.
    Streams that share a target must each use a different ``writer_name``.
    """
    checkpoint_path = get_checkpoint_path(checkpoint, target.snapshot())
    stream_prefix = f"stream:{writer_name}:"
    fs = HadoopFileSystem(target.spark, checkpoint_path)
    sink_errors: list[Exception] = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = target.snapshot()
        query_key = stream_prefix + fs.read_json(f"{checkpoint_path}/metadata")["id"]
        if _get_progress_keys(snapshot, stream_prefix) - {query_key}:
            raise CheckpointMismatchError(
                f"{target.path} was written under another checkpoint than {checkpoint}"
            )
        metadata = CommitMetadata({query_key: batch_id})
        if not snapshot.covers(metadata):
            sink(snapshot, batch_df, metadata)

    def commit_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            commit_batch(batch_df, batch_id)
        except Exception as error:
            sink_errors.append(error)
            raise

    stream_writer = stream_df.writeStream.foreachBatch(commit_and_capture_error).option(
        "checkpointLocation", checkpoint_path
    )
    try:
        stream_writer.trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException as query_error:
        # Spark reports sink errors as text; re-raise the original exception for callers.
        if sink_errors:
            raise sink_errors[0] from query_error
        raise


def process_appends(
    sources: Sequence[Table],
    target: Table,
    checkpoint: str,
    transform: Callable[..., DataFrame] = lambda df: df,
    sink: Sink = Snapshot.append,
    needs_all_rows: bool = True,
) -> None:
    """Combine the rows appended to ``sources`` using ``transform`` and write them to ``target``.

    The sink is opaque to Spark's optimizer, so column pruning must happen in ``transform``.
    Rows later expired or erased in a source remain in the target; a merge in a source raises an error.
    With ``needs_all_rows``, building a new target fails if source rows have expired. Other streams,
    with their own sources and checkpoints, may write to the same target sequentially.
    """
    source_snapshots, target_snapshot = [
        source.snapshot() for source in sources
    ], target.snapshot()
    writer_name = "+".join("/".join(source.path.split("/")[-2:]) for source in sources)
    source_keys = [
        f"source:{writer_name}:{snapshot.table_id}" for snapshot in source_snapshots
    ]
    committed_keys = _get_progress_keys(target_snapshot, f"source:{writer_name}:")
    if committed_keys - set(source_keys):
        raise CheckpointMismatchError(
            f"{target.path} was fed from a table that is gone; drop it to have it rebuilt"
        )

    def build_offsets(end_snapshots: Sequence[Snapshot]) -> dict[str, int]:
        append_offsets = {
            SOURCE_OFFSET_PREFIX + snapshot.table_id: snapshot.last_version_of("append")
            for snapshot in end_snapshots
        }
        return append_offsets | {
            key: snapshot.version for key, snapshot in zip(source_keys, end_snapshots)
        }

    if not committed_keys and any(
        snapshot.last_version_of(*_REWRITE_OPERATIONS) != NO_COMMIT
        or lacks_rows(snapshot)
        for snapshot in source_snapshots
    ):
        properties = (
            {PARTIAL_LOAD: target_snapshot.version + 1}
            if any(map(lacks_rows, source_snapshots))
            else {}
        )
        if properties and needs_all_rows:
            raise IncompleteSourceError(
                f"{target.path} cannot be built, because rows have expired from its source"
            )
        for end_snapshots, source_dfs in _iter_initial_loads(source_snapshots):
            sink(
                target_snapshot,
                transform(*source_dfs),
                CommitMetadata(build_offsets(end_snapshots), facts=properties),
            )
            target_snapshot = target.snapshot()

    fs = HadoopFileSystem(target.spark, checkpoint)
    markers_path = f"{get_checkpoint_path(checkpoint, target_snapshot)}/begun"

    def process_version_range(
        after_versions: Sequence[int], end_snapshots: Sequence[Snapshot]
    ) -> None:
        def commit_with_offsets(
            current_snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
        ) -> None:
            sink(
                current_snapshot,
                batch_df,
                CommitMetadata({**build_offsets(end_snapshots), **metadata.progress}),
            )

        stream_dfs = [
            _stream_appends_after(snapshot, version)
            for snapshot, version in zip(end_snapshots, after_versions)
        ]
        for snapshot in end_snapshots:
            fs.make_folder(
                f"{markers_path}/{format_numbered_name(snapshot.table_id, snapshot.version)}"
            )
        run_available_now(
            transform(*stream_dfs), target, checkpoint, commit_with_offsets, writer_name
        )
        target.snapshot().record(CommitMetadata(build_offsets(end_snapshots)))

    # Finish an interrupted run over its original version range first, so each commit records exact source offsets.
    committed_versions = [
        target_snapshot.progress.get(key, NO_COMMIT) for key in source_keys
    ]
    planned_versions = [
        max(fs.last_number(markers_path, snapshot.table_id, version), version)
        for snapshot, version in zip(source_snapshots, committed_versions)
    ]
    if planned_versions != committed_versions:
        process_version_range(
            committed_versions,
            [
                snapshot.at(version)
                for snapshot, version in zip(source_snapshots, planned_versions)
            ],
        )
    if planned_versions != [snapshot.version for snapshot in source_snapshots]:
        process_version_range(planned_versions, source_snapshots)


def lacks_rows(state: Snapshot) -> bool:
    """Return whether rows have expired from the table, or from its source before the table was built."""
    return bool(state.expired_partitions) or PARTIAL_LOAD in state.facts


def _iter_initial_loads(
    source_snapshots: Sequence[Snapshot],
) -> Iterator[tuple[Sequence[Snapshot], Sequence[DataFrame]]]:
    """Yield the initial loads for a new target, since replaying all appends would restore deleted rows.

    Appends that followed an expiry are loaded separately, so the gold layer can track which ones it has counted.
    """
    if len(source_snapshots) > 1 or not source_snapshots[0].expired_partitions:
        yield source_snapshots, [snapshot.read() for snapshot in source_snapshots]
        return
    last_rewrite = source_snapshots[0].at(
        source_snapshots[0].last_version_of(*_REWRITE_OPERATIONS)
    )
    yield [last_rewrite], [last_rewrite.read()]
    for commit in source_snapshots[0].history(since=last_rewrite.version + 1):
        yield [commit], [commit.read(commit.feed)]


def _stream_appends_after(snapshot: Snapshot, version: int) -> DataFrame:
    if snapshot.last_version_of("merge") > version:
        raise CheckpointMismatchError(
            f"a stream would miss the rows merged into {snapshot.table.path}; rebuild its target"
        )
    return snapshot.stream(after=version)


def get_checkpoint_path(checkpoint: str, state: Snapshot) -> str:
    """Return the ``checkpoint`` subdirectory for this generation of the target table."""
    return f"{checkpoint}/{state.table_id}"


def _get_progress_keys(state: Snapshot, prefix: str) -> set[str]:
    return {key for key in state.progress if key.startswith(prefix)}
