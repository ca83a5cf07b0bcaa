"""Gold layer: aggregates that are refreshed incrementally by recomputing only the changed groups.

A changed group is recomputed from all of its source rows. This supports any aggregate, including
exact distinct counts, and makes refreshes idempotent. Only groups that may have lost source rows
to retention have deltas applied to their stored aggregates instead. If neither approach yields
complete totals, the refresh fails.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tierline.errors import IncompleteSourceError
from tierline.functions.columns import as_schema, conform_to_schema
from tierline.operators.changes import join_before_after, resolve_changes
from tierline.operators.dedupe import Versioning
from tierline.operators.merge import commit_changes, filter_by_keys
from tierline.operators.sieve import BitmapKeyFilter
from tierline.operators.skew import Dimension, get_broadcast_threshold, row_bytes
from tierline.runtime import materialize
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.table import (
    COMMIT_VERSION,
    ADDED_ROWS_FILTER,
    NO_COMMIT,
    EMPTY_COMMIT_METADATA,
    FileGroup,
    CommitMetadata,
    Snapshot,
    Table,
)
from tierline.streaming.runner import PARTIAL_LOAD, SOURCE_OFFSET_PREFIX, lacks_rows

# Commit metadata keys for a gold table: the versions of the source's upstream tables that are
# already aggregated, and the predicates that identify its expired groups.
COUNTED, KEPT_OUT = "counted", "kept_out"

# Tolerance for the floating-point error left in a sum after all its terms are subtracted.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Summary:
    """The definition of a gold table.

    Attributes:
        schema: The output schema as a DDL string.
        keys: The grouping columns. Null is treated as a regular key value. The gold table may
            be partitioned by any expression over them.
        assign: Adds the key columns to source rows. It may drop a row or duplicate it across groups.
        aggregate: Computes the gold rows from all assigned rows of a set of groups.
        detail_keys: The columns that identify a gold row within a group that has several.
        drop_empty: Whether to delete a group with no remaining rows instead of keeping its last aggregates.
        additive: Whether every measure is a plain count or sum, so that deltas can be applied.
        source_partitioning: The source partitioning that enables partition pruning during a refresh.
        source_partitions: A SQL expression over the keys that returns the array of a group's source partitions.
        places_by: SQL expressions that cover the source columns read by ``assign``, if known.
        measures_by: SQL expressions that cover the source columns read by ``aggregate``, if known.
    """

    schema: str
    keys: tuple[str, ...]
    assign: Callable[[DataFrame], DataFrame]
    aggregate: Callable[[DataFrame], DataFrame]
    detail_keys: tuple[str, ...] = ()
    drop_empty: bool = False
    additive: bool = False
    source_partitioning: str = SINGLE_PARTITION
    source_partitions: str = f"array({SINGLE_PARTITION})"
    places_by: tuple[str, ...] = ()
    measures_by: tuple[str, ...] = ()

    def compute(self, df: DataFrame) -> DataFrame:
        """Compute the full gold table from all source rows."""
        return conform_to_schema(self.aggregate(self.assign(df)), self.schema)

    def over_live_rows(self, versioning: Versioning) -> Summary:
        """Return a copy of this summary that ignores tombstones in the source."""
        return replace(self, assign=lambda df: self.assign(versioning.live(df)))


def refresh(summary: Summary, source: Table, target: Table) -> Snapshot:
    """Update ``target`` with all commits to ``source`` since the previous refresh.

    The source version is committed atomically with the aggregates, so no commit is ever skipped.
    If the source was dropped and fully rebuilt, every group is recomputed. If it was rebuilt from
    retained rows only, existing aggregates are kept and only unprocessed rows are added.
    Groups that have expired from ``target`` are not reinserted. Raises ``IncompleteSourceError``
    if missing rows would understate a total.
    """
    source_snapshot = source.snapshot()
    target_snapshot = target.create_if_missing(as_schema(summary.schema))
    if target_snapshot.covers(make_bookmark(source_snapshot)):
        return target_snapshot
    pending_df = read_pending_changes(source_snapshot, target_snapshot)
    if pending_df is None and not lacks_rows(source_snapshot):
        return rebuild(
            summary,
            source_snapshot,
            target_snapshot,
            _make_upstream_bookmark(source_snapshot, {}),
        )
    unprocessed_versions = _list_unprocessed_commits(source_snapshot, target_snapshot)
    metadata = _make_upstream_bookmark(
        source_snapshot, target_snapshot.facts.get(COUNTED, {})
    )
    if pending_df is None:
        pending_df = source_snapshot.changes(
            since=min(unprocessed_versions, default=source_snapshot.version + 1)
        )
    unprocessed_df = pending_df.filter(col(COMMIT_VERSION).isin(unprocessed_versions))
    return recompute_groups(
        summary,
        source_snapshot,
        target_snapshot,
        summary.assign(pending_df),
        metadata,
        unprocessed_df,
    )


def refresh_latest_commit(summary: Summary, source: Table, target: Table) -> Snapshot:
    """Refresh only the groups affected by the latest source commit, without storing a bookmark.

    This is correct only if it runs after every commit; groups affected by skipped commits go stale.
    """
    source_snapshot = source.snapshot()
    target_snapshot = target.create_if_missing(as_schema(summary.schema))
    return recompute_groups(
        summary,
        source_snapshot,
        target_snapshot,
        summary.assign(source_snapshot.changes(since=source_snapshot.version)),
    )


def make_bookmark(*source_snapshots: Snapshot) -> CommitMetadata:
    """Return commit metadata that marks these source versions as processed."""
    return CommitMetadata(
        {snapshot.table_id: snapshot.version for snapshot in source_snapshots}
    )


def read_pending_changes(
    source_snapshot: Snapshot, target_snapshot: Snapshot
) -> DataFrame | None:
    """Return source changes since the target's bookmark, or None if it is missing or invalidated by an erasure."""
    last_version = target_snapshot.progress.get(source_snapshot.table_id)
    return (
        None
        if last_version is None
        or last_version + 1 < source_snapshot.last_version_of("erase")
        else source_snapshot.changes(since=last_version + 1)
    )


def read_full_source(source_snapshot: Snapshot) -> DataFrame:
    """Read all current source rows, raising ``IncompleteSourceError`` if any have expired."""
    if lacks_rows(source_snapshot):
        raise IncompleteSourceError(
            f"rows of {source_snapshot.table.path} have expired, so totals cannot be built from it anew"
        )
    return source_snapshot.read()


def rebuild(
    summary: Summary,
    source_snapshot: Snapshot,
    target_snapshot: Snapshot,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Snapshot:
    """Recompute every group."""
    existing_groups_df = target_snapshot.read().select(*summary.keys)
    return _upsert(
        summary,
        target_snapshot,
        target_snapshot.folders,
        summary.compute(read_full_source(source_snapshot)),
        existing_groups_df,
        metadata,
    )


def recompute_groups(
    summary: Summary,
    source_snapshot: Snapshot,
    target_snapshot: Snapshot,
    changed_df: DataFrame,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    unprocessed_df: DataFrame | None = None,
) -> Snapshot:
    """Recompute the groups in ``changed_df``, reading and rewriting only the affected partitions.

    Groups that may have lost source rows are adjusted using ``unprocessed_df``, the changes not yet aggregated.
    """
    groups_df = _materialize_changed_groups(summary, target_snapshot, changed_df)
    is_prunable = source_snapshot.partitioning == summary.source_partitioning
    maybe_incomplete = _may_have_expired_rows(
        source_snapshot, summary.source_partitions if is_prunable else None
    )
    partition_exprs = (
        f"{summary.source_partitions} AS source",
        f"{target_snapshot.partitioning} AS target",
        f"{maybe_incomplete} AS doubtful",
    )
    sizes_df = groups_df.select(
        *map(expr, partition_exprs), row_bytes(groups_df.schema).alias("size")
    )
    partition_stats = (
        sizes_df.groupBy("source", "target", "doubtful").sum("size").collect()
    )
    if not partition_stats:
        return target_snapshot.record(metadata)
    folders = target_snapshot.folders_in({row.target for row in partition_stats})
    can_broadcast = sum(
        row["sum(size)"] for row in partition_stats
    ) <= get_broadcast_threshold(groups_df.sparkSession)

    recompute_keys_df, adjusted_df = groups_df, None
    if any(row.doubtful for row in partition_stats):
        existing_df = filter_by_keys(
            target_snapshot.read(folders),
            groups_df.filter(maybe_incomplete),
            summary.keys,
        )
        if summary.additive and unprocessed_df is not None:
            recompute_keys_df, partition_stats = groups_df.filter(
                f"NOT {maybe_incomplete}"
            ), [row for row in partition_stats if not row.doubtful]
            adjusted_df = _apply_deltas(
                summary, existing_df, unprocessed_df, maybe_incomplete
            )
        # If no commit was skipped, a group that was never stored cannot have lost any rows.
        elif unprocessed_df is None or not existing_df.isEmpty():
            incomplete_partitions = sorted(
                {
                    partition
                    for row in partition_stats
                    if row.doubtful
                    for partition in row.source
                }
            )
            raise IncompleteSourceError(
                f"rows may have expired from the partitions {incomplete_partitions} of {source_snapshot.table.path}"
            )

    partitions = {partition for row in partition_stats for partition in row.source}
    source_df = summary.assign(
        source_snapshot.read(
            source_snapshot.folders_in(partitions)
            if is_prunable or not partition_stats
            else None
        )
    )
    key_filter = None if can_broadcast else BitmapKeyFilter(groups_df, summary.keys)
    # Without a hint, Spark estimates size from compressed files and broadcasts groups far above its threshold.
    join_strategy = "broadcast" if can_broadcast else "merge"
    group_lookup = Dimension(
        recompute_keys_df if can_broadcast else recompute_keys_df.hint(join_strategy),
        summary.keys,
        can_broadcast,
        nulls_match=True,
    )
    if key_filter:
        # The key filter keeps whole groups, so aggregate before the join to shrink hot keys ahead of any shuffle.
        totals_df = group_lookup.join(
            summary.aggregate(key_filter.maybe(source_df)), "left_semi", reduced=True
        )
    else:
        totals_df = summary.aggregate(group_lookup.join(source_df, "left_semi"))
    updates_df = conform_to_schema(totals_df, summary.schema)
    updates_df = updates_df if adjusted_df is None else updates_df.union(adjusted_df)
    return _upsert(
        summary,
        target_snapshot,
        folders,
        updates_df,
        groups_df.hint(join_strategy),
        metadata,
        key_filter,
    )


def _materialize_changed_groups(
    summary: Summary, target_snapshot: Snapshot, changed_df: DataFrame
) -> DataFrame:
    """Materialize the distinct keys of ``changed_df`` so that later steps do not rescan the changed rows.

    Caching is not enough: Spark reuses the broadcasts and shuffles of a file scan, but not those of a cached scan.
    """
    keys_df = changed_df.select(*summary.keys)
    # A key column that has never appeared in the source has void type, which Parquet cannot store.
    declared_schema = as_schema(summary.schema)
    typed_nulls = {
        name: lit(None).cast(declared_schema[name].dataType)
        for name, dtype in keys_df.dtypes
        if dtype == "void"
    }
    return materialize(
        keys_df.withColumns(typed_nulls).distinct(),
        target_snapshot.table.staging_folder(),
    )


def _may_have_expired_rows(
    source_snapshot: Snapshot, source_partitions: str | None
) -> str:
    """Return a SQL predicate for groups that may have expired rows, given SQL for their source partitions."""
    if (
        source_partitions
        and source_snapshot.expired_partitions
        and PARTIAL_LOAD not in source_snapshot.facts
    ):
        return f"arrays_overlap({source_partitions}, array({', '.join(map(str, source_snapshot.expired_partitions))}))"
    return "true" if lacks_rows(source_snapshot) else "false"


def _get_upstream_versions(snapshot: Snapshot) -> dict[str, int]:
    return {
        name: version
        for name, version in snapshot.progress.items()
        if name.startswith(SOURCE_OFFSET_PREFIX)
    }


def _make_upstream_bookmark(
    source_snapshot: Snapshot, processed_versions: Mapping[str, int]
) -> CommitMetadata:
    """Return a bookmark with the processed upstream versions. A merge clears them, as rebuilds cannot replay it."""
    high_water_marks = {
        name: max(version, processed_versions.get(name, NO_COMMIT))
        for name, version in _get_upstream_versions(source_snapshot).items()
    }
    is_replayable = source_snapshot.last_version_of("merge") == NO_COMMIT
    return CommitMetadata(
        make_bookmark(source_snapshot).progress,
        facts={COUNTED: high_water_marks if is_replayable else {}},
    )


def _list_unprocessed_commits(
    source_snapshot: Snapshot, target_snapshot: Snapshot
) -> list[int]:
    """List source versions since the bookmark, excluding those that only reload rows aggregated before a rebuild."""
    processed_versions = target_snapshot.facts.get(COUNTED, {})
    last_version = target_snapshot.progress.get(source_snapshot.table_id)
    error = IncompleteSourceError(
        f"rows of {source_snapshot.table.path} have expired, and {target_snapshot.table.path} cannot tell which of the others it has "
        "counted; drop bronze and silver to load all landed files again"
    )
    start_snapshot = source_snapshot.at(
        NO_COMMIT if last_version is None else last_version
    )
    is_behind = any(
        _get_upstream_versions(source_snapshot).get(name, NO_COMMIT) < version
        for name, version in processed_versions.items()
    )
    if (
        last_version is None and (is_behind or not processed_versions)
    ) or start_snapshot.version + 1 < source_snapshot.last_version_of("erase"):
        raise error
    unprocessed_versions = []
    for previous, commit in pairwise(
        [start_snapshot, *source_snapshot.history(since=start_snapshot.version + 1)]
    ):
        previous_versions = _get_upstream_versions(previous)
        advanced_versions = dict(
            _get_upstream_versions(commit).items() - previous_versions.items()
        )
        if advanced_versions and all(
            version <= processed_versions.get(name, NO_COMMIT)
            for name, version in advanced_versions.items()
        ):
            continue
        is_partially_processed = any(
            previous_versions.get(name, NO_COMMIT)
            < processed_versions.get(name, NO_COMMIT)
            for name in advanced_versions
        )
        lacks_lineage = (
            last_version is None and not advanced_versions and commit.feed != []
        )
        if (
            is_partially_processed
            or lacks_lineage
            or commit.facts.get(PARTIAL_LOAD) == commit.version
        ):
            raise error
        unprocessed_versions.append(commit.version)
    return unprocessed_versions


def _apply_deltas(
    summary: Summary,
    existing_df: DataFrame,
    changes_df: DataFrame,
    group_predicate: str,
) -> DataFrame:
    """Update the aggregates in ``existing_df`` by adding inserted rows and subtracting removed rows."""
    primary_key = summary.keys + summary.detail_keys
    measures = [name for name in existing_df.columns if name not in primary_key]
    added_df, removed_df = (
        summary.compute(changes_df.filter(change_filter)).filter(group_predicate)
        for change_filter in (ADDED_ROWS_FILTER, f"NOT {ADDED_ROWS_FILTER}")
    )
    negated_df = removed_df.withColumns({name: -col(name) for name in measures})
    tagged_dfs = [
        df.withColumn("_step", lit(step))
        for step, df in enumerate((existing_df, negated_df, added_df))
    ]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*primary_key)
        .agg(*sum_exprs, (F.max("_step") == 1).alias("_only_lost"))
    )
    if summary.drop_empty:
        zero_checks = [
            f"coalesce(abs({name}) < {_ROUNDING_TOLERANCE}, true)" for name in measures
        ]
        totals_df = totals_df.filter(
            f"NOT (_only_lost AND {' AND '.join(zero_checks)})"
        )
    return conform_to_schema(totals_df, summary.schema)


def _upsert(
    summary: Summary,
    target_snapshot: Snapshot,
    folders: list[FileGroup],
    updates_df: DataFrame,
    groups_df: DataFrame,
    metadata: CommitMetadata,
    key_filter: BitmapKeyFilter | None = None,
) -> Snapshot:
    """Upsert ``updates_df`` for the given groups. Without a broadcast, ``key_filter`` lets other rows skip the join."""
    for expiry_predicate in target_snapshot.facts.get(KEPT_OUT, []):
        updates_df = updates_df.filter(f"({expiry_predicate}) IS NOT TRUE")
    if not folders:
        return target_snapshot.append(updates_df, metadata)
    existing_df = target_snapshot.read(folders)
    primary_key = summary.keys + summary.detail_keys
    candidates_df = key_filter.maybe(existing_df) if key_filter else existing_df
    superseded_df, unchanged_df = (
        filter_by_keys(candidates_df, groups_df, summary.keys, how)
        for how in ("left_semi", "left_anti")
    )
    if target_snapshot.change_feed or not summary.drop_empty:
        replace_predicate = "true" if summary.drop_empty else "after IS NOT NULL"
        updates_df = resolve_changes(
            join_before_after(superseded_df, updates_df, primary_key),
            replace_predicate,
            target_snapshot.change_feed,
        )
    if key_filter:
        unchanged_df, updates_df = key_filter.others(
            existing_df
        ), unchanged_df.unionByName(updates_df, allowMissingColumns=True)
    return commit_changes(target_snapshot, folders, unchanged_df, updates_df, metadata)
