"""Upserts and deletes for stored tables.

Each operation first scans a few columns to find the file groups that contain affected rows, then rewrites
only those groups in a single commit. Their unaffected rows are copied to the new files without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from tierline.errors import AmbiguousMergeError
from tierline.functions.columns import any_null, quote, with_missing_columns
from tierline.operators.changes import ROW_CHANGED, join_before_after, resolve_changes
from tierline.operators.dedupe import Versioning
from tierline.operators.sieve import BitmapKeyFilter
from tierline.operators.skew import HOT_KEY_SHARE, Dimension
from tierline.runtime import cached, materialize
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.table import (
    CHANGE_TYPE,
    PARTITION_SCHEMA,
    EMPTY_COMMIT_METADATA,
    PARTITION,
    FileGroup,
    CommitMetadata,
    Snapshot,
    Table,
    filter_by_file_groups,
)

# Commit metadata key listing the columns that a table with one row per key retains for expired rows.
RETAINED_COLUMNS_KEY = "remembered_columns"

_WAS_EXPIRED = "_was_expired"


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    action_column: str | None = None,
) -> Snapshot:
    """Upsert ``source_df``: overwrite the ``update`` columns of matched rows and insert unmatched source rows.

    Null keys never match. Columns missing from the source are null in inserted rows; columns missing
    from the table are ignored. ``action_column``, a column of the table, is set to ``updated`` or
    ``inserted`` on affected rows. An ambiguous source raises ``AmbiguousMergeError`` before any write.
    """
    state, keys = table.snapshot(), list(keys)
    incoming_df = source_df.select(
        *[quote(name) for name in source_df.columns if name in state.schema.names]
    )
    keyed_df = incoming_df.filter(~any_null(keys))
    key_filter = BitmapKeyFilter(keyed_df, keys)
    source_counts_df = keyed_df.groupBy(keys).agg(count("*").alias("source_rows"))
    # Scan the table's keys once to get the file groups and row counts of each matched key.
    matches_df = (
        key_filter.maybe(state.located())
        .groupBy(*keys, *PARTITION_SCHEMA.names)
        .count()
        .join(source_counts_df, keys)
    )
    with cached(incoming_df), cached(matches_df):
        group_stats = (
            matches_df.groupBy(*PARTITION_SCHEMA.names)
            .agg(F.max("source_rows"), F.sum("count"))
            .collect()
        )
        match_counts_df = matches_df.groupBy(*keys, "source_rows").agg(
            F.sum("count").alias("target_rows")
        )
        if any(row["max(source_rows)"] > 1 for row in group_stats):
            _raise_on_conflicts(match_counts_df.filter("source_rows > 1"))
        file_groups = [FileGroup(*row[:3]) for row in group_stats]
        target_df = state.read(file_groups)

        updates = Dimension.measured(
            keyed_df.select(*keys, struct(*map(quote, update)).alias("_update")), keys
        )
        hot_keys_df = match_counts_df.filter(
            col("target_rows")
            > HOT_KEY_SHARE * sum(row["sum(count)"] for row in group_stats)
        )
        new_values = {name: col("_update")[name] for name in update}
        inserted_df = keyed_df.join(matches_df, keys, "left_anti").unionByName(
            incoming_df.filter(any_null(keys))
        )
        if action_column:
            new_values[action_column] = lit("updated")
            inserted_df = inserted_df.withColumn(action_column, lit("inserted"))
        after = struct(
            *[
                new_values.get(name, col(quote(name))).alias(name)
                for name in target_df.columns
            ]
        )
        pairs_df = updates.join(
            target_df if updates.is_small else key_filter.maybe(target_df),
            skew_of=hot_keys_df,
        ).select(
            struct(*map(quote, target_df.columns)).alias("before"),
            when(isnotnull("_update"), after).alias("after"),
        )
        if state.change_feed:
            inserted_df = inserted_df.withColumn(CHANGE_TYPE, lit("insert"))
        updated_df = resolve_changes(pairs_df, "after IS NOT NULL", state.change_feed)
        # A broadcast join preserves the partitioning of the target rows.
        if updates.is_small:
            return commit_changes(state, file_groups, updated_df, inserted_df)
        shuffled_df = updated_df.unionByName(inserted_df, allowMissingColumns=True)
        return commit_changes(
            state, file_groups, key_filter.others(target_df), shuffled_df
        )


def merge_batches(
    table: Table,
    source_df: DataFrame,
    batch_col: str,
    keys: Sequence[str],
    update: Sequence[str],
    details: Sequence[Column] = (),
) -> Snapshot:
    """Upsert multiple batches with a single ``merge_into``, using the latest batch for each key.

    Each batch is validated independently against the current table, all in one pass, and any ambiguous
    batch fails the whole merge. ``details`` are extra aggregates to include in the conflict report.
    """
    _check_merge_conflicts(table.read(), source_df, keys, [batch_col], details)
    versioning = Versioning(keys, [batch_col])
    return merge_into(
        table,
        versioning.latest(source_df).unionByName(versioning.unkeyed(source_df)),
        keys,
        update,
    )


def _check_merge_conflicts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
    details: Sequence[Column] = (),
) -> None:
    source_counts_df = (
        source_df.filter(~any_null(keys))
        .groupBy(*group_cols, *keys)
        .agg(count("*").alias("source_rows"), *details)
    )
    duplicates_df = materialize(source_counts_df.filter("source_rows > 1"))
    if duplicates_df.isEmpty():
        return
    target_counts_df = target_df.groupBy(*keys).agg(count("*").alias("target_rows"))
    _raise_on_conflicts(
        duplicates_df.join(target_counts_df, list(keys)).select(
            *source_counts_df.columns, "target_rows"
        )
    )


def _raise_on_conflicts(conflicts_df: DataFrame) -> None:
    conflicts_df = materialize(conflicts_df)
    if (example := conflicts_df.first()) is not None:
        raise AmbiguousMergeError(example.asDict(), conflicts_df)


def apply_changes(
    state: Snapshot,
    changes_df: DataFrame,
    versioning: Versioning,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    retained_columns: Sequence[str] = ("*",),
) -> Snapshot:
    """Apply change records, keeping the latest version of each key regardless of arrival order.

    Deletes stay in the table as tombstones, so a late-arriving older version cannot restore the record;
    read the table through ``versioning.live``. The change feed includes only live rows. ``transform``
    converts the rows to their stored form; it runs once and must not modify their keys.

    When a row expires, its key, ordering columns and ``retained_columns`` move to the expired keys table.
    A newer version then still counts as an update, and an older one is still ignored. Set
    ``retained_columns`` to the columns that change feed consumers read; all are retained by default.
    """
    keys = list(versioning.keys)
    versioning_cols = [*keys, *versioning.order, *filter(None, [versioning.deleted])]
    metadata = replace(
        metadata,
        facts={
            **metadata.facts,
            RETAINED_COLUMNS_KEY: sorted({*versioning_cols, *retained_columns}),
        },
    )
    incoming_df = versioning.latest(transform(versioning.keyed(changes_df)))
    with split_by_keys(state, incoming_df, keys) as (
        file_groups,
        unaffected_df,
        candidates_df,
    ):
        if (expired_table := get_expired_keys_table(state)).exists():
            expired_df = versioning.latest(
                BitmapKeyFilter(incoming_df, keys).maybe(expired_table.read())
            ).join(candidates_df, keys, "left_anti")
            candidates_df = candidates_df.unionByName(
                expired_df.withColumn(_WAS_EXPIRED, lit(True)), allowMissingColumns=True
            )
        pairs_df = join_before_after(candidates_df, incoming_df, keys, null_keys=False)
        resolved_df = resolve_changes(
            pairs_df,
            versioning.supersedes("after", "before"),
            state.change_feed,
            versioning.is_live,
        )
        if _WAS_EXPIRED in resolved_df.columns:
            is_change_record = (
                isnotnull(CHANGE_TYPE) if state.change_feed else lit(False)
            )
            resolved_df = resolved_df.filter(
                isnull(_WAS_EXPIRED) | is_change_record
            ).drop(_WAS_EXPIRED)
        return commit_changes(state, file_groups, unaffected_df, resolved_df, metadata)


def get_expired_keys_table(state: Snapshot) -> Table:
    """Return the auxiliary table that tracks the expired rows of a table with one row per key."""
    return Table(state.table.spark, f"{state.home}/expired_keys")


@contextmanager
def split_by_keys(
    state: Snapshot, wanted: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[list[FileGroup], DataFrame, DataFrame]]:
    """Yield the file groups containing the ``keys`` of ``wanted``, their rows that cannot match, and those that may.

    ``wanted`` and its key bitmap stay cached for the duration of the ``with`` block.
    """
    # The initial load, by far the largest, has no existing rows to match and is read only once.
    if not state.folders:
        yield [], state.read(), state.read()
        return
    key_filter = BitmapKeyFilter(wanted, keys)
    located_df = state.located()
    with cached(wanted), cached(key_filter.bitmap(located_df), StorageLevel.DISK_ONLY):
        # In an unpartitioned table most rows share one file group, so cache the candidate rows to avoid
        # a second scan. They get shuffled anyway, which also writes them to disk.
        prefiltered_df = key_filter.maybe(located_df)
        should_cache = state.partitioning == SINGLE_PARTITION
        with (
            cached(prefiltered_df, StorageLevel.DISK_ONLY)
            if should_cache
            else nullcontext()
        ):
            file_groups = state.folders_holding(
                lambda df: filter_by_keys(df, wanted, keys), among=prefiltered_df
            )
            target_df = state.read(file_groups)
            candidates_df = (
                filter_by_file_groups(prefiltered_df, file_groups)
                if should_cache
                else key_filter.maybe(target_df)
            )
            yield (
                (file_groups, key_filter.others(target_df), candidates_df)
                if file_groups
                else (file_groups, target_df, target_df)
            )


def filter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose ``keys`` appear in ``wanted``, or drop them with ``left_anti``. The join is null-safe."""
    keys_df = wanted.selectExpr(
        *[f"{quote(key)} AS _wanted_{i}" for i, key in enumerate(keys)]
    )
    return df.join(
        keys_df,
        expr(
            " AND ".join(f"{quote(key)} <=> _wanted_{i}" for i, key in enumerate(keys))
        ),
        how,
    )


def commit_changes(
    state: Snapshot,
    file_groups: Sequence[FileGroup],
    unshuffled_df: DataFrame,
    shuffled_df: DataFrame,
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Snapshot:
    """Replace ``file_groups`` with ``unshuffled_df`` (partitioned as read) and ``shuffled_df`` (new or shuffled rows)."""
    if state.partitioning != SINGLE_PARTITION:
        with_partition_df = with_missing_columns(
            shuffled_df, [state.partitioning]
        ).withColumn(PARTITION, expr(state.partitioning))
        shuffled_df = with_partition_df.hint("rebalance", PARTITION).selectExpr(
            *map(quote, shuffled_df.columns)
        )
    return state.replace(
        file_groups,
        unshuffled_df.unionByName(shuffled_df, allowMissingColumns=True),
        "merge",
        metadata,
        clustered=True,
    )


def rewrite_folders(
    state: Snapshot,
    file_groups: Sequence[FileGroup],
    df: DataFrame,
    keys: Sequence[str],
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Snapshot:
    """Replace ``file_groups`` with ``df``, deriving the change feed by comparing old and new rows on ``keys``."""
    return state.replace(
        file_groups,
        with_change_feed(state, state.read(file_groups), df, keys),
        "merge",
        metadata,
    )


def with_change_feed(
    state: Snapshot, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``new_df``, with change records relative to ``old_df`` if the table's change feed is enabled."""
    return (
        resolve_changes(
            join_before_after(old_df, new_df, keys), ROW_CHANGED, change_feed=True
        )
        if state.change_feed
        else new_df
    )


def merge_aggregates(
    state: Snapshot,
    partial_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    metadata: CommitMetadata = EMPTY_COMMIT_METADATA,
) -> Snapshot:
    """Merge the partial aggregates in ``partial_df`` into the stored aggregates with the same keys."""
    with split_by_keys(state, partial_df, keys) as (
        file_groups,
        unaffected_df,
        candidates_df,
    ):
        merged_df = candidates_df.unionByName(partial_df).groupBy(*keys).agg(*agg_exprs)
        return commit_changes(
            state,
            file_groups,
            unaffected_df,
            with_change_feed(state, candidates_df, merged_df, keys),
            metadata,
        )


def delete_keys(
    table: Table, keys_df: DataFrame, feed_columns: Sequence[str] = ("*",)
) -> Snapshot:
    """Hard-delete the rows that match a row of ``keys_df`` on all of its columns.

    The change feed records only ``feed_columns`` for deleted rows and can no longer be read from earlier versions.
    """
    state, keys = table.snapshot(), keys_df.columns
    with cached(keys_df.distinct()) as distinct_keys_df:
        key_lookup = Dimension.measured(distinct_keys_df, keys)
        file_groups = state.folders_holding(lambda df: key_lookup.join(df, "left_semi"))
        if not file_groups:
            return state
        target_df = state.read(file_groups)
        output_df = key_lookup.join(target_df, "left_anti")
        if state.change_feed:
            deleted_df = key_lookup.join(target_df, "left_semi").select(*feed_columns)
            output_df = output_df.unionByName(
                deleted_df.withColumn(CHANGE_TYPE, lit("delete")),
                allowMissingColumns=True,
            )
        return state.replace(
            file_groups, output_df, "erase", clustered=key_lookup.is_small
        )
