"""Table maintenance: retention, erasure, compaction, and listing unreferenced files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tierline.functions.columns import (
    get_referenced_columns,
    condition_to_sql,
    create_empty_df,
    quote,
)
from tierline.operators.merge import (
    RETAINED_COLUMNS_KEY,
    delete_keys,
    get_expired_keys_table,
)
from tierline.plans.erasures import record_erasure
from tierline.plans.gold import COUNTED, KEPT_OUT, Summary, refresh
from tierline.sources.partitioning import SINGLE_PARTITION
from tierline.sources.table import (
    EMPTY_COMMIT_METADATA,
    CommitMetadata,
    Snapshot,
    Table,
)
from tierline.streaming.runner import lacks_rows


@dataclass(frozen=True)
class Retention:
    """Retention period for each layer, in days."""

    bronze_days: int = 30
    silver_days: int = 90
    gold_days: int = 365

    def days(self, layer: str) -> int:
        return getattr(self, f"{layer}_days")

    def expired(self, layer: str, as_of: datetime, arrival_column: str) -> Column:
        """Return a predicate for expired rows, based on ``arrival_column`` or, in gold, the last day of the month."""
        cutoff = as_of.astimezone(timezone.utc) - timedelta(days=self.days(layer))
        if layer == "gold":
            return col("year") * 12 + col("month") < cutoff.year * 12 + cutoff.month
        return col(arrival_column) < lit(cutoff)

    def apply(
        self, layer: str, table: Table, as_of: datetime, arrival_column: str
    ) -> Snapshot:
        return expire(
            table, self.expired(layer, as_of, arrival_column), keep_out=layer == "gold"
        )


def expire(table: Table, is_expired: Column, keep_out: bool = False) -> Snapshot:
    """Delete the rows matching ``is_expired`` without propagating the deletes downstream.

    Expiry is not a correction, so aggregates computed from those rows are left unchanged.
    A gold table also excludes expired groups from future refreshes, since late-arriving rows would
    recreate them with partial totals. Set ``keep_out`` to enable this before its first refresh.
    """
    snapshot = table.snapshot()
    metadata = EMPTY_COMMIT_METADATA
    if keep_out or COUNTED in snapshot.facts:
        conditions = {
            *snapshot.facts.get(KEPT_OUT, []),
            condition_to_sql(table.blank(), is_expired),
        }
        metadata = CommitMetadata(facts={KEPT_OUT: sorted(conditions)})
    folders = snapshot.folders_holding(lambda df: df.filter(is_expired))
    if not folders:
        return snapshot.record(metadata)
    existing_df = snapshot.read(folders)
    if retained_columns := snapshot.facts.get(RETAINED_COLUMNS_KEY):
        columns = [
            quote(name)
            for name in existing_df.columns
            if {"*", name.lower()} & set(map(str.lower, retained_columns))
        ]
        get_expired_keys_table(snapshot).append(
            existing_df.filter(is_expired).select(*columns)
        )
    return snapshot.replace(
        folders,
        existing_df.filter(~is_expired | isnull(is_expired)),
        "expire",
        metadata,
        clustered=True,
    )


def erase(
    silver: Table,
    keys_df: DataFrame,
    summary: Summary,
    gold: Table,
    feed_columns: Sequence[str],
) -> Snapshot:
    """Permanently delete the silver rows matching ``keys_df`` and refresh the affected gold groups.

    Matching rows remain excluded if silver is rebuilt or they are redelivered. The change feed
    retains only ``feed_columns`` for erased rows. These must cover the grouping inputs and, once any
    silver rows have expired, the measure inputs too. Groups that become empty are removed.
    Returns the new silver snapshot.
    """
    before = silver.snapshot()
    if not before.change_feed:
        raise ValueError(
            f"{silver.path} keeps no change feed, so gold could not follow a deletion"
        )
    # Analyze the queries that read the change feed up front, so a missing column fails before anything is erased.
    feed_df = create_empty_df(silver.spark, silver.blank().select(*feed_columns).schema)
    required_exprs = summary.places_by + (
        summary.measures_by if lacks_rows(before) else ()
    )
    feed_df.select(
        *[
            quote(name)
            for name in get_referenced_columns(silver.spark, required_exprs)
            if name in before.schema.names
        ]
    )
    (summary.compute if lacks_rows(before) else summary.assign)(feed_df)

    refresh(summary, silver, gold)
    record_erasure(silver, keys_df)
    if (expired_keys_table := get_expired_keys_table(before)).exists() and set(
        keys_df.columns
    ) <= set(expired_keys_table.blank().columns):
        delete_keys(expired_keys_table, keys_df)
    after = delete_keys(silver, keys_df, feed_columns)
    refresh(replace(summary, drop_empty=True), silver, gold)
    return after


def compact(table: Table, min_folders: int = 2) -> Snapshot:
    """Rewrite each partition that spans ``min_folders`` or more commits into well-sized files."""
    snapshot = table.snapshot()
    folder_counts = Counter(folder.partition for folder in snapshot.folders)
    folders = snapshot.folders_in(
        {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }
    )
    df = snapshot.read(folders)
    if snapshot.partitioning == SINGLE_PARTITION:
        df = df.hint("rebalance")
    return snapshot.replace(folders, df, "compact") if folders else snapshot


def unused_paths(table: Table, keep_versions: int = 1) -> list[str]:
    """List the data folders that the latest ``keep_versions`` versions neither read nor changed.

    The library never deletes files. To reclaim storage or complete an erasure, the lake's owner
    should remove these folders once every consumer has caught up with the retained versions.
    """
    if keep_versions < 1:
        raise ValueError("the latest version must be kept")
    snapshot = table.snapshot()
    versions = snapshot.history()
    old_versions = versions[:-keep_versions]
    retained_versions = versions[-keep_versions:]
    referenced_folders = {
        folder for version in retained_versions for folder in version.folders
    }
    old_folders = {
        folder
        for version in old_versions
        for folder in version.folders + (version.feed or [])
    }
    paths = [folder.path for folder in old_folders - referenced_folders]
    generation_dirs = [
        f"{table.path}/{name}" for name in table.files.names(table.path, "g[0-9]")
    ]
    return [directory for directory in generation_dirs if directory < snapshot.home] + [
        f"{snapshot.home}/{path}" for path in sorted(paths)
    ]
