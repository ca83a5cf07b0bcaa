"""Streaming jobs that deduplicate records, however late or often they are delivered.

These jobs must not drop late rows, so a watermark could never evict anything from a state store. The
target table holds the state instead: it is partitioned, on shared storage and only partially read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tierline.functions.columns import quote
from tierline.operators.dedupe import Versioning
from tierline.operators.merge import apply_changes
from tierline.sources.table import CommitMetadata, Snapshot, Table
from tierline.streaming.runner import process_appends


def apply_change_log(
    source: Table, target: Table, checkpoint: str, versioning: Versioning
) -> None:
    """Apply new change log rows to ``target`` as upserts and deletes. Read the target through ``versioning.live``."""

    def merge_batch(
        snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        apply_changes(snapshot, batch_df, versioning, metadata)

    target.create_if_missing(source.snapshot().schema)
    process_appends(
        [source], target, checkpoint, sink=merge_batch, needs_all_rows=False
    )


def append_unseen(
    source: Table, target: Table, checkpoint: str, ignored: Sequence[str]
) -> None:
    """Append new ``source`` rows without the ``ignored`` columns, deduplicating against ``target``.

    Duplicates always share a partition, so only the partitions that a batch touches are scanned.
    """

    def drop_ignored_columns(df: DataFrame) -> DataFrame:
        return df.drop(*ignored)

    def append_batch(
        snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        deduplicated_df = batch_df.distinct()
        if snapshot.folders:
            partitions = {
                row[0]
                for row in batch_df.selectExpr(snapshot.partitioning)
                .distinct()
                .collect()
            }
            existing_df = batch_df.limit(0).unionByName(
                snapshot.read(snapshot.folders_in(partitions)), allowMissingColumns=True
            )
            join_condition = " AND ".join(
                f"offered.{name} <=> stored.{name}"
                for name in map(quote, batch_df.columns)
            )
            deduplicated_df = deduplicated_df.alias("offered").join(
                existing_df.alias("stored"), expr(join_condition), "left_anti"
            )
        snapshot.append(deduplicated_df, metadata)

    target.create_if_missing(drop_ignored_columns(source.blank()).schema)
    process_appends(
        [source],
        target,
        checkpoint,
        drop_ignored_columns,
        append_batch,
        needs_all_rows=False,
    )
