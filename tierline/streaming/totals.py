"""Running totals over silver bookings, updated incrementally from each new batch.

Each batch is aggregated and merged with the stored totals in the same commit that records its
batch ID, so every row is counted exactly once, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from tierline.functions.bookings import (
    TOTALS_INPUT_COLUMNS,
    aggregate_booking_totals,
    merge_partial_totals,
)
from tierline.functions.temporal import to_utc_date, with_month
from tierline.operators.merge import commit_changes, merge_aggregates, with_change_feed
from tierline.operators.sequences import (
    merge_sessions,
    build_partial_sessions,
    find_adjacent_sessions,
)
from tierline.operators.sieve import BitmapKeyFilter
from tierline.operators.sketches import build_distinct_sketches, sketch_union_aggregates
from tierline.runtime import cached
from tierline.sources.table import CommitMetadata, Snapshot, Table
from tierline.streaming.runner import process_appends


def aggregate_incrementally(
    source: Table,
    target: Table,
    checkpoint: str,
    columns: Sequence[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge_exprs: Sequence[Column],
) -> None:
    """Apply ``aggregate_batch`` to the ``columns`` of new source rows and merge into ``target`` using ``merge_exprs``."""

    def merge_batch(
        snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        merge_aggregates(
            snapshot, aggregate_batch(batch_df), keys, merge_exprs, metadata
        )

    target.create_if_missing(aggregate_batch(source.blank()).schema)
    process_appends(
        [source], target, checkpoint, lambda df: df.select(*columns), merge_batch
    )


def keep_rolling_totals(
    bookings: Table, target: Table, checkpoint: str, dimension: str, days: int
) -> None:
    """Maintain totals per ``dimension`` over sliding windows of ``days`` days, starting at each midnight UTC."""

    def build_window_totals(df: DataFrame) -> DataFrame:
        # Pre-aggregate by day so that only daily totals, not raw rows, are exploded across overlapping windows.
        dated_df = df.filter("created_at IS NOT NULL")
        daily_df = dated_df.groupBy(
            to_utc_date(col("created_at")).alias("day"), dimension
        ).agg(*aggregate_booking_totals())
        exploded_df = daily_df.withColumn("days_in", explode(lit(list(range(days)))))
        return exploded_df.selectExpr(
            "date_sub(day, days_in) AS window_start",
            dimension,
            "total_count",
            "total_revenue",
        )

    columns = [*TOTALS_INPUT_COLUMNS, dimension]
    aggregate_incrementally(
        bookings,
        target,
        checkpoint,
        columns,
        build_window_totals,
        ["window_start", dimension],
        merge_partial_totals(),
    )


def keep_guest_sketches(bookings: Table, target: Table, checkpoint: str) -> None:
    """Maintain a row count and a fixed-size sketch of distinct guests for each month."""
    month_keys = ["year", "month"]

    def build_monthly_sketches(df: DataFrame) -> DataFrame:
        return build_distinct_sketches(
            with_month(df, col("created_at")), month_keys, "user_id"
        )

    aggregate_incrementally(
        bookings,
        target,
        checkpoint,
        ["created_at", "user_id"],
        build_monthly_sketches,
        month_keys,
        sketch_union_aggregates(),
    )


def keep_guest_sessions(
    bookings: Table, target: Table, checkpoint: str, gap_seconds: int
) -> None:
    """Sessionize each guest's bookings. Late rows extend or merge existing sessions of any age.

    Only sessions within ``gap_seconds`` of a new row are merged again, and only their file groups are
    rewritten, so the table should be partitioned by the month of ``session_start``.
    """

    def sessionize_batch(df: DataFrame) -> DataFrame:
        return build_partial_sessions(
            df, "user_id", "created_at", gap_seconds, aggregate_booking_totals()
        )

    def merge_batch(
        snapshot: Snapshot, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with cached(sessionize_batch(batch_df)) as new_sessions_df:
            user_filter = BitmapKeyFilter(new_sessions_df, ["user_id"])
            session_keys = ["user_id", "session_start"]

            def filter_adjacent(sessions_df: DataFrame) -> DataFrame:
                return find_adjacent_sessions(
                    user_filter.maybe(sessions_df),
                    new_sessions_df,
                    "user_id",
                    gap_seconds,
                )

            file_groups = snapshot.folders_holding(filter_adjacent)
            existing_df = snapshot.read(file_groups)
            adjacent_df = filter_adjacent(existing_df)
            merged_df = merge_sessions(
                adjacent_df.unionByName(new_sessions_df),
                "user_id",
                gap_seconds,
                merge_partial_totals(),
            )
            unmatched_df = user_filter.maybe(existing_df).join(
                adjacent_df.select(session_keys), session_keys, "left_anti"
            )
            updated_df = with_change_feed(
                snapshot, adjacent_df, merged_df, session_keys
            ).unionByName(unmatched_df, allowMissingColumns=True)
            commit_changes(
                snapshot,
                file_groups,
                user_filter.others(existing_df),
                updated_df,
                metadata,
            )

    target.create_if_missing(sessionize_batch(bookings.blank()).schema)
    process_appends(
        [bookings],
        target,
        checkpoint,
        lambda df: df.select(*TOTALS_INPUT_COLUMNS, "user_id"),
        merge_batch,
    )
