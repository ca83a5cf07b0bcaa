"""Table versioning, change data feeds and merges."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from tierline.functions.bookings import with_booking_month
from tierline.functions.columns import create_empty_df
from tierline.operators.changes import (
    diff_extracts,
    list_extract_dates,
    derive_changes_from_log,
)
from tierline.operators.history import (
    CURRENT_FLAG_PARTITIONING,
    history_schema,
    merge_extract,
)
from tierline.operators.merge import AmbiguousMergeError, merge_batches, merge_into
from tierline.plans.lake import Lake
from tierline.queries.replay import StagedCommits, load_refined
from tierline.sources.deliveries import UPDATE_VERSIONS, list_batch_arrivals, load
from tierline.sources.partitioning import partition_by_epoch_month
from tierline.sources.table import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    ADDED_ROWS_FILTER,
    CommitMetadata,
)

REPORT_TIME = datetime(2024, 10, 15, tzinfo=timezone.utc)

# Columns that an update may overwrite in an existing booking.
UPDATED_COLUMNS = ("total_amount", "status", "updated_at")


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit bookings to silver batch by batch, and return the commit history with row counts."""
    table = Lake.scratch(spark).table("silver", "bookings")
    snapshot = StagedCommits(
        load_refined(spark, data_dir, "bookings"), table
    ).release_all()
    commits = snapshot.changes(since=0).groupBy(col(COMMIT_VERSION).alias("version"))
    commit_stats = commits.agg(
        F.max("batch_no").alias("batch_no"),
        F.max("landed_at").alias("landed_at"),
        count("*").alias("rows_added"),
    )
    # The unpartitioned window is safe because there is only one row per commit.
    rows_total = F.sum("rows_added").over(Window.orderBy("version"))
    return commit_stats.withColumns(
        {"rows_total": rows_total, "is_latest": col("version") == snapshot.version}
    )


def changes_since_version(
    spark: SparkSession, data_dir: str, versions_back: int = 2
) -> DataFrame:
    """Commit bookings batch by batch, and read the change feed from ``versions_back`` versions before the latest."""
    table = Lake.scratch(spark).table("bronze", "bookings")
    StagedCommits(load(spark, data_dir, "bookings"), table).release_all()
    snapshot = table.snapshot()
    return snapshot.changes(since=snapshot.version - versions_back).selectExpr(
        f"{COMMIT_VERSION} AS commit_version",
        f"{CHANGE_TYPE} AS change_type",
        *(
            "booking_id",
            "user_id",
            "property_id",
            "total_amount",
            "status",
            "created_at",
        ),
    )


def booking_change_feed(
    spark: SparkSession, data_dir: str, since_version: float = -math.inf
) -> DataFrame:
    """Publish the row-level changes of the current-bookings table, and read them starting at ``since_version``.

    The feed is partitioned by version, so earlier versions are pruned on read.
    """
    changes = derive_changes_from_log(
        load(spark, data_dir, "booking_updates"), UPDATE_VERSIONS, "batch_no"
    )
    feed = Lake.scratch(spark).table(
        "silver", "booking_changes", partitioning="batch_no"
    )
    snapshot = feed.append(changes.withColumnRenamed(CHANGE_TYPE, "change_type"))
    return snapshot.read(
        folder for folder in snapshot.folders if folder.partition >= since_version
    ).select(
        "batch_no",
        "booking_id",
        "change_type",
        "update_id",
        "property_id",
        "total_amount",
        "status",
        "created_at",
    )


def changed_months_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that gold must recompute for each change log batch, with added and removed row counts."""
    updates = load(spark, data_dir, "booking_updates")
    change_log = updates.select(
        "booking_id", "update_id", "batch_no", "is_deleted", "created_at"
    )
    is_added = expr(ADDED_ROWS_FILTER)
    changes_by_month = with_booking_month(
        derive_changes_from_log(change_log, UPDATE_VERSIONS, "batch_no")
    ).groupBy("batch_no", "year", "month")
    return changes_by_month.agg(
        count_if(is_added).alias("rows_entered"), count_if(~is_added).alias("rows_left")
    )


def bookings_as_of_version(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Commit the change log batch by batch, time travel to ``as_of``, and flag bookings changed or deleted since.

    Commits are append-only, and each booking's latest row is resolved at read time (merge-on-read). Retaining
    every version therefore needs no rewrites, and detecting later changes reads only the subsequent commits.
    """
    updates = load(spark, data_dir, "booking_updates")
    table = Lake.scratch(spark).table("silver", "bookings")
    staged = StagedCommits(updates, table)
    for arrival in list_batch_arrivals(updates):
        staged.release(
            [arrival.batch_no], CommitMetadata(effective_at=arrival.first_landed)
        )
    as_of_snapshot = table.as_of(as_of)
    as_of_df = UPDATE_VERSIONS.live(UPDATE_VERSIONS.latest(as_of_snapshot.read()))
    subsequent_changes = (
        table.snapshot()
        .changes(since=as_of_snapshot.version + 1)
        .select("booking_id", "update_id", "is_deleted")
    )
    latest_changes = UPDATE_VERSIONS.latest(subsequent_changes).toDF(
        "booking_id", "last_update", "last_deletes"
    )
    return as_of_df.join(latest_changes, "booking_id", "left").selectExpr(
        *(
            "booking_id",
            "update_id",
            "user_id",
            "property_id",
            "total_amount",
            "status",
            "created_at",
        ),
        "IF(last_update > update_id, IF(last_deletes, 'deleted', 'changed'), 'same') AS fate",
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed for properties by diffing their quarterly full extracts."""
    changes = diff_extracts(
        load(spark, data_dir, "property_snapshots"), ["property_id"], "snapshot_date"
    )
    return changes.selectExpr(
        *("snapshot_date", "property_id", f"{CHANGE_TYPE} AS change_type"),
        *("host_id", "base_price", "max_guests", "listing_status"),
    )


def property_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the property extracts sequentially into an SCD Type 2 history table."""
    snapshots = load(spark, data_dir, "property_snapshots")
    history = Lake.scratch(spark).table(
        "silver", "property_history", CURRENT_FLAG_PARTITIONING
    )
    history.create_if_missing(history_schema(snapshots.drop("snapshot_date").schema))
    for snapshot_date in list_extract_dates(snapshots, "snapshot_date"):
        extract = snapshots.filter(col("snapshot_date") == snapshot_date).drop(
            "snapshot_date"
        )
        merge_extract(history, extract, ["property_id"], snapshot_date)
    return history.read().select(
        "property_id",
        "valid_from",
        "valid_to",
        "is_current",
        "host_id",
        "base_price",
        "max_guests",
        "listing_status",
    )


def merge_booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each booking's latest non-delete update into the bookings table, recording each row's merge action."""
    table = Lake.scratch(spark).table(
        "silver", "bookings", partition_by_epoch_month("created_at")
    )
    table.append(load(spark, data_dir, "bookings").withColumn("action", lit("kept")))
    updates = UPDATE_VERSIONS.live(load(spark, data_dir, "booking_updates"))
    source = UPDATE_VERSIONS.latest(updates).unionByName(
        UPDATE_VERSIONS.unkeyed(updates).distinct()
    )
    merged = merge_into(
        table, source, ["booking_id"], UPDATED_COLUMNS, action_column="action"
    )
    return merged.read().select(
        *("booking_id", "user_id", "property_id", "channel", "created_at"),
        *("total_amount", "status", "updated_at", "action"),
    )


def merge_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to merge the raw change log batches into bookings, and return any conflicts that prevent the merge."""
    table = Lake.scratch(spark).table("silver", "bookings")
    table.append(load(spark, data_dir, "bookings"))
    updates = load(spark, data_dir, "booking_updates")
    distinct_updates = count_distinct("update_id").alias("distinct_updates")
    try:
        merge_batches(
            table,
            updates,
            "batch_no",
            ["booking_id"],
            UPDATED_COLUMNS,
            details=[distinct_updates],
        )
    except AmbiguousMergeError as error:
        return error.conflicts
    return create_empty_df(
        spark,
        "batch_no int, booking_id bigint, source_rows bigint, distinct_updates bigint, target_rows bigint",
    )
