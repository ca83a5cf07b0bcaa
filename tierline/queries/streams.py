"""Streaming jobs, each run several times as batches arrive in bronze or silver."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.bookings import TOTALS_INPUT_COLUMNS
from tierline.operators.sketches import roll_up_distinct
from tierline.plans.lake import Lake
from tierline.queries.replay import StagedCommits, load_refined, replay
from tierline.sources.deliveries import DELIVERY_COLUMNS, UPDATE_VERSIONS, load
from tierline.sources.partitioning import (
    SINGLE_PARTITION,
    by_month,
    partition_by_epoch_month,
)
from tierline.sources.table import Table
from tierline.streaming.matching import BOOKING_MONTH_PARTITION, match_payments
from tierline.streaming.records import append_unseen, apply_change_log
from tierline.streaming.totals import (
    keep_guest_sessions,
    keep_guest_sketches,
    keep_rolling_totals,
)

# Takes the source table, the target table and the checkpoint folder.
StreamJob = Callable[[Table, Table, str], None]


def stream_apply_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a CDC stream of out-of-order inserts, updates and deletes, and return the current bookings."""
    job = partial(apply_change_log, versioning=UPDATE_VERSIONS)
    silver_df = _stream_to_silver(
        load(spark, data_dir, "booking_updates"),
        job,
        partition_by_epoch_month("created_at"),
    )
    return UPDATE_VERSIONS.live(silver_df).select(
        *(
            "booking_id",
            "update_id",
            "user_id",
            "property_id",
            "check_in",
            "check_out",
            "guests_count",
        ),
        *("total_amount", "status", "created_at", "updated_at"),
    )


def stream_dedupe_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments to one row per payment state, however far apart the duplicates arrive."""
    job = partial(append_unseen, ignored=DELIVERY_COLUMNS)
    return _stream_to_silver(
        load(spark, data_dir, "payments"), job, partition_by_epoch_month("payment_time")
    )


def stream_rolling_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking totals per sales channel over a seven-day sliding window."""
    job = partial(keep_rolling_totals, dimension="channel", days=7)
    return _stream_to_gold(
        load_refined(spark, data_dir, "bookings", *TOTALS_INPUT_COLUMNS, "channel"), job
    )


def stream_booking_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Group each guest's bookings into session windows with an inactivity gap of ``gap_seconds``."""
    job = partial(keep_guest_sessions, gap_seconds=gap_seconds)
    bookings = load_refined(
        spark, data_dir, "bookings", *TOTALS_INPUT_COLUMNS, "user_id"
    )
    return _stream_to_gold(bookings, job, by_month("session_start"))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guest counts per month, per year and overall from stored monthly sketches."""
    sketches = _stream_to_gold(
        load_refined(spark, data_dir, "bookings", "created_at", "user_id"),
        keep_guest_sketches,
    )
    return roll_up_distinct(sketches, ["year", "month"], "approx_users")


def stream_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments completed within a day of each booking and compute the time to first payment."""
    lake = Lake.scratch(spark)
    bookings = lake.table("bronze", "bookings")
    payments = lake.table("bronze", "payments")
    events = lake.table("silver", "booking_payment_events", BOOKING_MONTH_PARTITION)
    matches = lake.table("gold", "prompt_payments", BOOKING_MONTH_PARTITION)
    feeds = [
        StagedCommits(
            load(spark, data_dir, "bookings").select(
                "booking_id", "created_at", "batch_no"
            ),
            bookings,
        ),
        StagedCommits(load(spark, data_dir, "payments"), payments),
    ]
    replay(
        feeds,
        lambda: match_payments(
            bookings, payments, events, matches, lake.checkpoint("prompt_payments")
        ),
    )
    return matches.read().drop("booking_day")


def _stream_to_silver(rows: DataFrame, job: StreamJob, partitioning: str) -> DataFrame:
    return _run_stream_job(rows, job, "bronze", "silver", partitioning)


def _stream_to_gold(
    rows: DataFrame, job: StreamJob, partitioning: str = SINGLE_PARTITION
) -> DataFrame:
    return _run_stream_job(rows, job, "silver", "gold", partitioning)


def _run_stream_job(
    rows: DataFrame,
    job: StreamJob,
    source_layer: str,
    target_layer: str,
    partitioning: str,
) -> DataFrame:
    lake = Lake.scratch(rows.sparkSession)
    source = lake.table(source_layer, "records")
    target = lake.table(target_layer, "result", partitioning)
    replay(
        [StagedCommits(rows, source)],
        lambda: job(source, target, lake.checkpoint("result")),
    )
    return target.read()
