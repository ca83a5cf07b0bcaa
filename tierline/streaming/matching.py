"""Match the booking and payment streams to find bookings that were paid within 24 hours.

Either side may arrive first and arbitrarily late, so a stream-stream join could never evict its
state. Instead, both streams are appended to one narrow events table, keyed by booking ID and
candidate booking day, and the matches are computed as a gold table on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    explode,
    expr,
    floor,
    lit,
)

from tierline.functions.temporal import SECONDS_PER_DAY, floor_div
from tierline.plans.gold import Summary, refresh
from tierline.sources.partitioning import partition_by_date_month
from tierline.sources.table import Table
from tierline.streaming.runner import process_appends

# Partition expression for both the events table and the matches table.
BOOKING_MONTH_PARTITION = partition_by_date_month(
    "date_from_unix_date(try_cast(booking_day AS INT))"
)

_GROUP_KEYS = ("booking_id", "booking_day")

# Payment times beyond this limit cannot be compared as 64-bit integer seconds.
_MAX_SECONDS = 9e18


def match_payments(
    bookings: Table, payments: Table, events: Table, target: Table, checkpoint: str
) -> None:
    """Ingest new rows from both bronze tables and refresh the affected matches."""
    events.create_if_missing(match_events(bookings.blank(), payments.blank()).schema)
    process_appends([bookings, payments], events, checkpoint, match_events)
    refresh(PROMPT_PAYMENTS_SUMMARY, events, target)


def match_events(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Union bookings, keyed by creation day, with completed charges, keyed by both payment day and the day before."""
    valid_bookings_df = bookings.select("booking_id", "created_at").dropna()
    charges_df = payments.filter(
        f"status = 'completed' AND amount > 0 AND abs(payment_time) < {_MAX_SECONDS}"
    )
    payment_day = floor_div(floor("payment_time"), SECONDS_PER_DAY)
    payment_events_df = (
        charges_df.filter("booking_id IS NOT NULL")
        .select(
            "booking_id",
            "payment_id",
            "payment_time",
            explode(lit([0, 1])).alias("days_later"),
        )
        .withColumn("booking_day", payment_day - col("days_later"))
    )
    booking_events_df = valid_bookings_df.withColumn(
        "booking_day", floor_div(col("created_at"), SECONDS_PER_DAY)
    )
    return booking_events_df.unionByName(payment_events_df, allowMissingColumns=True)


def _count_prompt_payments(events: DataFrame) -> DataFrame:
    """Count distinct payments in the 24 hours after each booking time and compute the delay to the first.

    A sweep-line algorithm avoids joining bookings to payments. Each day is scanned in reverse with a
    running sum: a payment adds one at the last booking second it matches and subtracts one just before
    the first. The window processes at most one row per second, however many rows a booking ID has.
    """
    end_of_day = "CAST(NULL AS BIGINT)"
    payments = events.filter("payment_time IS NOT NULL")
    # Same-day versions of a payment match bookings through `up_to`; next-day versions match bookings
    # later than `after`. Clamping `after` to at least `up_to` avoids double-counting the payment.
    bounds_df = payments.groupBy(*_GROUP_KEYS, "payment_id").agg(
        expr("max(IF(days_later = 0, floor(payment_time), NULL))").alias("up_to"),
        expr(
            f"min(IF(days_later = 1, ceil(payment_time) - {SECONDS_PER_DAY} - 1, NULL))"
        ).alias("after"),
    )
    deltas_df = bounds_df.selectExpr(
        *_GROUP_KEYS,
        f"""stack(3,
            up_to, IF(up_to IS NULL, 0, 1),
            {end_of_day}, IF(after IS NULL, 0, 1),
            greatest(after, up_to), IF(after IS NULL, 0, -1)) AS (second, step)""",
    )
    event_times_df = events.selectExpr(
        *_GROUP_KEYS,
        f"coalesce(created_at, IF(days_later = 0, floor(payment_time), {end_of_day})) AS second",
        "created_at",
        "payment_time",
    )
    per_second_df = (
        event_times_df.unionByName(
            deltas_df.filter("step != 0"), allowMissingColumns=True
        )
        .groupBy(*_GROUP_KEYS, "second")
        .agg(
            F.sum("step").alias("step"),
            F.min("payment_time").alias("paid"),
            F.max("created_at").alias("created_at"),
        )
    )
    descending_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
        desc_nulls_first("second")
    )
    cumulative_df = per_second_df.withColumns(
        {
            "payment_count": coalesce(F.sum("step").over(descending_window), lit(0)),
            "paid": F.min("paid").over(descending_window),
        }
    )
    delay = expr("IF(payment_count > 0, paid - created_at, NULL)")
    return cumulative_df.filter("created_at IS NOT NULL").withColumn(
        "first_delay_seconds", delay
    )


PROMPT_PAYMENTS_SUMMARY = Summary(
    schema="booking_id bigint, booking_day bigint, created_at bigint, payment_count bigint, first_delay_seconds double",
    keys=_GROUP_KEYS,
    assign=lambda events: events,
    aggregate=_count_prompt_payments,
    detail_keys=("created_at",),
    drop_empty=True,
    source_partitioning=BOOKING_MONTH_PARTITION,
    source_partitions=f"array({BOOKING_MONTH_PARTITION})",
)
