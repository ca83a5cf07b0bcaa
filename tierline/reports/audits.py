"""Audit reports: layer and payment reconciliation, late-arriving data and duplicate charges."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    datediff,
    lit,
    struct,
    timestamp_seconds,
    try_element_at,
)

from tierline.functions.bookings import (
    parse_booking_timestamp,
    cents,
    with_booking_month,
)
from tierline.functions.temporal import from_epoch, to_month_index, to_utc_date
from tierline.operators.dedupe import Versioning
from tierline.operators.sequences import merge_sessions, build_partial_sessions
from tierline.sources.deliveries import PAYMENT_VERSIONS, list_batch_arrivals

# Absolute tolerance for floating-point error when comparing revenues.
REVENUE_TOLERANCE = 0.005


def reconcile_months(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare totals recomputed from silver with gold, labelling each month ``match``, ``stale`` or ``missing``."""
    silver, gold = (
        totals.selectExpr(
            "year",
            "month",
            f"total_count AS {layer}_count",
            f"total_revenue AS {layer}_revenue",
        )
        for layer, totals in (("silver", expected), ("gold", actual))
    )
    verdict_expr = f"""CASE
        WHEN gold_count IS NULL THEN 'missing'
        WHEN silver_count != gold_count THEN 'stale'
        WHEN silver_revenue <=> gold_revenue OR abs(silver_revenue - gold_revenue) <= {REVENUE_TOLERANCE} THEN 'match'
        ELSE 'stale' END AS verdict"""
    joined = silver.join(gold, ["year", "month"], "left")
    return joined.selectExpr(
        "year",
        "month",
        "silver_count",
        "gold_count",
        "silver_revenue",
        "gold_revenue",
        verdict_expr,
    )


def find_late_arrivals(bookings: DataFrame) -> DataFrame:
    """Aggregate late rows by batch and month. A row is late if its month ended before the previous batch landed."""
    arrivals = list_batch_arrivals(bookings)
    batch_watermarks = zip(
        arrivals[1:], accumulate((arrival.last_landed for arrival in arrivals), max)
    )
    watermark_by_batch = create_map(
        *[
            lit(item)
            for arrival, ts in batch_watermarks
            for item in (arrival.batch_no, ts)
        ]
    )
    watermark = timestamp_seconds(
        try_element_at(watermark_by_batch.cast("map<int,double>"), col("batch_no"))
    )
    booking_date = to_utc_date(parse_booking_timestamp())
    late_bookings = with_booking_month(bookings).filter(
        to_month_index(booking_date) < to_month_index(to_utc_date(watermark))
    )
    return late_bookings.groupBy("batch_no", "year", "month").agg(
        count("*").alias("late_rows"),
        F.sum("total_amount").alias("late_revenue"),
        F.max(datediff(to_utc_date(col("landed_at")), booking_date)).alias(
            "max_delay_days"
        ),
    )


def reconcile_payments(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each booking's latest amount with its completed payments and refunds, in cents."""
    amount_versioning = Versioning(
        keys=("booking_id",), order=("updated_at", "batch_no", "total_amount")
    )
    booking_amounts = amount_versioning.latest_through(bookings, "total_amount").select(
        "booking_id",
        cents(col("total_amount")).alias("booked_cents"),
        lit(True).alias("is_booked"),
    )
    payment_totals = (
        PAYMENT_VERSIONS.latest(
            payments.select("payment_id", "batch_no", "booking_id", "status", "amount")
        )
        .filter("status = 'completed' AND booking_id IS NOT NULL")
        .groupBy("booking_id")
        .agg(
            count("*").alias("payment_count"),
            F.sum(cents(col("amount"))).alias("paid_cents"),
        )
    )
    outcome_expr = """CASE
        WHEN is_booked IS NULL THEN 'no_booking'
        WHEN booked_cents IS NULL THEN 'no_amount'
        WHEN paid_cents = booked_cents THEN 'settled'
        WHEN paid_cents = 0 THEN 'unpaid'
        WHEN paid_cents < booked_cents THEN 'underpaid'
        ELSE 'overpaid' END AS outcome"""
    joined = booking_amounts.join(payment_totals, "booking_id", "full").fillna(
        0, ["payment_count", "paid_cents"]
    )
    return joined.selectExpr(
        "booking_id", "booked_cents", "payment_count", "paid_cents", outcome_expr
    )


def find_duplicate_charges(payments: DataFrame, gap_seconds: int) -> DataFrame:
    """Find repeated completed charges by sessionizing on booking and amount with a maximum gap of ``gap_seconds``.

    Payments are deduplicated to their latest version. ``excess_amount`` sums a session's charges after the first.
    """
    charges = PAYMENT_VERSIONS.latest(payments).filter(
        "status = 'completed' AND amount > 0 AND booking_id IS NOT NULL"
    )
    charge_events = charges.withColumns(
        {"bill": struct("booking_id", "amount"), "at": from_epoch(col("payment_time"))}
    )
    partial_sessions = build_partial_sessions(
        charge_events, "bill", "at", gap_seconds, [count("*").alias("charge_count")]
    )
    sessions = merge_sessions(
        partial_sessions,
        "bill",
        gap_seconds,
        [F.sum("charge_count").alias("charge_count")],
    )
    return sessions.filter("charge_count > 1").selectExpr(
        "bill.*",
        "session_start AS first_charged_at",
        "charge_count",
        "bill.amount * (charge_count - 1) AS excess_amount",
    )
