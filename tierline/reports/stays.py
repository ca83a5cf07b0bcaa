"""Stay reports: occupancy, double bookings and booking state transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from tierline.functions.bookings import is_cancelled, normalize_text, with_stay_dates
from tierline.operators.intervals import covered_days, with_overlap_count
from tierline.operators.sequences import pair_consecutive_rows
from tierline.runtime import materialize
from tierline.sources.deliveries import BOOKING_VERSIONS


def monthly_occupancy(bookings: DataFrame) -> DataFrame:
    """Compute booked nights and occupancy rate per property and month from all uncancelled booking rows."""
    coverage = covered_days(
        _select_stays(bookings), ["property_id"], "check_in", "check_out"
    )
    return coverage.selectExpr(
        "property_id",
        "year",
        "month",
        "covered_days AS booked_nights",
        "covered_days / days_in_month AS occupancy",
    )


def find_double_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings whose latest version overlaps other stays at the same property, with the overlap count."""
    stays = materialize(
        _select_stays(BOOKING_VERSIONS.latest_through(bookings, "status"))
    ).filter("check_out > check_in")
    return with_overlap_count(stays, "property_id", "check_in", "check_out").filter(
        "overlap_count > 0"
    )


def state_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count and average duration of each booking state transition in the change log."""
    normalized_status = coalesce(
        nullif(normalize_text(col("status")), lit("")), lit("unknown")
    )
    states = updates.filter("booking_id IS NOT NULL").select(
        "booking_id",
        "update_id",
        "updated_at",
        when(col("is_deleted"), "deleted").otherwise(normalized_status).alias("state"),
    )
    transitions = pair_consecutive_rows(states, "booking_id", "update_id")
    return transitions.groupBy(
        col("earlier.state").alias("from_state"), col("later.state").alias("to_state")
    ).agg(
        count("*").alias("transition_count"),
        count_distinct("booking_id").alias("booking_count"),
        expr("avg(later.updated_at - earlier.updated_at)").alias("avg_seconds"),
    )


def _select_stays(bookings: DataFrame) -> DataFrame:
    active_bookings = bookings.filter(isnotnull("property_id") & ~is_cancelled())
    return with_stay_dates(
        active_bookings.select("booking_id", "property_id", "check_in", "check_out")
    )
