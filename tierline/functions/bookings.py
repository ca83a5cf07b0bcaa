"""Booking business logic shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, trim

from tierline.functions.temporal import from_epoch, parse_date, with_month

# Input columns required to aggregate booking totals over time.
TOTALS_INPUT_COLUMNS = ("booking_id", "total_amount", "created_at")

# SQL expression that returns a review's rating, or null if it is out of range.
VALID_RATING = "IF(rating BETWEEN 1 AND 5, rating, NULL)"


def aggregate_booking_totals() -> list[Column]:
    """Return the booking count and revenue aggregates. Rows with a null booking ID contribute only to revenue."""
    return [
        count("booking_id").alias("total_count"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def merge_partial_totals() -> list[Column]:
    """Roll up partial results of ``aggregate_booking_totals`` to a coarser grain."""
    return [
        F.sum("total_count").alias("total_count"),
        F.sum("total_revenue").alias("total_revenue"),
    ]


def parse_booking_timestamp() -> Column:
    """Convert a raw booking's ``created_at`` from epoch seconds to a timestamp, or null if out of range."""
    return from_epoch(col("created_at"))


def with_booking_month(bookings_df: DataFrame, keep_undated: bool = False) -> DataFrame:
    """Add the ``year`` and ``month`` in which each raw booking was created."""
    return with_month(bookings_df, parse_booking_timestamp(), keep_undated)


def with_stay_dates(bookings_df: DataFrame) -> DataFrame:
    """Parse the raw ``check_in`` and ``check_out`` strings as dates."""
    return bookings_df.withColumns(
        {name: parse_date(col(name)) for name in ("check_in", "check_out")}
    )


def normalize_text(text: Column) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def is_cancelled() -> Column:
    """Check whether ``status`` is "cancelled", ignoring case and surrounding spaces. Never returns null."""
    return normalize_text(col("status")).eqNullSafe("cancelled")


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents for exact sums and comparisons, rounding half away from zero."""
    return F.round(amount * 100).try_cast("bigint")
