"""Business reports computed directly from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.bookings import with_booking_month
from tierline.operators.sketches import find_heavy_hitters, summarize_quantiles
from tierline.plans.summaries import MONTHLY_BOOKINGS
from tierline.queries.replay import load_refined
from tierline.reports import guests, revenue, sales, stays
from tierline.runtime import materialize
from tierline.sources.deliveries import load


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with month-over-month and year-over-year ratios and year-to-date revenue."""
    return revenue.with_growth(
        materialize(MONTHLY_BOOKINGS.compute(load_refined(spark, data_dir, "bookings")))
    )


def booking_pace(spark: SparkSession, data_dir: str, weeks: int = 52) -> DataFrame:
    """Return weekly snapshots of on-the-books booking counts and revenue for each arrival month."""
    tables = [load(spark, data_dir, name) for name in ("bookings", "booking_updates")]
    return sales.pace_by_arrival_month(*tables, weeks)


def host_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of business metrics per host."""
    table_names = ("hosts", "rental_properties", "bookings", "reviews")
    return revenue.host_metrics(*[load(spark, data_dir, name) for name in table_names])


def top_properties_by_destination(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top properties by revenue for each destination and year."""
    return revenue.top_properties(
        load(spark, data_dir, "bookings"),
        load(spark, data_dir, "rental_properties"),
        places,
    )


def destination_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up booking totals through a destination hierarchy of arbitrary depth."""
    table_names = ("destinations", "rental_properties", "bookings")
    return revenue.area_totals(*[load(spark, data_dir, name) for name in table_names])


def property_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's monthly occupancy rate (the fraction of nights booked)."""
    return stays.monthly_occupancy(load(spark, data_dir, "bookings"))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings: stays at the same property that overlap by at least one night."""
    return stays.find_double_bookings(load(spark, data_dir, "bookings"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average duration of each booking state transition."""
    return stays.state_transitions(load(spark, data_dir, "booking_updates"))


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly guest retention, with cohorts defined by first booking month."""
    return guests.cohort_retention(load(spark, data_dir, "bookings"))


def duplicate_user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share an email address or phone number."""
    return guests.cluster_duplicate_accounts(load(spark, data_dir, "users"))


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root account of each guest's referral chain."""
    return guests.referral_origins(load(spark, data_dir, "users"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 booking amounts per month."""
    bookings = with_booking_month(load(spark, data_dir, "bookings"))
    summary = summarize_quantiles(
        bookings,
        ["year", "month"],
        "total_amount",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return summary.withColumnsRenamed(
        {"count": "amount_count", "min": "min_amount", "max": "max_amount"}
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: guests and properties that account for a large share of booking rows."""
    return find_heavy_hitters(
        load(spark, data_dir, "bookings"), ["user_id", "property_id"], share
    )
