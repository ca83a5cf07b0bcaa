"""Data quality checks for source data and lake tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierline.operators.quality import (
    ForeignKey,
    profile_columns,
    null_id_report,
    orphan_report,
)
from tierline.plans.job import LayeredJob
from tierline.plans.lake import Lake
from tierline.plans.summaries import MONTHLY_BOOKINGS
from tierline.queries.replay import StagedCommits, load_refined
from tierline.reports.audits import (
    find_duplicate_charges,
    find_late_arrivals,
    reconcile_months,
    reconcile_payments,
)
from tierline.sources.deliveries import PLATFORM_TABLES, load

BATCHED_FEEDS = ("bookings", "booking_updates", "payments", "reviews")

FOREIGN_KEYS = (
    ForeignKey("bookings", "user_id", "users"),
    ForeignKey("bookings", "property_id", "rental_properties"),
    ForeignKey("booking_updates", "booking_id", "bookings"),
    ForeignKey("payments", "booking_id", "bookings"),
    ForeignKey("reviews", "booking_id", "bookings"),
    ForeignKey("reviews", "user_id", "users"),
    ForeignKey("reviews", "property_id", "rental_properties"),
    ForeignKey("rental_properties", "host_id", "hosts"),
    ForeignKey("rental_properties", "destination_id", "destinations"),
)


def quality_null_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per feed and batch, and attribute them to the ID columns that are null."""
    reports = [
        null_id_report(load(spark, data_dir, name), "batch_no").select(
            lit(name).alias("table_name"), "*"
        )
        for name in BATCHED_FEEDS
    ]
    return reduce(DataFrame.union, reports)


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned IDs for each foreign key. The quality flag does not detect these."""
    return orphan_report(
        {name: load(spark, data_dir, name) for name in PLATFORM_TABLES}, FOREIGN_KEYS
    )


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each batch of bookings."""
    return profile_columns(
        load(spark, data_dir, "bookings").drop("landed_at"), "batch_no"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch's late-arriving rows, which restate months that had already ended."""
    return find_late_arrivals(load(spark, data_dir, "bookings"))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, missed_batches: int = 3
) -> DataFrame:
    """Reconcile a gold table that is ``missed_batches`` batches behind against its silver source."""
    job = LayeredJob.in_lake(Lake.scratch(spark), "bookings", summary=MONTHLY_BOOKINGS)
    staged = StagedCommits(load_refined(spark, data_dir, "bookings"), job.silver)
    processed_count = max(len(staged.batch_numbers) - missed_batches, 0)
    staged.release(staged.batch_numbers[:processed_count])
    job.refresh()
    staged.release(staged.batch_numbers[processed_count:])
    return reconcile_months(
        MONTHLY_BOOKINGS.compute(job.silver.read()), job.gold.read()
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each booking as settled, unpaid, underpaid or overpaid."""
    return reconcile_payments(
        load(spark, data_dir, "bookings"), load(spark, data_dir, "payments")
    )


def payment_double_charges(
    spark: SparkSession, data_dir: str, gap_seconds: int = 600
) -> DataFrame:
    """Return bookings charged the same amount again within ``gap_seconds``, with the refund due."""
    return find_duplicate_charges(load(spark, data_dir, "payments"), gap_seconds)
