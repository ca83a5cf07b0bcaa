"""Schemas and batch helpers for the rental platform's source data, stored as one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierline.operators.dedupe import Versioning

# Ingestion metadata columns, as opposed to business data.
DELIVERY_COLUMNS = ("batch_no", "landed_at")

SCHEMAS = {
    "bookings": """
        booking_id bigint, user_id bigint, property_id bigint, check_in string, check_out string,
        guests_count bigint, total_amount double, status string, channel string, promo_code string,
        special_requests string, created_at bigint, updated_at double, batch_no int, landed_at timestamp""",
    "booking_updates": """
        update_id bigint, booking_id bigint, user_id bigint, property_id bigint, check_in string,
        check_out string, guests_count bigint, total_amount double, status string, created_at bigint,
        updated_at double, is_deleted boolean, batch_no int, landed_at timestamp""",
    "payments": """
        payment_id bigint, booking_id bigint, amount double, payment_method string, status string,
        payment_time double, batch_no int, landed_at timestamp""",
    "rental_properties": """
        property_id bigint, host_id bigint, destination_id bigint, title string, description string,
        property_type string, base_price double, max_guests bigint, bedrooms bigint, amenities array<string>,
        geo struct<latitude: double, longitude: double>, created_at bigint, batch_no int""",
    "reviews": """
        review_id bigint, booking_id bigint, user_id bigint, property_id bigint, rating double,
        review_text string, is_deleted boolean, created_at string, batch_no int, landed_at timestamp""",
    "users": """
        user_id bigint, full_name string, email string, phone string, country string, user_type string,
        referred_by bigint, created_at int, closed_at bigint""",
    "destinations": """
        destination_id bigint, destination_name string, kind string, country string,
        parent_destination bigint, description string""",
    "hosts": """
        host_id bigint, host_name string, email string, is_verified boolean, country string,
        joined_at timestamp""",
    "property_snapshots": """
        property_id bigint, snapshot_date date, host_id bigint, base_price double, max_guests bigint,
        listing_status string""",
    "landing_lines": "file_name string, line_no bigint, line_text string, batch_no int, landed_at timestamp",
}

# Tables exported from the platform's database to the landing zone.
PLATFORM_TABLES = (
    "bookings",
    "booking_updates",
    "payments",
    "rental_properties",
    "reviews",
    "users",
    "destinations",
    "hosts",
)

# Deduplication keys and ordering columns that determine the latest version of each record.
BOOKING_VERSIONS = Versioning(
    keys=("booking_id",),
    order=(
        *(
            "updated_at",
            "batch_no",
            "user_id",
            "property_id",
            "check_in",
            "check_out",
            "guests_count",
        ),
        *(
            "total_amount",
            "status",
            "channel",
            "promo_code",
            "special_requests",
            "created_at",
            "landed_at",
        ),
    ),
)
UPDATE_VERSIONS = Versioning(
    keys=("booking_id",), order=("update_id",), deleted="is_deleted"
)
PAYMENT_VERSIONS = Versioning(keys=("payment_id",), order=("batch_no",))
REVIEW_VERSIONS = Versioning(
    keys=("review_id",), order=("batch_no",), deleted="is_deleted"
)


class BatchArrival(NamedTuple):
    """First and last file arrival times of a batch, in epoch seconds."""

    batch_no: int
    first_landed: float
    last_landed: float


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def list_batch_arrivals(df: DataFrame) -> list[BatchArrival]:
    """Return the arrival times of each batch, sorted by batch number."""
    landed_at = col("landed_at").cast("double")
    return sorted(
        BatchArrival(*row)
        for row in df.groupBy("batch_no")
        .agg(F.min(landed_at), F.max(landed_at))
        .collect()
    )


def batch_numbers(*tables: DataFrame) -> list[int]:
    """Return the sorted distinct batch numbers across all ``tables``."""
    batches = reduce(DataFrame.union, [table.select("batch_no") for table in tables])
    return sorted(row.batch_no for row in batches.distinct().collect())


def split_into_runs(batches: Sequence[int], max_runs: int) -> list[list[int]]:
    """Split batches into at most ``max_runs`` runs: one for the initial full load, the rest divided evenly."""
    if max_runs == 1:
        return [list(batches)]
    incremental_batches = batches[1:]
    boundaries = [
        len(incremental_batches) * run // (max_runs - 1) for run in range(max_runs)
    ]
    return [
        list(batches[:1]),
        *[
            list(incremental_batches[start:end])
            for start, end in zip(boundaries, boundaries[1:])
            if end > start
        ],
    ]


def filter_batches(df: DataFrame, batches: Sequence[int]) -> DataFrame:
    return df.filter(col("batch_no").isin(list(batches)))


def split_rows_by_run(df: DataFrame, max_runs: int) -> list[DataFrame]:
    """Split ``df`` into inputs for at most ``max_runs`` successive runs, in batch order."""
    return [
        filter_batches(df, batches)
        for batches in split_into_runs(batch_numbers(df), max_runs)
    ]
