"""Revenue reports by month, host, property and destination.

Bookings and reviews are pre-aggregated by property before any join, so popular properties do not
skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, try_divide

from tierline.functions.bookings import (
    VALID_RATING,
    aggregate_booking_totals,
    cents,
    merge_partial_totals,
    with_booking_month,
)
from tierline.operators.graphs import find_ancestors
from tierline.sources.deliveries import REVIEW_VERSIONS


def with_growth(monthly_totals: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year revenue ratios and year-to-date revenue to monthly totals."""
    yoy_window = Window.partitionBy("month").orderBy("year")
    ytd_window = Window.partitionBy("year").orderBy("month")
    previous_month_revenue = monthly_totals.selectExpr(
        "year + month DIV 12 AS year",
        "month % 12 + 1 AS month",
        "total_revenue AS month_before",
    )

    def revenue_ratio(divisor: Column) -> Column:
        return try_divide("total_revenue", divisor)

    return monthly_totals.join(
        previous_month_revenue, ["year", "month"], "left"
    ).select(
        *monthly_totals.columns,
        revenue_ratio(col("month_before")).alias("month_ratio"),
        revenue_ratio(
            F.max("total_revenue").over(yoy_window.rangeBetween(-1, -1))
        ).alias("year_ratio"),
        F.sum("total_revenue").over(ytd_window).alias("ytd_revenue"),
    )


def host_metrics(
    hosts: DataFrame, properties: DataFrame, bookings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate properties, bookings and current reviews into one row per host."""
    booking_totals = bookings.groupBy("property_id").agg(*aggregate_booking_totals())
    review_versions = reviews.select(
        "review_id", "batch_no", "is_deleted", "property_id", "rating"
    )
    review_totals = (
        REVIEW_VERSIONS.live(REVIEW_VERSIONS.latest(review_versions))
        .withColumn("rating", expr(VALID_RATING))
        .groupBy("property_id")
        .agg(
            count("*").alias("reviews"),
            count("rating").alias("ratings"),
            F.sum("rating").alias("stars"),
        )
    )
    metrics = (
        properties.select("property_id", "host_id")
        .join(booking_totals, "property_id", "left")
        .join(review_totals, "property_id", "left")
        .groupBy("host_id")
        .agg(
            count("*").alias("property_count"),
            *merge_partial_totals(),
            F.sum("reviews").alias("review_count"),
            try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
        )
    )
    count_columns = ["property_count", "total_count", "review_count"]
    return (
        hosts.select("host_id")
        .join(metrics, "host_id", "left")
        .fillna(0, count_columns)
    )


def top_properties(bookings: DataFrame, properties: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` properties by revenue per destination and year, breaking ties by lowest ID."""
    property_revenue = (
        with_booking_month(bookings.filter("total_amount IS NOT NULL"))
        .groupBy("property_id", "year")
        .agg(
            F.sum(cents(col("total_amount"))).alias("revenue_cents"),
            count("booking_id").alias("total_count"),
        )
        .join(
            properties.select("property_id", "destination_id").dropna(), "property_id"
        )
    )
    # Spark applies the rank limit in each task before the shuffle, which limits skew from large destinations.
    rank_window = Window.partitionBy("destination_id", "year").orderBy(
        desc("revenue_cents"), "property_id"
    )
    ranked = property_revenue.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return ranked.select(
        "destination_id", "year", "place", "property_id", "revenue_cents", "total_count"
    )


def area_totals(
    destinations: DataFrame, properties: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Roll up destination counts and booking totals for each area: a destination and all its descendants."""
    destination_totals = (
        bookings.groupBy("property_id")
        .agg(*aggregate_booking_totals())
        .join(properties, "property_id")
        .groupBy(col("destination_id").alias("node"))
        .agg(*merge_partial_totals())
    )
    ancestors = find_ancestors(
        destinations.selectExpr(
            "destination_id AS node", "parent_destination AS parent"
        )
    )
    areas = ancestors.join(destination_totals, "node", "left").groupBy(
        col("ancestor").alias("destination_id")
    )
    return areas.agg(count("*").alias("area_size"), *merge_partial_totals()).fillna(
        0, ["total_count"]
    )
