"""Models trained on earlier records and applied to later ones."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tierline.models.anomalies import detect_anomalous_bookings
from tierline.models.cancellation import score_cancellation_risk
from tierline.models.forecast import count_daily_bookings, forecast_daily
from tierline.models.pricing import predict_prices
from tierline.models.segments import assign_segments, compute_guest_rfm
from tierline.sources.deliveries import (
    BOOKING_VERSIONS,
    batch_numbers,
    filter_batches,
    load,
)

TRAINING_END = datetime(2024, 7, 1, tzinfo=timezone.utc)
FORECAST_START = date(2024, 12, 4)
SEGMENTATION_DAY = date(2025, 1, 1)


def cancellation_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Return the cancellation probability and actual outcome of each booking after the training period."""
    return score_cancellation_risk(
        BOOKING_VERSIONS.latest(load(spark, data_dir, "bookings")), train_before
    )


def nightly_price_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Predict a nightly price for every property, to impute missing prices and validate new ones."""
    return predict_prices(load(spark, data_dir, "rental_properties"), train_before)


def daily_bookings_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily booking counts for every destination."""
    daily_counts = count_daily_bookings(
        load(spark, data_dir, "bookings"), load(spark, data_dir, "rental_properties")
    )
    return forecast_daily(daily_counts, first_day, horizon_days)


def guest_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SEGMENTATION_DAY,
    segments: int = 5,
) -> DataFrame:
    """Cluster guests by booking recency, frequency and monetary value (RFM)."""
    return assign_segments(
        compute_guest_rfm(load(spark, data_dir, "bookings"), as_of), segments
    )


def unusual_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous bookings in the latest batch, with reasons, using all earlier batches as the baseline."""
    bookings = load(spark, data_dir, "bookings").drop(
        "promo_code", "special_requests", "updated_at"
    )
    batches = batch_numbers(bookings)
    baseline_df = filter_batches(bookings, batches[:-1])
    latest_batch_df = filter_batches(bookings, batches[-1:])
    return detect_anomalous_bookings(
        baseline_df, latest_batch_df, load(spark, data_dir, "rental_properties")
    )
