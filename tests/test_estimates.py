"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, contains, lit, when

from tests.support import to_multiset, create_df, run_sql, get_sample_dir
from tierline.models.anomalies import detect_anomalous_bookings
from tierline.models.cancellation import score_cancellation_risk
from tierline.models.forecast import forecast_daily
from tierline.models.pricing import predict_prices
from tierline.models.segments import RFM_FEATURES
from tierline.queries import analytics, predictions, streams
from tierline.queries.common_sql import DATED_BOOKINGS, LATEST_BOOKINGS
from tierline.sources.deliveries import BOOKING_VERSIONS, load

TRAINING_END = int(predictions.TRAINING_END.timestamp())


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, deliveries) -> str:
    return deliveries.get(request.param) or get_sample_dir(request.param)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_guests_are_within_five_percent(spark, data_dir):
    sql = f"SELECT year, month, count(*), count(DISTINCT user_id) FROM {DATED_BOOKINGS} GROUP BY ROLLUP (year, month)"
    expected = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, sql)}
    estimates = streams.approx_distinct_guests(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(expected))
    for year, month, row_count, approx_users in estimates:
        expected_row_count, exact_users = expected[year, month]
        assert row_count == expected_row_count
        assert abs(approx_users - exact_users) <= (
            max(2, 0.05 * exact_users) if exact_users else 0
        )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT year, month, list(total_amount ORDER BY total_amount) FROM {DATED_BOOKINGS}
        WHERE total_amount IS NOT NULL GROUP BY ALL"""
    expected = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, sql)}
    summary = analytics.approx_amount_quantiles(spark, data_dir).collect()
    assert len(summary) == len(expected)
    for row in summary:
        amounts = expected[row.year, row.month]
        assert (row.amount_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = math.floor((quantile - 0.005) * len(amounts))
            max_rank = math.ceil((quantile + 0.005) * len(amounts))
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_match_exact_result_at_one_percent_threshold(spark, data_dir):
    sql = """
        SELECT name, value, count(*), CAST(sum(count(*)) OVER (PARTITION BY name) AS BIGINT) AS filled
        FROM (UNPIVOT bookings ON user_id, property_id) GROUP BY name, value QUALIFY count(*) * 100 >= filled"""
    assert to_multiset(analytics.approx_heavy_keys(spark, data_dir)) == Counter(
        fetch_sql_rows(data_dir, sql)
    )


def test_every_holdout_booking_has_risk_score(spark, data_dir):
    scored_df = predictions.cancellation_risk(spark, data_dir)
    sql = f"""SELECT booking_id, (lower(trim(status)) = 'cancelled') IS TRUE, true
        FROM {LATEST_BOOKINGS} WHERE created_at >= {TRAINING_END}"""
    assert to_multiset(
        scored_df, "booking_id", "was_cancelled", "risk BETWEEN 0 AND 1"
    ) == Counter(fetch_sql_rows(data_dir, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_meets_auc_and_calibration_targets_on_holdout(spark, scale):
    scored_pdf = predictions.cancellation_risk(spark, get_sample_dir(scale)).toPandas()
    num_cancelled = scored_pdf.was_cancelled.sum()
    mann_whitney_u = (
        scored_pdf.risk.rank()[scored_pdf.was_cancelled].sum()
        - num_cancelled * (num_cancelled + 1) / 2
    )
    assert mann_whitney_u / num_cancelled / (len(scored_pdf) - num_cancelled) >= 0.70
    assert abs(scored_pdf.risk.mean() - scored_pdf.was_cancelled.mean()) <= 0.03


def test_risk_scores_have_no_label_leakage(spark):
    bookings_df = BOOKING_VERSIONS.latest(
        load(spark, get_sample_dir("sf0.001"), "bookings")
    )
    masked_df = bookings_df.withColumn(
        "status", when(col("created_at") < TRAINING_END, col("status"))
    )
    scores, masked_scores = (
        dict(
            score_cancellation_risk(df, predictions.TRAINING_END)
            .select("booking_id", "risk")
            .collect()
        )
        for df in (bookings_df, masked_df)
    )
    assert scores == pytest.approx(masked_scores)


def test_every_property_has_positive_predicted_price(spark, data_dir):
    prices_df = predictions.nightly_price_model(spark, data_dir)
    sql = f"SELECT property_id, (base_price > 0 AND created_at < {TRAINING_END}) IS TRUE, true FROM rental_properties"
    valid_price_expr = "predicted_price > 0 AND predicted_price < 1e9"
    assert to_multiset(
        prices_df, "property_id", "is_training", valid_price_expr
    ) == Counter(fetch_sql_rows(data_dir, sql))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_beats_mean_baseline_on_holdout_without_leakage(spark, scale):
    properties_df = load(spark, get_sample_dir(scale), "rental_properties")
    masked_df = properties_df.withColumn(
        "base_price", when(col("created_at") < TRAINING_END, col("base_price"))
    )
    prices_pdf, masked_prices_pdf = (
        predict_prices(df, predictions.TRAINING_END).orderBy("property_id").toPandas()
        for df in (properties_df, masked_df)
    )
    assert np.allclose(prices_pdf.predicted_price, masked_prices_pdf.predicted_price)
    holdout_pdf = prices_pdf[~prices_pdf.is_training & (prices_pdf.base_price > 0)]
    model_errors = np.log(holdout_pdf.predicted_price / holdout_pdf.base_price)
    baseline_errors = np.log(
        prices_pdf.base_price[prices_pdf.is_training]
    ).mean() - np.log(holdout_pdf.base_price)
    assert np.linalg.norm(model_errors) <= 0.7 * np.linalg.norm(baseline_errors)


def count_daily_bookings(data_dir: str) -> Counter:
    sql = f"""SELECT destination_id, CAST(moment AS DATE) - DATE '{predictions.FORECAST_START}', count(*)
        FROM {DATED_BOOKINGS} JOIN rental_properties USING (property_id)
        WHERE destination_id IS NOT NULL GROUP BY ALL"""
    return Counter(
        {
            (destination, day): count
            for destination, day, count in fetch_sql_rows(data_dir, sql)
        }
    )


def test_every_destination_with_history_is_forecast(spark, data_dir):
    counts = count_daily_bookings(data_dir)
    known_destinations = {destination for destination, day in counts if day < 0}
    expected = Counter(
        (destination, day, counts[destination, day], True)
        for destination in known_destinations
        for day in range(28)
    )
    select_exprs = (
        "destination_id",
        f"datediff(forecast_date, '{predictions.FORECAST_START}')",
        "actual_count",
    )
    assert (
        to_multiset(
            predictions.daily_bookings_forecast(spark, data_dir),
            *select_exprs,
            "forecast_count >= 0",
        )
        == expected
    )


def test_forecast_beats_recent_mean_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    counts = count_daily_bookings(data_dir)
    forecast_pdf = predictions.daily_bookings_forecast(spark, data_dir).toPandas()
    recent_mean = forecast_pdf.destination_id.map(
        lambda destination: sum(counts[destination, day] for day in range(-28, 0)) / 28
    )
    model_errors = forecast_pdf.forecast_count - forecast_pdf.actual_count
    baseline_errors = recent_mean - forecast_pdf.actual_count
    assert model_errors.abs().sum() <= 1.05 * baseline_errors.abs().sum()
    model_daily_errors, baseline_daily_errors = (
        errors.groupby(forecast_pdf.forecast_date).sum()
        for errors in (model_errors, baseline_errors)
    )
    assert model_daily_errors.abs().sum() <= 0.8 * baseline_daily_errors.abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    start = date(2024, 6, 3)
    counts = [
        (1, start + timedelta(day), 100 + 50 * (day % 7) if day < 0 else 9999)
        for day in range(-70, 7)
    ]
    forecast_df = forecast_daily(
        create_df(spark, "destination_id int, day date, bookings bigint", counts),
        start,
        7,
    )
    predicted = [
        row.forecast_count for row in forecast_df.orderBy("forecast_date").collect()
    ]
    assert predicted == pytest.approx([100 + 50 * day for day in range(7)], rel=0.01)


def test_bookings_of_any_age_contribute_to_forecast(spark):
    start = date(2024, 6, 3)
    counts = [
        (1, start - timedelta(1), 28),
        (2, start - timedelta(400), 28),
        (3, start - timedelta(1000), 28),
    ]
    forecast_df = forecast_daily(
        create_df(spark, "destination_id int, day date, bookings bigint", counts),
        start,
        1,
    )
    recent, old, oldest = (
        row.forecast_count for row in forecast_df.orderBy("destination_id").collect()
    )
    assert recent > old > oldest > 0


def test_guests_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    segments_df = predictions.guest_segments(spark, data_dir)
    sql = f"""SELECT user_id, count(*), greatest(DATE '2025-01-01' - CAST(max(moment) AS DATE), 0)
        FROM {DATED_BOOKINGS} WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert to_multiset(segments_df, "user_id", "frequency", "recency_days") == Counter(
        fetch_sql_rows(data_dir, sql)
    )
    guests_pdf = segments_df.toPandas()
    if guests_pdf.empty:
        return
    log_features = np.log1p(guests_pdf[list(RFM_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(guests_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == guests_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[guests_pdf.index, guests_pdf.segment].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_alerts_come_from_latest_batch_and_include_reasons(spark, data_dir):
    latest_batch_no = fetch_sql_rows(data_dir, "SELECT max(batch_no) FROM bookings")[0][
        0
    ]
    alerts = predictions.unusual_booking_alerts(spark, data_dir).collect()
    assert all(row.batch_no == latest_batch_no and row.reasons for row in alerts)


def test_detects_injected_anomalies_with_few_false_positives(spark):
    bookings_df, properties_df = (
        load(spark, get_sample_dir("sf0.01"), name)
        for name in ("bookings", "rental_properties")
    )
    history_df = bookings_df.where("batch_no < 11")
    latest_df = bookings_df.where("batch_no = 11")

    def compute_alert_rate(df, reason: str = "") -> float:
        alerts_df = detect_anomalous_bookings(history_df, df, properties_df)
        return alerts_df.where(contains("reasons", lit(reason))).count() / df.count()

    assert compute_alert_rate(latest_df) < 0.05
    assert (
        compute_alert_rate(
            latest_df.withColumn("total_amount", col("total_amount") * 100),
            "high_price",
        )
        > 0.9
    )
    assert (
        compute_alert_rate(
            latest_df.withColumn("channel", lit("carrier pigeon")), "rare_channel"
        )
        == 1
    )
