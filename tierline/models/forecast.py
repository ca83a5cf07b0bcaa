"""Top-down forecast of daily bookings per destination for the coming weeks.

A single destination's daily series is too noisy to model. Weekday effects, trend and seasonality
are therefore estimated from platform-wide daily totals and allocated to destinations by their
share of bookings. All history is used, with time-decayed weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from tierline.functions.bookings import parse_booking_timestamp
from tierline.functions.temporal import to_utc_date
from tierline.operators.skew import join_dimension
from tierline.runtime import materialize

# The averaging window for the level, and the seasonal period. Both are whole weeks so that weekdays align.
LEVEL_DAYS = 28
YEAR_DAYS = 364

# Shrinkage prior: the yearly effect gets half weight when it is based on this many bookings in LEVEL_DAYS.
_SEASON_PRIOR_BOOKINGS = 500


def count_daily_bookings(bookings_df: DataFrame, properties_df: DataFrame) -> DataFrame:
    """Count booking rows per ``destination_id`` and UTC creation ``day``."""
    property_counts_df = (
        bookings_df.groupBy(
            "property_id", to_utc_date(parse_booking_timestamp()).alias("day")
        )
        .count()
        .dropna()
    )
    joined_df = join_dimension(
        property_counts_df,
        properties_df.select("property_id", "destination_id").dropna(),
        ["property_id"],
        "inner",
    )
    return joined_df.groupBy("destination_id", "day").agg(
        F.sum("count").alias("bookings")
    )


def forecast_daily(
    counts_df: DataFrame,
    start_date: date,
    horizon_days: int,
    half_life_days: float = 182,
) -> DataFrame:
    """Forecast ``count_daily_bookings`` from ``start_date`` using only earlier days, and join the actual counts.

    A day that is ``half_life_days`` old gets half weight. Weights decay with the square of age and never reach zero.
    """

    def sum_with_decay(age_sql: str) -> Column:
        return expr(f"sum(bookings / (1 + pow(({age_sql}) / {half_life_days}, 2)))")

    counts_df = materialize(counts_df)
    history_df = counts_df.withColumn("age", datediff(lit(start_date), "day")).filter(
        "age > 0"
    )

    # Aggregate earlier years onto the latest one, so at most YEAR_DAYS + LEVEL_DAYS rows are collected.
    sums = np.zeros((3, YEAR_DAYS + LEVEL_DAYS))
    offsets_sql = f"sequence((age - 1) % {YEAR_DAYS} + 1, least(age, {YEAR_DAYS + LEVEL_DAYS}), {YEAR_DAYS})"
    by_offset = history_df.withColumn("place", expr(f"explode({offsets_sql})")).groupBy(
        "place"
    )
    latest_total = expr("sum(IF(age = place, bookings, 0))")
    for offset, *values in by_offset.agg(
        latest_total, sum_with_decay("age - place"), sum_with_decay("age")
    ).collect():
        sums[:, -offset] = values
    daily_totals, seasonal_totals, weighted_totals = sums
    level = daily_totals[-LEVEL_DAYS:].mean()
    forecast_factors = (
        level
        * compute_seasonal_factors(seasonal_totals, horizon_days)
        / (weighted_totals[-YEAR_DAYS:].sum() or 1)
    )

    weighted_bookings = sum_with_decay("age").alias("recent")
    forecast_df = (
        history_df.groupBy("destination_id")
        .agg(weighted_bookings)
        .select(
            "*", posexplode(lit(forecast_factors.tolist())).alias("ahead", "factor")
        )
        .withColumn("day", date_add(lit(start_date), "ahead"))
    )
    return forecast_df.join(
        counts_df.filter(col("day") >= start_date), ["destination_id", "day"], "left"
    ).selectExpr(
        "destination_id",
        "day AS forecast_date",
        "coalesce(bookings, 0) AS actual_count",
        "recent * factor AS forecast_count",
    )


def compute_seasonal_factors(daily_totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Return each forecast day's level multiplier (weekday x yearly) from ``YEAR_DAYS + LEVEL_DAYS`` daily totals."""
    if not 0 < horizon_days <= YEAR_DAYS - LEVEL_DAYS:
        raise ValueError(f"the horizon must be 1 to {YEAR_DAYS - LEVEL_DAYS} days")
    weekday_totals = daily_totals.reshape(-1, 7).sum(axis=0) + 1
    weekday_factors = np.resize(weekday_totals / weekday_totals.mean(), horizon_days)
    rolling_sums = np.convolve(daily_totals, np.ones(LEVEL_DAYS), "valid")
    year_ago_sum = rolling_sums[0]
    centred_sums = rolling_sums[LEVEL_DAYS // 2 :][:horizon_days]
    yearly_factors = (
        1 + (centred_sums - year_ago_sum) / (year_ago_sum + _SEASON_PRIOR_BOOKINGS)
        if daily_totals[:7].any()
        else 1
    )
    return weekday_factors * yearly_factors
