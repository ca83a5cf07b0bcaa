"""Anomaly detection for bookings against a historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    datediff,
    expr,
    lit,
    when,
)

from tierline.functions.bookings import parse_booking_timestamp, normalize_text
from tierline.functions.temporal import parse_date, to_utc_date
from tierline.operators.skew import Dimension

# Numeric measures whose normal range is estimated from history, transformed so that typical bookings are unimodal.
MEASURES = {
    "price_against_listing": "ln(IF(total_amount > 0 AND nights > 0 AND base_price > 0, "
    "total_amount / nights / base_price, NULL))",
    "amount": "ln(IF(total_amount > 0, total_amount, NULL))",
    "stay_length": "ln(IF(nights > 0, nights, NULL))",
    "lead_time": "sqrt(IF(lead_days >= 0, lead_days, NULL))",
    "party_size": "ln(IF(guests_count > 0, guests_count, NULL))",
}

# Categorical columns whose frequent values are derived from history.
CATEGORIES = ("status", "channel")

# Static checks that need no historical data. Each condition matches a violation.
RULES = {
    "amount_not_positive": "total_amount <= 0",
    "unreadable_dates": "(check_in IS NOT NULL AND arrival IS NULL) OR (check_out IS NOT NULL AND departure IS NULL)",
    "no_nights": "nights <= 0",
    "booked_after_arrival": "lead_days < -1",
    "booked_after_delivery": "created_at > unix_seconds(landed_at)",
    "over_capacity": "guests_count > max_guests",
    "unknown_property": "property_id IS NOT NULL AND is_listed IS NULL",
}

# A category value is frequent if it appears in at least this fraction of the historical rows.
MIN_CATEGORY_FREQUENCY = 0.002

# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
_NORMAL_DECILE_RANGE = 2.563
_MIN_DEVIATION = 0.05


def detect_anomalous_bookings(
    history_df: DataFrame,
    new_df: DataFrame,
    properties_df: DataFrame,
    z_threshold: float = 4.5,
) -> DataFrame:
    """Return the rows of ``new_df`` that violate a rule, have a rare category or are outliers against ``history_df``.

    The baseline uses medians and deciles, which are robust to dirty data in ``history_df``. Adds
    comma-separated ``reasons`` and ``deviation``, the largest absolute robust z-score of any measure.
    A measure whose absolute z-score exceeds ``z_threshold`` is reported as a reason.
    """
    listings_df = properties_df.selectExpr(
        "property_id", "base_price", "max_guests", "true AS is_listed"
    )
    listings_dim = Dimension.measured(listings_df, ["property_id"])
    baseline_df, scoring_df = (
        _with_measures(listings_dim.join(df)) for df in (history_df, new_df)
    )

    z_scores = {}
    for name, deciles in zip(
        MEASURES, baseline_df.approxQuantile(list(MEASURES), [0.1, 0.5, 0.9], 0.001)
    ):
        if deciles:
            p10, median, p90 = deciles
            z_scores[name] = (col(name) - median) / max(
                (p90 - p10) / _NORMAL_DECILE_RANGE, _MIN_DEVIATION
            )

    reasons = [when(expr(violation_sql), name) for name, violation_sql in RULES.items()]
    reasons += [
        when(z > z_threshold, f"high_{name}").when(z < -z_threshold, f"low_{name}")
        for name, z in z_scores.items()
    ]
    for name, frequent_values in _get_frequent_values(history_df).items():
        reasons.append(
            when(~normalize_text(col(name)).isin(frequent_values), f"rare_{name}")
        )
    alerts_df = scoring_df.select(
        *new_df.columns,
        concat_ws(",", *reasons).alias("reasons"),
        array_max(array(lit(0.0), *map(F.abs, z_scores.values()))).alias("deviation"),
    )
    return alerts_df.filter("reasons != ''")


def _with_measures(bookings_df: DataFrame) -> DataFrame:
    dates = {
        "arrival": parse_date(col("check_in")),
        "departure": parse_date(col("check_out")),
    }
    durations = {
        "nights": datediff("departure", "arrival"),
        "lead_days": datediff("arrival", to_utc_date(parse_booking_timestamp())),
    }
    measures = {name: expr(sql) for name, sql in MEASURES.items()}
    return bookings_df.withColumns(dates).withColumns(durations).withColumns(measures)


def _get_frequent_values(bookings_df: DataFrame) -> dict[str, list[str]]:
    """Collect the frequent values of each categorical column, at most ``1 / MIN_CATEGORY_FREQUENCY`` per column."""
    normalized_df = bookings_df.select(
        *[normalize_text(col(name)).alias(name) for name in CATEGORIES]
    )
    counts_df = (
        normalized_df.unpivot([], list(CATEGORIES), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    frequent_values: dict[str, list[str]] = {}
    for name, value, _ in counts_df.filter(
        col("count") >= bookings_df.count() * MIN_CATEGORY_FREQUENCY
    ).collect():
        frequent_values.setdefault(name, []).append(value)
    return frequent_values
