"""Cancellation risk model, using only features available at booking time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, datediff, expr, isnull, lit

from tierline.functions.bookings import (
    parse_booking_timestamp,
    is_cancelled,
    normalize_text,
    with_stay_dates,
)
from tierline.functions.temporal import to_utc_date
from tierline.runtime import materialize

# Knots of the piecewise-linear lead time features, in days before check-in. A log term applies past the last knot.
LEAD_DAY_KNOTS = (0, 30, 75, 150)

_NUM_HASH_FEATURES = 1024


def score_cancellation_risk(
    bookings_df: DataFrame, train_before: datetime
) -> DataFrame:
    """Fit a logistic regression on bookings made before ``train_before`` and predict ``risk`` for the later ones.

    ``bookings_df`` must have one row per booking. Features are stateless row-level transforms that use
    neither status nor ingestion metadata, so there is no leakage from the scored bookings.
    """
    features_df = materialize(
        _build_features(bookings_df.filter("created_at IS NOT NULL"))
    )
    feature_cols = features_df.drop("booking_id", "created_at", "was_cancelled").columns
    hashed_df = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(features_df)
    is_training = col("created_at") < int(train_before.timestamp())
    train_df = hashed_df.filter(is_training).withColumn(
        "label", col("was_cancelled").cast("double")
    )
    scoring_df = hashed_df.filter(~is_training)

    cancellation_rate = train_df.agg(avg("label")).collect()[0][0]
    if cancellation_rate in (None, 0.0, 1.0):
        risk = lit(0.5 if cancellation_rate is None else cancellation_rate)
    else:
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array(col("probability"))[1]
    return scoring_df.select("booking_id", "was_cancelled", risk.alias("risk"))


def _build_features(bookings_df: DataFrame) -> DataFrame:
    lead_time_df = with_stay_dates(bookings_df).withColumn(
        "lead_days", datediff("check_in", to_utc_date(parse_booking_timestamp()))
    )
    lead_ramps = [
        expr(f"least(greatest(lead_days - {low}, 0) / {high - low}, 1)").alias(
            f"lead_to_{high}"
        )
        for low, high in zip(LEAD_DAY_KNOTS, LEAD_DAY_KNOTS[1:])
    ]
    return lead_time_df.select(
        "booking_id",
        "created_at",
        is_cancelled().alias("was_cancelled"),
        *lead_ramps,
        expr(f"ln(greatest(lead_days / {LEAD_DAY_KNOTS[-1]}, 1))").alias(
            "log_lead_beyond"
        ),
        isnull("lead_days").cast("double").alias("lead_unknown"),
        expr("ln(greatest(datediff(check_out, check_in), 1))").alias("log_nights"),
        normalize_text(col("channel")).alias("channel"),
    )
