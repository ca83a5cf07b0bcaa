"""Guest segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tierline.functions.bookings import parse_booking_timestamp
from tierline.functions.temporal import to_utc_date
from tierline.runtime import materialize

RFM_FEATURES = ("frequency", "spend", "recency_days")

# K-means has converged once no centroid moves by more than this many standard deviations in an iteration.
_CONVERGENCE_TOLERANCE = 0.01


def compute_guest_rfm(bookings_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each guest's booking row count, total spend and days since their last booking, ignoring undated rows."""
    dated_df = bookings_df.withColumn(
        "day", to_utc_date(parse_booking_timestamp())
    ).dropna(subset=["user_id", "day"])
    return dated_df.groupBy("user_id").agg(
        count("*").alias("frequency"),
        expr(
            "sum(IF(total_amount > 0 AND NOT isnan(total_amount), total_amount, 0))"
        ).alias("spend"),
        greatest(datediff(lit(as_of), F.max("day")), lit(0)).alias("recency_days"),
    )


def assign_segments(rfm_df: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_guest_rfm`` using k-means on standardised log features."""
    rfm_df = materialize(rfm_df)
    log_features = [log1p(name) for name in RFM_FEATURES]
    moments = rfm_df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).collect()[0]
    if not any(stddev for _, stddev in moments):
        return rfm_df.withColumn("segment", lit(0))
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
