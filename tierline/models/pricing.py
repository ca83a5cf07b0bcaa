"""Nightly price prediction from property attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, isnull, lit, log

# Feature hashing keeps the model size fixed regardless of the number of destinations.
_NUM_CATEGORY_FEATURES = 2**14
_NUM_AMENITY_FEATURES = 2**9

_RIDGE_PENALTY = 0.01
_FALLBACK_PRICE = 1.0


def predict_prices(properties_df: DataFrame, train_before: datetime) -> DataFrame:
    """Fit a log-price regression on properties listed before ``train_before`` and predict every property's price.

    Missing attributes form their own category and unseen categories contribute nothing, so
    every property gets a positive ``predicted_price``.
    """
    is_training = expr(
        f"(base_price > 0 AND created_at < {int(train_before.timestamp())}) IS TRUE"
    )
    features_df = _with_features(properties_df).withColumn("is_training", is_training)
    train_df = features_df.filter(
        "is_training AND base_price < double('inf')"
    ).withColumn("label", log("base_price"))

    min_price, max_price = train_df.agg(
        F.min("base_price"), F.max("base_price")
    ).collect()[0]
    if min_price == max_price:
        predictions_df = features_df.withColumn(
            "predicted_price", lit(min_price or _FALLBACK_PRICE)
        )
    else:
        model = LinearRegression(
            regParam=_RIDGE_PENALTY, solver="l-bfgs", tol=1e-4
        ).fit(train_df)
        predictions_df = model.transform(features_df).withColumn(
            "predicted_price", exp("prediction")
        )
    return predictions_df.select(
        "property_id", "is_training", "base_price", "predicted_price"
    )


def _with_features(properties_df: DataFrame) -> DataFrame:
    attributes = {
        "kind": expr("coalesce(lower(trim(property_type)), 'unknown')"),
        "place": col("destination_id").cast("string"),
    }
    for name in ("bedrooms", "max_guests"):
        # The log transform keeps a mistyped count from dominating the fit.
        attributes[f"{name}_log"] = expr(f"log1p(greatest({name}, 0))")
        attributes[f"{name}_unknown"] = isnull(name).cast("double")
    df = properties_df.withColumns(
        {
            **attributes,
            "comforts": expr(
                "array_distinct(array_compact(coalesce(amenities, array())))"
            ),
        }
    )
    stages = (
        FeatureHasher(
            inputCols=list(attributes),
            outputCol="attribute_slots",
            numFeatures=_NUM_CATEGORY_FEATURES,
        ),
        HashingTF(
            inputCol="comforts",
            outputCol="amenity_slots",
            numFeatures=_NUM_AMENITY_FEATURES,
        ),
        VectorAssembler(
            inputCols=["attribute_slots", "amenity_slots"], outputCol="features"
        ),
    )
    for stage in stages:
        df = stage.transform(df)
    return df
