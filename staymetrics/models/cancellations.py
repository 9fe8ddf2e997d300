"""Predict cancellation risk from features available at booking time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.bookings import (
    CONFIRMED,
    MAX_STAY_NIGHTS,
    is_canceled,
    lead_days,
    nights,
)
from staymetrics.models.linear import Ranges, fit_linear
from staymetrics.sources.scratch import materialize

# Values outside these ranges are errors or placeholders and are treated as missing.
VALID_RANGES = {
    "lead": (0, 1_000),
    "nights": (1, MAX_STAY_NIGHTS),
    "price": (1, 100_000),
}


def predict_cancellations(
    bookings: DataFrame, cutoff: date, valid_ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Return the outcome, ``split`` and ``cancel_risk`` of each booking with no missing dates.

    Trains a logistic regression on confirmed or canceled bookings made before the cutoff. Features
    are binned, so bookings aggregate into a bounded number of weighted examples and training
    iterations never scan the bookings table. Values outside ``valid_ranges`` are treated as missing.
    """
    features = _build_features(valid_ranges)
    canceled = F.when(is_canceled(), True).when(
        F.lower("booking_status") == CONFIRMED, False
    )
    split = (
        F.when(F.col("canceled").isNull(), "open")
        .when(F.col("booking_date") < cutoff, "train")
        .otherwise("test")
    )
    booking_features = materialize(
        bookings.dropna(subset=["booking_date", "checkin_date", "checkout_date"])
        .withColumns({"canceled": canceled, **features})
        .select(
            "booking_id", "booking_date", "canceled", split.alias("split"), *features
        )
    )
    train_df = materialize(
        booking_features.filter(F.col("split") == "train")
        .groupBy(F.col("canceled").cast("double").alias("label"), *features)
        .count()
    )
    risk = _fit_risk(train_df, list(features))
    return booking_features.withColumn("cancel_risk", risk).drop(*features)


def _fit_risk(train_df: DataFrame, feature_cols: list[str]) -> Column:
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed cancellation rate.
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    return 1 / (1 + F.exp(-fit_linear(estimator, train_df, feature_cols)))


def _build_features(valid_ranges: Ranges) -> dict[str, Column]:
    raw_features = {
        "lead": lead_days(),
        "nights": nights(),
        "price": F.col("total_price"),
    }
    features = {}
    for name, value in raw_features.items():
        is_valid = value.between(*valid_ranges[name])
        binned_log = F.rint(F.log1p(value) * 5) / 5
        features[f"log_{name}"] = F.when(is_valid, binned_log).otherwise(0.0)
        features[f"no_{name}"] = F.when(is_valid, 0.0).otherwise(1.0)
    return features
