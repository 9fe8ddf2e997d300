"""Predict a fair asking price for each listing from its features and city."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.models.linear import Ranges, fit_linear
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import materialize

# Values outside these ranges are data entry errors and are treated as missing.
VALID_RANGES = {
    "bedrooms": (0, 20),
    "bathrooms": (0, 20),
    "square_feet": (50, 20_000),
    "fee": (0, 5_000),
}

# Pseudo-count of listings that shrinks each city's effect toward the global baseline.
CITY_PRIOR_LISTINGS = 0.5

# Log prices more than this many IQRs outside the quartiles are treated as placeholders.
OUTER_FENCE = 2


def predict_prices(
    apartments: DataFrame,
    attributes: DataFrame,
    cutoff: date,
    valid_ranges: Ranges = VALID_RANGES,
    iqr_multiplier: float = OUTER_FENCE,
) -> DataFrame:
    """Return each listing's price, ``split`` and ``predicted_price``.

    Trains on listings created before the cutoff. Log price is modeled as a linear function of the
    features plus a city effect, based on the city's median residual. Unseen cities use the global
    baseline. Features outside ``valid_ranges`` are treated as missing, and log prices more than
    ``iqr_multiplier`` IQRs outside the quartiles are excluded from the regression.
    """
    features = _build_features(valid_ranges)
    listings = materialize(
        _get_asking_prices(apartments, cutoff).join(
            _clean_listing_attributes(attributes, valid_ranges), "id"
        )
    ).withColumns(features)
    output_cols = ["id", "price", "split"]
    train_df = listings.filter(F.col("split") == "train").withColumn(
        "label", F.ln("price")
    )
    # Rounding limits labels to 2,400 distinct values; exact percentiles are independent of row order.
    [quartiles] = train_df.agg(F.percentile(F.round("label", 2), [0.25, 0.75])).first()
    if not quartiles:
        return listings.select(
            *output_cols, F.lit(None).cast("double").alias("predicted_price")
        )

    q1, q3 = quartiles
    margin = iqr_multiplier * (q3 - q1)
    inliers = train_df.filter(F.round("label", 2).between(q1 - margin, q3 + margin))
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    base_log_price = fit_linear(estimator, inliers, list(features))
    shrinkage_factor = F.count("*") / (F.count("*") + CITY_PRIOR_LISTINGS)
    city_effect = (
        F.percentile_approx(F.col("label") - base_log_price, 0.5) * shrinkage_factor
    )
    city_effects = train_df.groupBy("city").agg(city_effect.alias("city_level"))
    predicted_price = F.exp(base_log_price + F.coalesce("city_level", F.lit(0.0)))
    return skew_join(listings, city_effects, "city", "left").select(
        *output_cols, predicted_price.alias("predicted_price")
    )


def _get_asking_prices(apartments: DataFrame, cutoff: date) -> DataFrame:
    price = F.max("price")
    temporal_split = F.when(F.min("listing_created_on") >= cutoff, "test").otherwise(
        "train"
    )
    split = F.when(price > 0, temporal_split).otherwise("unpriced")
    return apartments.groupBy("id").agg(price.alias("price"), split.alias("split"))


def _clean_listing_attributes(attributes: DataFrame, valid_ranges: Ranges) -> DataFrame:
    """Return one row per listing: its city (lowercase, no spaces) and in-range numeric values."""
    city = F.regexp_replace(F.lower(F.min("cityname")), r"\p{Z}", "")
    numeric_aggs = (
        F.max(F.when(F.col(name).between(*bounds), F.col(name))).alias(name)
        for name, bounds in valid_ranges.items()
    )
    return attributes.groupBy("id").agg(city.alias("city"), *numeric_aggs)


def _build_features(valid_ranges: Ranges) -> dict[str, Column]:
    log_features = {
        f"log_{name}": F.coalesce(F.log1p(name), F.lit(0.0)) for name in valid_ranges
    }
    return {
        **log_features,
        **{f"no_{name}": F.isnull(name).cast("double") for name in valid_ranges},
    }
