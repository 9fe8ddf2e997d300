"""Entry points that train and apply the models on a directory of source tables.

Supervised models train only on data before a cutoff, holding out the rest for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymetrics.models import (
    cancellations,
    forecasts,
    prices,
    recommendations,
    segments,
)
from staymetrics.sources.tables import CuratedTables

LISTING_CUTOFF = date(2022, 1, 1)
ACTIVITY_CUTOFF = date(2022, 7, 1)


def predict_listing_price(
    spark: SparkSession, data_dir: str, cutoff: date = LISTING_CUTOFF
) -> DataFrame:
    """Predict an asking price for every listing, training on those created before the cutoff."""
    tables = CuratedTables(spark, data_dir)
    return prices.predict_prices(tables.apartments, tables.attributes, cutoff)


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each booking, including pending ones."""
    return cancellations.predict_cancellations(
        CuratedTables(spark, data_dir).bookings, cutoff
    )


def recommend_listings(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Recommend ten listings per user that they have neither viewed nor booked."""
    tables = CuratedTables(spark, data_dir)
    return recommendations.recommend_listings(tables.views, tables.bookings, cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with bookings into five segments by frequency, price and length of stay."""
    return segments.segment_users(CuratedTables(spark, data_dir).bookings)


def forecast_city_bookings(
    spark: SparkSession, data_dir: str, cutoff: date = ACTIVITY_CUTOFF
) -> DataFrame:
    """Return six months of forecast and actual bookings for each city."""
    tables = CuratedTables(spark, data_dir)
    return forecasts.forecast_city_bookings(tables.bookings, tables.attributes, cutoff)
