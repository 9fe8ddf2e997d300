"""Per-listing lookups built from curated tables that may contain duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.skew import skew_join


def listing_cities(attributes: DataFrame) -> DataFrame:
    """Return each ``apartment_id`` with the minimum ``cityname`` among its attribute rows."""
    by_listing = attributes.groupBy(F.col("id").alias("apartment_id"))
    return by_listing.agg(F.min("cityname").alias("cityname"))


def get_max_listing_prices(apartments: DataFrame) -> DataFrame:
    """Return the maximum ``price`` per ``id``, or null if the listing has no price."""
    return apartments.groupBy("id").agg(F.max("price").alias("price"))


def with_city(df: DataFrame, attributes: DataFrame, how: str) -> DataFrame:
    """Join bookings or views to their listing's city; ``how`` is ``inner`` or ``left``."""
    return skew_join(df, listing_cities(attributes), "apartment_id", how)


def count_bookings_by_city(
    bookings: DataFrame, attributes: DataFrame, period_col: str
) -> DataFrame:
    """Compute ``booking_count`` by city and ``period_col``.

    Bookings are pre-aggregated per listing, so even a popular listing contributes only one row
    per period to the join.
    """
    return (
        bookings.groupBy("apartment_id", period_col)
        .count()
        .join(listing_cities(attributes), "apartment_id")
        .groupBy("cityname", period_col)
        .agg(F.sum("count").alias("booking_count"))
    )
