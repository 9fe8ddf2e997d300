"""Asking price history, outlier detection and comparison with booked prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.listings import listing_cities, get_max_listing_prices
from staymetrics.functions.bookings import nights
from staymetrics.operators.quantiles import exact_quartiles, count_distinct_rows
from staymetrics.operators.skew import SaltPlan, add_window_measures, skew_join
from staymetrics.schemas import TOTAL_TYPE
from staymetrics.sources.scratch import materialize

# Prices more than this many interquartile ranges outside Q1 or Q3 are outliers (Tukey's fences).
IQR_MULTIPLIER = Decimal("1.5")

# Enough bits for a price in cents, which has up to ten digits.
CENT_BITS = 35


def listing_price_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's asking price; ``valid_to`` is exclusive."""
    listing_window = Window.partitionBy("id").orderBy("valid_from")
    return (
        _get_daily_closing_prices(edits)
        .withColumn("previous_price", F.lag("price").over(listing_window))
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
        .select(
            "id",
            F.row_number().over(listing_window).alias("version"),
            "price",
            "valid_from",
            F.lead("valid_from").over(listing_window).alias("valid_to"),
        )
    )


def price_at_booking(bookings: DataFrame, edits: DataFrame) -> DataFrame:
    """Join each booking to its listing's asking price as of the booking date."""
    booking_cols = ["booking_id", "apartment_id", "booking_date", "total_price"]
    prices = _get_daily_closing_prices(edits).select(
        F.col("id").alias("apartment_id"),
        F.col("valid_from").alias("booking_date"),
        "valid_from",
        "price",
    )
    priced_bookings = add_window_measures(
        bookings.select(*booking_cols, F.abs(nights()).alias("nights")),
        prices,
        SaltPlan.of(bookings, "apartment_id"),
        "booking_date",
        lambda window: {
            "asking_price": F.last("price", ignorenulls=True).over(window),
            "price_date": F.max("valid_from").over(window),
        },
    )
    difference = (F.col("total_price") - F.col("asking_price") * F.col("nights")).cast(
        TOTAL_TYPE
    )
    return priced_bookings.select(
        *booking_cols,
        "asking_price",
        "price_date",
        "nights",
        difference.alias("price_difference"),
    )


def _get_daily_closing_prices(edits: DataFrame) -> DataFrame:
    """Return the latest non-null price per listing and day."""
    return (
        edits.dropna(subset=["price", "last_modified_timestamp"])
        .groupBy("id", F.col("last_modified_timestamp").alias("valid_from"))
        .agg(F.max_by("price", "update_id").alias("price"))
    )


def listing_price_outliers(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Find listings priced more than 1.5 * IQR outside their city's exact quartiles."""
    cities = listing_cities(attributes).withColumnRenamed("apartment_id", "id")
    listings = materialize(
        get_max_listing_prices(apartments).dropna().join(cities, "id")
    )
    listings_with_cents = listings.withColumn(
        "cents", (F.col("price") * 100).cast("bigint")
    )
    price_counts = count_distinct_rows(listings_with_cents.select("cityname", "cents"))
    quartiles = exact_quartiles(price_counts, ["cityname"], "cents", CENT_BITS)
    cents = F.col("cents")
    q1 = F.col("p25")
    q3 = F.col("p75")
    margin = (q3 - q1) * IQR_MULTIPLIER
    outlier_side = F.when(cents < q1 - margin, "low").when(cents > q3 + margin, "high")
    return (
        skew_join(listings_with_cents, quartiles, "cityname")
        .filter(outlier_side.isNotNull())
        .select(
            "id",
            "cityname",
            "price",
            (q1 / 100).cast("double").alias("q1"),
            (q3 / 100).cast("double").alias("q3"),
            outlier_side.alias("side"),
        )
    )
