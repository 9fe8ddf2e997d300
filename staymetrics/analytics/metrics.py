"""The seven business metrics of the presentation layer.

Periods are week-of-year or month-of-year numbers, so all years are aggregated together. Rows with
a null date are grouped under a null period. Like stored tables, results are unordered.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.analytics.guests import get_user_booking_days
from staymetrics.functions.bookings import booking_week, is_confirmed, nights
from staymetrics.functions.text import is_true
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENTS,
    BOOKINGS,
    PRICE_TYPE,
    Table,
)

DAYS_PER_MONTH = 30


def average_listing_price(apartments: DataFrame) -> DataFrame:
    """Compute the average asking price of active listings by creation week."""
    # Spark averages low-precision decimals as doubles; dividing the exact sum keeps cent accuracy.
    avg_price = F.round(F.try_divide(F.sum("price"), F.count("price")), 6)
    return (
        apartments.filter(is_true(F.col("is_active")))
        .groupBy(F.weekofyear("listing_created_on").alias("week"))
        .agg(avg_price.cast(PRICE_TYPE).alias("average_listing_price"))
    )


def occupancy_rate(bookings: DataFrame) -> DataFrame:
    """Compute monthly check-ins as a percentage of 30 days. Ignores stay length; can exceed 100."""
    rate = F.count("booking_id") / DAYS_PER_MONTH * 100
    by_month = bookings.groupBy(F.month("checkin_date").alias("month"))
    return by_month.agg(rate.alias("occupancy_rate"))


def popular_cities(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count bookings per city and week. A booking counts once per attribute row of its listing.

    Both sides are pre-aggregated and their counts multiplied to avoid join fan-out.
    """
    by_listing_week = bookings.groupBy(
        F.col("apartment_id").alias("id"), booking_week()
    )
    booking_counts = by_listing_week.agg(F.count("booking_id").alias("bookings"))
    attr_counts = attributes.groupBy("id", "cityname").agg(
        F.count("*").alias("attribute_rows")
    )
    pair_count = F.sum(F.col("bookings") * F.col("attribute_rows"))
    return (
        booking_counts.join(attr_counts, "id")
        .groupBy("cityname", "week")
        .agg(pair_count.try_cast("int").alias("booking_count"))
    )


def top_listings(bookings: DataFrame) -> DataFrame:
    """Sum confirmed revenue per listing and week. Totals that overflow ``PRICE_TYPE`` are null."""
    return (
        bookings.filter(is_confirmed())
        .groupBy("apartment_id", booking_week())
        .agg(F.sum("total_price").try_cast(PRICE_TYPE).alias("total_revenue"))
    )


def bookings_per_user(bookings: DataFrame) -> DataFrame:
    """Count bookings of any status per user and week."""
    total = F.count("booking_id").try_cast("int")
    return bookings.groupBy("user_id", booking_week()).agg(
        total.alias("total_bookings")
    )


def avg_booking_duration(bookings: DataFrame) -> DataFrame:
    """Compute average nights per confirmed booking by week. Reversed dates count as positive."""
    return (
        bookings.filter(is_confirmed())
        .groupBy(booking_week())
        .agg(F.avg(F.abs(nights())).cast(PRICE_TYPE).alias("avg_booking_duration"))
    )


def repeat_customers(bookings: DataFrame) -> DataFrame:
    """Count users per week who book again within 30 days of a booking made that week."""
    return (
        get_user_booking_days(bookings)
        .filter("books_again")
        .groupBy(booking_week())
        .agg(F.count_distinct("user_id").try_cast("int").alias("repeat_customers"))
    )


class Metric(NamedTuple):
    """A presentation table's compute function and curated input tables."""

    compute: Callable[..., DataFrame]
    inputs: tuple[Table, ...]


METRICS = {
    "average_listing_price": Metric(average_listing_price, (APARTMENTS,)),
    "occupancy_rate": Metric(occupancy_rate, (BOOKINGS,)),
    "popular_cities": Metric(popular_cities, (BOOKINGS, APARTMENT_ATTRIBUTES)),
    "top_listings": Metric(top_listings, (BOOKINGS,)),
    "bookings_per_user": Metric(bookings_per_user, (BOOKINGS,)),
    "avg_booking_duration": Metric(avg_booking_duration, (BOOKINGS,)),
    "repeat_customers": Metric(repeat_customers, (BOOKINGS,)),
}
