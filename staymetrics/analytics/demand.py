"""Demand response to new listings and price changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.pricing import listing_price_history
from staymetrics.analytics.viewing import build_activity_events
from staymetrics.functions.bookings import is_confirmed
from staymetrics.operators.frames import union_by_name

# Four full weeks, so the windows before and after a price change cover the same weekdays.
RESPONSE_WINDOW_DAYS = 28


def time_to_first_booking(
    apartments: DataFrame, bookings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the share of listings not yet booked, by creation year and week since creation.

    ``start_date`` and ``end_date`` bound the period covered by booking data, and only listings
    created in that period are included. Listings still unbooked on ``end_date`` are ``censored``
    (Kaplan and Meier, 1958), so recent listings do not inflate the unbooked share.
    """
    listings = (
        apartments.groupBy(F.col("id").alias("apartment_id"))
        .agg(F.min("listing_created_on").alias("created"))
        .filter(F.col("created").between(start_date, end_date))
    )
    day = F.col("booking_date")
    booking_days = bookings.filter(is_confirmed() & (day <= end_date)).select(
        "apartment_id", day
    )
    first_bookings = (
        listings.join(booking_days.distinct(), "apartment_id", "left")
        .groupBy("apartment_id", "created")
        .agg(F.min(F.when(day >= F.col("created"), day)).alias("first_booking"))
    )
    week = (
        F.datediff(F.coalesce("first_booking", F.lit(end_date)), "created") / 7
    ).cast("int") + 1
    weekly = first_bookings.groupBy(
        F.year("created").alias("created_in"), week.alias("week")
    ).agg(
        F.count("first_booking").alias("first_booked"),
        F.count_if(F.isnull("first_booking")).alias("censored"),
    )
    cohort_window = Window.partitionBy("created_in")
    booked = F.col("first_booked")
    at_risk = F.sum(booked + F.col("censored")).over(
        cohort_window.orderBy(F.desc("week"))
    )
    survival = F.product(1 - booked / F.col("waiting")).over(
        cohort_window.orderBy("week")
    )
    return weekly.withColumn("waiting", at_risk).withColumn("unbooked_share", survival)


def price_change_response(
    edits: DataFrame,
    views: DataFrame,
    bookings: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count views and confirmed bookings before and after each asking price change.

    The "after" window includes the day of the change. ``start_date`` and ``end_date`` bound the
    period covered by demand data. ``days_before`` and ``days_after`` give the number of observed
    days in each window; a window with no observed days has null counts rather than zeros.

    Price changes and activity are pre-aggregated per listing and day, so window partition size is
    bounded by the date range even for the most viewed listing.
    """
    previous_price = F.lag("price").over(Window.partitionBy("id").orderBy("valid_from"))
    changes = (
        listing_price_history(edits)
        .select("id", "valid_from", previous_price, "price")
        .toDF("apartment_id", "day", "old_price", "new_price")
    )
    daily_activity = (
        build_activity_events(views, bookings)
        .filter(F.col("day").between(start_date, end_date))
        .groupBy("apartment_id", "day")
        .agg(
            F.count_if(F.isnull("confirmed")).alias("views"),
            F.count_if("confirmed").alias("bookings"),
        )
    )
    listing_window = Window.partitionBy("apartment_id").orderBy(F.unix_date("day"))
    bounds = {
        "before": (-RESPONSE_WINDOW_DAYS, -1),
        "after": (0, RESPONSE_WINDOW_DAYS - 1),
    }

    def count_days(side: str) -> Column:
        start, end = (F.date_add("day", offset) for offset in bounds[side])
        span = F.datediff(
            F.least(end, F.lit(end_date)), F.greatest(start, F.lit(start_date))
        )
        return F.greatest(span + 1, F.lit(0))

    def sum_metric(metric: str, side: str) -> Column:
        total = F.sum(metric).over(listing_window.rangeBetween(*bounds[side]))
        return F.when(count_days(side) > 0, F.coalesce(total, F.lit(0))).alias(
            f"{metric}_{side}"
        )

    metric_cols = [
        sum_metric(metric, side) for metric in ("views", "bookings") for side in bounds
    ]
    metric_cols += [count_days(side).alias(f"days_{side}") for side in bounds]
    return (
        union_by_name([changes, daily_activity])
        .select(*changes.columns, *metric_cols)
        .filter(F.col("old_price").isNotNull())
        .withColumnRenamed("day", "changed_on")
    )
