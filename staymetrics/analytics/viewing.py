"""View-to-booking analytics: conversion funnels, sessions, active users and idle listings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.guests import filter_dated_bookings
from staymetrics.functions.bookings import is_confirmed
from staymetrics.functions.text import is_true
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.sizing import materialize_in_small_tasks
from staymetrics.operators.skew import SaltPlan, add_window_measures

LOOKBACK_DAYS = 30
SESSION_GAP_DAYS = 7
ACTIVE_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def get_view_events(views: DataFrame) -> DataFrame:
    """Return ``user_id``, ``apartment_id`` and ``day`` for views with a non-null date."""
    view_date = F.col("viewed_at")
    return views.filter(view_date.isNotNull()).select(
        "user_id", "apartment_id", view_date.alias("day")
    )


def build_activity_events(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union dated views and bookings into one event table. ``confirmed`` is null for views."""
    booking_events = filter_dated_bookings(bookings).select(
        "user_id",
        "apartment_id",
        F.col("booking_date").alias("day"),
        is_confirmed().alias("confirmed"),
    )
    return union_by_name([get_view_events(views), booking_events])


def _any_view() -> Column:
    return F.bool_or(F.col("confirmed").isNull())


def _any_booking() -> Column:
    return F.bool_or(F.col("confirmed").isNotNull())


def view_to_booking_conversion(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count each viewed listing's viewers and those who booked it within 30 days of a view."""
    keys = ["apartment_id", "user_id"]
    window = Window.partitionBy(*keys).orderBy("day")
    last_view = F.max(F.when(F.col("viewed"), F.col("day"))).over(window)
    within_lookback = F.datediff("day", "last_view") <= LOOKBACK_DAYS
    viewers = (
        build_activity_events(views, bookings)
        .groupBy(*keys, "day")
        .agg(_any_view().alias("viewed"), F.bool_or("confirmed").alias("confirmed"))
        .withColumn("last_view", last_view)
        .filter(F.col("last_view").isNotNull())
        .groupBy(*keys)
        .agg(F.bool_or(F.when(within_lookback, F.col("confirmed"))).alias("confirmed"))
    )
    funnel = viewers.groupBy("apartment_id").agg(
        F.count("*").alias("viewers"),
        F.count("confirmed").alias("bookers"),
        F.count_if("confirmed").alias("confirmed_bookers"),
    )
    rate = F.col("confirmed_bookers") / F.col("viewers")
    return materialize_in_small_tasks(funnel).withColumn("conversion_rate", rate)


def views_before_booking(bookings: DataFrame, views: DataFrame) -> DataFrame:
    """Count the user's total and booked-listing views in the 30 days up to each booking."""
    booking_cols = ["booking_id", "user_id", "apartment_id", "booking_date"]
    dated_bookings = filter_dated_bookings(bookings).select(*booking_cols).distinct()
    view_events = get_view_events(views).withColumn("booking_date", F.col("day"))
    with_all_views = add_window_measures(
        dated_bookings,
        view_events.groupBy("user_id", "booking_date").count(),
        SaltPlan.of(dated_bookings, "user_id"),
        "booking_date",
        lambda window: {"all_views": F.sum("count").over(window)},
        LOOKBACK_DAYS,
    )
    with_listing_views = add_window_measures(
        with_all_views,
        view_events.groupBy("user_id", "apartment_id", "booking_date", "day").count(),
        SaltPlan.of(dated_bookings, "user_id", "apartment_id"),
        "booking_date",
        lambda window: {
            "listing_views": F.sum("count").over(window),
            "first_view_date": F.min("day").over(window),
            "last_view_date": F.max("day").over(window),
        },
        LOOKBACK_DAYS,
    )
    return with_listing_views.fillna(0, ["all_views", "listing_views"])


def search_spells(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sessionize each user's views on gaps over a week and flag sessions that led to a booking.

    Session boundaries are computed on daily aggregates, which limits each user to one row per day.
    Each view is then assigned to the latest session starting on or before its date.
    """
    window_asc = Window.partitionBy("user_id").orderBy("day")
    window_desc = Window.partitionBy("user_id").orderBy(F.desc("day"))
    session_starts = (
        build_activity_events(views, bookings)
        .groupBy("user_id", "day")
        .agg(_any_view().alias("viewed"), _any_booking().alias("booked"))
        .withColumn(
            "booked_on", F.min(F.when(F.col("booked"), F.col("day"))).over(window_desc)
        )
        .filter("viewed")
        .withColumn("pause", F.datediff("day", F.lag("day").over(window_asc)))
        .filter(F.col("pause").isNull() | (F.col("pause") > SESSION_GAP_DAYS))
        .select("user_id", "day", F.col("day").alias("starts_on"), "booked_on")
    )
    view_events = get_view_events(views)
    sessionized_views = add_window_measures(
        view_events,
        session_starts,
        SaltPlan.of(view_events, "user_id"),
        "day",
        lambda window: {
            "spell_start": F.max("starts_on").over(window),
            "next_booking": F.max_by("booked_on", "starts_on").over(window),
        },
    )
    has_booking = F.datediff(F.min("next_booking"), F.max("day")) <= SESSION_GAP_DAYS
    return sessionized_views.groupBy("user_id", "spell_start").agg(
        F.max("day").alias("spell_end"),
        F.count("*").alias("view_count"),
        F.count_distinct("apartment_id").alias("listings_viewed"),
        F.coalesce(has_booking, F.lit(False)).alias("booked"),
    )


def rolling_active_users(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, plus new users, for each active day.

    Each active day covers a span up to the user's next active day, capped at 30 days, to avoid
    double counting. Users are pre-aggregated by day and span length, so only the counts are
    exploded across the following days.
    """
    window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(window), "day")
    span_counts = (
        build_activity_events(views, bookings)
        .select("user_id", "day")
        .distinct()
        .select(
            "day",
            F.least(days_to_next, F.lit(max(ACTIVE_WINDOWS.values()))).alias("span"),
            F.lag("day").over(window).isNull().alias("is_first"),
        )
        .groupBy("day", "span", "is_first")
        .count()
    )

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    age_days = F.col("age")
    return (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("day", age_days).alias("activity_date"))
        .agg(
            *(
                count_users(age_days < days).alias(name)
                for name, days in ACTIVE_WINDOWS.items()
            ),
            count_users((age_days == 0) & F.col("is_first")).alias("new_users"),
        )
        .filter(F.col("daily_users") > 0)
    )


def idle_listings(
    apartments: DataFrame,
    bookings: DataFrame,
    views: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count views of active listings created before the period with no confirmed booking in it."""
    eligible_listings = apartments.filter(
        is_true(F.col("is_active")) & (F.col("listing_created_on") < first_day)
    )
    listing_id = F.col("apartment_id").alias("id")
    last_bookings = (
        bookings.filter(is_confirmed() & (F.col("booking_date") <= last_day))
        .groupBy(listing_id)
        .agg(F.max("booking_date").alias("last_booking_date"))
    )
    view_counts = (
        views.filter(F.col("viewed_at").between(first_day, last_day))
        .groupBy(listing_id)
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )
    last_booking_date = F.col("last_booking_date")
    return (
        eligible_listings.select("id")
        .distinct()
        .join(last_bookings, "id", "left")
        .filter(last_booking_date.isNull() | (last_booking_date < first_day))
        .join(view_counts, "id", "left")
        .fillna(0, ["view_count", "viewers"])
    )
