"""Bookings and revenue by calendar week, listing and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.guests import filter_dated_bookings
from staymetrics.analytics.listings import count_bookings_by_city, with_city
from staymetrics.functions.bookings import is_confirmed, sum_money
from staymetrics.functions.dates import week_start
from staymetrics.operators.frames import (
    create_small_dataframe,
    union_by_name,
    top_n_per_group,
)
from staymetrics.operators.skew import skew_join


def bookings_with_attributes(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join bookings to listing attributes, with one row per booking and matching attribute row."""
    booking_cols = [
        name
        for name in bookings.columns
        if name not in ("checkin_date", "checkout_date")
    ]
    attr_cols = ["cityname", "bedrooms", "pets_allowed"]
    listings = attributes.select(F.col("id").alias("apartment_id"), *attr_cols)
    return skew_join(bookings.select(booking_cols), listings, "apartment_id").select(
        *booking_cols, *attr_cols
    )


def weekly_scorecard(
    apartments: DataFrame, bookings: DataFrame, views: DataFrame
) -> DataFrame:
    """Aggregate new listings, views, bookings and confirmed revenue by calendar week."""

    def agg_by_week(df: DataFrame, date_col: str, **metrics: Column) -> DataFrame:
        grouped = df.filter(F.col(date_col).isNotNull()).groupBy(
            week_start(date_col).alias("week_start")
        )
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    weekly_metrics = union_by_name(
        [
            agg_by_week(
                apartments, "listing_created_on", new_listings=F.count_distinct("id")
            ),
            agg_by_week(
                views,
                "viewed_at",
                view_count=F.count("*"),
                viewers=F.count_distinct("user_id"),
            ),
            agg_by_week(
                bookings,
                "booking_date",
                booking_count=F.count("*"),
                booking_users=F.count_distinct("user_id"),
                confirmed_count=F.count_if(is_confirmed()),
                revenue=F.sum(F.when(is_confirmed(), F.col("total_price"))),
            ),
        ]
    )
    count_cols = [
        name for name in weekly_metrics.columns if name not in ("week_start", "revenue")
    ]
    return weekly_metrics.groupBy("week_start").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        sum_money("revenue").alias("revenue"),
    )


def weekly_top_listings(bookings: DataFrame, places: int = 10) -> DataFrame:
    """Return the top listings by revenue per calendar week, with their revenue share."""
    confirmed = (
        filter_dated_bookings(bookings)
        .filter(is_confirmed() & F.col("total_price").isNotNull())
        .withColumn("week_start", week_start("booking_date"))
    )
    listing_totals = confirmed.groupBy("week_start", "apartment_id").agg(
        sum_money("total_price").alias("revenue"), F.count("*").alias("booking_count")
    )
    weekly_totals = confirmed.groupBy("week_start").agg(
        F.sum("total_price").alias("week_revenue")
    )
    share = F.try_divide(
        F.col("revenue").cast("double"), F.col("week_revenue").cast("double")
    )
    top_listings = top_n_per_group(
        listing_totals, ["week_start"], [F.desc("revenue"), "apartment_id"], places
    )
    return top_listings.join(weekly_totals, "week_start").select(
        "week_start",
        "place",
        "apartment_id",
        "revenue",
        "booking_count",
        share.alias("revenue_share"),
    )


def city_rank_movement(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rank cities by bookings per calendar week and compare with the previous week."""
    weekly = filter_dated_bookings(bookings).withColumn(
        "week_start", week_start("booking_date")
    )
    rank = F.rank().over(
        Window.partitionBy("week_start").orderBy(F.desc("booking_count"))
    )
    previous_week = (
        Window.partitionBy("cityname")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        count_bookings_by_city(weekly, attributes, "week_start")
        .select("week_start", "cityname", "booking_count", rank.alias("city_rank"))
        .select(
            "*",
            F.coalesce(F.max("booking_count").over(previous_week), F.lit(0)).alias(
                "previous_count"
            ),
            F.max("city_rank").over(previous_week).alias("previous_rank"),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("city_rank"))
    )


def revenue_rollup(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Roll up confirmed bookings, guests and revenue by city, year and month, with totals."""
    confirmed = bookings.filter(is_confirmed()).select(
        "apartment_id",
        "user_id",
        "total_price",
        F.year("booking_date").alias("booking_year"),
        F.month("booking_date").alias("booking_month"),
    )
    # A rollup of empty input returns no rows. Add an uncounted null row to force a grand total.
    placeholder = create_small_dataframe(
        bookings.sparkSession, [(None,)], "user_id bigint"
    )
    rollup_cols = ["cityname", "booking_year", "booking_month"]
    grain = (
        F.when(F.grouping("cityname") == 1, "total")
        .when(F.grouping("booking_year") == 1, "city")
        .when(F.grouping("booking_month") == 1, "year")
        .otherwise("month")
    )
    return (
        union_by_name([with_city(confirmed, attributes, "left"), placeholder])
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count("user_id").alias("booking_count"),
            F.count_distinct("user_id").alias("guests"),
            sum_money("total_price").alias("revenue"),
        )
        .filter((F.col("booking_count") > 0) | (F.col("grain") == "total"))
        .select("grain", *rollup_cols, "booking_count", "guests", "revenue")
    )
