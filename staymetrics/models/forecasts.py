"""Forecast monthly bookings per city from site-wide seasonality and growth."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.analytics.guests import filter_dated_bookings
from staymetrics.analytics.listings import count_bookings_by_city
from staymetrics.functions.dates import month_index, month_start
from staymetrics.sources.scratch import materialize

MONTHS_PER_YEAR = 12
RECENT_MONTHS = 6


def forecast_city_bookings(
    bookings: DataFrame,
    attributes: DataFrame,
    first_month: date,
    horizon_months: int = 6,
) -> DataFrame:
    """Return actual and forecast bookings from ``first_month`` on, for cities with prior bookings.

    City-level data is too sparse to estimate seasonality, so the forecast is top-down: a site-wide
    forecast is allocated by each city's share of the trailing twelve months. That window also
    excludes placeholder dates far in the past.
    """
    if not 1 <= horizon_months <= MONTHS_PER_YEAR:
        raise ValueError("a forecast reaches from one to twelve months ahead")
    start = month_start(F.lit(first_month))
    offset = F.col("ahead")
    count = F.col("booking_count")
    bookings_with_offset = filter_dated_bookings(bookings).withColumn(
        "ahead", month_index("booking_date") - month_index(start)
    )
    city_months = materialize(
        count_bookings_by_city(bookings_with_offset, attributes, "ahead")
    )
    history = city_months.filter(offset.between(-2 * MONTHS_PER_YEAR, -1))
    site_totals = dict(history.groupBy("ahead").sum("booking_count").collect())
    trailing_total = sum(
        site_totals.get(month, 0) for month in range(-MONTHS_PER_YEAR, 0)
    )
    share = F.sum(
        F.when(offset.between(-MONTHS_PER_YEAR, -1), count).otherwise(0)
    ) / max(trailing_total, 1)
    forecast_structs = (
        F.struct(
            F.add_months(start, month).alias("month_start"),
            F.sum(F.when(offset == month, count).otherwise(0)).alias("actual_bookings"),
            (share * forecast_site_bookings(site_totals, month)).alias(
                "forecast_bookings"
            ),
        )
        for month in range(horizon_months)
    )
    return (
        city_months.groupBy("cityname")
        .agg(
            F.min("ahead").alias("first_seen"),
            F.array(*forecast_structs).alias("months"),
        )
        .filter(F.col("first_seen") < 0)
        .select("cityname", F.inline("months"))
    )


def forecast_site_bookings(history: Mapping[int, int], month_offset: int) -> float:
    """Forecast site-wide bookings at ``month_offset`` >= 0 from the counts at negative offsets.

    The forecast is the recent level times last year's seasonal index: bookings in the target month
    divided by bookings in the recent months, both a year earlier. Only months with bookings in both
    years are compared. If there are none, seasonality is unknown and the recent mean is returned.
    """
    recent_months = [month for month in range(-RECENT_MONTHS, 0) if month in history]
    yoy_months = [
        month for month in recent_months if month - MONTHS_PER_YEAR in history
    ]
    if not yoy_months:
        return sum(history[month] for month in recent_months) / max(
            len(recent_months), 1
        )
    current, prior = (
        sum(history[month - lag] for month in yoy_months)
        for lag in (0, MONTHS_PER_YEAR)
    )
    return current * history.get(month_offset - MONTHS_PER_YEAR, 0) / prior
