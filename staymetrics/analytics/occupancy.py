"""Night-level metrics for confirmed stays: occupancy, revenue, vacancies and double bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.listings import listing_cities
from staymetrics.functions.bookings import (
    has_valid_price,
    is_confirmed,
    is_valid_stay,
    nights,
)
from staymetrics.functions.dates import month_index, month_start
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.skew import SaltPlan, add_window_measures
from staymetrics.schemas import TOTAL_TYPE


def nightly_occupancy_by_city(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute the share of available listing nights occupied, per city and calendar month.

    Stays are trimmed to remove overlap with earlier stays and then split at month boundaries,
    which avoids exploding them to one row per night.
    """
    nights_in_month = F.col("through") - F.col("before")
    monthly = _aggregate_by_city_month(
        _trim_overlapping_stays(bookings), attributes, occupied_nights=nights_in_month
    )
    return monthly.withColumn(
        "occupancy", F.col("occupied_nights") / _available_nights()
    )


def nightly_revenue_by_city(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute revenue per sold, occupied and available night, by city and month of stay.

    Only stays with a valid price are included. ``sold_nights`` counts paid nights, so
    ``per_sold_night`` is the average rate that guests pay. A double-booked night is sold twice but
    counts once in ``occupied_nights``, which never exceeds the available nights.

    Revenue is prorated as cumulative whole cents at month end minus those at month start, so a
    stay's monthly amounts sum exactly to its price.
    """

    def prorate_cents(nights_col: str) -> Column:
        return F.call_function(
            "div", F.col("total_price") * 100 * F.col(nights_col), nights()
        )

    stays = bookings.filter(is_valid_stay() & has_valid_price())
    nights_in_month = F.col("through") - F.col("before")
    is_sale = F.col("total_price").isNotNull()
    monthly = _aggregate_by_city_month(
        union_by_name(
            [
                stays,
                _trim_overlapping_stays(stays).select(
                    "apartment_id", "checkin_date", "checkout_date"
                ),
            ]
        ),
        attributes,
        sold_nights=F.when(is_sale, nights_in_month),
        occupied_nights=F.when(~is_sale, nights_in_month),
        cents=prorate_cents("through") - prorate_cents("before"),
    )
    revenue = F.col("cents") / 100
    return monthly.select(
        "cityname",
        "month_start",
        "listings",
        "sold_nights",
        "occupied_nights",
        (F.col("cents").cast("decimal(19,0)") / 100).cast(TOTAL_TYPE).alias("revenue"),
        (revenue / F.col("sold_nights")).alias("per_sold_night"),
        (revenue / F.col("occupied_nights")).alias("per_occupied_night"),
        (revenue / _available_nights()).alias("per_available_night"),
    )


def _trim_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Trim each stay to the nights not covered by an earlier stay in the same listing."""
    trimmed_checkin = F.greatest("checkin_date", "free_from")
    return (
        _get_stays_with_prior_checkout(bookings)
        .withColumn("checkin_date", trimmed_checkin)
        .filter(nights() > 0)
    )


def _aggregate_by_city_month(
    stays: DataFrame, attributes: DataFrame, **measures: Column
) -> DataFrame:
    """Sum ``measures`` by city and month of stay, and add each city's ``listings`` count.

    Measures can reference ``before`` and ``through``, a stay's cumulative nights at the start and
    end of the month.
    """
    months_spanned = month_index(F.date_sub("checkout_date", 1)) - month_index(
        "checkin_date"
    )
    next_month = F.add_months("month_start", 1)
    listing_months = (
        stays.withColumn("months_on", F.explode(F.sequence(F.lit(0), months_spanned)))
        .withColumn(
            "month_start", F.add_months(month_start("checkin_date"), "months_on")
        )
        .withColumn(
            "before", F.greatest(F.datediff("month_start", "checkin_date"), F.lit(0))
        )
        .withColumn(
            "through", F.least(F.datediff(next_month, "checkin_date"), nights())
        )
        .groupBy("apartment_id", "month_start")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    cities = listing_cities(attributes)
    return (
        listing_months.join(cities, "apartment_id")
        .groupBy("cityname", "month_start")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(
            cities.groupBy("cityname").agg(F.count("*").alias("listings")), "cityname"
        )
    )


def _available_nights() -> Column:
    return F.col("listings") * F.dayofmonth(F.last_day("month_start"))


def vacancy_gaps(bookings: DataFrame) -> DataFrame:
    """Find the vacant intervals between each listing's stays; ``gap_end`` is exclusive."""
    return (
        _get_stays_with_prior_checkout(bookings)
        .filter(F.col("free_from") < F.col("checkin_date"))
        .select(
            "apartment_id",
            F.col("free_from").alias("gap_start"),
            F.col("checkin_date").alias("gap_end"),
            F.datediff("checkin_date", "free_from").alias("vacant_nights"),
        )
    )


def _get_stays_with_prior_checkout(bookings: DataFrame) -> DataFrame:
    """Return the longest stay per listing and check-in date, with earlier stays' latest checkout.

    Pre-aggregating limits each window partition to one row per date, even for the busiest listing.
    """
    listing_window = Window.partitionBy("apartment_id").orderBy("checkin_date")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        bookings.filter(is_valid_stay())
        .groupBy("apartment_id", "checkin_date")
        .agg(F.max("checkout_date").alias("checkout_date"))
        .withColumn("free_from", F.max("checkout_date").over(preceding_window))
    )


def overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Find confirmed stays that overlap others in the same listing, and count the overlaps.

    The count is the check-ins up to a stay's last night, minus the checkouts up to its check-in
    date, excluding the stay itself. Both are running totals per listing, which avoids generating
    the overlapping pairs.
    """
    stay_cols = ["booking_id", "apartment_id", "checkin_date", "checkout_date"]
    stays = (
        bookings.filter(is_confirmed() & (nights() > 0)).select(*stay_cols).distinct()
    )

    def explode_events(arrivals_day: Column, departures_day: Column) -> DataFrame:
        event_days = F.create_map(
            F.lit(True), arrivals_day, F.lit(False), departures_day
        )
        return stays.select(*stay_cols, F.explode(event_days).alias("arriving", "day"))

    is_arrival = F.col("arriving")
    daily_counts = (
        explode_events(F.col("checkin_date"), F.col("checkout_date"))
        .groupBy("apartment_id", "day")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
        )
    )
    running_totals = add_window_measures(
        explode_events(F.date_sub("checkout_date", 1), F.col("checkin_date")),
        daily_counts,
        SaltPlan.of(stays, "apartment_id"),
        "day",
        lambda window: {
            "arrived": F.sum("arrivals").over(window),
            "departed": F.sum("departures").over(window),
        },
    )
    stay_count = F.sum(
        F.when(is_arrival, F.col("arrived")).otherwise(-F.col("departed"))
    )
    overlap_counts = running_totals.groupBy(*stay_cols).agg(
        (stay_count - 1).alias("overlap_count")
    )
    return overlap_counts.filter(F.col("overlap_count") > 0)
