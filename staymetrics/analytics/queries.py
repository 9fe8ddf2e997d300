"""Metric and report queries over a warehouse or a directory of source tables.

Large results use their keys as sort tiebreakers to avoid skew, since a global sort sends all tied
rows to the same task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.analytics import (
    demand,
    estimates,
    guests,
    interest,
    metrics,
    occupancy,
    places,
    pricing,
    revenue,
    viewing,
)
from staymetrics.schemas import FIRST_DAY, LAST_DAY, USER_VIEWING
from staymetrics.sources.tables import CuratedTables, read_delivered


def average_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average asking price of active listings by creation week."""
    return metrics.average_listing_price(CuratedTables(spark, data_dir).apartments)


def occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly occupancy rate from check-in counts, ordered by month."""
    return metrics.occupancy_rate(CuratedTables(spark, data_dir).bookings).orderBy(
        "month"
    )


def popular_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per city and week, ordered by count descending."""
    tables = CuratedTables(spark, data_dir)
    counts = metrics.popular_cities(tables.bookings, tables.attributes)
    return counts.orderBy(F.desc("booking_count"), "cityname", "week")


def top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed revenue per listing and week, ordered by revenue descending."""
    listing_revenue = metrics.top_listings(CuratedTables(spark, data_dir).bookings)
    return listing_revenue.orderBy(F.desc("total_revenue"), "apartment_id", "week")


def bookings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings per user and week, ordered by user."""
    return metrics.bookings_per_user(CuratedTables(spark, data_dir).bookings).orderBy(
        "user_id"
    )


def avg_booking_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average length of confirmed stays per booking week, ordered by week."""
    return metrics.avg_booking_duration(
        CuratedTables(spark, data_dir).bookings
    ).orderBy("week")


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per week who book again within 30 days, ordered by week."""
    return metrics.repeat_customers(CuratedTables(spark, data_dir).bookings).orderBy(
        "week"
    )


def next_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the user's next booking date and the gap in days."""
    return guests.next_booking(CuratedTables(spark, data_dir).bookings)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each calendar week's bookers who book again within 30 days."""
    return guests.repeat_customer_rate(CuratedTables(spark, data_dir).bookings)


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for users with a confirmed booking."""
    return guests.user_value_scores(CuratedTables(spark, data_dir).bookings)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly booking retention for user cohorts defined by first booking month."""
    return guests.cohort_retention(CuratedTables(spark, data_dir).bookings)


def cancellation_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cancellation rates and lost revenue by booking lead time."""
    return guests.cancellation_by_lead_time(CuratedTables(spark, data_dir).bookings)


def bookings_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bookings with the listing's city, bedrooms and pet policy for reporting."""
    tables = CuratedTables(spark, data_dir)
    return revenue.bookings_with_attributes(tables.bookings, tables.attributes)


def weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new listings, views, bookings and revenue by calendar week."""
    tables = CuratedTables(spark, data_dir)
    return revenue.weekly_scorecard(tables.apartments, tables.bookings, tables.views)


def weekly_top_ten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten listings by revenue per calendar week, with their revenue share."""
    return revenue.weekly_top_listings(
        CuratedTables(spark, data_dir).bookings, places=10
    )


def city_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by weekly bookings, with the week-over-week change in rank."""
    tables = CuratedTables(spark, data_dir)
    return revenue.city_rank_movement(tables.bookings, tables.attributes)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up confirmed revenue by city, year and month, with subtotals and a grand total."""
    tables = CuratedTables(spark, data_dir)
    return revenue.revenue_rollup(tables.bookings, tables.attributes)


def nightly_occupancy_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied nights as a share of all listing nights, per city and calendar month."""
    tables = CuratedTables(spark, data_dir)
    return occupancy.nightly_occupancy_by_city(tables.bookings, tables.attributes)


def nightly_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per sold night (ADR) and available night (RevPAR) by city and stay month."""
    tables = CuratedTables(spark, data_dir)
    return occupancy.nightly_revenue_by_city(tables.bookings, tables.attributes)


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings: confirmed stays with the number of other stays they overlap."""
    return occupancy.overlapping_stays(CuratedTables(spark, data_dir).bookings)


def vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vacant periods between each listing's confirmed stays."""
    return occupancy.vacancy_gaps(CuratedTables(spark, data_dir).bookings)


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's asking price history with effective date ranges."""
    return pricing.listing_price_history(CuratedTables(spark, data_dir).edits)


def price_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking's price with the asking price as of the booking date."""
    tables = CuratedTables(spark, data_dir)
    return pricing.price_at_booking(tables.bookings, tables.edits)


def listing_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose asking price is an outlier within their city."""
    tables = CuratedTables(spark, data_dir)
    return pricing.listing_price_outliers(tables.apartments, tables.attributes)


def price_change_response(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare listing views and bookings in the four weeks before and after each price change."""
    tables = CuratedTables(spark, data_dir)
    return demand.price_change_response(
        tables.edits, tables.views, tables.bookings, first_day, last_day
    )


def time_to_first_booking(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Measure weeks from listing creation to first confirmed booking, by creation year."""
    tables = CuratedTables(spark, data_dir)
    return demand.time_to_first_booking(
        tables.apartments, tables.bookings, first_day, last_day
    )


def view_to_booking_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's conversion funnel from viewers to bookers to confirmed bookers."""
    tables = CuratedTables(spark, data_dir)
    return viewing.view_to_booking_conversion(tables.views, tables.bookings)


def views_before_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the user's view activity over a 30-day lookback window."""
    tables = CuratedTables(spark, data_dir)
    return viewing.views_before_booking(tables.bookings, tables.views)


def search_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views and flag the sessions that led to a booking."""
    tables = CuratedTables(spark, data_dir)
    return viewing.search_spells(tables.views, tables.bookings)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who viewed or booked per day and over rolling 7-day and 30-day windows."""
    tables = CuratedTables(spark, data_dir)
    return viewing.rolling_active_users(tables.views, tables.bookings)


def idle_listings(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2022, 10, 1),
    last_day: date = date(2022, 12, 31),
) -> DataFrame:
    """Return active listings with no confirmed booking in a period, and their view counts."""
    tables = CuratedTables(spark, data_dir)
    return viewing.idle_listings(
        tables.apartments, tables.bookings, tables.views, first_day, last_day
    )


def also_viewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed listings for each listing, ranked by shared viewers."""
    return interest.also_viewed_listings(CuratedTables(spark, data_dir).views)


def listing_interest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings for search ranking by propagating interest through shared viewers."""
    return interest.listing_interest_rank(CuratedTables(spark, data_dir).views)


def approx_booking_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking price quartiles per city."""
    tables = CuratedTables(spark, data_dir)
    return estimates.booking_price_quartiles(tables.bookings, tables.attributes)


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per city and month, per city, per month and overall."""
    tables = CuratedTables(spark, data_dir)
    return estimates.unique_viewers(tables.views, tables.attributes)


def heavy_viewers_and_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings and users with at least 0.1% of all source views, including duplicates."""
    return estimates.heavy_hitters(read_delivered(spark, data_dir, USER_VIEWING))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest listings within 1 km with the same bedroom count, and their prices."""
    tables = CuratedTables(spark, data_dir)
    return places.nearby_comparables(tables.attributes, tables.apartments)


def listing_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings by spatial density into neighbourhood-level markets."""
    return places.listing_neighbourhoods(CuratedTables(spark, data_dir).attributes)


def relisted_apartment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings of the same apartment that were relisted under new IDs."""
    return places.relisted_apartment_groups(CuratedTables(spark, data_dir).attributes)
