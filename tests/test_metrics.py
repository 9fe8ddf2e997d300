"""Edge case tests for the seven metrics, with hand-computed expected values."""

from decimal import Decimal

import pytest

from staymetrics.analytics import metrics, queries
from staymetrics.schemas import APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS
from tests.compare import bag
from tests.made_up import attributes, booking, curated, listing


def test_average_price_rounds_half_up_and_groups_by_week_across_years(spark):
    rows = [
        listing(1, price="1.00", listing_created_on="2018-12-31"),
        listing(2, price="1.01", listing_created_on="2020-01-01", is_active="Y"),
        listing(3, price="500", listing_created_on="2020-01-01", is_active="2"),
        listing(4, price="-1.00", listing_created_on="2021-01-01"),
        listing(5, price="-1.01", listing_created_on="2021-01-01"),
        listing(6, price="free", listing_created_on="NaT"),
    ]
    averages_df = metrics.average_listing_price(curated(spark, APARTMENTS, rows))
    assert dict(averages_df.collect()) == {
        1: Decimal("1.01"),
        53: Decimal("-1.01"),
        None: None,
    }


def test_occupancy_counts_check_ins_of_every_status(spark):
    rows = [booking(n, booking_status="canceled") for n in range(45)]
    rates_df = metrics.occupancy_rate(
        curated(spark, BOOKINGS, [*rows, booking(checkin_date="NaT")])
    )
    assert dict(rates_df.collect()) == {4: 150.0, None: 1 / 30 * 100}


def test_popular_cities_counts_bookings_per_attribute_row_and_drops_unmatched(spark):
    bookings_df = curated(
        spark, BOOKINGS, [booking(1), booking(2), booking(3, apartment_id=9)]
    )
    rows = [attributes(1), attributes(1, fee="20"), attributes(1, cityname="alder")]
    counts_df = metrics.popular_cities(
        bookings_df, curated(spark, APARTMENT_ATTRIBUTES, rows)
    )
    assert bag(counts_df) == {("Alder", 9, 4): 1, ("alder", 9, 2): 1}


def test_top_listings_keeps_row_with_null_revenue_on_decimal_overflow(spark):
    rows = [
        booking(1, total_price="99999999.99"),
        booking(2, total_price="0.01"),
        booking(3, apartment_id=2),
        booking(4, apartment_id=2, booking_status="Confirmed"),
    ]
    revenue_df = metrics.top_listings(curated(spark, BOOKINGS, rows))
    assert bag(revenue_df) == {(1, 9, None): 1, (2, 9, Decimal(100)): 1}


def test_booking_duration_uses_absolute_value_and_ignores_unparseable_dates(spark):
    rows = [
        booking(1),
        booking(2, checkout_date="2021-03-27"),
        booking(3, checkout_date="NaT"),
    ]
    durations_df = metrics.avg_booking_duration(curated(spark, BOOKINGS, rows))
    assert dict(durations_df.collect()) == {9: Decimal("3.50")}


def test_repeat_within_30_days_is_attributed_to_week_of_earlier_booking(spark):
    rebooking_dates = {1: "2021-03-01", 2: "2021-03-31", 3: "2021-04-01", 4: "NaT"}
    rows = [booking(1, user_id=user) for user in rebooking_dates]
    rows += [
        booking(2, user_id=user, booking_date=day)
        for user, day in rebooking_dates.items()
    ]
    assert dict(metrics.repeat_customers(curated(spark, BOOKINGS, rows)).collect()) == {
        9: 2
    }


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.occupancy_rate, "month", False),
        (queries.popular_cities, "booking_count", True),
        (queries.top_listings, "total_revenue", True),
        (queries.bookings_per_user, "user_id", False),
        (queries.avg_booking_duration, "week", False),
        (queries.repeat_customers, "week", False),
    ],
)
def test_metric_queries_are_ordered_with_nulls_lowest(
    spark, folder_of, query, column, descending
):
    values = [row[column] for row in query(spark, folder_of("awkward")).collect()]
    assert values == sorted(
        values, key=lambda v: (v is not None, v or 0), reverse=descending
    )
