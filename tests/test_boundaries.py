"""Boundary tests for the reports, with expected values computed by hand rather than with SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from staymetrics.analytics import queries
from staymetrics.schemas import APARTMENT_UPDATES, BOOKINGS, USER_VIEWING
from tests.made_up import booking, listing, view, write_tables


def day(offset):
    return date(2021, 3, 1) + timedelta(days=offset)


def booked(booking_id, day_offset, **overrides):
    return booking(
        booking_id,
        booking_date="NaT" if day_offset is None else str(day(day_offset)),
        **overrides
    )


def booking_with_dates(booking_id, checkin_offset, checkout_offset, **overrides):
    dates = {
        "checkin_date": str(day(checkin_offset)),
        "checkout_date": str(day(checkout_offset)),
    }
    return booking(booking_id, **dates, **overrides)


def viewed(user_id, apartment_id, day_offset):
    return view(user_id, apartment_id, str(day(day_offset)))


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, rows_by_table, *columns):
        result_df = (
            query(spark, write_tables(tmp_path, rows_by_table))
            .select(*columns)
            .orderBy(*columns)
        )
        return [tuple(row) for row in result_df.collect()]

    return run_query


def test_search_spells_use_seven_day_inactivity_gap_and_conversion_window(answer):
    views = [
        viewed(1, 1, 0),
        viewed(1, 1, 7),
        viewed(1, 2, 7),
        viewed(1, 1, 15),
        viewed(2, 1, 0),
    ]
    bookings = [
        booked(1, 14),
        booked(2, 23),
        booked(3, -1, user_id=2),
        booked(4, 8, user_id=2),
    ]
    columns = (
        "user_id",
        "spell_start",
        "spell_end",
        "view_count",
        "listings_viewed",
        "booked",
    )
    assert answer(
        queries.search_spells, {USER_VIEWING: views, BOOKINGS: bookings}, *columns
    ) == [
        (1, day(0), day(7), 3, 2, True),
        (1, day(15), day(15), 1, 1, False),
        (2, day(0), day(0), 1, 1, False),
    ]


def test_views_before_booking_uses_inclusive_thirty_day_lookback(answer):
    views = [
        *(viewed(1, 1, offset) for offset in (-31, -30, 0, 1)),
        viewed(1, 2, -5),
        viewed(2, 1, -5),
    ]
    rows_by_table = {
        USER_VIEWING: views,
        BOOKINGS: [booked(1, 0), booked(2, 99), booked(3, None)],
    }
    columns = (
        "booking_id",
        "all_views",
        "listing_views",
        "first_view_date",
        "last_view_date",
    )
    assert answer(queries.views_before_booking, rows_by_table, *columns) == [
        (1, 3, 2, day(-30), day(0)),
        (2, 0, 0, None, None),
    ]


def test_stays_overlap_when_nested_or_equal_but_not_adjacent(answer):
    stays = [
        booking_with_dates(1, 0, 10),
        booking_with_dates(1, 0, 10, total_price="5"),
        booking_with_dates(2, 2, 3),
        booking_with_dates(3, 2, 3),
    ]
    stays += [
        booking_with_dates(4, 10, 12),
        booking_with_dates(5, 5, 5),
        booking_with_dates(6, 0, 9, booking_status="Confirmed"),
    ]
    actual = answer(
        queries.overlapping_stays, {BOOKINGS: stays}, "booking_id", "overlap_count"
    )
    assert actual == [(1, 2), (2, 2), (3, 2)]


def test_vacancy_gaps_require_a_vacant_night_and_ignore_stays_over_a_year(answer):
    stays = [
        booking_with_dates(1, 0, 10),
        booking_with_dates(2, 2, 3),
        booking_with_dates(3, 10, 12),
        booking_with_dates(4, 13, 378),
        booking_with_dates(5, 380, 381),
    ]
    rows_by_table = {BOOKINGS: [*stays, booking_with_dates(6, 14, 380)]}
    assert answer(
        queries.vacancy_gaps, rows_by_table, "gap_start", "gap_end", "vacant_nights"
    ) == [
        (day(12), day(13), 1),
        (day(378), day(380), 2),
    ]


def test_price_at_booking_uses_latest_update_on_or_before_booking_date(answer):
    updates = [
        listing(
            update_id=update_id, last_modified_timestamp=str(day(offset)), price=price
        )
        for update_id, offset, price in [
            (2, 0, "30"),
            (1, 0, "20"),
            (0, 5, "40"),
            (9, 3, "free"),
        ]
    ]
    bookings = [
        booked(booking_id, offset)
        for booking_id, offset in enumerate([-1, 0, 4, 5, None])
    ]
    rows_by_table = {APARTMENT_UPDATES: updates, BOOKINGS: bookings}
    columns = ("booking_id", "price_date", "price_difference")
    assert answer(queries.price_at_booking, rows_by_table, *columns) == [
        (0, None, None),
        (1, day(0), Decimal(40)),
        (2, day(0), Decimal(40)),
        (3, day(5), Decimal(20)),
        (4, None, None),
    ]


def test_user_value_scores_count_only_users_with_strictly_lower_values(answer):
    prices = ["10", "20", "20", "20", "30", "40"]
    bookings = [
        booked(n, -n, user_id=n, total_price=price) for n, price in enumerate(prices)
    ]
    columns = ("user_id", "recency_score", "frequency_score", "spending_score")
    assert answer(queries.user_value_scores, {BOOKINGS: bookings}, *columns) == [
        (0, 5, 1, 1),
        (1, 4, 1, 1),
        (2, 3, 1, 1),
        (3, 2, 1, 1),
        (4, 1, 1, 4),
        (5, 1, 1, 5),
    ]


def test_next_booking_orders_by_date_then_id_with_null_dates_first(answer):
    rows_by_table = {
        BOOKINGS: [booked(4, None), booked(3, 0), booked(2, 0), booked(1, 31)]
    }
    columns = ("booking_id", "next_booking_date", "days_between_bookings")
    assert answer(queries.next_booking, rows_by_table, *columns) == [
        (1, None, None),
        (2, day(0), 0),
        (3, day(31), 31),
        (4, day(0), None),
    ]
