"""Tests for reports and data quality checks, using inputs small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

from staymetrics.analytics import demand, occupancy
from staymetrics.incremental.bookings import status_transitions
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.quality import monitoring, queries
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENT_UPDATES,
    APARTMENTS,
    BOOKING_UPDATES,
    BOOKINGS,
    ORIGIN_BOOKINGS,
    USER_VIEWING,
)
from tests.compare import bag
from tests.made_up import (
    attributes,
    booking,
    change,
    curated,
    make_delivered_df,
    listing,
    view,
    write_tables,
)


def test_monthly_revenue_sums_to_booking_price(spark):
    stay_dates = {"checkin_date": "2021-01-31", "checkout_date": "2021-02-03"}
    bookings = [
        booking(1, **stay_dates),
        booking(2, **stay_dates, total_price="99999999.99"),
    ]
    revenue_df = occupancy.nightly_revenue_by_city(
        curated(spark, BOOKINGS, bookings),
        curated(spark, APARTMENT_ATTRIBUTES, [attributes()]),
    )
    assert set(bag(revenue_df.select("month_start", "sold_nights", "revenue"))) == {
        (date(2021, 1, 1), 1, Decimal("33.33")),
        (date(2021, 2, 1), 2, Decimal("66.67")),
    }


def test_time_to_first_booking_censors_recent_listings(spark):
    created = {
        1: "2021-03-01",
        2: "2021-03-01",
        3: "2021-03-01",
        4: "2021-03-30",
        5: "2019-01-01",
    }
    listings = [
        listing(listing_id, listing_created_on=day)
        for listing_id, day in created.items()
    ]
    booked = [
        (1, "2021-03-07"),
        (1, "2021-03-20"),
        (2, "2021-03-08"),
        (3, "1970-01-01"),
    ]
    bookings = [
        booking(apartment_id=listing_id, booking_date=day) for listing_id, day in booked
    ]
    survival_df = demand.time_to_first_booking(
        curated(spark, APARTMENTS, listings),
        curated(spark, BOOKINGS, bookings),
        date(2021, 1, 1),
        date(2021, 3, 31),
    )
    assert sorted(
        survival_df.select("week", "waiting", "unbooked_share").collect()
    ) == [
        (1, 4, 0.75),
        (2, 2, 0.375),
        (5, 1, 0.375),
    ]


def test_price_change_response_covers_four_weeks_before_and_after(spark):
    prices = [("2021-01-01", "80"), ("2021-02-01", "80.0"), ("2021-03-01", "70")]
    updates = [
        listing(last_modified_timestamp=day, price=price, update_id=update_id)
        for update_id, (day, price) in enumerate(prices)
    ]
    view_dates = ["2021-01-31", "2021-02-01", "2021-03-01", "2021-03-28", "2021-03-29"]
    response_df = demand.price_change_response(
        curated(spark, APARTMENT_UPDATES, updates),
        curated(spark, USER_VIEWING, [view(day=day) for day in view_dates]),
        curated(spark, BOOKINGS, [booking(1), booking(2, booking_status="pending")]),
        date(2021, 1, 1),
        date(2021, 12, 31),
    )
    assert bag(response_df) == {(1, date(2021, 3, 1), 80, 70, 1, 2, 0, 1, 28, 28): 1}


def test_unobserved_days_are_not_counted_as_zero_demand(spark):
    update_dates = ["2020-01-01", "2020-06-01", "2021-03-01", "2021-03-30"]
    updates = [
        listing(last_modified_timestamp=day, price=str(update_id), update_id=update_id)
        for update_id, day in enumerate(update_dates, 1)
    ]
    response_df = demand.price_change_response(
        curated(spark, APARTMENT_UPDATES, updates),
        curated(spark, USER_VIEWING, [view(day="2021-03-31"), view(day="2021-04-01")]),
        curated(spark, BOOKINGS, []),
        date(2021, 3, 1),
        date(2021, 3, 31),
    )
    columns = ["days_before", "views_before", "days_after", "views_after"]
    metrics = response_df.orderBy("changed_on")[columns].collect()
    assert metrics == [(0, None, 0, None), (0, None, 28, 0), (28, 0, 2, 1)]


def test_double_booked_night_counts_as_sold_twice_and_occupied_once(spark):
    bookings = [
        booking(1),
        booking(2, checkin_date="2021-04-02", checkout_date="2021-04-05"),
    ]
    revenue_df = occupancy.nightly_revenue_by_city(
        curated(spark, BOOKINGS, bookings),
        curated(spark, APARTMENT_ATTRIBUTES, [attributes()]),
    )
    assert bag(revenue_df) == {
        ("Alder", date(2021, 4, 1), 1, 5, 4, 200, 40, 50, 200 / 30): 1
    }


def test_unparseable_export_value_does_not_mask_other_mismatches(spark, tmp_path):
    exported = booking(1, booking_date="soon", checkin_date=None, total_price="90")
    data_dir = write_tables(
        tmp_path, {BOOKINGS: [booking(1)], ORIGIN_BOOKINGS: [exported]}
    )
    differences_df = queries.exported_booking_differences(spark, data_dir)
    assert bag(differences_df) == {(1, "total_price", "90.00", "100.00"): 1}


def test_volume_check_flags_missing_and_doubled_days_but_not_weekly_peaks(spark):
    missing = date(2021, 3, 2)
    doubled = date(2021, 3, 10)
    end = date(2021, 3, 31)
    dates = [end - timedelta(days=offset) for offset in range(120)]
    counts = {day: 90 if day.isoweekday() == 7 else 30 for day in dates} | {
        missing: 0,
        doubled: 60,
    }
    counts[date(1970, 1, 1)] = 9
    dates_df = create_small_dataframe(
        spark, [(day,) for day in counts for _ in range(counts[day])], "day date"
    )
    anomalies_df = monitoring.unusual_daily_volumes(
        {BOOKINGS: dates_df}, min(dates), end
    )
    assert set(bag(anomalies_df)) == {
        ("bookings", date(1970, 1, 1), 9, 0, "high"),
        ("bookings", missing, 0, 30, "low"),
        ("bookings", doubled, 60, 30, "high"),
    }


def test_reports_mismatch_only_if_no_stored_row_with_same_key_matches(spark):
    schema = "key bigint, status string"
    stored_df = create_small_dataframe(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "a")], schema
    )
    copy_df = create_small_dataframe(
        spark, [(1, "b"), (1, "c"), (1, "c"), (2, "a"), (4, "a")], schema
    )
    assert bag(monitoring.find_mismatched_values(copy_df, stored_df, "key")) == {
        (1, "status", "c", "a"): 1,
        (2, "status", "a", None): 1,
    }


def test_status_transitions_use_latest_change_per_booking(spark):
    changes = [
        change(1, 2, "update", booking(1, booking_status="canceled", total_price="10")),
        change(2, 1, "delete", {"booking_id": 1}),
        change(3, 1, "delete", {"booking_id": 2}),
        change(4, 1, "insert", booking(9)),
    ]
    stored_df = curated(spark, BOOKINGS, [booking(1), booking(2), booking(3)])
    assert set(
        bag(
            status_transitions(
                stored_df, make_delivered_df(spark, BOOKING_UPDATES, changes)
            )
        )
    ) == {
        ("confirmed", "canceled", 1, 100, 10),
        ("confirmed", None, 1, 100, 0),
        (None, "confirmed", 1, 0, 100),
    }
