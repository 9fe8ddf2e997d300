"""Tests that incremental tables converge regardless of feed order, batching or replays."""

from datetime import date

import pytest

from staymetrics import catalog
from staymetrics.analytics import metrics
from staymetrics.incremental.bookings import BookingTable, status_transitions
from staymetrics.incremental.deliveries import DeliveryTable
from staymetrics.incremental.revenue import RevenueTable
from staymetrics.schemas import BOOKING_UPDATES, BOOKINGS, ORIGIN_BOOKINGS
from staymetrics.sources import versioned
from tests.compare import bag
from tests.made_up import booking, change, curated, make_delivered_df


@pytest.fixture
def bookings(spark, tmp_path):
    table = BookingTable(spark, f"{tmp_path}/bookings")
    rows = [booking(1), booking(1, total_price="5"), booking(2, apartment_id=2)]
    table.load(curated(spark, BOOKINGS, rows))
    return table


def make_updates_df(spark, *changes):
    return make_delivered_df(spark, BOOKING_UPDATES, changes)


def test_delivery_append_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    first = change(1, 0, "insert", booking(), week=1)
    second = change(2, 0, "delete", {}, week=2)
    table = DeliveryTable(spark, str(tmp_path))
    table.append(make_updates_df(spark, first, first))
    existing_files = set(table.stored.read().inputFiles())
    assert table.append(make_updates_df(spark, first, first, second)) == [
        date(2023, 1, 15)
    ]
    assert table.append(make_updates_df(spark, second)) == []
    assert bag(table.stored.read().select("update_id")) == {(1,): 2, (2,): 1}
    assert existing_files < set(table.stored.read().inputFiles())


def test_replays_and_stale_updates_do_not_restore_deleted_booking(spark, bookings):
    delete = change(1, 5, "delete", {"booking_id": 1})
    bookings.merge(make_updates_df(spark, delete))
    version = bookings.stored.version()
    bookings.merge(make_updates_df(spark, delete, change(2, 4, "update", booking(1))))
    bookings.load(curated(spark, BOOKINGS, [booking(1)]))
    assert bookings.stored.version() == version
    assert bag(bookings.read().select("booking_id")) == {(2,): 1}


def test_merge_stores_only_latest_changes_and_compaction_preserves_tombstones(
    spark, bookings, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    revenue = RevenueTable(spark, f"{tmp_path}/revenue")
    revenue.refresh(bookings)
    bookings.merge(make_updates_df(spark, change(1, 5, "delete", {"booking_id": 1})))
    assert bookings.stored.added_since(1).count() == 1
    assert bookings.stored.latest().added is None
    stale_update = change(2, 4, "update", booking(1))
    new_update = change(3, 4, "update", booking(2))
    bookings.merge(make_updates_df(spark, stale_update, new_update))
    revenue.refresh(bookings)
    assert bag(bookings.read().select("booking_id", "update_id")) == {(2, 3): 1}
    assert bag(revenue.read()) == {(1, 9, 100): 1}


def test_refresh_is_idempotent_and_stores_only_changed_groups(
    spark, bookings, tmp_path
):
    revenue = RevenueTable(spark, f"{tmp_path}/revenue")
    revenue.refresh(bookings)
    bookings.merge(
        make_updates_df(spark, change(1, 0, "update", booking(1, apartment_id=3)))
    )
    bookings.backfill(
        make_delivered_df(spark, ORIGIN_BOOKINGS, [booking(8, apartment_id=4)])
    )
    assert revenue.refresh(bookings) == revenue.refresh(bookings) == 2
    deltas_df = revenue.stored.added_since(1)
    assert dict(deltas_df.select("apartment_id", "bookings").collect()) == {
        1: -2,
        3: 1,
        4: 1,
    }
    assert bag(revenue.read()) == bag(metrics.top_listings(bookings.read()))


def test_backfill_inserts_only_previously_unseen_ids(spark, bookings):
    bookings.merge(make_updates_df(spark, change(1, 0, "delete", {"booking_id": 2})))
    rows = [
        booking(1),
        booking(2),
        booking(3),
        booking(3, booking_date="1/3/2021 9:30"),
    ]
    export_df = make_delivered_df(
        spark, ORIGIN_BOOKINGS, [*rows, booking(4, checkin_date="31/2/2021")]
    )
    assert bag(bookings.backfill(export_df).select("booking_id")) == {(3,): 1}
    assert bookings.backfill(export_df).count() == 0
    assert bag(bookings.read().select("booking_id")) == {(1,): 2, (3,): 1}


def test_blank_change_type_is_not_treated_as_delete(spark, bookings, tmp_path):
    updates_df = make_updates_df(
        spark, change(1, 0, "", booking(1)), change(2, 0, "  ", booking(2))
    )
    assert bag(status_transitions(bookings.read(), updates_df)) == {
        ("confirmed", "confirmed", 2, 205, 200): 1
    }
    revenue = RevenueTable(spark, f"{tmp_path}/revenue")
    revenue.refresh(bookings)
    bookings.merge(updates_df)
    revenue.refresh(bookings)
    assert bag(bookings.read().select("booking_id", "update_id")) == {
        (1, 1): 1,
        (2, 2): 1,
    }
    assert bag(revenue.read()) == {(1, 9, 200): 1}


def test_revenue_refresh_succeeds_after_last_processed_version_expires(
    spark, bookings, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    revenue = RevenueTable(spark, f"{tmp_path}/revenue")
    revenue.refresh(bookings)
    bookings.merge(make_updates_df(spark, change(1, 0, "delete", {"booking_id": 1})))
    bookings.merge(
        make_updates_df(spark, change(2, 0, "insert", booking(3, apartment_id=3)))
    )
    revenue.refresh(bookings)
    assert bag(revenue.read()) == {(2, 9, 100): 1, (3, 9, 100): 1}
