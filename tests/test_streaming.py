"""Tests for streaming job restarts, crash recovery and late-arriving data."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from staymetrics.schemas import BOOKING_UPDATES, BOOKINGS, USER_VIEWING
from staymetrics.sources import versioned
from staymetrics.streaming import jobs, runtime
from staymetrics.streaming.runtime import read_file_stream
from tests.compare import bag
from tests.made_up import booking, change, make_delivered_df, view


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends input rows and runs a fresh job to simulate a restart."""

    def append_and_run(build_job, inputs):
        for table, rows in inputs.items():
            input_dir = f"{tmp_path}/inbox/{table.name}"
            make_delivered_df(spark, table, rows).write.mode("append").parquet(
                input_dir
            )
        streams = (
            read_file_stream(spark, f"{tmp_path}/inbox/{t.name}", t) for t in inputs
        )
        job = build_job(*streams, f"{tmp_path}/job")
        job.catch_up(state_partitions=2)
        return bag(job.read())

    return append_and_run


def test_crash_between_write_and_checkpoint_does_not_double_count(arrive, monkeypatch):
    def store_and_crash(*args):
        runtime.store_batch(*args)
        raise OSError("lost the machine")

    arrive(jobs.daily_listing_views, {USER_VIEWING: [view(1), view(None)]})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "store_batch", store_and_crash)
        arrive(jobs.daily_listing_views, {USER_VIEWING: [view(1), view(2)]})
    counts = arrive(
        jobs.daily_listing_views, {USER_VIEWING: [view(2), view(3), view(None)]}
    )
    assert counts == {(1, date(2021, 3, 1), 7, 2, 3): 1}


def test_deduplicates_rows_across_restarts(arrive):
    arrive(jobs.curated_bookings, {BOOKINGS: [booking(1)]})
    redelivered = [
        booking(1, booking_status=" confirmed "),
        booking(1, total_price="100.0"),
    ]
    assert list(arrive(jobs.curated_bookings, {BOOKINGS: redelivered}).values()) == [2]


def test_late_arriving_booking_reclassifies_next_booking_as_repeat(arrive):
    initial_bookings = [booking(1), booking(2, booking_date="2021-04-30")]
    assert arrive(jobs.repeat_customers, {BOOKINGS: initial_bookings}) == {}
    customers = arrive(
        jobs.repeat_customers, {BOOKINGS: [booking(3, booking_date="2021-03-31")]}
    )
    assert customers == {(1, 3, 2, date(2021, 3, 31), date(2021, 4, 30)): 1}


def test_only_newer_change_overrides_tombstone_across_compactions(arrive, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    delete = change(2, 5, "delete", booking())
    stale_update = change(3, 4, "update", booking())
    arrive(jobs.booking_state, {BOOKING_UPDATES: [delete]})
    state = arrive(jobs.booking_state, {BOOKING_UPDATES: [stale_update, delete]})
    assert state == {(1, 2, True, None, None, 2): 1}
    state = arrive(
        jobs.booking_state, {BOOKING_UPDATES: [change(1, 6, "update", booking())]}
    )
    assert state == {(1, 1, False, "confirmed", Decimal(100), 3): 1}


def test_blank_change_type_does_not_delete_booking(arrive):
    changes = [change(1, 0, "", booking(1)), change(2, 0, "  ", booking(2))]
    assert arrive(jobs.booking_state, {BOOKING_UPDATES: changes}) == {
        (booking_id, booking_id, False, "confirmed", Decimal(100), 1): 1
        for booking_id in (1, 2)
    }


def test_join_handles_either_arrival_order_and_rejects_bucket_change_on_restart(arrive):
    early_views = [
        view(day="2021-02-22"),
        view(day="2021-02-21"),
        view(day="2021-03-02"),
    ]
    assert arrive(jobs.viewed_bookings, {BOOKINGS: [], USER_VIEWING: early_views}) == {}
    arrive(
        jobs.viewed_bookings,
        {BOOKINGS: [booking(n) for n in range(20)], USER_VIEWING: []},
    )
    late_rows = {
        BOOKINGS: [booking(total_price="7")],
        USER_VIEWING: [view(), view(), *early_views],
    }
    matches = arrive(jobs.viewed_bookings, late_rows)
    assert sorted((match[0], match[-1]) for match in matches.elements()) == [
        (booking_id, days_before) for booking_id in range(20) for days_before in (0, 7)
    ]
    with pytest.raises(ValueError, match="cannot be changed"):
        arrive(partial(jobs.viewed_bookings, lanes=64), late_rows)


def test_join_state_size_per_unmatched_view_is_bounded(arrive, tmp_path):
    views = [view(user_id, user_id % 100) for user_id in range(20_000)]
    matches = arrive(jobs.viewed_bookings, {BOOKINGS: [booking()], USER_VIEWING: views})
    assert matches == {(1, 1, 1, date(2021, 3, 1), date(2021, 3, 1), 0): 1}
    job_bytes = sum(
        path.stat().st_size for path in (tmp_path / "job").rglob("*") if path.is_file()
    )
    assert job_bytes < 20 * len(views)


def test_join_matches_views_in_seven_day_lookback_window(arrive):
    days = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(140)]
    bookings = [
        booking(offset, booking_date=str(days[offset])) for offset in range(7, 140)
    ]
    views = [view(day=str(day)) for day in days]
    arrive(jobs.viewed_bookings, {BOOKINGS: bookings[::3], USER_VIEWING: views[::2]})
    assert arrive(jobs.viewed_bookings, {BOOKINGS: bookings, USER_VIEWING: views}) == {
        (offset, 1, 1, days[offset], days[offset - days_before], days_before): 1
        for offset in range(7, 140)
        for days_before in range(8)
    }


def test_crash_between_state_write_and_join_does_not_lose_matches(arrive, monkeypatch):
    def store_and_crash(*args):
        runtime.store_batch(*args)
        raise OSError("lost the machine")

    inputs = {BOOKINGS: [booking()], USER_VIEWING: [view(day="2021-02-28")]}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "store_batch", store_and_crash)
        arrive(jobs.viewed_bookings, inputs)
    matches = arrive(jobs.viewed_bookings, inputs)
    assert matches == {(1, 1, 1, date(2021, 3, 1), date(2021, 2, 28), 1): 1}


def test_starting_stream_preserves_session_config(spark, arrive):
    original_conf = spark.conf.getAll
    arrive(jobs.curated_bookings, {BOOKINGS: []})
    assert spark.conf.getAll == original_conf
