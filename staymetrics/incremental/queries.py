"""Incremental jobs that read a folder of source tables and write to fresh scratch storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.incremental.bookings import BookingTable, status_transitions
from staymetrics.incremental.deliveries import DeliveryTable, get_delivery_dates
from staymetrics.incremental.listings import ListingTable
from staymetrics.incremental.revenue import RevenueTable
from staymetrics.incremental.snapshots import build_on_the_books_snapshots
from staymetrics.schemas import BOOKING_UPDATES, ORIGIN_BOOKINGS
from staymetrics.sources.scratch import create_scratch_folder
from staymetrics.sources.tables import CuratedTables, read_delivered


def append_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier deliveries, append and retry the latest, and summarize each delivery."""
    changes = read_delivered(spark, data_dir, BOOKING_UPDATES)
    is_latest = F.col("batch_date").isin(get_delivery_dates(changes)[-1:])
    table = DeliveryTable(spark, create_scratch_folder(spark, "deliveries"))
    table.append(changes.filter(~is_latest))
    table.append(changes.filter(is_latest))
    table.append(changes.filter(is_latest))
    return table.summary()


def upsert_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edits into the stored listings and return the current row of each listing."""
    tables = CuratedTables(spark, data_dir)
    listings = ListingTable(spark, create_scratch_folder(spark, "listings"))
    listings.merge(tables.apartments)
    listings.merge(tables.edits)
    return listings.read()


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the booking merge, returning booking counts and values per status transition."""
    changes = read_delivered(spark, data_dir, BOOKING_UPDATES)
    return status_transitions(CuratedTables(spark, data_dir).bookings, changes)


def merge_booking_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the curated bookings."""
    bookings = _build_booking_table(spark, data_dir)
    bookings.merge(read_delivered(spark, data_dir, BOOKING_UPDATES))
    return bookings.read()


def refresh_top_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh weekly listing revenue from booking changes and return new and previous totals."""
    bookings = _build_booking_table(spark, data_dir)
    revenue = RevenueTable(spark, create_scratch_folder(spark, "revenue"))
    previous_version = revenue.refresh(bookings)
    bookings.merge(read_delivered(spark, data_dir, BOOKING_UPDATES))
    revenue.refresh(bookings)
    return revenue.compared_with(previous_version)


def backfill_origin_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and backfill manually exported bookings, and return the inserted rows."""
    exported_bookings = read_delivered(spark, data_dir, ORIGIN_BOOKINGS)
    return _build_booking_table(spark, data_dir).backfill(exported_bookings)


def bookings_on_the_books(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 12, 31),
    end_date: date = date(2023, 1, 28),
) -> DataFrame:
    """Return daily snapshots of confirmed future stays, aggregated by check-in month."""
    changes = read_delivered(spark, data_dir, BOOKING_UPDATES)
    return build_on_the_books_snapshots(
        CuratedTables(spark, data_dir).bookings, changes, start_date, end_date
    )


def _build_booking_table(spark: SparkSession, data_dir: str) -> BookingTable:
    bookings = BookingTable(spark, create_scratch_folder(spark, "bookings"))
    bookings.load(CuratedTables(spark, data_dir).bookings)
    return bookings
