"""Tests for the scans and shuffles in physical query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from staymetrics import catalog
from staymetrics.analytics import queries
from staymetrics.incremental.bookings import BookingTable
from staymetrics.schemas import BOOKING_UPDATES, BOOKINGS, CURATED
from staymetrics.sources.warehouse import FolderWarehouse
from tests.made_up import booking, change, curated, make_delivered_df
from tests.plans import get_physical_plan


@pytest.fixture
def warehouse_folder(spark, settings, tmp_path):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    bookings_df = curated(spark, BOOKINGS, [booking()])
    FolderWarehouse(spark, str(tmp_path)).write(bookings_df, CURATED, BOOKINGS.name)
    return str(tmp_path)


def test_metric_scan_prunes_unused_columns(spark, warehouse_folder):
    plan = get_physical_plan(queries.occupancy_rate(spark, warehouse_folder))
    assert "ReadSchema: struct<booking_id:bigint,checkin_date:date>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_status_filter_is_pushed_down_to_scan(spark, warehouse_folder):
    plan = get_physical_plan(queries.top_listings(spark, warehouse_folder))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(booking_status,confirmed\)", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("raw_bookings", 0), ("normalize_booking_dates", 0), ("curated_user_viewing", 1)],
)
def test_only_deduplication_requires_shuffle(spark, folder_of, name, shuffles):
    plan = get_physical_plan(catalog.queries()[name](spark, folder_of("awkward")))
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("overlapping_stays", 1),
        ("price_at_booking", 2),
        ("views_before_booking", 2),
        ("search_spells", 2),
        ("describe_text", 4),
    ],
)
def test_reused_table_is_scanned_once(spark, folder_of, name, tables):
    result_df = catalog.queries()[name](spark, folder_of("awkward"))
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == tables


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("validate_bookings", r"FileScan.*/bookings\.parquet"),
        ("read_booking_files", "Generate"),
    ],
)
def test_valid_and_invalid_rows_are_split_in_single_pass(
    spark, folder_of, settings, monkeypatch, name, step
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_writer_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    plans.append(
        get_physical_plan(catalog.queries()[name](spark, folder_of("awkward")))
    )
    assert len(re.findall(step, "\n".join(plans))) == 1


def test_filtering_to_changed_bookings_eliminates_join_with_initial_load(
    spark, tmp_path
):
    table = BookingTable(spark, str(tmp_path))
    table.load(curated(spark, BOOKINGS, [booking()]))
    table.merge(
        make_delivered_df(spark, BOOKING_UPDATES, [change(1, 0, "update", booking())])
    )
    assert "Join" in get_physical_plan(table.read())
    assert "Join" not in get_physical_plan(table.read().filter("update_id IS NOT NULL"))
