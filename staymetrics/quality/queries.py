"""Profiling, repair and validation queries over a directory of delivered tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staymetrics.operators.cleaning import to_raw
from staymetrics.quality import monitoring, profiling, repair, statistics, validation
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENTS,
    BOOKINGS,
    FIRST_DAY,
    LAST_DAY,
    ORIGIN_APARTMENTS,
    ORIGIN_BOOKINGS,
    ORIGIN_TABLES,
    ORIGIN_VIEWING,
    SOURCE_TABLES,
    USER_VIEWING,
)
from staymetrics.sources.scratch import create_scratch_folder
from staymetrics.sources.tables import (
    read_curated,
    read_delivered,
    read_delivered_tables,
)


def profile_origin_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kind, missing count and summary statistics of each manual export column."""
    return statistics.profile_tables(
        read_delivered_tables(spark, data_dir, ORIGIN_TABLES)
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's non-null count and inferred type."""
    return profiling.infer_column_types(
        read_delivered_tables(spark, data_dir, SOURCE_TABLES)
    )


def columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source columns with missing values and how many rows are missing only that column."""
    return profiling.columns_with_missing(
        read_delivered_tables(spark, data_dir, SOURCE_TABLES)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every measure in the curated tables."""
    measures = {
        table: read_curated(spark, data_dir, table).select(
            *table.columns_of("int", "decimal")
        )
        for table in (APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS)
    }
    return statistics.describe_numeric(measures)


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of every source string column."""
    return statistics.describe_text(
        read_delivered_tables(spark, data_dir, SOURCE_TABLES)
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every source column without shuffling the values."""
    return profiling.estimate_distinct_values(
        read_delivered_tables(spark, data_dir, SOURCE_TABLES)
    )


def head_and_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five delivered bookings in a deterministic order."""
    return profiling.head_and_tail(read_delivered(spark, data_dir, BOOKINGS))


def preview_delivered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each manual export's first and last five rows, with inferred column types."""
    return profiling.preview_tables(
        read_delivered_tables(spark, data_dir, ORIGIN_TABLES)
    )


def normalize_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the exported listings' day-first dates to ``yyyy-MM-dd``."""
    return repair.repair(
        read_delivered(spark, data_dir, ORIGIN_APARTMENTS), ORIGIN_APARTMENTS
    )


def normalize_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the exported bookings' mixed-format dates to ``yyyy-MM-dd``."""
    return repair.repair(
        read_delivered(spark, data_dir, ORIGIN_BOOKINGS), ORIGIN_BOOKINGS
    )


def normalize_viewing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the exported views' mixed-format timestamps to ``yyyy-MM-dd`` dates."""
    return repair.repair(
        read_delivered(spark, data_dir, ORIGIN_VIEWING), ORIGIN_VIEWING
    )


def unparsed_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parsed and unparseable values in each exported date column."""
    return repair.unparsed_date_counts(
        read_delivered_tables(spark, data_dir, ORIGIN_TABLES)
    )


def rows_with_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported listings that still contain a null after date normalization."""
    return repair.rows_with_any_null(normalize_listing_dates(spark, data_dir))


def repair_and_export_origin_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the manual exports, write them as CSV and compare each column before and after."""
    exports = read_delivered_tables(spark, data_dir, ORIGIN_TABLES)
    return repair.repair_and_export(
        spark, exports, create_scratch_folder(spark, "repaired")
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source values that the typed layers would silently cast to null."""
    return validation.cast_failure_report(
        read_delivered_tables(spark, data_dir, SOURCE_TABLES)
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting rows."""
    keyed_tables = (table for table in SOURCE_TABLES if table.key)
    return validation.repeated_key_report(
        read_delivered_tables(spark, data_dir, keyed_tables)
    )


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bookings into valid and quarantine tables, and return the quarantined rows."""
    output_dir = create_scratch_folder(spark, "validation")
    bookings_df, apartments_df = read_delivered_tables(
        spark, data_dir, (BOOKINGS, APARTMENTS)
    ).values()
    _, quarantine_df = validation.validate_bookings(
        bookings_df, apartments_df, output_dir
    )
    return quarantine_df


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booked or viewed listings that are missing from the curated layer, with the cause."""
    return validation.orphan_references(
        read_delivered_tables(spark, data_dir, (BOOKINGS, USER_VIEWING)),
        read_delivered_tables(spark, data_dir, (APARTMENTS, APARTMENT_ATTRIBUTES)),
    )


def reconcile_layer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly confirmed revenue between the raw and presentation layers."""
    return validation.reconcile_layer_revenue(read_delivered(spark, data_dir, BOOKINGS))


def unusual_daily_volumes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Detect anomalies in daily booking and view volumes, such as a missed delivery."""
    dates_by_table = {
        table: to_raw(read_delivered(spark, data_dir, table), table).select(date_column)
        for table, date_column in {
            BOOKINGS: "booking_date",
            USER_VIEWING: "viewed_at",
        }.items()
    }
    return monitoring.unusual_daily_volumes(dates_by_table, first_day, last_day)


def exported_booking_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported booking values that differ from the curated booking with the same ID."""
    exported_df = repair.parse_export_rows(
        read_delivered(spark, data_dir, ORIGIN_BOOKINGS), ORIGIN_BOOKINGS
    )
    curated_df = read_curated(spark, data_dir, BOOKINGS)
    return monitoring.find_mismatched_values(exported_df, curated_df, BOOKINGS.key)
