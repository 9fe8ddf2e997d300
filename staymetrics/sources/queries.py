"""File parsing and audit queries that run on a directory of delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.schemas import APARTMENT_ATTRIBUTES, BOOKING_FILE_LINES
from staymetrics.sources import booking_files
from staymetrics.sources.scratch import create_scratch_folder
from staymetrics.sources.tables import read_delivered


def read_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed bookings from files with varying headers, quarantining malformed lines."""
    lines_df = read_delivered(spark, data_dir, BOOKING_FILE_LINES)
    return booking_files.read_bookings(
        lines_df, f"{create_scratch_folder(spark, 'files')}/quarantine"
    )


def audit_booking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns and its valid, blank and malformed line counts."""
    return booking_files.audit_files(
        read_delivered(spark, data_dir, BOOKING_FILE_LINES)
    )
