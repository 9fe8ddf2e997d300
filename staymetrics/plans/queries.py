"""Entry points that run the layers and the batch from a source folder into new scratch storage."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.operators.cleaning import to_raw
from staymetrics.operators.frames import (
    prepend_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from staymetrics.operators.parallel import run_in_parallel
from staymetrics.plans import mart, reruns
from staymetrics.plans.bulk import BulkLoad
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENTS,
    BOOKINGS,
    CURATED,
    ORIGIN_BY_SOURCE_TABLE,
    PRESENTATION,
    RAW,
    SOURCE_TABLES,
    USER_VIEWING,
    Table,
)
from staymetrics.sources.scratch import materialize, create_scratch_folder
from staymetrics.sources.tables import parquet_source, read_curated, read_delivered
from staymetrics.sources.warehouse import FolderWarehouse, MissingInput, Warehouse


def raw_apartment_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listing attribute rows, casting the count, fee and coordinate columns."""
    return to_raw(
        read_delivered(spark, data_dir, APARTMENT_ATTRIBUTES), APARTMENT_ATTRIBUTES
    )


def raw_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listing rows, casting the price and date columns."""
    return to_raw(read_delivered(spark, data_dir, APARTMENTS), APARTMENTS)


def raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all booking rows, casting the date and price columns."""
    return to_raw(read_delivered(spark, data_dir, BOOKINGS), BOOKINGS)


def raw_user_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all view events, casting the view time to a date."""
    return to_raw(read_delivered(spark, data_dir, USER_VIEWING), USER_VIEWING)


def curated_apartment_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated listing attributes, excluding incomplete rows.

    A missing pet policy is filled with the default.
    """
    return read_curated(spark, data_dir, APARTMENT_ATTRIBUTES)


def curated_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated listings, excluding incomplete rows."""
    return read_curated(spark, data_dir, APARTMENTS)


def curated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated bookings, excluding incomplete rows."""
    return read_curated(spark, data_dir, BOOKINGS)


def curated_user_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated view events, excluding incomplete rows."""
    return read_curated(spark, data_dir, USER_VIEWING)
