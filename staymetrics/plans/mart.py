"""Star schema data mart of the curated bookings, for reporting tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.dates import week_start
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.parallel import run_in_parallel
from staymetrics.operators.skew import skew_join
from staymetrics.schemas import APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS, CURATED
from staymetrics.sources.warehouse import Warehouse

MART = "mart"
FACTS = "booking_facts"

# Maps each dimension table to its join key.
DIMENSIONS = {"listings": "listing_key", "guests": "guest_key", "calendar": "date_key"}


def publish_mart(spark: SparkSession, warehouse: Warehouse, mart: Warehouse) -> None:
    """Rebuild and overwrite the three dimensions and the fact table from the stored curated layer.

    Source ids are integers from a single system, so they serve as natural keys. This keeps keys
    stable across loads, and facts are written without a join that could drop or duplicate bookings.
    """
    input_tables = (APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS)
    attributes, apartments, bookings = (
        warehouse.read(CURATED, table.name) for table in input_tables
    )
    listing_key = F.expr("apartment_id AS listing_key")
    guest_key = F.expr("user_id AS guest_key")
    guests = bookings.groupBy("user_id").agg(
        F.min("booking_date").alias("first_booking_date")
    )
    fact_cols = ("booking_id", "booking_status", "total_price")
    tables = {
        "listings": _build_listing_dimension(attributes, apartments, bookings).select(
            listing_key, "*"
        ),
        "guests": guests.select(guest_key, "*"),
        "calendar": _build_date_dimension(bookings),
        FACTS: bookings.select(
            *fact_cols, listing_key, guest_key, _date_key("booking_date")
        ),
    }
    run_in_parallel(spark, lambda name: mart.write(tables[name], MART, name), tables)


def join_facts_with_dimensions(mart: Warehouse) -> DataFrame:
    """Join the stored fact table to the listing, guest and date dimensions."""
    facts = mart.read(MART, FACTS)
    for dimension, join_key in DIMENSIONS.items():
        facts = skew_join(facts, mart.read(MART, dimension), join_key)
    return facts


def _build_listing_dimension(
    attributes: DataFrame, apartments: DataFrame, bookings: DataFrame
) -> DataFrame:
    listing_sources = [
        attributes.selectExpr("id AS apartment_id", "cityname", "false AS is_booking"),
        apartments.selectExpr("id AS apartment_id", "price", "false AS is_booking"),
        bookings.selectExpr("apartment_id", "true AS is_booking"),
    ]
    by_listing = union_by_name(listing_sources).groupBy("apartment_id")
    return by_listing.agg(
        F.min("cityname").alias("cityname"),
        F.max("price").alias("listing_price"),
        F.bool_and("is_booking").alias("is_unknown"),
    )


def _build_date_dimension(bookings: DataFrame) -> DataFrame:
    """Build one row per ``day`` from the first booking to the last, plus a row for null dates."""
    days_sql = "coalesce(sequence(min(booking_date), max(booking_date)), array()) || array(NULL)"
    dates = bookings.selectExpr(f"{days_sql} AS days").select(
        F.explode("days").alias("day")
    )
    return dates.select(_date_key("day"), "day", week_start("day").alias("week_start"))


def _date_key(date_col: str) -> Column:
    yyyymmdd = (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    )
    return F.coalesce(yyyymmdd, F.lit(0)).alias("date_key")
