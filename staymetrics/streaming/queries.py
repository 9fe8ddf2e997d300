"""Queries that replay a folder of source tables through the streaming jobs in several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymetrics.operators.sizing import materialize_in_small_tasks
from staymetrics.sources.scratch import create_scratch_folder
from staymetrics.streaming.jobs import STREAMS
from staymetrics.streaming.replay import replay


def stream_curated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated bookings, deduplicated and appended as they arrive."""
    return _replay_and_read(spark, data_dir, "curated_bookings")


def stream_popular_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count bookings per city and week."""
    return _replay_and_read(spark, data_dir, "popular_cities")


def stream_daily_listing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count views and viewers per listing and day, including late-arriving views."""
    return materialize_in_small_tasks(
        _replay_and_read(spark, data_dir, "daily_listing_views")
    )


def stream_booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's latest state from a feed with out-of-order and duplicate changes."""
    return _replay_and_read(spark, data_dir, "booking_state")


def stream_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally identify repeat customers, correcting results for late-arriving bookings."""
    return materialize_in_small_tasks(
        _replay_and_read(spark, data_dir, "repeat_customers")
    )


def stream_viewed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to its user's views of the listing in the preceding week."""
    return _replay_and_read(spark, data_dir, "viewed_bookings")


def _replay_and_read(spark: SparkSession, data_dir: str, stream_name: str) -> DataFrame:
    return replay(
        spark, STREAMS[stream_name], data_dir, create_scratch_folder(spark, "stream")
    ).read()
