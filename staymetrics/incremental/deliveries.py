"""The append-only raw table of booking changes, loaded in whole delivery batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.operators.cleaning import to_raw
from staymetrics.schemas import BOOKING_UPDATES
from staymetrics.sources.versioned import VersionedTable


def get_delivery_dates(changes: DataFrame) -> list[date]:
    """Return the distinct ``batch_date`` values in ascending order."""
    return sorted(day for (day,) in changes.select("batch_date").distinct().collect())


class DeliveryTable:
    """Typed raw booking changes. Loading a delivery is idempotent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.stored = VersionedTable(spark, folder, BOOKING_UPDATES.typed_schema)

    def append(self, changes: DataFrame) -> list[date]:
        """Append the deliveries not yet loaded in a single write, and return their dates."""
        incoming_dates = get_delivery_dates(changes)
        loaded_dates = get_delivery_dates(
            self.stored.read().filter(F.col("batch_date").isin(incoming_dates))
        )
        new_dates = [day for day in incoming_dates if day not in loaded_dates]
        if new_dates:
            new_rows = to_raw(
                changes.filter(F.col("batch_date").isin(new_dates)), BOOKING_UPDATES
            )
            self.stored.add(new_rows, f"{new_dates[0]}_{new_dates[-1]}")
        return new_dates

    def summary(self) -> DataFrame:
        """Return the row and update counts, update id range and total price of each delivery."""
        deliveries = self.stored.read().groupBy("batch_date")
        return deliveries.agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("update_id").alias("distinct_updates"),
            F.min("update_id").alias("first_update_id"),
            F.max("update_id").alias("last_update_id"),
            F.sum("total_price").alias("price_total"),
        )
