"""Weekly listing revenue, maintained incrementally from booking table deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.bookings import booking_week, is_confirmed, sum_money
from staymetrics.incremental.bookings import BookingTable
from staymetrics.operators.frames import union_by_name
from staymetrics.schemas import PRICE_TYPE, TOTAL_TYPE
from staymetrics.sources.versioned import (
    DEFAULT_NUM_BUCKETS,
    VersionedTable,
    VersionExpired,
    hash_buckets,
)

_STORED_SCHEMA = f"apartment_id bigint, week int, revenue {TOTAL_TYPE}, bookings bigint, priced bigint"


class RevenueTable:
    """Confirmed revenue per listing and week number.

    Each group stores its exact revenue, booking count and non-null price count. All three measures
    are additive, so a refresh writes one delta row per affected group.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        bucketing = hash_buckets("apartment_id", buckets=buckets)
        self.stored = VersionedTable(
            spark, folder, _STORED_SCHEMA, _aggregate_revenue, bucketing
        )

    def refresh(self, bookings: BookingTable) -> int:
        """Apply any unprocessed booking changes and return this table's version.

        If the last processed booking version has expired, deltas come from a full recompute.
        """
        processed_version = int(self.stored.latest().label or 0)
        latest_version = bookings.stored.version()
        if processed_version < latest_version:
            try:
                deltas = _compute_revenue_deltas(
                    bookings.changes_since(processed_version)
                )
            except VersionExpired:
                negated_measures = {
                    name: -F.col(name) for name in ("revenue", "bookings", "priced")
                }
                recomputed = _compute_revenue_deltas(
                    bookings.read().withColumn("sign", F.lit(1))
                )
                deltas = union_by_name(
                    [recomputed, self.stored.read().withColumns(negated_measures)]
                )
            net_deltas = _aggregate_revenue(deltas).filter(
                "revenue != 0 OR bookings != 0 OR priced != 0"
            )
            self.stored.add(net_deltas, str(latest_version))
            self.stored.compact()
        return self.stored.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``total_revenue`` per group with bookings, as in the ``top_listings`` metric."""
        total_revenue = F.when(
            F.col("priced") > 0, F.col("revenue").try_cast(PRICE_TYPE)
        )
        groups = self.stored.read(version).filter(F.col("bookings") > 0)
        return groups.select(
            "apartment_id", "week", total_revenue.alias("total_revenue")
        )

    def compared_with(self, version: int) -> DataFrame:
        """Return the current groups with their revenue at ``version`` and an ``is_new`` flag."""
        previous = self.read(version).toDF("listing", "same_week", "previous_revenue")
        join_condition = [
            F.col("apartment_id") == F.col("listing"),
            F.col("week").eqNullSafe(F.col("same_week")),
        ]
        return (
            self.read()
            .join(previous, join_condition, "left")
            .withColumn("is_new", F.col("listing").isNull())
            .drop("listing", "same_week")
        )


def _compute_revenue_deltas(signed_bookings: DataFrame) -> DataFrame:
    sign, price = F.col("sign"), F.col("total_price")
    return signed_bookings.filter(is_confirmed()).select(
        "apartment_id",
        booking_week(),
        (sign * price).alias("revenue"),
        sign.alias("bookings"),
        F.when(price.isNotNull(), sign).otherwise(0).alias("priced"),
    )


def _aggregate_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("apartment_id", "week").agg(
        sum_money("revenue").alias("revenue"),
        F.sum("bookings").alias("bookings"),
        F.sum("priced").alias("priced"),
    )
