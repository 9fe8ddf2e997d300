"""The curated bookings table, with support for change data capture (CDC) merges and backfills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.bookings import sum_money
from staymetrics.operators.cleaning import any_null, apply_types, trim_text
from staymetrics.operators.frames import greatest_per_key, union_by_name
from staymetrics.operators.skew import skew_join
from staymetrics.quality.repair import get_valid_rows
from staymetrics.schemas import BOOKING_UPDATES, BOOKINGS, ORIGIN_BOOKINGS
from staymetrics.sources.scratch import materialize
from staymetrics.sources.versioned import (
    DEFAULT_NUM_BUCKETS,
    VersionedTable,
    hash_buckets,
)

# Ordering columns for a booking's changes. The change with the greatest values is the latest.
CHANGE_ORDER = ("changed_at", "update_id")

_STORED_SCHEMA = f"{BOOKINGS.typed_schema}, update_id bigint, changed_at timestamp, is_removed boolean"


def is_delete() -> Column:
    """Return whether a change is a delete. A blank (null) ``change_kind`` evaluates to false."""
    return F.col("change_kind").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per ``booking_id`` and ``extra_keys``, cast to the schema types.

    Deletes and changes with a null booking column are flagged as ``is_removed``.
    """
    keyed_changes = trim_text(changes).filter(F.col("booking_id").isNotNull())
    latest_changes = greatest_per_key(
        keyed_changes, ["booking_id", *extra_keys], CHANGE_ORDER
    )
    is_removed = is_delete() | any_null(BOOKINGS.columns)
    return apply_types(
        latest_changes.withColumn("is_removed", is_removed), BOOKING_UPDATES
    )


def status_transitions(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview a merge by aggregating booking counts and values by status before and after.

    ``status_before`` is null for new bookings and ``status_after`` for removed ones. A booking with
    multiple rows uses their minimum status and the sum of their prices.
    """
    is_retained = ~F.col("is_removed")
    previous_state = bookings.groupBy("booking_id").agg(
        F.min("booking_status").alias("status_before"),
        F.sum("total_price").alias("price_before"),
    )
    return (
        get_latest_changes(changes)
        .join(previous_state, "booking_id", "left")
        .groupBy(
            "status_before",
            F.when(is_retained, F.col("booking_status")).alias("status_after"),
        )
        .agg(
            F.count("*").alias("booking_count"),
            sum_money("price_before").alias("value_before"),
            sum_money(F.when(is_retained, F.col("total_price"))).alias("value_after"),
        )
    )


class BookingTable:
    """Curated bookings, updated incrementally from the change feed.

    A merge reads only the buckets containing its keys and writes only those that change
    (merge-on-read). Updated bookings record their latest change and removed bookings leave a
    tombstone, so a late-arriving older change can neither overwrite nor restore them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        bucketing = hash_buckets("booking_id", buckets=buckets)
        self.stored = VersionedTable(
            spark, folder, _STORED_SCHEMA, _resolve_latest_rows, bucketing
        )

    def load(self, curated_bookings: DataFrame) -> None:
        """Run the initial load from curated bookings, unless the table is already initialized."""
        if self.stored.version() == 0:
            self.stored.add(
                curated_bookings.withColumn("is_removed", F.lit(False)), "load"
            )

    def read(self) -> DataFrame:
        """Return the current bookings, each with the ``update_id`` of its last applied change."""
        return (
            self.stored.read()
            .filter(~F.col("is_removed"))
            .select(*BOOKINGS.columns, "update_id")
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge changes into the table. A booking's latest change replaces all of its rows.

        No new version is written unless a change is newer than the one already applied.
        """
        change_order = F.struct(*CHANGE_ORDER)
        applied = self.stored.read(keys=changes.select("booking_id")).filter(
            _is_change()
        )
        newer_changes = (
            get_latest_changes(changes)
            .join(
                applied.select("booking_id", change_order.alias("applied")),
                "booking_id",
                "left",
            )
            .filter(F.col("applied").isNull() | (change_order > F.col("applied")))
        )
        self.stored.add(newer_changes, "merge", skip_empty=True)
        self.stored.compact()

    def backfill(self, exported_bookings: DataFrame) -> DataFrame:
        """Insert and return the valid manually exported bookings whose id was never stored."""
        valid_rows = get_valid_rows(exported_bookings, ORIGIN_BOOKINGS).distinct()
        existing_ids = self.stored.read(
            keys=exported_bookings.select("booking_id")
        ).select("booking_id")
        new_rows = materialize(
            skew_join(valid_rows, existing_ids.distinct(), "booking_id", "left_anti")
        )
        self.stored.add(new_rows.withColumn("is_removed", F.lit(False)), "backfill")
        return new_rows.select(*BOOKINGS.columns)

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows added (``sign`` 1) and retracted (``sign`` -1) since ``version``."""
        added_rows = self.stored.added_since(version)
        signed_dfs = [added_rows.withColumn("sign", F.lit(1))]
        if version > 0:
            changed_ids = added_rows.filter(_is_change()).select("booking_id")
            signed_dfs.append(
                self.stored.read(version, changed_ids).withColumn("sign", F.lit(-1))
            )
        return (
            union_by_name(signed_dfs)
            .filter(~F.col("is_removed"))
            .select(*BOOKINGS.columns, "sign")
        )


def _is_change() -> Column:
    return F.col("update_id").isNotNull()


def _resolve_latest_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row of each changed booking and all rows of unchanged bookings."""
    latest_changes = greatest_per_key(
        rows.filter(_is_change()), ["booking_id"], CHANGE_ORDER
    )
    base_rows = rows.filter(~_is_change())
    unchanged = skew_join(
        base_rows, latest_changes.select("booking_id"), "booking_id", "left_anti"
    )
    # The dropped columns become null literals, so queries that filter for changes skip base rows.
    return union_by_name([latest_changes, unchanged.drop(*CHANGE_ORDER)])
