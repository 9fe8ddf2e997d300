"""Point-in-time booking snapshots, reconstructed from the change feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.bookings import is_confirmed, sum_money
from staymetrics.functions.dates import month_start
from staymetrics.incremental.bookings import get_latest_changes
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import materialize

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400)))"


def build_on_the_books_snapshots(
    bookings: DataFrame, changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate confirmed future stays by snapshot date and check-in month.

    Each booking state is valid from its change date until the next change or check-in. States are
    pre-aggregated by validity interval, so only the totals are exploded into daily rows.
    """
    start = F.lit(start_date)
    end_exclusive = F.lit(end_date + timedelta(days=1))
    dated_changes = changes.withColumn("since", F.greatest(F.expr(_UTC_DAY), start))
    daily_states = materialize(
        get_latest_changes(
            dated_changes.filter(F.col("since") < end_exclusive), "since"
        )
    )
    next_change = F.lead("since").over(
        Window.partitionBy("booking_id").orderBy("since")
    )
    first_changes = daily_states.groupBy("booking_id").agg(
        F.min("since").alias("until")
    )
    initial_states = skew_join(
        bookings.filter(is_confirmed()), first_changes, "booking_id", "left"
    )
    return (
        union_by_name(
            [
                initial_states.withColumn("since", start),
                daily_states.withColumn("until", next_change),
            ]
        )
        .filter(is_confirmed() & ~F.col("is_removed").eqNullSafe(True))
        .withColumn("until", F.least("until", "checkin_date", end_exclusive))
        .filter("checkin_date IS NOT NULL AND since < until")
        .groupBy("since", "until", month_start("checkin_date").alias("checkin_month"))
        .agg(F.count("*").alias("rows"), F.sum("total_price").alias("value"))
        .withColumn(
            "snapshot_date", F.explode(F.sequence("since", F.date_sub("until", 1)))
        )
        .groupBy("snapshot_date", "checkin_month")
        .agg(
            F.sum("rows").alias("booking_count"),
            sum_money("value").alias("booked_value"),
        )
    )
