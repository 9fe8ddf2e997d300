"""Streaming jobs. Each takes raw input streams and a folder for its table and checkpoint.

A micro-batch writes only the keys it touches, as partial aggregates that can be merged with earlier
batches in any grouping. Results are thus independent of arrival order, batch boundaries and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.analytics import metrics
from staymetrics.analytics.guests import REPEAT_WINDOW_DAYS, filter_dated_bookings
from staymetrics.incremental.bookings import CHANGE_ORDER, is_delete
from staymetrics.operators.cleaning import apply_types, drop_incomplete_rows, to_raw
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.sizing import small_tasks
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    BOOKING_UPDATES,
    BOOKINGS,
    PRICE_TYPE,
    USER_VIEWING,
    Table,
)
from staymetrics.sources.files import FileSystem
from staymetrics.sources.scratch import materialize, workspace
from staymetrics.sources.tables import read_curated
from staymetrics.sources.versioned import (
    SINGLE_BUCKET_EXPR,
    VersionedTable,
    hash_buckets,
)
from staymetrics.streaming.runtime import (
    StreamJob,
    deduplicate_for_append,
    deduplicate_for_update,
    read_file_stream,
    aggregate_stream,
    store_batch,
)

VIEWED_WITHIN_DAYS = 7
JOIN_SALT_BUCKETS = 4

# Each span is stored as a bigint bitmask with one bit per day.
JOIN_SPAN_DAYS = 64

_USER_LISTING_KEYS = ("user_id", "apartment_id")


def curated_bookings(bookings: DataFrame, folder: str) -> StreamJob:
    """Deduplicate complete bookings, cast their columns and append them to a curated table."""
    table = VersionedTable(
        bookings.sparkSession, f"{folder}/table", BOOKINGS.typed_schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(table, batch_df, batch_id)

    return StreamJob.per_batch(_new_bookings(bookings), folder, write_batch, table.read)


def popular_cities(
    bookings: DataFrame, attributes: DataFrame, folder: str
) -> StreamJob:
    """Maintain booking counts per city and week, using the curated attributes as a static table."""
    cities = materialize(attributes.select("id", "cityname"))

    def merge_counts(counts: DataFrame) -> DataFrame:
        total = F.sum("booking_count").try_cast("int")
        return counts.groupBy("cityname", "week").agg(total.alias("booking_count"))

    return _build_aggregation_job(
        _new_bookings(bookings),
        folder,
        "cityname string, week int, booking_count int",
        lambda batch_df: metrics.popular_cities(batch_df, cities),
        merge_counts,
    )


def daily_listing_views(views: DataFrame, folder: str) -> StreamJob:
    """Maintain view, anonymous view and exact distinct viewer counts per listing and day.

    The state holds one entry of running counts per listing and day, plus one for each of its
    viewers, so the viewers of a hot listing are spread across all partitions.
    """
    user_id = F.col("user_id")
    keyed_views = (
        to_raw(views, USER_VIEWING)
        .dropna(subset=["apartment_id", "viewed_at"])
        .withColumnRenamed("viewed_at", "view_date")
        .withColumn(
            "viewer", F.explode(F.array_distinct(F.array(F.lit(None), user_id)))
        )
    )
    updates = aggregate_stream(
        keyed_views,
        ["apartment_id", "view_date", "viewer"],
        F.count("*").alias("view_count"),
        F.count_if(user_id.isNull()).alias("anonymous_views"),
    ).withColumn(
        "viewers", (F.col("viewer").isNotNull() & F.col("is_new")).cast("bigint")
    )

    # max() gives the daily total: running counts only grow, and no per-viewer count exceeds it.
    def merge_counts(daily_counts: DataFrame) -> DataFrame:
        return daily_counts.groupBy("apartment_id", "view_date").agg(
            F.max("view_count").alias("view_count"),
            F.max("anonymous_views").alias("anonymous_views"),
            F.sum("viewers").alias("viewers"),
        )

    schema = (
        "apartment_id bigint, view_date date, "
        "view_count bigint, anonymous_views bigint, viewers bigint"
    )
    return _build_aggregation_job(
        updates,
        folder,
        schema,
        merge_counts,
        merge_counts,
        _month_bucket_sql("view_date"),
    )


def booking_state(changes: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest change and the distinct change count for each booking."""
    state_columns = [*CHANGE_ORDER, "is_deleted", "booking_status", "total_price"]
    new_changes = deduplicate_for_update(
        to_raw(changes, BOOKING_UPDATES)
        .filter(F.col("booking_id").isNotNull())
        .select(
            "booking_id",
            *CHANGE_ORDER,
            is_delete().alias("is_deleted"),
            F.when(~is_delete(), F.col("booking_status")).alias("booking_status"),
            F.when(~is_delete(), F.col("total_price")).alias("total_price"),
        )
    )

    def merge_states(states: DataFrame) -> DataFrame:
        merged = states.groupBy("booking_id").agg(
            F.max(F.struct(*state_columns)).alias("winner"),
            F.sum("change_count").alias("change_count"),
        )
        return merged.select("booking_id", "winner.*", "change_count")

    schema = (
        "booking_id bigint, changed_at timestamp, update_id bigint, is_deleted boolean, "
        f"booking_status string, total_price {PRICE_TYPE}, change_count bigint"
    )
    updates = new_changes.withColumn("change_count", F.lit(1))
    job = _build_aggregation_job(
        updates, folder, schema, merge_states, merge_states, hash_buckets("booking_id")
    )
    return replace(job, read=lambda: job.read().drop("changed_at"))


def repeat_customers(bookings: DataFrame, folder: str) -> StreamJob:
    """Track users who booked again within 30 days of a previous booking.

    Aggregates are stored per user and period. However late a booking arrives, it can create repeats
    only in its own period and the next, so a batch never scans the rest of the history.
    """
    first_repeat = F.min("first_repeat_date").alias("first_repeat_date")
    last_repeat = F.max("last_repeat_date").alias("last_repeat_date")
    count_columns = ("booking_count", "repeat_bookings")

    # A new booking never removes a repeat, so max() gives a period's latest counts.
    def merge_periods(periods: DataFrame) -> DataFrame:
        latest_counts = (F.max(name).alias(name) for name in count_columns)
        return periods.groupBy("user_id", "period").agg(
            *latest_counts, first_repeat, last_repeat
        )

    def read_repeat_customers() -> DataFrame:
        totals = (F.sum(name).alias(name) for name in count_columns)
        return (
            job.read()
            .groupBy("user_id")
            .agg(*totals, first_repeat, last_repeat)
            .filter("repeat_bookings > 0")
        )

    schema = (
        "user_id bigint, period date, booking_count bigint, repeat_bookings bigint, "
        "first_repeat_date date, last_repeat_date date"
    )
    new_bookings = apply_types(
        deduplicate_for_append(drop_incomplete_rows(bookings, BOOKINGS)), BOOKINGS
    )
    updates = _count_repeat_bookings_per_period(filter_dated_bookings(new_bookings))
    user_bucket_sql = hash_buckets("user_id")
    job = _build_aggregation_job(
        updates,
        folder,
        schema,
        lambda batch_df: batch_df,
        merge_periods,
        user_bucket_sql,
    )
    return replace(job, read=read_repeat_customers)


def _count_repeat_bookings_per_period(bookings: DataFrame) -> DataFrame:
    """Count each user's bookings and repeat bookings per 31-day period.

    Within a period this short, every booking after the first is a repeat. The first is also a repeat
    if the previous period's last booking is within the repeat window, so each booking is replicated
    to the following period.
    """
    period_days = REPEAT_WINDOW_DAYS + 1
    booking_date = F.col("booking_date")
    period_start = F.date_sub(
        booking_date, F.pmod(F.unix_date(booking_date), period_days)
    )
    is_in_period = booking_date >= F.col("period")
    second_booking_offset_terms = (
        f"int(count_if(days_in BETWEEN 0 AND {offset}) < 2)"
        for offset in range(period_days)
    )
    periods = (
        bookings.select("user_id", booking_date)
        .withColumn(
            "period",
            F.explode(F.array(period_start, F.date_add(period_start, period_days))),
        )
        .withColumn("days_in", F.datediff(booking_date, "period"))
        .groupBy("user_id", "period")
        .agg(
            F.count_if(is_in_period).alias("booking_count"),
            F.max(F.when(~is_in_period, booking_date)).alias("previous"),
            F.min(F.when(is_in_period, booking_date)).alias("first"),
            F.expr(
                f"date_add(period, {' + '.join(second_booking_offset_terms)})"
            ).alias("second"),
            F.max(booking_date).alias("last"),
        )
    )
    first_is_repeat = F.datediff("first", "previous") <= REPEAT_WINDOW_DAYS
    repeat_count = F.col("booking_count") - F.when(first_is_repeat, 0).otherwise(1)
    first_repeat = F.when(first_is_repeat, F.col("first")).when(
        repeat_count > 0, F.col("second")
    )
    return periods.filter("booking_count > 0").select(
        "user_id",
        "period",
        "booking_count",
        repeat_count.alias("repeat_bookings"),
        first_repeat.alias("first_repeat_date"),
        F.when(repeat_count > 0, F.col("last")).alias("last_repeat_date"),
    )


def viewed_bookings(
    bookings: DataFrame, views: DataFrame, folder: str, lanes: int = JOIN_SALT_BUCKETS
) -> StreamJob:
    """Append a row per booking and day in the preceding week on which its user viewed the listing.

    Either side may arrive arbitrarily late, so every row is retained once in a Parquet table bucketed
    by month. Each batch is joined against the months it touches. Any user-listing pair may become a
    hot key, so bookings are salted across ``lanes`` buckets. That number is fixed on the first start.
    """
    spark, day = bookings.sparkSession, F.col("day")
    FileSystem(spark, folder).require_setting(f"{folder}/_lanes", str(lanes))
    id_schema = "booking_id bigint, user_id bigint, apartment_id bigint"
    event_schema = f"{id_schema}, day date, lane int, batch bigint"
    match_schema = f"{id_schema}, booking_date date, viewed_at date, days_before int"
    event_table = VersionedTable(
        spark, f"{folder}/arrived", event_schema, bucket_by=_month_bucket_sql("day")
    )
    match_table = VersionedTable(spark, f"{folder}/table", match_schema)

    booking_events = filter_dated_bookings(
        apply_types(drop_incomplete_rows(bookings, BOOKINGS), BOOKINGS)
    ).select(
        "booking_id",
        *_USER_LISTING_KEYS,
        F.col("booking_date").alias("day"),
        F.pmod(F.hash("booking_id"), F.lit(lanes)).alias("lane"),
    )
    view_events = (
        to_raw(views, USER_VIEWING)
        .dropna()
        .select(*_USER_LISTING_KEYS, F.col("viewed_at").alias("day"))
    )
    lookup_days = F.explode(
        F.array(day - VIEWED_WITHIN_DAYS, day, day + VIEWED_WITHIN_DAYS)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession):
            with small_tasks(batch_df):
                store_batch(
                    event_table, batch_df.withColumn("batch", F.lit(batch_id)), batch_id
                )
            candidate_events = event_table.read_buckets_of(
                batch_df.select(day).distinct().select(lookup_days.alias("day"))
            )
            with small_tasks(candidate_events):
                store_batch(
                    match_table, _get_new_matches(candidate_events, batch_id), batch_id
                )

    return StreamJob.per_batch(
        union_by_name([booking_events, view_events]),
        folder,
        write_batch,
        match_table.read,
    )


def _get_new_matches(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Return the matches whose booking or view first arrived in this batch.

    Views have a null ``booking_id``. The days a user viewed a listing are packed into one bitmask
    per span, so a booking joins at most two rows, even if the user is a crawler. Each span is
    replicated only across the range of salt buckets used by its bookings.
    """

    def get_span_index(day: Column) -> Column:
        return F.floor(F.unix_date(day) / JOIN_SPAN_DAYS)

    def is_view_day_set(mask_column: str) -> Column:
        return (
            F.getbit(mask_column, F.pmod(F.unix_date("viewed_at"), JOIN_SPAN_DAYS)) == 1
        )

    day = F.col("day")
    is_new = F.col("batch") == batch_id
    lookback_spans = F.explode(
        F.sequence(get_span_index(day - VIEWED_WITHIN_DAYS), get_span_index(day))
    )
    day_bit = F.expr(f"shiftleft(1L, pmod(unix_date(day), {JOIN_SPAN_DAYS}))")
    booking_events = arrived.filter("booking_id IS NOT NULL")
    view_events = arrived.filter("booking_id IS NULL").withColumns(
        {"span": get_span_index(day), "bit": day_bit}
    )
    view_bitmasks = (
        union_by_name([view_events, booking_events.withColumn("span", lookback_spans)])
        .groupBy(*_USER_LISTING_KEYS, "span")
        .agg(
            F.bit_or("bit").alias("days"),
            F.bit_or(F.when(is_new, 0).otherwise(F.col("bit"))).alias("known_days"),
            F.sequence(F.min("lane"), F.max("lane")).alias("lane"),
        )
        .filter("days IS NOT NULL")
        .withColumn("lane", F.explode("lane"))
    )
    return (
        booking_events.groupBy("booking_id", *_USER_LISTING_KEYS, "day", "lane")
        .agg(F.bool_and(is_new).alias("is_new"))
        .withColumn("span", lookback_spans)
        .join(view_bitmasks.hint("merge"), [*_USER_LISTING_KEYS, "span", "lane"])
        .withColumn(
            "days_before", F.explode(F.lit(list(range(VIEWED_WITHIN_DAYS + 1))))
        )
        .withColumn("viewed_at", F.date_sub(day, "days_before"))
        .filter(get_span_index(F.col("viewed_at")) == F.col("span"))
        .filter(
            is_view_day_set("days") & (F.col("is_new") | ~is_view_day_set("known_days"))
        )
        .select(
            "booking_id",
            *_USER_LISTING_KEYS,
            day.alias("booking_date"),
            "viewed_at",
            "days_before",
        )
    )


def _month_bucket_sql(day: str) -> str:
    """Return SQL that buckets by month. Rows arrive roughly by date, so a batch touches few buckets."""
    return f"pmod(year({day}) * 12 + month({day}), 24)"


def _new_bookings(bookings: DataFrame) -> DataFrame:
    return apply_types(
        deduplicate_for_update(drop_incomplete_rows(bookings, BOOKINGS)), BOOKINGS
    )


def _build_aggregation_job(
    updates: DataFrame,
    folder: str,
    schema: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
    bucket_by: str = SINGLE_BUCKET_EXPR,
) -> StreamJob:
    """Build a job that writes each batch's partial aggregates to a table that merges them."""
    table = VersionedTable(
        updates.sparkSession, f"{folder}/table", schema, merge_aggregates, bucket_by
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(table, aggregate_batch(batch_df), batch_id)

    return StreamJob.per_batch(updates, folder, write_batch, table.read)


class StreamSpec(NamedTuple):
    """A job's builder function, streaming inputs (``arriving``) and curated inputs (``static``)."""

    build: Callable[..., StreamJob]
    arriving: tuple[Table, ...]
    static: tuple[Table, ...] = ()

    def in_folder(self, spark: SparkSession, folder: str, data_dir: str) -> StreamJob:
        """Build a job that watches ``<folder>/inbox/<table>``, with static tables from ``data_dir``."""
        stream_dfs = (
            read_file_stream(spark, f"{folder}/inbox/{t.name}", t)
            for t in self.arriving
        )
        static_dfs = (read_curated(spark, data_dir, table) for table in self.static)
        return self.build(*stream_dfs, *static_dfs, folder)


STREAMS = {
    "curated_bookings": StreamSpec(curated_bookings, (BOOKINGS,)),
    "popular_cities": StreamSpec(popular_cities, (BOOKINGS,), (APARTMENT_ATTRIBUTES,)),
    "daily_listing_views": StreamSpec(daily_listing_views, (USER_VIEWING,)),
    "booking_state": StreamSpec(booking_state, (BOOKING_UPDATES,)),
    "repeat_customers": StreamSpec(repeat_customers, (BOOKINGS,)),
    "viewed_bookings": StreamSpec(viewed_bookings, (BOOKINGS, USER_VIEWING)),
}
