"""Guest booking behaviour: repeat bookings, RFM scores, cohort retention and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.bookings import (
    is_canceled,
    is_confirmed,
    lead_days,
    sum_money,
)
from staymetrics.functions.dates import month_index, month_start, week_start
from staymetrics.operators.frames import unpivot_columns
from staymetrics.operators.quantiles import order_statistics, count_distinct_rows
from staymetrics.sources.scratch import materialize

REPEAT_WINDOW_DAYS = 30
SCORE_BANDS = 5


def filter_dated_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings with a non-null booking date."""
    return bookings.filter(F.col("booking_date").isNotNull())


def get_user_booking_days(bookings: DataFrame) -> DataFrame:
    """Return each user's booking dates, flagging those followed by a booking within 30 days.

    A second booking on the same day counts as a repeat. Pre-aggregating by day limits each window
    partition to one row per date, even for the most active user.
    """
    next_date = F.lead("booking_date").over(
        Window.partitionBy("user_id").orderBy("booking_date")
    )
    in_repeat_window = F.datediff(next_date, "booking_date") <= REPEAT_WINDOW_DAYS
    has_repeat = (F.col("count") > 1) | F.coalesce(in_repeat_window, F.lit(False))
    daily_counts = (
        filter_dated_bookings(bookings).groupBy("user_id", "booking_date").count()
    )
    return daily_counts.select(
        "user_id", "booking_date", has_repeat.alias("books_again")
    )


def next_booking(bookings: DataFrame) -> DataFrame:
    """Return each booking with the date of the user's next booking, in date and id order.

    Rows are salted to reduce skew. A row followed by another with the same user, date and salt
    is resolved within its salt bucket, so only the last row per date and bucket goes into the
    user's unsalted window partition.
    """
    num_salts = int(bookings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_window = Window.partitionBy("user_id", "booking_date", "lane").orderBy(
        "booking_id"
    )
    has_next_in_bucket = F.lead(F.lit(True), 1, False).over(salted_window)
    resolved = F.col("settled_in").isNotNull()
    user_window = Window.partitionBy("user_id", "settled_in").orderBy(
        "booking_date", "booking_id"
    )
    next_date = F.lead("booking_date").over(user_window)
    return (
        bookings.withColumn("lane", F.pmod(F.hash(*bookings.columns), F.lit(num_salts)))
        .withColumn(
            "settled_in", F.when(has_next_in_bucket, F.hash("booking_date", "lane"))
        )
        .select(
            "booking_id",
            "user_id",
            "booking_date",
            F.when(resolved, F.col("booking_date"))
            .otherwise(next_date)
            .alias("next_booking_date"),
        )
        .withColumn(
            "days_between_bookings", F.datediff("next_booking_date", "booking_date")
        )
    )


def repeat_customer_rate(bookings: DataFrame) -> DataFrame:
    """Compute the share of each calendar week's booking users who book again within 30 days."""
    return (
        get_user_booking_days(bookings)
        .groupBy("user_id", week_start("booking_date").alias("week_start"))
        .agg(F.bool_or("books_again").alias("repeats"))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("booking_users"),
            F.count_if("repeats").alias("repeat_users"),
        )
        .withColumn("repeat_rate", F.col("repeat_users") / F.col("booking_users"))
    )


def user_value_scores(bookings: DataFrame) -> DataFrame:
    """Score users from 1 to 5 on recency, frequency and spending (RFM), using confirmed bookings.

    A score is 1 plus the number of full quintiles of users with a strictly smaller value. Values
    are compared with the four quintile boundaries, which avoids a global ranking of users.
    """
    user_stats = materialize(
        filter_dated_bookings(bookings)
        .filter(is_confirmed() & F.col("total_price").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("booking_date").alias("first_booking_date"),
            F.max("booking_date").alias("last_booking_date"),
            F.count("*").alias("booking_count"),
            sum_money("total_price").alias("total_spent"),
        )
    )
    measures = {
        "recency_score": "bigint(unix_date(last_booking_date))",
        "frequency_score": "booking_count",
        "spending_score": "bigint(total_spent * 100)",
    }

    def get_cutoff_ranks(row_count: Column) -> dict[str, Column]:
        bands = range(1, SCORE_BANDS)
        return {
            f"band_{band}": F.ceil(row_count * band / SCORE_BANDS) - 1 for band in bands
        }

    values = unpivot_columns(
        user_stats, {name: f"{sql} AS value" for name, sql in measures.items()}
    )
    quintiles = order_statistics(
        count_distinct_rows(values),
        ["column_name"],
        "value",
        get_cutoff_ranks,
        fixed_groups=True,
    )
    cutoffs = {name: upper_bounds for name, *upper_bounds in quintiles.collect()}

    def build_score(name: str) -> Column:
        indicators = (
            f"int({measures[name]} > {cutoff})" for cutoff in cutoffs.get(name, ())
        )
        return F.expr(" + ".join(["1", *indicators]))

    return user_stats.withColumns({name: build_score(name) for name in measures})


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping users by the month of their first confirmed booking."""
    user_months = (
        filter_dated_bookings(bookings)
        .filter(is_confirmed())
        .groupBy("user_id", month_start("booking_date").alias("month"))
        .agg(F.sum("total_price").alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_age = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_months = user_months.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_users"), sum_money("spent").alias("revenue")
    )
    # Every user is active in their first month, so the peak active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_months.select(
        "cohort_month",
        "months_since",
        "active_users",
        cohort_size.alias("cohort_size"),
        (F.col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def cancellation_by_lead_time(bookings: DataFrame) -> DataFrame:
    """Compute cancellation count, rate and value by booking month and lead time band."""
    lead_time = lead_days()
    lead_band = (
        F.when(lead_time.isNull(), "unknown")
        .when(lead_time < 0, "negative")
        .when(lead_time <= 7, "0-7")
        .when(lead_time <= 30, "8-30")
        .when(lead_time <= 90, "31-90")
        .otherwise("91+")
    )
    canceled_count = F.count_if(is_canceled())
    return (
        filter_dated_bookings(bookings)
        .groupBy(
            month_start("booking_date").alias("month_start"),
            lead_band.alias("lead_band"),
        )
        .agg(
            F.count("*").alias("booking_count"),
            canceled_count.alias("canceled_count"),
            (canceled_count / F.count("*")).alias("cancel_rate"),
            sum_money(F.when(is_canceled(), F.col("total_price"))).alias(
                "canceled_value"
            ),
        )
    )
