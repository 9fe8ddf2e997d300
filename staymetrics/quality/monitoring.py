"""Checks that compare delivered data against its historical baseline or another copy."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.frames import (
    prepend_literal_columns,
    unpivot_columns,
    union_by_name,
)
from staymetrics.operators.sizing import small_tasks
from staymetrics.operators.skew import skew_join
from staymetrics.schemas import Table
from staymetrics.sources.scratch import materialize

# Maximum and minimum number of prior weeks in a day's baseline.
BASELINE_WEEKS = 7
MIN_BASELINE_WEEKS = 3

# An anomaly must differ from the baseline by both this ratio and this many standard deviations.
# The square root of a Poisson count has a standard deviation of about 0.5, regardless of the mean.
MIN_ANOMALY_RATIO = 1.5
MIN_ANOMALY_DEVIATIONS = 4


def unusual_daily_volumes(
    dates_by_table: Mapping[Table, DataFrame], first_day: date, last_day: date
) -> DataFrame:
    """Find days whose row count is far from the median for the same weekday in prior weeks.

    ``dates_by_table`` holds each table's rows as a single date column. Only days within the period
    feed the baseline, and empty days count as zero, since a missed delivery leaves no rows. Days
    with too little history are skipped; an even number of weeks uses the lower median. No rows are
    expected outside the period, so placeholder dates are flagged ``high``, like duplicate loads.
    """
    daily_counts_df = (
        union_by_name(
            prepend_literal_columns(df.toDF("day"), table_name=table.name)
            for table, df in dates_by_table.items()
        )
        .groupBy("table_name", "day")
        .count()
        .dropna()
    )
    lag_weeks = F.col("weeks_later")
    is_in_period = F.col("day").between(first_day, last_day)
    current_count, *prior_counts = (
        F.sum(F.when(lag_weeks == weeks, F.col("count")).otherwise(0))
        for weeks in range(BASELINE_WEEKS + 1)
    )
    max_lag = F.when(
        is_in_period,
        F.least(_weeks_between("day", F.lit(last_day)), F.lit(BASELINE_WEEKS)),
    )
    history_weeks = F.least(
        _weeks_between(F.lit(first_day), "day"), F.lit(BASELINE_WEEKS)
    )
    median = F.sort_array(F.slice(F.array(*prior_counts), 1, history_weeks))[
        F.shiftright(history_weeks - 1, 1)
    ]
    baseline = F.when(~is_in_period, 0).when(
        history_weeks >= MIN_BASELINE_WEEKS, median
    )
    actual = F.col("row_count")
    expected = F.col("usual_count")
    larger = F.greatest(actual, expected)
    smaller = F.least(actual, expected)
    return (
        daily_counts_df.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), max_lag.otherwise(0)))
        )
        .withColumn("day", F.date_add("day", 7 * lag_weeks))
        .groupBy("table_name", "day")
        .agg(current_count.alias("row_count"), baseline.alias("usual_count"))
        .filter(expected.isNotNull() & (larger >= MIN_ANOMALY_RATIO * smaller))
        .filter(F.sqrt(larger) - F.sqrt(smaller) >= MIN_ANOMALY_DEVIATIONS / 2)
        .withColumn("side", F.when(actual > expected, "high").otherwise("low"))
    )


def _weeks_between(start: Column | str, end: Column | str) -> Column:
    return (F.datediff(end, start) / 7).cast("int")


def find_mismatched_values(
    copy_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return values in ``copy_df`` that match no stored row with the same key, as strings.

    Each mismatch includes the minimum ``stored_value`` for its key and column. Keys present on only
    one side are ignored. Nulls in the copy are skipped, but the rest of the row is still compared.
    Values are compared as sets, so rows that share a key are never matched pairwise.
    """
    with small_tasks(copy_df, stored_df):
        return materialize(_find_mismatches(copy_df, stored_df, key))


def _find_mismatches(copy_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    common_keys_df = materialize(
        copy_df.select(key).distinct().join(stored_df.select(key).distinct(), key)
    )
    fields = {
        name: f"string({name}) AS copy_value" for name in copy_df.columns if name != key
    }
    group_keys = [key, "column_name"]

    def unpivot_matched_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        matched_df = skew_join(df, common_keys_df, key, "left_semi")
        return prepend_literal_columns(
            unpivot_columns(matched_df, fields, key), is_stored=is_stored
        )

    values_df = (
        union_by_name(
            [
                unpivot_matched_rows(copy_df, False).dropna(subset="copy_value"),
                unpivot_matched_rows(stored_df, True),
            ]
        )
        .groupBy(*group_keys, "copy_value")
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    min_stored_value = F.min(F.when(F.col("is_stored"), F.col("copy_value")))
    min_stored_df = values_df.groupBy(*group_keys).agg(
        min_stored_value.alias("stored_value")
    )
    return skew_join(
        values_df.filter(~F.col("is_stored")).drop("is_stored"),
        min_stored_df,
        group_keys,
    )
