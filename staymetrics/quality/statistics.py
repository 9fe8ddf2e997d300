"""Exact column-level summary statistics.

Tables are scanned once to count each distinct value per column, and all statistics are derived
from those counts. All columns share that one shuffle, and partial aggregation means even a heavily
skewed value is shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from staymetrics.functions.conversion import convert
from staymetrics.functions.text import quoted
from staymetrics.operators.cleaning import replace_columns, text_columns
from staymetrics.operators.quantiles import (
    QUARTILES,
    exact_quartiles,
    count_distinct_rows,
)
from staymetrics.quality.columns import (
    COLUMN_KEYS,
    UnpivotedValues,
    Tables,
    most_frequent,
    count_values_where,
)
from staymetrics.schemas import Table

TEXT_STATS = ("unique_values", "top_value", "top_count")
NUMERIC_STATS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def describe_text(tables: Tables) -> DataFrame:
    """Compute the count, distinct count and mode of every string column."""
    fields = {
        table: {name: f"{quoted(name)} AS text" for name in text_columns(df)}
        for table, df in tables.items()
    }
    unpivoted = UnpivotedValues(tables, fields)
    stats_df = unpivoted.report(
        _compute_text_stats(unpivoted.rows.groupBy("column_no", "text").count())
    )
    stats_df = stats_df.fillna(0, ["value_count", "unique_values"])
    return stats_df.select(*COLUMN_KEYS, "value_count", *TEXT_STATS)


def describe_numeric(measures: Tables) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of integer and decimal columns."""
    fields = {
        table: {
            field.name: _fixed_point_sql(quoted(field.name), field.dataType)
            for field in df.schema
        }
        for table, df in measures.items()
    }
    unpivoted = UnpivotedValues(measures, fields)
    stats_df = unpivoted.report(
        *_compute_numeric_stats(count_distinct_rows(unpivoted.rows))
    )
    value_count = F.coalesce("numbers", F.lit(0)).alias("value_count")
    return stats_df.select(*COLUMN_KEYS, value_count, *NUMERIC_STATS)


def profile_tables(tables: Tables) -> DataFrame:
    """Report each column's missing count, plus numeric or text statistics by declared type."""
    numeric_columns = {
        table.name: table.columns_of("bigint", "int", "decimal") for table in tables
    }

    def build_select_list(table: Table, name: str, actual_type: str) -> str:
        column = quoted(name)
        if name not in numeric_columns[table.name]:
            return (
                f"string({column}) AS text, int(NULL) AS per_one, bigint(NULL) AS units"
            )
        declared_type = table.columns[name]
        typed_expr = (
            column
            if actual_type == declared_type
            else convert(f"string({column})", declared_type)
        )
        # For numeric columns, ``text`` only needs to record whether the value is null.
        return f"nvl2({column}, '', NULL) AS text, {_fixed_point_sql(typed_expr, DataType.fromDDL(declared_type))}"

    fields = {
        table: {
            name: build_select_list(table, name, data_type)
            for name, data_type in df.dtypes
        }
        for table, df in tables.items()
    }
    unpivoted = UnpivotedValues(tables, fields)
    counts_df = count_distinct_rows(unpivoted.rows)
    qualified_numeric_columns = [
        f"{table}.{name}" for table, names in numeric_columns.items() for name in names
    ]
    is_text = ~F.concat_ws(".", *COLUMN_KEYS).isin(qualified_numeric_columns)
    return (
        unpivoted.report(
            _compute_text_stats(counts_df), *_compute_numeric_stats(counts_df)
        )
        .fillna(0, ["value_count", "missing", "unique_values"])
        .select(
            *COLUMN_KEYS,
            F.when(is_text, "text").otherwise("numeric").alias("kind"),
            (F.col("value_count") + F.col("missing")).alias("row_count"),
            "missing",
            *(F.when(is_text, F.col(name)).alias(name) for name in TEXT_STATS),
            *NUMERIC_STATS,
        )
    )


def _fixed_point_sql(value_expr: str, data_type: DataType) -> str:
    """Build SQL that encodes a number as integer ``units`` with scale factor ``per_one``."""
    scale_factor = 10 ** getattr(data_type, "scale", 0)
    return f"{scale_factor} AS per_one, bigint({value_expr} * {scale_factor}) AS units"


def _compute_text_stats(counts_df: DataFrame) -> DataFrame:
    text = F.col("text")
    return counts_df.groupBy("column_no").agg(
        count_values_where(text.isNotNull()).alias("value_count"),
        count_values_where(text.isNull()).alias("missing"),
        F.count(text).alias("unique_values"),
        most_frequent(text).alias("top_value"),
        F.max(F.when(text.isNotNull(), F.col("count"))).alias("top_count"),
    )


def _compute_numeric_stats(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return moments with min and max, and quartiles, for each column that has numeric values."""
    group_keys = ["column_no", "per_one"]
    non_null_df = counts_df.filter("units IS NOT NULL")
    units = F.col("units").cast("double")
    count = F.col("count")
    means_df = non_null_df.groupBy(*group_keys).agg(
        (F.sum(units * count) / F.sum(count)).alias("mean_value")
    )
    sum_of_squares = F.sum(count * (units - F.col("mean_value")) ** 2)
    moments_df = (
        non_null_df.join(F.broadcast(means_df), group_keys)
        .groupBy(*group_keys, "mean_value")
        .agg(
            F.sum(count).alias("numbers"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_value"),
            F.min(units).alias("min_value"),
            F.max(units).alias("max_value"),
        )
    )
    quartiles_df = exact_quartiles(counts_df, group_keys, "units", fixed_groups=True)
    return _rescale_stats(moments_df), _rescale_stats(quartiles_df)


def _rescale_stats(stats_df: DataFrame) -> DataFrame:
    rescale_exprs = {name: f"double({name}) / per_one" for name in NUMERIC_STATS}
    return replace_columns(stats_df, rescale_exprs).drop("per_one")
