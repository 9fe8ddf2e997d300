"""Table profiling: row previews, missing values, type inference and cardinality estimates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.analytics.estimates import HLL_REGISTER_BITS
from staymetrics.functions.conversion import MANTISSA
from staymetrics.functions.text import has_text, quoted
from staymetrics.operators.cleaning import replace_columns, text_columns, trim_text
from staymetrics.operators.frames import (
    unpivot_columns,
    union_by_name,
    summarize_columns,
)
from staymetrics.quality.columns import (
    COLUMN_KEYS,
    UnpivotedValues,
    Tables,
    union_table_reports,
    count_values_where,
)
from staymetrics.schemas import Table

# Pre-merge sketches into this many groups so no single task merges one from every partition.
MERGE_GROUPS = 256

# A value is classified by the first pattern it matches, falling back to "other".
_PATTERNS = {
    "whole": r"^[+-]?\d++\z",
    "fractional": rf"^{MANTISSA}(?:[eE][+-]?\d++)?\z",
    "boolean": r"(?i)^(?:true|false)\z",
}


def head_and_tail(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first and last rows ordered by all columns, numbered within each ``side``."""

    def take_rows(side: str, sort_order: Callable[[str], Column]) -> DataFrame:
        limited_df = df.orderBy(*(sort_order(quoted(c)) for c in df.columns)).limit(
            num_rows
        )
        return (
            limited_df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
            .select(F.posexplode("rows").alias("index", "row"))
            .select(
                F.lit(side).alias("side"), (F.col("index") + 1).alias("row_no"), "row.*"
            )
        )

    return union_by_name([take_rows("head", F.asc), take_rows("tail", F.desc)])


def preview_tables(tables: Tables, num_rows: int = 5) -> DataFrame:
    """Unpivot each table's first and last rows to strings, with each column's ``inferred_type``."""

    def build_preview(_: Table, df: DataFrame) -> DataFrame:
        positional_df = df.toDF(*(f"value_{i}" for i in range(len(df.columns))))
        fields = {
            name: f"string(value_{i}) AS cell_value"
            for i, name in enumerate(df.columns)
        }
        return unpivot_columns(
            head_and_tail(positional_df, num_rows), fields, "side", "row_no"
        )

    types_df = F.broadcast(infer_column_types(tables))
    preview_df = union_table_reports(tables, build_preview).join(types_df, COLUMN_KEYS)
    id_columns = ("table_name", "side", "row_no", "column_name", "column_position")
    return preview_df.select(*id_columns, "cell_value", "inferred_type")


def missing_counts(tables: Tables) -> DataFrame:
    """For each column, count rows, null or blank values, and rows missing only that column."""

    def build_report(_: Table, df: DataFrame) -> DataFrame:
        columns = {name: quoted(name) for name in df.columns}
        null_flags = {
            name: f"int({column} IS NULL)" for name, column in columns.items()
        }
        blank_flags = {
            name: f"int(NOT {has_text(columns[name])})" for name in text_columns(df)
        }
        missing_flags_df = replace_columns(df, null_flags | blank_flags).selectExpr(
            "*", f"int({' + '.join(columns.values())} = 1) AS _is_only_gap"
        )
        stats_sql = """
            count(*) AS row_count,
            coalesce(sum({gap}), 0) AS missing,
            coalesce(sum({gap} * _is_only_gap), 0) AS only_gap_rows
        """
        return summarize_columns(
            missing_flags_df,
            {c: stats_sql.format(gap=flag) for c, flag in columns.items()},
        )

    return union_table_reports(tables, build_report)


def columns_with_missing(tables: Tables) -> DataFrame:
    """Return the columns that have missing values, with the fraction of rows affected."""
    missing_share = (F.col("missing") / F.col("row_count")).alias("missing_share")
    incomplete_df = missing_counts(tables).filter(F.col("missing") > 0)
    return incomplete_df.select(*COLUMN_KEYS, "missing", missing_share, "only_gap_rows")


def infer_column_types(tables: Tables) -> DataFrame:
    """Count each column's values by format and infer the narrowest type that fits them all."""
    fields = {
        table: {
            name: f"string({quoted(name)}) AS text, {data_type in ('int', 'bigint')} AS is_whole"
            for name, data_type in df.dtypes
        }
        for table, df in tables.items()
    }
    unpivoted = UnpivotedValues(tables, fields)
    value_type = F.when(F.col("is_whole"), "whole")
    for name, pattern in _PATTERNS.items():
        value_type = value_type.when(F.col("text").rlike(pattern), name)
    type_conditions = {
        f"{name}_values": F.col("kind") == name for name in (*_PATTERNS, "other")
    }
    type_counts_df = (
        unpivoted.rows.filter("text IS NOT NULL")
        .groupBy("column_no", value_type.otherwise("other").alias("kind"))
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("non_null_count"),
            *(
                count_values_where(condition).alias(name)
                for name, condition in type_conditions.items()
            ),
        )
    )
    non_null_count = F.col("non_null_count")
    integer_count = F.col("whole_values")
    inferred_type = (
        F.when(non_null_count == 0, "empty")
        .when(integer_count == non_null_count, "integer")
        .when(integer_count + F.col("fractional_values") == non_null_count, "float")
        .when(F.col("boolean_values") == non_null_count, "boolean")
        .otherwise("text")
    )
    return (
        unpivoted.report(type_counts_df)
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
    )


def estimate_distinct_values(tables: Tables) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def partial_agg(column: str) -> Column:
        sketch_sql = f"hll_sketch_agg({column}, {HLL_REGISTER_BITS})"
        return F.expr(
            f"struct(count({column}) AS present, {sketch_sql} AS sketch) AS {column}"
        )

    def final_agg_sql(column: str) -> str:
        return f"""
            coalesce(sum({column}.present), 0) AS value_count,
            hll_sketch_estimate(hll_union_agg({column}.sketch)) AS distinct_estimate
        """

    def build_report(_: Table, df: DataFrame) -> DataFrame:
        sketches_df = (
            trim_text(df)
            .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_group"))
            .agg(*(partial_agg(quoted(name)) for name in df.columns))
        )
        return summarize_columns(
            sketches_df, {name: final_agg_sql(quoted(name)) for name in df.columns}
        )

    return union_table_reports(tables, build_report)
