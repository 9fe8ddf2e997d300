"""Helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymetrics.functions.text import literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a single-row generator so downstream filters don't each recompute it."""
    return F.explode(F.array(value))


def unpivot_columns(
    df: DataFrame, fields: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per entry of ``fields``, a map of ``column_name`` to SQL select list."""
    return df.selectExpr(*id_cols, f"inline({_build_struct_array_sql(fields)})")


def summarize_columns(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Compute one row of SQL aggregates per ``column_name`` in one pass, even for empty input."""
    return df.selectExpr(
        f"{_build_struct_array_sql(aggregates)} AS entries"
    ).selectExpr("inline(entries)")


def _build_struct_array_sql(fields: Mapping[str, str]) -> str:
    entries = (
        f"struct({literal(name)} AS column_name, {sql})" for name, sql in fields.items()
    )
    return f"array({', '.join(entries)})"


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend constant columns, such as the name of the table that the rows describe."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    Using an aggregate allows partial aggregation before the shuffle.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreak_cols)).alias("winner")
    )
    return max_rows.select(*keys, "winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a filter on ``row_number`` in every task before the shuffle, so a large group
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = list(rows)
    columns = {
        name: [row[i] for row in records] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
