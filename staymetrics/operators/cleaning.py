"""Cleaning transformations that build the raw and curated layers from a source table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from staymetrics.functions.conversion import convert
from staymetrics.functions.text import quoted, trim_to_null
from staymetrics.schemas import Table

CURATION_COUNTS = (
    "rows_read",
    "repeats_dropped",
    "values_filled",
    "incomplete_dropped",
)


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when any of the columns is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def is_incomplete(df: DataFrame, table: Table) -> Column:
    """Flag trimmed rows that have a null in a column with no default value."""
    return any_null(name for name in df.columns if name not in table.defaults)


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions, preserving column order."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column and convert empty strings to null."""
    return replace_columns(
        df, {name: trim_to_null(quoted(name)) for name in text_columns(df)}
    )


def fill_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Fill nulls with the table's default values."""
    defaults = {
        name: value for name, value in table.defaults.items() if name in df.columns
    }
    return df.fillna(defaults) if defaults else df


def apply_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast trimmed columns to the table schema, skipping missing columns and keeping extra ones."""
    cast_exprs = {
        name: convert(f"string({quoted(name)})", table.columns[name])
        for name, current_type in df.dtypes
        if table.columns.get(name, current_type) != current_type
    }
    return replace_columns(df, cast_exprs)


def to_raw(source_df: DataFrame, table: Table) -> DataFrame:
    """Trim and cast the source data without dropping any rows."""
    return apply_types(trim_text(source_df), table)


def drop_incomplete_rows(source_df: DataFrame, table: Table) -> DataFrame:
    """Trim string columns and drop rows that are missing a required value.

    Trimming runs in a single-row generator, which blocks predicate pushdown. With a plain
    projection, every reference to a column in a downstream filter would re-evaluate the trim.
    """
    string_cols = [quoted(name) for name in text_columns(source_df)]
    df = source_df
    if string_cols:
        trim_sql = ", ".join(
            f"{trim_to_null(column)} AS {column}" for column in string_cols
        )
        df = df.selectExpr(
            f"* EXCEPT ({', '.join(string_cols)})", f"inline(array(struct({trim_sql})))"
        )
    return df.selectExpr(*map(quoted, source_df.columns)).filter(
        ~is_incomplete(df, table)
    )


def curate(source_df: DataFrame, table: Table) -> DataFrame:
    """Trim, deduplicate, fill defaults, drop incomplete rows and cast to the table schema.

    Deduplication compares the trimmed text, before filling and casting. Rows that only become
    identical after those steps are all kept, as are rows with a failed cast. Incomplete rows are
    filtered before the shuffle, which gives the same result while shuffling less data.
    """
    return apply_types(
        fill_defaults(drop_incomplete_rows(source_df, table).distinct(), table), table
    )


def curate_with_metrics(
    source_df: DataFrame, table: Table, observation: Observation
) -> DataFrame:
    """Like :func:`curate`, but record ``CURATION_COUNTS`` in ``observation`` in the same pass."""
    incomplete = is_incomplete(source_df, table)
    valid_df = (
        trim_text(source_df)
        .groupBy(*map(quoted, source_df.columns))
        .agg(F.count("*").alias("_copies"))
        .observe(
            observation,
            F.sum("_copies").alias("rows_read"),
            F.sum(F.col("_copies") - 1).alias("repeats_dropped"),
            F.sum(null_count(table.defaults.keys() & source_df.columns)).alias(
                "values_filled"
            ),
            F.count(F.when(incomplete, 1)).alias("incomplete_dropped"),
        )
        .filter(~incomplete)
        .drop("_copies")
    )
    return apply_types(fill_defaults(valid_df, table), table)
