"""Repair manually exported tables, which use day-first date formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.conversion import (
    parse_mixed_day_first_date,
    parse_strict_day_first_date,
)
from staymetrics.functions.text import has_text, concat_matching_names, quoted
from staymetrics.operators.cleaning import (
    apply_types,
    drop_incomplete_rows,
    fill_defaults,
    replace_columns,
    trim_text,
)
from staymetrics.operators.frames import with_pushdown_barrier, summarize_columns
from staymetrics.operators.parallel import run_in_parallel
from staymetrics.quality.columns import (
    COLUMN_KEYS,
    UnpivotedValues,
    Tables,
    union_table_reports,
    most_frequent,
    count_values_where,
)
from staymetrics.schemas import ORIGIN_BY_SOURCE_TABLE, ORIGIN_APARTMENTS, Table
from staymetrics.sources.csv import read_csv, write_csv
from staymetrics.sources.tables import Source


def parse_date(column: str, table: Table) -> str:
    """Build SQL to parse an exported date. Listings use one format; other exports mix several."""
    return (
        parse_strict_day_first_date(column)
        if table is ORIGIN_APARTMENTS
        else parse_mixed_day_first_date(column)
    )


def _with_parsed_dates(trimmed_df: DataFrame, table: Table) -> DataFrame:
    """Parse the exported date columns, setting unparseable values to null."""
    return replace_columns(
        trimmed_df, {c: parse_date(c, table) for c in table.columns_of("date")}
    )


def repair(df: DataFrame, table: Table) -> DataFrame:
    """Trim strings, fill defaults and normalize dates to ``yyyy-MM-dd`` strings or null."""
    parsed_df = _with_parsed_dates(fill_defaults(trim_text(df), table), table)
    return replace_columns(
        parsed_df, {name: f"string({name})" for name in table.columns_of("date")}
    )


def parse_export_rows(df: DataFrame, table: Table) -> DataFrame:
    """Cast all exported rows to the declared schema, with null for missing or invalid values."""
    return apply_types(
        _with_parsed_dates(fill_defaults(trim_text(df), table), table), table
    )


def get_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    """Cast exported rows to the declared schema, dropping any with missing or invalid values."""
    parsed_df = _with_parsed_dates(
        fill_defaults(drop_incomplete_rows(df, table), table), table
    )
    return apply_types(parsed_df, table).dropna()


def repaired_source(export_source: Source) -> Source:
    """Wrap a source of manual exports, normalizing its dates so the batch can load it."""
    return lambda table: repair(export_source(table), ORIGIN_BY_SOURCE_TABLE[table])


def rows_with_any_null(df: DataFrame) -> DataFrame:
    """Return rows that contain a null, listing the affected columns in ``null_columns``."""
    null_columns = F.expr(
        concat_matching_names({name: f"{quoted(name)} IS NULL" for name in df.columns})
    )
    return df.withColumn("null_columns", with_pushdown_barrier(null_columns)).filter(
        "null_columns != ''"
    )


def unparsed_date_counts(tables: Tables) -> DataFrame:
    """Count missing, parsed and unparseable dates per column, with the most frequent failure."""
    fields = {
        table: {
            name: f"{name} AS text, {parse_date(name, table)} IS NOT NULL AS is_parsed"
            for name in table.columns_of("date")
        }
        for table in tables
    }
    unpivoted = UnpivotedValues(tables, fields)
    text = F.col("text")
    is_parsed = F.col("is_parsed")
    stats_df = (
        unpivoted.rows.groupBy(
            "column_no", is_parsed, F.when(~is_parsed, text).alias("text")
        )
        .count()
        .groupBy("column_no")
        .agg(
            count_values_where(~is_parsed & text.isNull()).alias("missing"),
            count_values_where(is_parsed).alias("parsed"),
            count_values_where(text.isNotNull()).alias("unparsed"),
            most_frequent(text).alias("top_unparsed"),
        )
    )
    return unpivoted.report(stats_df).fillna(0).drop("column_position")


def repair_and_export(
    spark: SparkSession, tables: Tables, output_dir: str
) -> DataFrame:
    """Export repaired tables to ``<output_dir>/<table>_cleaned`` and report the repaired columns.

    Two reports for correcting the source data are written alongside the exports:
    ``unparsed_dates`` and, if the listings table is included, ``incomplete_listings``.
    """
    outputs = {
        f"{table.name}_cleaned": repair(df, table) for table, df in tables.items()
    }
    outputs["unparsed_dates"] = unparsed_date_counts(tables)
    if ORIGIN_APARTMENTS in tables:
        listings_df = outputs[f"{ORIGIN_APARTMENTS.name}_cleaned"]
        outputs["incomplete_listings"] = rows_with_any_null(listings_df)

    def export(name: str) -> DataFrame:
        write_csv(outputs[name], f"{output_dir}/{name}")
        return read_csv(spark, f"{output_dir}/{name}")

    exported = dict(zip(outputs, run_in_parallel(spark, export, outputs)))

    def build_report(table: Table, df: DataFrame) -> DataFrame:
        repaired_columns = [*table.defaults, *table.columns_of("date")]
        missing_count_exprs = {
            name: f"count_if(NOT {has_text(name)}) AS missing_before"
            for name in repaired_columns
        }
        before_df = summarize_columns(df, missing_count_exprs)
        after_df = summarize_columns(
            exported[f"{table.name}_cleaned"],
            {name: _export_stats_sql(name) for name in repaired_columns},
        )
        return before_df.join(after_df, "column_name")

    return union_table_reports(tables, build_report).select(
        *COLUMN_KEYS,
        "row_count",
        "missing_before",
        "missing_after",
        "distinct_values",
        "min_value",
        "max_value",
    )


def _export_stats_sql(column: str) -> str:
    return f"""
        count(*) AS row_count,
        count(*) - count({column}) AS missing_after,
        count(DISTINCT {column}) AS distinct_values,
        min({column}) AS min_value,
        max({column}) AS max_value
    """
