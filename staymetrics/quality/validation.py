"""Checks for data loss, duplicates and orphaned references that loading would produce."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.bookings import booking_week, is_confirmed, sum_money
from staymetrics.functions.conversion import convert
from staymetrics.functions.text import concat_matching_names
from staymetrics.operators.cleaning import apply_types, curate, is_incomplete, trim_text
from staymetrics.operators.frames import unpivot_columns, union_by_name
from staymetrics.operators.skew import skew_join
from staymetrics.quality.columns import COLUMN_KEYS, Tables, union_table_reports
from staymetrics.schemas import BOOKINGS, PRICE_TYPE, Table
from staymetrics.sources.scratch import materialize

VALIDATED = "validated"
QUARANTINE = "quarantine"

# SQL failure conditions by rule name. A condition that evaluates to null is not a violation.
BOOKING_RULES = {
    "missing_value": " OR ".join(f"{name} IS NULL" for name in BOOKINGS.columns),
    "failed_conversion": " OR ".join(
        f"({name} IS NOT NULL AND typed.{name} IS NULL)"
        for name in BOOKINGS.converted_columns
    ),
    "no_nights": "typed.checkout_date <= typed.checkin_date",
    "booked_after_checkin": "typed.booking_date > typed.checkin_date",
    "price_not_positive": "typed.total_price <= 0",
    "unknown_listing": "apartment_id IS NOT NULL AND is_listed IS NULL",
}


def cast_failure_report(tables: Tables) -> DataFrame:
    """Count occurrences of each string that would become null when cast to its declared type."""

    def find_cast_failures(table: Table, df: DataFrame) -> DataFrame:
        cast_columns = table.converted_columns
        unpivoted_df = unpivot_columns(
            trim_text(df), {c: f"{c} AS failed_text" for c in cast_columns}
        )
        when_clauses = (
            f"WHEN '{name}' THEN {convert('failed_text', table.columns[name])} IS NULL"
            for name in cast_columns
        )
        return unpivoted_df.filter(
            f"failed_text IS NOT NULL AND CASE column_name {' '.join(when_clauses)} END"
        )

    grouped_failures = union_table_reports(tables, find_cast_failures).groupBy(
        *COLUMN_KEYS, "failed_text"
    )
    return grouped_failures.agg(F.count("*").alias("occurrences"))


def repeated_key_report(tables: Tables) -> DataFrame:
    """Report duplicate keys and the columns in which their rows differ.

    Keys are counted first so that only rows with duplicate keys are compared in full.
    """

    def build_report(table: Table, df: DataFrame) -> DataFrame:
        conflict_conditions = {
            name: f"count({name}) BETWEEN 1 AND count(*) - 1 OR min({name}) != max({name})"
            for name in table.columns
            if name != table.key
        }
        duplicate_keys_df = df.groupBy(table.key).count().filter("count > 1")
        return (
            trim_text(skew_join(df, duplicate_keys_df, table.key, "left_semi"))
            .groupBy(*df.columns)
            .count()
            .groupBy(F.col(table.key).alias("key_value"))
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("distinct_rows"),
                F.expr(concat_matching_names(conflict_conditions)).alias(
                    "differing_columns"
                ),
            )
        )

    return union_table_reports(tables, build_report)


def check_bookings(bookings_df: DataFrame, apartments_df: DataFrame) -> DataFrame:
    """Return each delivered booking, trimmed, with its ``typed`` values and rule violations.

    Listing IDs are materialized first so both sides of the join read directly from a shuffle, if
    one is needed. Adaptive query execution can then split a skewed listing without an extra scan.
    """
    listing_ids_df = apartments_df.selectExpr(
        "id AS apartment_id", "true AS is_listed"
    ).distinct()
    cast_columns = BOOKINGS.converted_columns
    casts_sql = ", ".join(
        f"{convert(name, BOOKINGS.columns[name])} AS {name}" for name in cast_columns
    )
    joined_df = trim_text(bookings_df).join(
        materialize(listing_ids_df), "apartment_id", "left"
    )
    typed_df = joined_df.selectExpr("*", f"struct({casts_sql}) AS typed")
    return typed_df.selectExpr(
        *BOOKINGS.columns, "typed", f"{concat_matching_names(BOOKING_RULES)} AS reasons"
    )


def validate_bookings(
    bookings_df: DataFrame, apartments_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return valid bookings (typed) and quarantined ones (trimmed, with ``reasons``).

    A single pass writes both partitions: ``<output_dir>/verdict=validated`` and
    ``<output_dir>/verdict=quarantine``.
    """
    cast_columns = BOOKINGS.converted_columns
    checked_df = check_bookings(bookings_df, apartments_df).selectExpr(
        *(
            f"typed.{name}" if name in cast_columns else name
            for name in BOOKINGS.columns
        ),
        f"if(reasons = '', NULL, struct({', '.join(cast_columns)})) AS as_text",
        "reasons",
        f"if(reasons = '', '{VALIDATED}', '{QUARANTINE}') AS verdict",
    )
    checked_df.write.mode("overwrite").partitionBy("verdict").parquet(output_dir)
    stored_df = bookings_df.sparkSession.read.schema(checked_df.schema).parquet(
        output_dir
    )
    quarantine_columns = (
        f"as_text.{name}" if name in cast_columns else name for name in BOOKINGS.columns
    )
    return (
        stored_df.filter(F.col("verdict") == VALIDATED).select(*BOOKINGS.columns),
        stored_df.filter(F.col("verdict") == QUARANTINE).select(
            *quarantine_columns, "reasons"
        ),
    )


def orphan_references(child_tables: Tables, parent_tables: Tables) -> DataFrame:
    """Find listings referenced by a curated child table but missing from a curated parent table.

    Both inputs are passed as delivered, so IDs ``dropped`` by cleaning can be distinguished from
    ``unknown`` ones. A single aggregation reduces all tables to one row per listing.
    """
    child_keys_df = union_table_reports(
        child_tables, lambda table, df: curate(df, table)[["apartment_id"]]
    )
    parent_keys_df = union_table_reports(
        parent_tables,
        lambda table, df: trim_text(df).select(
            F.col("id").alias("apartment_id"),
            (~is_incomplete(df, table)).alias("is_kept"),
        ),
    )

    def is_from_table(table: Table) -> Column:
        return F.col("table_name") == table.name

    def check_reference(child: Table, parent: Table) -> Column:
        is_curated = F.bool_or(F.when(is_from_table(parent), F.col("is_kept")))
        return F.struct(
            F.lit(child.name).alias("child_table"),
            F.lit(parent.name).alias("parent_table"),
            "apartment_id",
            F.count_if(is_from_table(child)).alias("child_rows"),
            F.when(is_curated.isNull(), "unknown")
            .when(~is_curated, "dropped")
            .alias("cause"),
        )

    reference_checks = F.array(
        *(
            check_reference(child, parent)
            for child, parent in product(child_tables, parent_tables)
        )
    )
    return (
        union_by_name([child_keys_df, parent_keys_df])
        .groupBy("apartment_id")
        .agg(reference_checks.alias("verdicts"))
        .select(F.inline("verdicts"))
        .filter((F.col("child_rows") > 0) & F.col("cause").isNotNull())
    )


def reconcile_layer_revenue(bookings_df: DataFrame) -> DataFrame:
    """Reconcile weekly confirmed revenue across the raw, curated and presentation layers."""
    price = F.col("total_price")
    row_count = F.col("count")
    has_missing_values = F.col("is_incomplete")
    distinct_bookings_df = (
        trim_text(bookings_df)
        .filter(is_confirmed())
        .groupBy(*bookings_df.columns)
        .count()
        .withColumn("is_incomplete", is_incomplete(bookings_df, BOOKINGS))
    )
    revenue_exprs = {
        "raw_revenue": price * row_count,
        "repeat_revenue": price * (row_count - 1),
        "incomplete_revenue": F.when(has_missing_values, price),
        "curated_revenue": F.when(~has_missing_values, price),
    }
    presentation_revenue = F.col("curated_revenue").try_cast(PRICE_TYPE)
    return (
        apply_types(distinct_bookings_df, BOOKINGS)
        .groupBy(booking_week(), "apartment_id")
        .agg(*(F.sum(amount).alias(name) for name, amount in revenue_exprs.items()))
        .groupBy("week")
        .agg(
            *(sum_money(name).alias(name) for name in revenue_exprs),
            sum_money(presentation_revenue).alias("presented_revenue"),
        )
    )
