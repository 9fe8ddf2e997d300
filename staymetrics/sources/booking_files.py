"""Parse partner booking CSV files, supplied as one row per line. Each file has its own header.

A field either contains no double quotes or is fully enclosed in them. Inside quotes, commas are
literal and a backslash escapes the next character. Spark's CSV reader would apply one header to
all files and parse stray quotes leniently, so the format is validated with regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.text import has_text
from staymetrics.operators.cleaning import to_raw
from staymetrics.operators.frames import with_pushdown_barrier
from staymetrics.operators.skew import skew_join
from staymetrics.schemas import BOOKINGS

HEADER_LINE = 1
KNOWN_FIELDS = (*BOOKINGS.columns, "guest_note")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_WELL_FORMED = rf"(?s)^{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"(?s)({_FIELD}),"
_QUOTING = r'(?s)\\(.)|"'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank data line with its ``fields``, any ``problem`` and its file's layout.

    The layout is the header's column count (``width``) and each known field's zero-based index
    (``<field>_at``).
    """
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS {name}_at"
        for name in KNOWN_FIELDS
    )
    layouts_df = _parse_headers(lines_df).selectExpr(
        "file_id", "size(names) AS width", *index_exprs
    )
    joined_df = skew_join(
        lines_df.filter(~_is_header() & ~_is_blank()), layouts_df, "file_id", "left"
    )
    error_reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(F.col("fields").isNull(), "stray_quote")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    return joined_df.withColumn("fields", with_pushdown_barrier(_fields())).withColumn(
        "problem", error_reason
    )


def read_bookings(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse each line once, write the results to ``output_dir`` and return the valid typed bookings.

    Fields missing from the header are null. Malformed lines are quarantined and can be read with
    :func:`read_quarantined_lines`.
    """
    is_valid = "problem IS NULL"
    key_columns = ("file_id", "line_no")
    field_exprs = (
        f"if({is_valid}, get(fields, {name}_at), NULL) AS {name}"
        for name in KNOWN_FIELDS
    )
    malformed_expr = f"if({is_valid}, NULL, struct(line_text, problem)) AS malformed"
    parsed_df = parse_lines(lines_df).selectExpr(
        *key_columns, *field_exprs, malformed_expr, f"{is_valid} AS is_good"
    )
    typed_df = to_raw(parsed_df, BOOKINGS)
    typed_df.write.mode("overwrite").partitionBy("is_good").parquet(output_dir)
    stored_df = lines_df.sparkSession.read.schema(typed_df.schema).parquet(output_dir)
    return stored_df.filter("is_good").select(*key_columns, *KNOWN_FIELDS)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the raw lines rejected by :func:`read_bookings`, with the reason in ``problem``."""
    malformed_ddl = "malformed struct<line_text: string, problem: string>"
    reader = spark.read.schema(
        f"file_id bigint, line_no bigint, {malformed_ddl}, is_good boolean"
    )
    return (
        reader.parquet(output_dir)
        .filter("NOT is_good")
        .select("file_id", "line_no", "malformed.*")
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the bookings schema and count its lines by status.

    Lines are pre-aggregated by field count, so only the aggregates are joined to the headers.
    """
    line_type = (
        F.when(_is_header(), "header").when(_is_blank(), "blank").otherwise("data")
    )
    line_counts_df = lines_df.groupBy(
        "file_id", line_type.alias("kind"), F.array_size(_fields()).alias("width")
    ).count()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_data = F.col("kind") == "data"
    file_stats_df = (
        line_counts_df.join(_parse_headers(lines_df), "file_id", "left")
        .groupBy("file_id", F.coalesce("names", F.array()).alias("names"))
        .agg(
            count_lines_where(F.col("kind") == "blank").alias("blank_lines"),
            count_lines_where(
                is_data & (F.col("width") == F.array_size("names"))
            ).alias("good_lines"),
            count_lines_where(is_data).alias("data_lines"),
        )
    )
    expected_columns = F.lit(list(BOOKINGS.columns))
    return file_stats_df.select(
        "file_id",
        F.concat_ws(",", F.sort_array(F.array_except(expected_columns, "names"))).alias(
            "missing_columns"
        ),
        F.concat_ws(",", F.sort_array(F.array_except("names", expected_columns))).alias(
            "extra_columns"
        ),
        (F.col("names") == expected_columns).alias("header_exact"),
        "blank_lines",
        "good_lines",
        (F.col("data_lines") - F.col("good_lines")).alias("malformed_lines"),
    )


def _is_header() -> Column:
    return F.col("line_no") == HEADER_LINE


def _is_blank() -> Column:
    return ~F.expr(has_text("line_text"))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(_is_header()).select(
        "file_id", F.split("line_text", ",").alias("names")
    )


def _fields() -> Column:
    """Split the line into unquoted fields, or return null if its quoting is invalid."""
    line = F.col("line_text")
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))
    unquoted_case = F.when(~line.contains('"'), F.split(line, ","))
    return unquoted_case.when(
        line.rlike(_WELL_FORMED), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTING, "$1")
    ).otherwise(field)
