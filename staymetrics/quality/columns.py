"""Helpers for building reports with one row per ``table_name`` and ``column_name``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.cleaning import trim_text
from staymetrics.operators.frames import (
    prepend_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from staymetrics.schemas import Table

Tables = Mapping[Table, DataFrame]

COLUMN_KEYS = ["table_name", "column_name"]


def union_table_reports(
    tables: Tables, build_report: Callable[[Table, DataFrame], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results with a ``table_name`` column."""
    return union_by_name(
        prepend_literal_columns(build_report(table, df), table_name=table.name)
        for table, df in tables.items()
    )


class UnpivotedValues:
    """Selected columns of several tables, trimmed and unpivoted to one value per row.

    ``fields`` maps each table and column to the SQL select list evaluated for its values. ``rows``
    identifies columns by ``column_no``, which is cheaper to group by than table and column names.
    """

    def __init__(
        self, tables: Tables, fields: Mapping[Table, Mapping[str, str]]
    ) -> None:
        columns = [(table, name) for table in fields for name in fields[table]]
        self._tables = tables
        self._numbers = {column: column_no for column_no, column in enumerate(columns)}

        def unpivot_table(table: Table) -> DataFrame:
            struct_exprs = (
                f"struct({self._numbers[table, name]} AS column_no, {select_list})"
                for name, select_list in fields[table].items()
            )
            return trim_text(tables[table]).selectExpr(
                f"inline(array({', '.join(struct_exprs)}))"
            )

        self.rows = union_by_name(
            unpivot_table(table) for table in fields if fields[table]
        )

    def report(self, *stats_dfs: DataFrame) -> DataFrame:
        """Join each column's table, name and position to stats with one row per ``column_no``."""
        report_df = create_small_dataframe(
            self.rows.sparkSession,
            [
                (
                    column_no,
                    table.name,
                    name,
                    self._tables[table].columns.index(name) + 1,
                )
                for (table, name), column_no in self._numbers.items()
            ],
            "column_no int, table_name string, column_name string, column_position int",
        )
        for stats_df in stats_dfs:
            report_df = report_df.join(F.broadcast(stats_df), "column_no", "left")
        return report_df.drop("column_no")


def count_values_where(condition: Column) -> Column:
    """Sum the ``count`` column over the rows that match the condition."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def most_frequent(value: Column) -> Column:
    """Return the non-null value with the highest ``count``, breaking ties by smallest value."""
    sort_key = F.struct(-F.col("count"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
