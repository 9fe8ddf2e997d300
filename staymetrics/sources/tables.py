"""Readers for the delivered tables, stored in one directory as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staymetrics import schemas
from staymetrics.operators.cleaning import curate
from staymetrics.schemas import CURATED, Table
from staymetrics.sources.files import FileSystem
from staymetrics.sources.warehouse import FolderWarehouse

# Loads a table as a DataFrame, from a directory of files or a database.
Source = Callable[[Table], DataFrame]


def parquet_source(spark: SparkSession, data_dir: str) -> Source:
    """Return a source that reads tables from ``data_dir``, including undeclared columns."""
    return lambda table: spark.read.parquet(_location(data_dir, table))


def read_delivered(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's declared columns as delivered, without cleaning."""
    return spark.read.schema(table.delivered_schema).parquet(_location(data_dir, table))


def read_delivered_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read multiple tables as delivered and return their DataFrames keyed by table."""
    return {table: read_delivered(spark, data_dir, table) for table in tables}


def read_curated(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Return a curated table from a directory of delivered tables or a warehouse root.

    A warehouse already stores the curated table, which avoids the deduplication shuffle and enables
    column pruning and predicate pushdown. A partially written table raises ``MissingInput``.
    """
    curated_path = f"{data_dir}/{CURATED}/{table.name}"
    if FileSystem(spark, curated_path).exists(curated_path):
        return FolderWarehouse(spark, data_dir).read(
            CURATED, table.name, table.typed_schema
        )
    return curate(read_delivered(spark, data_dir, table), table)


@dataclass(frozen=True)
class CuratedTables:
    """Accessors for a directory's curated tables, under the names used in reports."""

    spark: SparkSession
    data_dir: str

    @property
    def apartments(self) -> DataFrame:
        """The listings with their asking prices."""
        return read_curated(self.spark, self.data_dir, schemas.APARTMENTS)

    @property
    def attributes(self) -> DataFrame:
        """The features and locations of the listings."""
        return read_curated(self.spark, self.data_dir, schemas.APARTMENT_ATTRIBUTES)

    @property
    def edits(self) -> DataFrame:
        """Snapshots of the listings after each update."""
        return read_curated(self.spark, self.data_dir, schemas.APARTMENT_UPDATES)

    @property
    def bookings(self) -> DataFrame:
        """All bookings, regardless of status."""
        return read_curated(self.spark, self.data_dir, schemas.BOOKINGS)

    @property
    def views(self) -> DataFrame:
        """Listing views by user and date."""
        return read_curated(self.spark, self.data_dir, schemas.USER_VIEWING)


def _location(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"
