"""Storage backends for the three warehouse layers: directories, the Spark catalog or a database.

Every load is a full load, so it overwrites its table by default. A warehouse with a ``load_id``
overwrites only the rows written under that ID and preserves other loads, so retrying an
interrupted load is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.functions.text import literal
from staymetrics.sources.database import Database
from staymetrics.sources.files import FileSystem

LOAD_ID = "load_id"


class MissingInput(LookupError):
    """Raised when a required table is missing or only partially written."""


class Warehouse(Protocol):
    """Interface for reading and writing tables by layer and name."""

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table, or raise :class:`MissingInput` if it is missing or incomplete."""

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Write a DataFrame to a table."""


@dataclass(frozen=True)
class FolderWarehouse:
    """Warehouse backed by files at ``<root>/<layer>/<table>``, in any Spark format with ``options``.

    Each appended load has its own subdirectory, which readers skip until it is complete.
    """

    spark: SparkSession
    root: str
    load_id: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, layer: str, table: str, schema: str | None = None) -> DataFrame:
        """Read a table's completed loads, or raise :class:`MissingInput` if there are none."""
        table_dir = f"{self.root}/{layer}/{table}"
        fs = FileSystem(self.spark, table_dir)
        paths = fs.finished_folders(f"{table_dir}/{LOAD_ID}=*")
        if fs.is_finished(table_dir):
            paths.append(
                f"{table_dir}/part-*"
                if fs.matches(f"{table_dir}/{LOAD_ID}=*")
                else table_dir
            )
        if not paths:
            raise MissingInput(f"{table_dir} is missing or half written")
        return self.spark.read.load(paths, self.format, schema, **self.options)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Overwrite the table, or only this load's subdirectory if ``load_id`` is set."""
        df.write.save(
            self._load_folder(layer, table), self.format, "overwrite", **self.options
        )

    def has_load(self, layer: str, table: str) -> bool:
        """Return whether this load has been fully written to the table."""
        return FileSystem(self.spark, self.root).is_finished(
            self._load_folder(layer, table)
        )

    def _load_folder(self, layer: str, table: str) -> str:
        partition_suffix = (
            f"/{LOAD_ID}={quote(self.load_id, safe='')}" if self.load_id else ""
        )
        return f"{self.root}/{layer}/{table}{partition_suffix}"


@dataclass(frozen=True)
class CatalogWarehouse:
    """Warehouse backed by the session catalog, with tables queryable in SQL as ``<layer>.<table>``.

    Tables that receive appended loads are partitioned by ``load_id`` from their first load.
    """

    spark: SparkSession
    load_id: str | None = None

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table, or raise :class:`MissingInput` if it does not exist."""
        if not self.spark.catalog.tableExists(f"{layer}.{table}"):
            raise MissingInput(f"the catalog has no {layer}.{table}")
        return self.spark.table(f"{layer}.{table}").drop(LOAD_ID)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Overwrite the table, or only this load's partition if ``load_id`` is set."""
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:layer)", {"layer": layer}
        )
        qualified_name = f"{layer}.{table}"
        tagged_df = df.withColumn(LOAD_ID, F.lit(self.load_id))
        if not self.load_id:
            df.write.mode("overwrite").saveAsTable(qualified_name)
        elif not self.spark.catalog.tableExists(qualified_name):
            tagged_df.write.partitionBy(LOAD_ID).saveAsTable(qualified_name)
        else:
            target_partition = (
                f"{qualified_name} PARTITION ({LOAD_ID} = {literal(self.load_id)})"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {target_partition} BY NAME SELECT * FROM {{rows}}",
                rows=df,
            )


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Warehouse backed by database tables named ``<layer>.<table>``.

    Tables that receive appended loads have a ``load_id`` column from their first load.
    """

    database: Database
    load_id: str | None = None

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table, or raise :class:`MissingInput` if it does not exist."""
        if not self.database.has_table(f"{layer}.{table}"):
            raise MissingInput(f"the database has no {layer}.{table}")
        return self.database.read_table(f"{layer}.{table}").drop(LOAD_ID)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        """Overwrite the table, or only this load's rows if ``load_id`` is set."""
        if self.load_id:
            self.database.write_part(df, f"{layer}.{table}", LOAD_ID, self.load_id)
        else:
            self.database.write_table(df, f"{layer}.{table}")
