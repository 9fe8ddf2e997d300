"""Atomic table loads into the warehouse through staged files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymetrics.sources.warehouse import FolderWarehouse


@dataclass(frozen=True)
class BulkLoad:
    """An idempotent bulk load into a layer, identified by the warehouse's ``load_id``.

    Completed steps are skipped, so a resumed or repeated load never appends the same data twice
    and no longer needs the source once the rows are staged.
    """

    warehouse: FolderWarehouse
    layer: str
    staging_folder: str

    def __post_init__(self) -> None:
        if not self.warehouse.load_id:
            raise ValueError("a bulk load appends, so its warehouse needs a load_id")

    def load(self, rows: DataFrame, table: str) -> None:
        """Stage the rows and append the staged files to the table."""
        if not self.warehouse.has_load(self.layer, table):
            self.warehouse.write(self.stage(rows, table), self.layer, table)

    def stage(self, rows: DataFrame, table: str) -> DataFrame:
        """Write the rows to the staging folder, unless already staged, and read them back."""
        folder = f"{self.staging_folder}/{self.warehouse.load_id}"
        staging = FolderWarehouse(rows.sparkSession, folder)
        if not staging.has_load(self.layer, table):
            staging.write(rows, self.layer, table)
        return staging.read(self.layer, table)
