"""Tests for batch pipeline failures, retries, restarts and archiving."""

from collections import Counter
from dataclasses import dataclass, field, replace
from pathlib import Path

import pytest

from staymetrics import catalog
from staymetrics.analytics.queries import top_listings
from staymetrics.plans import queries
from staymetrics.schemas import (
    APARTMENT_ATTRIBUTES,
    APARTMENTS,
    BOOKINGS,
    CURATED,
    USER_VIEWING,
)
from staymetrics.sources.warehouse import MissingInput, Warehouse
from tests.compare import bag
from tests.made_up import attributes, booking, make_delivered_df, listing

ROWS = {
    APARTMENT_ATTRIBUTES: [attributes(description='two\r\n"lines"')],
    APARTMENTS: [listing()],
    BOOKINGS: [booking(1), booking(1), booking(2, total_price=None)],
    USER_VIEWING: [],
}


def make_source(spark, rows_by_table):
    return lambda table: make_delivered_df(spark, table, rows_by_table[table])


def read_data_files(directory):
    return {file.name: file.read_bytes() for file in Path(directory).glob("part-*")}


@dataclass
class FlakyWarehouse:
    """Warehouse wrapper that counts writes and fails the first N per table after writing one row."""

    real: Warehouse
    faults: Counter
    writes: Counter = field(default_factory=Counter)

    def read(self, layer, table):
        return self.real.read(layer, table)

    def write(self, df, layer, table):
        self.writes[layer, table] += 1
        if self.writes[layer, table] <= self.faults[layer, table]:
            self.real.write(df.limit(1), layer, table)
            raise OSError("connection lost")
        self.real.write(df, layer, table)


def test_report_rejects_partially_written_layer(spark, tmp_path):
    (tmp_path / CURATED / "bookings" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInput, match="half written"):
        top_listings(spark, str(tmp_path))
