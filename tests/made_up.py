"""Builders for small edge-case test tables. All values, including corrupt ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staymetrics import schemas
from staymetrics.operators.cleaning import curate
from staymetrics.schemas import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LISTING_IDS = [-3, 0, *range(1, 60), 2**40]
USER_IDS = [-1, *range(1, 30), 2**33]
CITIES = ["Alder", "alder", "Birch, Old Town", "Céd", "Céd", "Alder\xa0", "ｚ", "🏠"]
BLANK = [None, "", "  ", "\t\n"]
BAD_DATES = [
    "NaT",
    "0000-00-00",
    "2021-02-30",
    "14/03/2021",
    "2021",
    "2021-3",
    "1970-01-01",
]
BAD_DATES += ["2099-12-31", "0001-01-01", "9999-12-31", "+2021-03-14", "2021-03-14x"]
BAD_AMOUNTS = [
    "$12",
    "12,50",
    "NaN",
    "NULL",
    "-40",
    "0",
    "99999999.99",
    "1e9",
    "1.205E+02",
    "١٢",
]
FREE_TEXT = [
    'say "hi", then \\"bye\\"',
    "two\r\nlines\nand\rmore",
    "N/A",
    "#1 \\",
    "長い" * 9_000,
]


def booking(booking_id: int | None = 1, **overrides: object) -> dict:
    """Build a source booking row from valid defaults and the given overrides."""
    defaults = {
        "booking_id": booking_id,
        "user_id": 1,
        "apartment_id": 1,
        "booking_date": "2021-03-01",
        "checkin_date": "2021-04-01",
        "checkout_date": "2021-04-03",
        "total_price": "100.00",
        "booking_status": "confirmed",
    }
    return defaults | overrides


def listing(listing_id: int | None = 1, **overrides: object) -> dict:
    """Build a source listing row from valid defaults and the given overrides."""
    defaults = {
        "id": listing_id,
        "title": "Loft",
        "price": "80.00",
        "is_active": "true",
        "listing_created_on": "2020-01-06",
        "last_modified_timestamp": "2021-01-01",
    }
    return defaults | overrides


def attributes(listing_id: int | None = 1, **overrides: object) -> dict:
    """Build a source listing attributes row from valid defaults and the given overrides."""
    defaults = {
        "id": listing_id,
        "bathrooms": "1",
        "bedrooms": "2",
        "fee": "10",
        "square_feet": "700",
        "latitude": "10",
        "longitude": "20",
        "pets_allowed": "Cats",
        "cityname": "Alder",
        "address": f"{listing_id} Mill Lane",
        "description": "Quiet.",
    }
    return defaults | overrides


def view(
    user_id: int | None = 1, apartment_id: int | None = 1, day: str = "2021-03-01"
) -> dict:
    """Build a source row for a listing view event."""
    return {"user_id": user_id, "apartment_id": apartment_id, "viewed_at": day}


def change(
    update_id: int, hour: int, change_kind: str, row: dict, week: int = 1
) -> dict:
    """Build a change data capture (CDC) record for a booking."""
    return row | {
        "update_id": update_id,
        "batch_date": date(2023, 1, 1) + timedelta(weeks=week),
        "changed_at": datetime(2023, 1, 1, hour, tzinfo=timezone.utc),
        "change_kind": change_kind,
    }


def as_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the table's source schema."""
    types = {
        name: ARROW_TYPES.get(dtype, pa.string())
        for name, dtype in table.columns.items()
    }
    schema = pa.schema(types | dict.fromkeys(table.converted_columns, pa.string()))
    return pa.Table.from_pylist(list(rows), schema)


def make_delivered_df(
    spark: SparkSession, table: Table, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the table's source schema."""
    return spark.createDataFrame(as_arrow(table, rows))


def curated(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Create a curated DataFrame from source rows."""
    return curate(make_delivered_df(spark, table, rows), table)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Sequence[dict]]) -> str:
    """Write all ten tables as Parquet; tables missing from `rows_by_table` are written empty."""
    for table in schemas.ALL_TABLES:
        pq.write_table(
            as_arrow(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate rows for all tables; low-cardinality keys force ties, duplicates and conflicts."""
    generator = _DirtyDataGenerator(seed)
    rows_by_table = {
        schemas.APARTMENTS: [generator.listing() for _ in range(110)],
        schemas.APARTMENT_ATTRIBUTES: [generator.attributes() for _ in range(120)],
        schemas.BOOKINGS: [generator.booking() for _ in range(700)],
        schemas.USER_VIEWING: [generator.view() for _ in range(900)],
        schemas.APARTMENT_UPDATES: [
            generator.listing() | {"update_id": n} for n in range(300)
        ],
        schemas.BOOKING_UPDATES: [generator.change(n) for n in range(300)],
    }
    generator.day_first = True
    rows_by_table[schemas.ORIGIN_APARTMENTS] = [generator.listing() for _ in range(60)]
    rows_by_table[schemas.ORIGIN_BOOKINGS] = [generator.booking() for _ in range(200)]
    rows_by_table[schemas.ORIGIN_VIEWING] = [generator.view() for _ in range(100)]
    with_duplicates = {
        table: rows + generator.choices(rows, k=len(rows) // 8)
        for table, rows in rows_by_table.items()
    }
    return with_duplicates | {schemas.BOOKING_FILE_LINES: _file_lines()}


class _DirtyDataGenerator(random.Random):
    day_first = False

    def spoiled(self, row: dict) -> dict:
        column = self.choice(list(row))
        if self.random() < 0.75:
            return row
        if not isinstance(row[column], str):
            return row | {column: None}
        return row | {column: self.choice([self.choice(BLANK), f" {row[column]}\r\n"])}

    def skewed(self, keys: Sequence[int]) -> int:
        return keys[2] if self.random() < 1 / 3 else self.choice(keys)

    def day(self, day_offset: int) -> str:
        if self.random() < 0.06:
            return self.choice(BAD_DATES)
        day = date(2022, 6, 1) + timedelta(days=day_offset)
        if self.day_first:
            time_suffix = self.choice(
                [""] * 12 + [" 7:05", " 23:59:59", " 24:00", "  7:05"]
            )
            formatted_dates = [
                f"{day:%d/%m/%Y}",
                f"{day.day}/{day.month}/{day.year}",
            ] * 4
            return (
                self.choice([*formatted_dates, str(day), f"{day:%m/%d/%y}"])
                + time_suffix
            )
        return str(day) + self.choice([""] * 6 + [" 08:00:00", "T23:30:00.000-05:00"])

    def amount(self) -> str:
        if self.random() < 0.15:
            return self.choice(BAD_AMOUNTS)
        return f"{self.randint(8, 14) * 10}{self.choice(['', '.5', '.50', '.505'])}"

    def listing(self) -> dict:
        row = listing(
            self.choice(LISTING_IDS),
            title=self.choice(["Loft", "loft", "Flat ★"]),
            price=self.amount(),
            is_active=self.choice(
                ["true", "T", "Yes", "1", "y", "2", "false", "active"]
            ),
            listing_created_on=self.day(self.randint(-400, 130)),
            last_modified_timestamp=self.day(self.randint(0, 6) * 30),
        )
        return self.spoiled(row)

    def attributes(self) -> dict:
        base_lat, base_lon = self.choice(
            [(10, 20), (10, 20), (-5, 179.998), (89.996, 0), (0, 0), (95, 9)]
        )
        longitude = (base_lon + self.randint(0, 8) * 0.0007 + 180) % 360 - 180
        row = attributes(
            self.choice(LISTING_IDS),
            bathrooms=self.choice(["1", "1.5", "two", "-.5"]),
            bedrooms=self.choice(["1", "2", "2.0", "02", "1e3"]),
            fee=self.amount(),
            square_feet=self.choice(["650", "900", "2147483648"]),
            latitude=f"{base_lat + self.randint(0, 4) * 0.001:.6f}",
            longitude=f"{longitude:.6f}",
            pets_allowed=self.choice([None, "", "False", "Cats,Dogs"]),
            cityname=self.choice(CITIES),
            address=f"{self.randint(1, 30)} {self.choice(['Mill Lane', 'MILL LANE'])}",
            description=self.choice(FREE_TEXT),
        )
        return self.spoiled(row)

    def booking(self) -> dict:
        booking_offset = self.randint(0, 230)
        checkin_offset = booking_offset + self.choice([-1, 0, 7, 8, 30, 31, 90, 91])
        row = booking(
            self.randint(1, 500),
            user_id=self.skewed(USER_IDS),
            apartment_id=self.skewed([*LISTING_IDS, 777]),
            booking_date=self.day(booking_offset),
            checkin_date=self.day(checkin_offset),
            checkout_date=self.day(
                checkin_offset + self.choice([-2, 0, 1, 2, 3, 5, 8, 40, 365, 366])
            ),
            total_price=self.amount(),
            booking_status=self.choice(
                ["confirmed"] * 6 + ["Confirmed", "CANCELLED", "pending"]
            ),
        )
        return self.spoiled(row)

    def view(self) -> dict:
        day = self.day(self.randint(0, 230))
        return self.spoiled(
            view(self.skewed(USER_IDS), self.skewed([*LISTING_IDS, 888]), day)
        )

    def change(self, update_id: int) -> dict:
        change_kind = self.choice(
            ["insert", "update", "update", "delete", "DELETE", "", "  "]
        )
        return change(
            update_id,
            self.randint(0, 2),
            change_kind,
            self.booking(),
            self.randint(1, 4),
        )


def _file_lines() -> list[dict]:
    header = ",".join(schemas.BOOKINGS.columns)
    date_fields = "2021-03-01,2021-04-01,2021-04-03"
    lines_by_file = {
        1: [
            header,
            f"0017,17.0,B-17,{date_fields},12.345,confirmed",
            f'{2**63},-.5,"3",{date_fields},"", "padded"',
            f'{2**63 - 1},2,3,{date_fields},"1,5"," spaced "',
            f'1,2,3,{date_fields},9,confirmed"',
            f'1,2,3,{date_fields},9,"cut off',
            f'1,2,3,{date_fields},9,"a""b"',
            f'1,2,3,{date_fields},9,"ends in \\"',
            f"1,2,3,{date_fields},9,back\\slash",
            f"1,2,3,{date_fields},9,confirmed,surplus",
            f"1;2;3;{date_fields}",
            ",,,,,,,",
            "",
            " \t",
        ],
        2: [
            "guest_note,booking_id,booking_id, user_id,amount",
            '"the \\"garden\\" side, \\\\ \\n",1,2,3,4',
            '"' + 'a,\\"' * 20_000 + '",5,6,7,8',
        ],
        3: [header],
        4: [None, f"1,2,3,{date_fields},9,confirmed", ""],
        5: ["", "only", "two,fields"],
        6: [f"{header},,zeta,Zeta,zeta", f"1,2,3,{date_fields},9,confirmed,,,,"],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
