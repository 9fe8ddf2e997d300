"""Table definitions and declared schemas for the booking site."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Warehouse layers.
RAW = "raw_data"
CURATED = "curated"
PRESENTATION = "presentation"

# Default date range covered by bookings and views; reports can override it.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2022, 12, 31)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ordered columns and their declared types.

    IDs (``bigint``) and ``pretyped`` columns are delivered in their declared type; all other
    columns are delivered as strings. ``key`` is the primary key, though uniqueness is not
    enforced. ``defaults`` holds the values used to fill nulls during curation.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    pretyped: tuple[str, ...] = ()

    def columns_of(self, *type_prefixes: str) -> list[str]:
        """Return the names of columns matching a type prefix, e.g. ``"date"`` or ``"decimal"``."""
        return [
            name
            for name, data_type in self.columns.items()
            if data_type.startswith(type_prefixes)
        ]

    @property
    def converted_columns(self) -> list[str]:
        """Names of the columns that are delivered as strings and cast to another type."""
        return [
            c
            for c in self.columns_of("int", "decimal", "date")
            if c not in self.pretyped
        ]

    @property
    def delivered_schema(self) -> str:
        """The DDL schema of the table as delivered."""
        return _schema(
            {**self.columns, **dict.fromkeys(self.converted_columns, "string")}
        )

    @property
    def typed_schema(self) -> str:
        """The DDL schema of the table in the raw and curated layers."""
        return _schema(self.columns)


def _schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


APARTMENT_ATTRIBUTES = Table(
    "apartment_attributes",
    {
        "id": "bigint",
        "bathrooms": "int",
        "bedrooms": "int",
        "fee": PRICE_TYPE,
        "square_feet": "int",
        "latitude": "decimal(10,8)",
        "longitude": "decimal(11,8)",
        "pets_allowed": "string",
        "cityname": "string",
        "address": "string",
        "description": "string",
    },
    key="id",
    defaults={"pets_allowed": "False"},
)

APARTMENTS = Table(
    "apartments",
    {
        "id": "bigint",
        "title": "string",
        "price": PRICE_TYPE,
        "is_active": "string",
        "listing_created_on": "date",
        "last_modified_timestamp": "date",
    },
    key="id",
)

BOOKINGS = Table(
    "bookings",
    {
        "booking_id": "bigint",
        "user_id": "bigint",
        "apartment_id": "bigint",
        "booking_date": "date",
        "checkin_date": "date",
        "checkout_date": "date",
        "total_price": PRICE_TYPE,
        "booking_status": "string",
    },
    key="booking_id",
)

USER_VIEWING = Table(
    "user_viewing", {"user_id": "bigint", "apartment_id": "bigint", "viewed_at": "date"}
)

SOURCE_TABLES = (APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS, USER_VIEWING)

# Manual exports: same columns as the source tables, with dates still in day-first format.
ORIGIN_APARTMENTS = replace(APARTMENTS, name="origin_apartments")
ORIGIN_BOOKINGS = replace(BOOKINGS, name="origin_bookings")
ORIGIN_VIEWING = replace(USER_VIEWING, name="origin_viewing")

ORIGIN_TABLES = (
    APARTMENT_ATTRIBUTES,
    ORIGIN_APARTMENTS,
    ORIGIN_BOOKINGS,
    ORIGIN_VIEWING,
)
ORIGIN_BY_SOURCE_TABLE = dict(zip(SOURCE_TABLES, ORIGIN_TABLES))

# CDC feeds: each record is the full row after a change, prefixed with its sequence number.
APARTMENT_UPDATES = Table(
    "apartment_updates", {"update_id": "bigint", **APARTMENTS.columns}
)

BOOKING_UPDATES = Table(
    "booking_updates",
    {
        "update_id": "bigint",
        "batch_date": "date",
        "changed_at": "timestamp",
        "change_kind": "string",
        **BOOKINGS.columns,
    },
    pretyped=("batch_date", "changed_at"),
)

# Booking CSV files, one row per line. Line 1 is the header.
BOOKING_FILE_LINES = Table(
    "booking_file_lines",
    {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
)

ALL_TABLES = (
    *SOURCE_TABLES,
    ORIGIN_APARTMENTS,
    ORIGIN_BOOKINGS,
    ORIGIN_VIEWING,
    APARTMENT_UPDATES,
    BOOKING_UPDATES,
    BOOKING_FILE_LINES,
)
