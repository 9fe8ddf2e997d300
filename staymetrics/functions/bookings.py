"""Column expressions over typed booking rows, shared across reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymetrics.schemas import TOTAL_TYPE

CONFIRMED = "confirmed"
CANCELED_SPELLINGS = ("canceled", "cancelled")
MAX_STAY_NIGHTS = 365
PLACEHOLDER_PRICE = Decimal("99999999.99")


def is_confirmed() -> Column:
    """Check whether the status is exactly ``confirmed`` (case-sensitive)."""
    return F.col("booking_status") == CONFIRMED


def is_canceled() -> Column:
    """Check whether the status is ``canceled`` or ``cancelled`` (case-insensitive)."""
    return F.lower("booking_status").isin(*CANCELED_SPELLINGS)


def booking_week() -> Column:
    """Return the booking date's ISO week number as ``week``. Years are not distinguished."""
    return F.weekofyear("booking_date").alias("week")


def nights() -> Column:
    """Return the days from check-in to check-out, negative if the dates are reversed."""
    return F.datediff("checkout_date", "checkin_date")


def lead_days() -> Column:
    """Return the lead time in days from booking to check-in."""
    return F.datediff("checkin_date", "booking_date")


def is_valid_stay() -> Column:
    """Check whether the booking is confirmed and lasts 1 to ``MAX_STAY_NIGHTS`` nights."""
    return is_confirmed() & nights().between(1, MAX_STAY_NIGHTS)


def has_valid_price() -> Column:
    """Check whether the price is positive and not the source system's placeholder value."""
    return (F.col("total_price") > 0) & (F.col("total_price") != PLACEHOLDER_PRICE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
