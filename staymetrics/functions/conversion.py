"""SQL builders for safely casting trimmed strings to numbers and dates. Invalid values become null.

Spark's casts are too permissive for the warehouse layers (non-ASCII digits, signed and six-digit
years), and its format patterns raise on some malformed values. Input is therefore validated first
and ``try_cast`` only does the conversion, so results do not depend on session settings.
"""

from __future__ import annotations

from collections.abc import Mapping

MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Spark's cast expands long exponents digit by digit and treats 0e99 as an overflow.
_SCALED_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++"
_DECIMAL = rf"^(?!{_SCALED_ZERO}){MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?\z"
_ZERO_OR_UNDERFLOW = rf"^(?:{_SCALED_ZERO}|{MANTISSA}[eE]-0*+\d{{5,}})\z"
_WITH_INTEGER_PART = r"^[+-]?\d++(?:\.\d*+)?\z"
_FRACTION_ONLY = r"^[+-]?\.\d++\z"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d-\d\d\z"
_DAY_FIRST = rf"^(\d\d?)/(\d\d?)/({_YEAR})"
_TIME_OF_DAY = r" (?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?"
_STRICT_DAY_FIRST = rf"{_DAY_FIRST}\z"
_MIXED_DAY_FIRST = rf"{_DAY_FIRST}(?:{_TIME_OF_DAY})?\z"


def convert(expr: str, data_type: str) -> str:
    """Build SQL to cast a string to ``data_type``, giving null if invalid or out of range."""
    if data_type.startswith("decimal"):
        return to_decimal(expr, data_type)
    if data_type in ("int", "bigint"):
        return to_integer(expr, data_type)
    if data_type == "date":
        return parse_year_first_date(expr)
    return f"try_cast({expr} AS {data_type})"


def to_decimal(expr: str, data_type: str) -> str:
    """Build SQL to parse a decimal in plain or scientific notation, rounded half away from zero."""
    number = f"try_cast({expr} AS {data_type})"
    zero = f"CAST(0 AS {data_type})"
    return _case_by_pattern(expr, {_DECIMAL: number, _ZERO_OR_UNDERFLOW: zero})


def to_integer(expr: str, data_type: str) -> str:
    """Build SQL to parse an integer: ``1.5`` truncates to 1, exponents like ``1e3`` give null."""
    integer_part = f"try_cast(substring_index({expr}, '.', 1) AS {data_type})"
    return _case_by_pattern(
        expr, {_WITH_INTEGER_PART: integer_part, _FRACTION_ONLY: "0"}
    )


def parse_year_first_date(expr: str) -> str:
    """Build SQL to parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``, ignoring a time after a full date.

    Avoids regex because it runs on every row of the largest tables. The only other inputs the cast
    accepts are signed, longer and zero years, and a leading or trailing DEL character.
    """
    has_valid_year = f"substring({expr}, 5, 1) IN ('-', '') AND {expr} >= '0001'"
    return (
        f"if({has_valid_year}, try_cast(replace({expr}, chr(127), '?') AS date), NULL)"
    )


def parse_strict_day_first_date(expr: str) -> str:
    """Build SQL to parse dates in ``d/M/yyyy`` format only."""
    return _case_by_pattern(
        expr, {_STRICT_DAY_FIRST: _parse_day_first_date(expr, _STRICT_DAY_FIRST)}
    )


def parse_mixed_day_first_date(expr: str) -> str:
    """Build SQL to parse ``d/M/yyyy`` with an optional valid time, or exactly ``yyyy-MM-dd``."""
    day_first = _parse_day_first_date(expr, _MIXED_DAY_FIRST)
    iso = f"try_cast({expr} AS date)"
    return _case_by_pattern(expr, {_MIXED_DAY_FIRST: day_first, _ISO_DATE: iso})


def _parse_day_first_date(expr: str, day_first_pattern: str) -> str:
    return (
        f"try_cast(regexp_replace({expr}, r'{day_first_pattern}', '$3-$2-$1') AS date)"
    )


def _case_by_pattern(expr: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the value for the first matching regex, or null."""
    cases = (
        f"WHEN {expr} RLIKE r'{pattern}' THEN {value}"
        for pattern, value in branches.items()
    )
    return f"CASE {' '.join(cases)} END"
