"""Tests for trimming and type conversion of scalar values. The malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from staymetrics.functions.conversion import (
    convert,
    parse_mixed_day_first_date,
    parse_strict_day_first_date,
)
from staymetrics.functions.text import has_text, is_true, trim_to_null
from staymetrics.operators.frames import create_small_dataframe

MARCH_14 = date(2021, 3, 14)


def expect_nulls(*texts):
    return dict.fromkeys(texts)


CONVERSIONS = {
    "int": {
        **{"1.5": 1, "-1.5": -1, "+7": 7, "007": 7, "2.": 2, ".9": 0, "-.9": 0},
        **{"0." + "9" * 50: 0, "2147483647.9": 2147483647, "-2147483648": -2147483648},
        **expect_nulls(
            "2147483648", "1e3", "two", ".", "-", "1,5", "1.2.3", "١٢", "1 ", None
        ),
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "17.0": 17,
        **expect_nulls(str(2**63), "B-17"),
    },
    "decimal(10,2)": {
        "12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "1.205E+02": Decimal("120.50"),
        "1e0000002": Decimal(100),
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["0e99", "1e-999999999", "0.004" + "9" * 60], Decimal(0)),
        **expect_nulls(
            "99999999.995", "1e999999999", "$12", "12,50", "NaN", "1e", "1d", "١٢"
        ),
    },
    "date": {
        **dict.fromkeys(
            ["2021-03-14", "2021-3-14", "2021-03-14T23:59:59-08:00"], MARCH_14
        ),
        "2021-03-14 any\nthing": MARCH_14,
        "2021-03": date(2021, 3, 1),
        "2021": date(2021, 1, 1),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        **expect_nulls(
            "2021-02-29", "0000-01-01", "14/03/2021", "NaT", "12021-03-14", "+2021"
        ),
        **expect_nulls("2021-03 10:00", "2021-03-14x", "2021-003-14", "21-03-14"),
    },
}

DAY_FIRST = {
    "14/03/2021": MARCH_14,
    "3/4/2021": date(2021, 4, 3),
    "29/2/2020": date(2020, 2, 29),
    **expect_nulls(
        "29/2/2021", "02/13/2021", "14/03/21", "1/1/0000", "14-03-2021", "14/03/20211"
    ),
    **expect_nulls(
        "14/03/2021 24:00", "14/03/2021 1:60", "14/03/2021  1:05", "14/03/2021 7"
    ),
    **expect_nulls("2021-3-14", "2021-03-14 10:00"),
}
MIXED_FORMAT_ONLY_DATES = ["14/03/2021 0:0", "14/3/2021 23:59:59", "2021-03-14"]


def evaluate(spark, sql_expr, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    result = df.selectExpr("text", f"{sql_expr} AS value").toArrow().to_pydict()
    return dict(zip(result["text"], result["value"]))


def generate_typos(texts, alphabet):
    """Return all strings within two edits of any input, trimmed of spaces and tabs.

    An edit deletes a character, or inserts or substitutes one from `alphabet`.
    """

    def mutate(text):
        edits = product(range(len(text) + 1), (0, 1), ["", *alphabet])
        return {
            text[:pos] + char + text[pos + num_deleted :]
            for pos, num_deleted, char in edits
        }

    return {
        typo.strip(" \t")
        for text in texts
        for edit in mutate(text)
        for typo in mutate(edit)
    }


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_conversion_is_independent_of_ansi_mode(spark, settings, data_type, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    expected = CONVERSIONS[data_type]
    assert evaluate(spark, convert("text", data_type), expected) == expected


def test_date_conversion_matches_reference_parser_on_typos(spark):
    def parse_date(text):
        match = re.fullmatch(
            r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?", text, re.A | re.S
        )
        try:
            return match and date(*(int(part or 1) for part in match.groups()))
        except ValueError:
            return None

    texts = generate_typos(
        ["2021-03-14", "0001-1-1 x", "2021-3", "2021"], "09-+ T\t\x7f\x85\xa0٢"
    )
    expected = {text: parse_date(text) for text in texts}
    assert evaluate(spark, convert("text", "date"), expected) == expected


def test_numeric_conversion_matches_reference_parser_on_typos(spark):
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)"

    def parse_decimal(text):
        match = re.fullmatch(rf"{number_pattern}([eE][+-]?\d+)?", text, re.A)
        if match and Decimal(text).copy_abs() < Decimal("99999999.995"):
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    def parse_int(text):
        is_valid = (
            re.fullmatch(number_pattern, text, re.A)
            and -(2**31) <= int(Decimal(text)) < 2**31
        )
        return int(Decimal(text)) if is_valid else None

    texts = generate_typos(
        ["1.205E+02", "-0.005", "99999999.99", "2147483647"], "059.-+eD \x7f٢"
    )
    for data_type, parser in {"decimal(10,2)": parse_decimal, "int": parse_int}.items():
        expected = {text: parser(text) for text in texts}
        assert evaluate(spark, convert("text", data_type), expected) == expected


def test_strict_day_first_parser_accepts_only_one_format(spark):
    expected = DAY_FIRST | expect_nulls(*MIXED_FORMAT_ONLY_DATES)
    assert evaluate(spark, parse_strict_day_first_date("text"), expected) == expected


def test_mixed_day_first_parser_also_accepts_times_and_iso_dates(spark):
    expected = DAY_FIRST | dict.fromkeys(MIXED_FORMAT_ONLY_DATES, MARCH_14)
    assert evaluate(spark, parse_mixed_day_first_date("text"), expected) == expected


def test_trimming_removes_only_spaces_and_control_characters(spark):
    expected = {
        "\x00\t a  b\r\n\x1f": "a  b",
        "\xa0a\x7f": "\xa0a\x7f",
        "NULL": "NULL",
        "!": "!",
    }
    expected |= {"é🏠": "é🏠", "é ": "é", "\x01é": "é"} | expect_nulls("", " \n", None)
    assert evaluate(spark, trim_to_null("text"), expected) == expected
    expected_has_text = {text: value is not None for text, value in expected.items()}
    assert evaluate(spark, has_text("text"), expected) == expected_has_text


def test_is_true_accepts_only_known_truthy_strings(spark):
    flags = ["true", "T", "YES", "y", "1", "0", "2", "active", "false", None]
    df = create_small_dataframe(spark, [(flag,) for flag in flags], "flag string")
    assert [row.flag for row in df.filter(is_true("flag")).collect()] == flags[:5]
