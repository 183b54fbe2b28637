"""Tests for the column functions using synthetic values, some deliberately malformed."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest

from tallymill.functions import money, numbers, text, times
from tallymill.schemas import PRICE
from tallymill.session import session_settings
from tests.frames import evaluate_column_function


@pytest.fixture(params=["true", "false"])
def check(request, spark):
    """Return a helper that asserts the expected output per input, with ANSI mode on and off."""

    def assert_outputs(function, cases: dict, data_type: str = "string") -> None:
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(
                    zip(
                        cases,
                        evaluate_column_function(spark, function, data_type, cases),
                    )
                )
                == cases
            )

    return assert_outputs


def test_strip_text_removes_unicode_whitespace(check):
    cases = {
        "\t a b\u3000\xa0": "a b",
        None: "",
        "\n": "",
        "\u200bx": "\u200bx",
        "à\u2003": "à",
    }
    check(text.strip_text, cases)


def test_is_blank_matches_null_or_whitespace(check):
    check(
        text.is_blank,
        {None: True, "": True, text.WHITESPACE_CHARS: True, " x ": False, "NA": False},
    )


def test_missing_markers_require_exact_match(check):
    unchanged = {value: value for value in ("NA ", "na", " ", "none")}
    check(
        text.missing_to_null,
        {**dict.fromkeys((*text.MISSING_MARKERS, "", None)), **unchanged},
    )


def test_keys_normalize_case_of_ascii_letters_only(check):
    check(text.identifier_key, {" cu-1é\t": "CU-1é", " ": None, None: None})
    check(text.name_key, {" ÉCOLE \u3000 Nord ": "École nord", "\t": None})


def test_parse_number_accepts_only_finite_ascii_decimals(check):
    valid = {
        "+4": 4.0,
        ".75": 0.75,
        "2.5E1": 25.0,
        "5.": 5.0,
        "\u3000-1\t": -1.0,
        "1e-999": 0.0,
    }
    invalid = (
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "7,80",
        "１２",
        "0x10",
        "1e999",
        ".",
        "",
        None,
    )
    check(numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_parse_whole_is_exact_beyond_double_precision(check):
    valid = {
        "3.0": 3,
        "-2": -2,
        "3e2": 300,
        "1200e-2": 12,
        " 0.0 ": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = (
        "2.5",
        "0.4",
        "1e-999999999",
        "1e999999999",
        str(2**63),
        "1." + "0" * 50 + "1",
        "x",
    )
    check(numbers.parse_whole, {**valid, **dict.fromkeys(invalid)})


def test_parse_decimal_never_rounds(check):
    valid = {
        value: Decimal(value)
        for value in ("999999999999.999999", "1.5000000", "25E-1", "-0")
    }
    invalid = ("1.0000001", "0.0000009", "1000000000000", "1e12", "NaN")
    check(
        lambda col: numbers.parse_decimal(col, PRICE),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_decimals_needed_returns_minimum_scale(check):
    scales = {
        "1.50": 1,
        " .25": 2,
        "1200e-2": 0,
        "4E-7": 7,
        "1.234e2": 1,
        "0.0e-9": 0,
        "7": 0,
    }
    check(numbers.decimals_needed, {**scales, "x": None, None: None})


def test_doubles_round_or_truncate_to_integers(check):
    check(numbers.round_quantity, {2.5: 2, 1.5: 2, 0.4: 0, 1e30: None}, "double")
    check(
        numbers.truncate_int, {599.5: 599, -1.9: -1, 1e30: None, None: None}, "double"
    )


def _generate_rounding_edge_cases() -> list[float]:
    rng = random.Random(7)
    half_cents = [(2 * cents + 1) / 200 for cents in range(-5000, 5000)]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in half_cents
        for direction in (-1e9, 1e9)
    ]
    random_amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(19), 3) for _ in range(20000)
    ]
    return [*half_cents, *adjacent_floats, *random_amounts, 1e-300, 1e300]


def test_round_money_matches_python(spark):
    amounts = [*_generate_rounding_edge_cases(), 1.7e308]
    rounded = evaluate_column_function(spark, money.round_money, "double", amounts)
    assert rounded == [round(amount, 2) for amount in amounts]


def test_round_line_total_matches_numpy(spark):
    amounts = _generate_rounding_edge_cases()
    assert evaluate_column_function(
        spark, money.round_line_total, "double", amounts
    ) == list(np.round(amounts, 2))


def test_round_money_rounds_decimals_via_nearest_double(check):
    cases = {"2.675": 2.67, "2.665": 2.67, "0.125": 0.12, None: None}
    check(money.round_money, cases, "decimal(38, 6)")


def test_format_money_uses_plain_decimal_notation(check):
    cases = {
        25.0: "25",
        100.0: "100",
        0.5: "0.5",
        12345678.5: "12345678.5",
        -0.001: "0",
        -1.05: "-1.05",
    }
    check(lambda amount: money.format_money(money.round_money(amount)), cases, "double")


def test_parse_day_is_strict(check):
    invalid = (
        "2025-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024/02/09",
        "2024-02-09x",
        "2024-02-09\n",
    )
    check(times.parse_day, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_timestamps_without_timezone_default_to_utc(check):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-01-01T08:00:00.000001+09:00": datetime(
            2024, 12, 31, 23, 0, 0, 1, tzinfo=UTC
        ),
        "2025-01-01T00:00:00.5-03:30": datetime(
            2025, 1, 1, 3, 30, 0, 500000, tzinfo=UTC
        ),
        "\xa02025-01-01\t": datetime(2025, 1, 1, tzinfo=UTC),
    }
    invalid_suffixes = (
        "T24:00:00",
        "T10:60:00",
        "T10:00:60",
        "T10:00",
        "T10:00:00.1234567",
        "Z",
        "T10:00:00+9",
    )
    invalid = [f"2025-01-01{suffix}" for suffix in invalid_suffixes] + [
        "2025-02-30T00:00:00Z",
        "now",
        "",
        None,
    ]
    check(times.parse_timestamp_utc, {**valid, **dict.fromkeys(invalid)})


def test_parse_date_returns_utc_date(check):
    cases = {
        " 2024/03/01": date(2024, 3, 1),
        "2024-03-01 23:30:00-01:00": date(2024, 3, 2),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
        "2024/02/30": None,
        "2024/03-01": None,
        "01.03.2024": None,
    }
    check(times.parse_date, cases)
    check(
        lambda col: times.parse_date(col, ["dd.MM.yyyy"]),
        {"01.03.2024": date(2024, 3, 1)},
    )


def test_format_time_truncates_fractional_seconds(check):
    cases = {
        "2025-03-09T02:30:59.999999": "2025-03-09T02:30:59Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:59Z",
        "9999-12-31": "9999-12-31T00:00:00Z",
    }
    check(lambda col: times.format_time(times.parse_timestamp_utc(col)), cases)
