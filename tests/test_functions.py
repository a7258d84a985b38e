from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kithbook.functions.money import amount_fault, parse_amount
from kithbook.functions.payloads import json_fields
from kithbook.functions.text import folded, phone_key, words
from kithbook.functions.times import (
    timestamp_literal,
    parse_instant,
    shift_months,
    utc_date,
)
from tests.support import at, collect_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that asserts a column function's output, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected):
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert (
            dict(collect_rows(input_df, "text", column_fn(F.col("text")))) == expected
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_amounts_are_rounded_half_away_from_zero(check):
    check(
        parse_amount,
        {
            " +19.995 ": Decimal("20.00"),
            "-0.004": Decimal("0.00"),
            "-0.005": Decimal("-0.01"),
            "0" * 60 + "1.004" + "9" * 60: Decimal("1.00"),
            "99999999.994": Decimal("99999999.99"),
            "1e2": None,
        },
    )


def test_amount_fault_classifies_invalid_amounts(check):
    non_numeric = ["", "NaN", "1,250.00", ".5", "5.", "5\n", "\t5", "- 5", "５"]
    check(
        amount_fault,
        dict.fromkeys(non_numeric, "not_a_number")
        | dict.fromkeys(["99999999.995", "-100000000", "9" * 400], "out_of_range")
        | {"-0.005": "negative", "-0.004": None, "0": None, None: None},
    )


def test_payload_must_be_exactly_one_json_object(check):
    # Synthetic payloads, intentionally malformed.
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{",
        '{"a": "b',
        "{} x",
        "{}]",
        "{},{}",
    ]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}', '{},{"seal":"0"}]']
    valid = {" {}\n": [], '{"a": null, "A": "\\u00e9"}': [("a", None), ("A", "é")]}
    check(json_fields, dict.fromkeys(invalid) | valid)


def test_parses_only_valid_timestamps_with_time_zone(check):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "now",
    ]
    invalid += [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00+25:00",
        "2024-01-01T00:00:00+01:60",
    ]
    invalid += [
        "2024-01-01T00:00:00.1234567Z",
        "2024-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    valid = {
        "2024-02-29T23:59:59.000001-08:00": at("2024-03-01T07:59:59.000001"),
        "1969-12-31T23:59:59.5Z": at("1969-12-31T23:59:59.5"),
    }
    check(parse_instant, dict.fromkeys(invalid) | valid)


def test_utc_date_ignores_session_time_zone(spark, check):
    expected = {
        "2024-03-31T23:59:59Z": date(2024, 3, 31),
        "1969-12-31T23:59:59.9Z": date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(lambda text: utc_date(parse_instant(text)), expected)


def test_text_normalization_and_tokenization(check):
    check(
        folded,
        {" ÉMILE ": "émile", "a\t": "a\t", "ΟΔΟΣ": "οδος", "  ": None, None: None},
    )
    check(
        phone_key,
        {"(555) 010-0": "5550100", "555010": None, "000 0000": None, "n/a": None},
    )
    check(words, {"Café check-up, #2!": ["café", "check", "up"], "42": []})


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 1, 1))


def test_shift_months_clamps_to_month_end():
    assert shift_months(at("2024-05-31"), -3) == at("2024-02-29")
    assert shift_months(at("2024-10-01"), 3) == at("2025-01-01")
