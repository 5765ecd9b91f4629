"""Tests for the scalar SQL expressions, using synthetic and deliberately malformed strings."""

from __future__ import annotations

import struct
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from math import inf, isfinite
from random import Random

import pytest

from feedweir.functions import json_values, numbers, text, times
from feedweir.functions.expressions import string_literal
from feedweir.operators.cleaning import stage_records
from tests.support import RUN_TIME, make_df, rows


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression: str, cases: dict, data_type: str = "STRING"
    ) -> None:
        input_df = make_df(
            spark, f"x {data_type}", [(value,) for value in cases]
        ).repartition(1)
        assert dict(rows(input_df.selectExpr("x", expression))) == cases

    return assert_expression_results


def test_trim_whitespace_removes_only_listed_characters(check):
    whitespace = [
        0x9,
        0xA,
        0xB,
        0xC,
        0xD,
        0x20,
        0xA0,
        0x1680,
        0x2000,
        0x200A,
        0x2028,
        0x2029,
        0x202F,
    ]
    whitespace += [0x205F, 0x3000, 0xFEFF]
    preserved = [0x0, 0x1F, 0x85, 0x180E, 0x200B, 0x1F600]
    cases = {f"{chr(code)}a b{chr(code)}": "a b" for code in whitespace}
    cases |= {
        f"{chr(code)}a{chr(code)}": f"{chr(code)}a{chr(code)}" for code in preserved
    }
    check(
        text.trim_whitespace("x"),
        cases | {"a ": "a", " a": "a", "~a\n": "~a", " \t": "", None: ""},
    )


def test_length_counts_utf16_code_units(check):
    emoji = "\U0001f600"
    cases = {"a" * 255: False, "a" * 256: True, "é" * 255: False}
    check(
        text.exceeds_utf16_length("x", 255),
        cases | {emoji * 127 + "a": False, emoji * 128: True},
    )


def test_parse_strict_id(check):
    valid = {"1": 1, "007": 7, "0" * 30 + "5": 5, "2147483647": 2147483647}
    invalid = [
        "0",
        "000",
        "-1",
        "+1",
        "1.0",
        "1e3",
        "2147483648",
        "9" * 25,
        "٤٢",
        "1\x85",
        "",
        None,
    ]
    check(numbers.parse_strict_id("x"), valid | dict.fromkeys(invalid))


def test_parse_leading_id(check):
    valid = {
        "12.9": 12,
        "12abc": 12,
        "12e2": 12,
        "+012": 12,
        "0x1F": 31,
        "+0X00ffz": 255,
    }
    invalid = [
        "-5",
        "-0x5",
        "0",
        "0x",
        "0x0",
        "0xg",
        "00x5",
        "0x80000000",
        "12345678901",
        "a1",
        "",
    ]
    check(
        numbers.parse_leading_id("x"),
        valid | {"0x7fffffff": 2**31 - 1} | dict.fromkeys(invalid),
    )


def test_parse_strict_number(check):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        "+1E3": 1000.0,
        "-Infinity": -inf,
        "1e999": inf,
        "0x0": 0.0,
    }
    valid |= {"0x1F": 31.0, "0O17": 15.0, "0b101": 5.0, "0x" + "f" * 300: inf}
    invalid = [
        "12abc",
        "1d",
        "NaN",
        "inf",
        "infinity",
        "-0x10",
        "0b2",
        "1,5",
        "1_0",
        ".",
        "1e",
        "",
    ]
    check(numbers.parse_strict_number("x"), valid | dict.fromkeys(invalid))


def test_long_prefixed_integers_round_to_nearest_double(check):
    rng = Random(0)
    tie = (2**53 + 1) << 40
    values = [
        tie,
        tie + 1,
        *(rng.getrandbits(rng.randrange(50, 200)) for _ in range(200)),
    ]
    check(
        numbers.parse_strict_number("x"),
        {f(v): float(v) for v in values for f in (hex, oct, bin)},
    )


def test_parse_leading_number(check):
    valid = {
        "12abc": 12.0,
        "1,234.50": 1.0,
        "0x10": 0.0,
        "1e3x": 1000.0,
        "7e": 7.0,
        "-.5.": -0.5,
    }
    invalid = ["$5", "", "NaN", "-", ".e1"]
    check(
        numbers.parse_leading_number("x"),
        valid | {"+Infinity!": inf} | dict.fromkeys(invalid),
    )


def test_values_round_half_away_from_zero_using_shortest_repr(spark):
    rng = Random(0)
    values = [
        (10 * rng.randrange(10**digits) + 5) / 1000 for digits in [*range(1, 10)] * 300
    ]
    values += [-value for value in values] + [0.004999999999999999, 99999999.99, 1e-300]
    records = [
        (1, "n", value, "s", RUN_TIME, value) for value in [*values, 99999999.995, inf]
    ]
    schema = "id BIGINT, name STRING, value DOUBLE, status STRING, updated_at TIMESTAMP, x DOUBLE"
    expected = {
        v: Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values
    }
    actual = dict(rows(stage_records(make_df(spark, schema, records)), "x", "value"))
    assert actual == expected | {99999999.995: None, inf: None}


def test_parse_iso_timestamp(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-01T10:00Z": datetime(2024, 3, 1, 10),
        "2024-03-01 10:00-05:30": datetime(2024, 3, 1, 15, 30),
        "2024-03-10T02:30:07": datetime(2024, 3, 10, 2, 30, 7),
        "2024-03-01T10:00:00.5": datetime(2024, 3, 1, 10, 0, 0, 500000),
        "2024-03-01T10:00:00.123Z": datetime(2024, 3, 1, 10, 0, 0, 123000),
        "2024-03-01T10:00:00.123956+02:00": datetime(2024, 3, 1, 8, 0, 0, 123000),
        "2024-03-01T23:00:00+23:00": datetime(2024, 3, 1),
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-3-1",
        "10:00:00",
        "31/12/2024",
        " 2024-03-01",
    ]
    invalid += [
        "2024-03-01T10",
        "2024-03-01Z",
        "2024-03-01T25:00:00.000Z",
        "2024-03-01T10:00:60.000Z",
    ]
    check(
        times.parse_iso_timestamp("x"),
        valid | dict.fromkeys([*invalid, "2024-03-01\n", "", None]),
    )


def test_timestamp_truncation_and_formatting_use_utc(check):
    timestamp = datetime(2024, 11, 3, 1, 5, 9, 7999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    check(
        times.utc_day("x"),
        {timestamp: date(2024, 11, 3), pre_epoch: date(1969, 12, 31)},
        "TIMESTAMP",
    )
    check(times.utc_hour("x"), {timestamp: datetime(2024, 11, 3, 1)}, "TIMESTAMP")
    iso_strings = {
        timestamp: "2024-11-03T01:05:09.007Z",
        pre_epoch: "1969-12-31T23:59:59.000Z",
        None: None,
    }
    check(times.iso_text("x"), iso_strings, "TIMESTAMP")


def test_naive_run_time_is_treated_as_utc():
    offset_time = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.timestamp_literal(RUN_TIME) == times.timestamp_literal(
        RUN_TIME.replace(tzinfo=UTC)
    )
    assert times.timestamp_literal(RUN_TIME) == times.timestamp_literal(offset_time)


def test_number_text_uses_exponent_only_for_extreme_magnitudes(check):
    cases = {12.0: "12", -2.5: "-2.5", -0.0: "0", 1e20: "1" + "0" * 20, 1e21: "1e+21"}
    cases |= {1e-6: "0.000001", 1.5e-7: "1.5e-7", 2e23: "2e+23", -inf: "-Infinity"}
    check(
        json_values.number_text("x"),
        cases | {0.1 + 0.2: "0.30000000000000004"},
        "DOUBLE",
    )


def test_number_text_round_trips_doubles(spark):
    rng = Random(0)
    doubles = [
        (x,) for x in struct.unpack("2000d", rng.randbytes(16000)) if isfinite(x)
    ]
    formatted_df = make_df(spark, "x DOUBLE", doubles).selectExpr(
        "x", json_values.number_text("x")
    )
    assert all(float(formatted) == number for number, formatted in rows(formatted_df))


def test_string_literal_escapes_quotes_and_backslashes(spark):
    value = 'it\'s a \\n "path"\\'
    assert rows(spark.sql(f"SELECT {string_literal(value)}")) == [(value,)]
