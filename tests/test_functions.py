"""Tests for timestamp, status and JSON Lines parsing, using Python's parsers as the reference."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from lastleg.analytics.landed_lines import count_field_types, malformed_lines
from lastleg.functions.statuses import normalize_status
from lastleg.functions.times import is_valid_time, parse_time, week_start
from lastleg.session import overridden
from lastleg.sources.event_schema import TYPE_HINTS, parse_lines
from tests.comparison import assert_same_rows, to_rows
from tests.samples import format_timestamp

VALID_TIMES = [
    "2024-01-15T09:00:00.123456",
    "2024-02-29T23:59:59.9",
    "2024-03-10T02:30:00.0",
    "1969-12-31T23:59:59.000001",
    "1582-10-10T00:00:00.00",
    "9999-12-31T00:00:00.0",
]
INVALID_TIMES = [
    None,
    "",
    "2024-01-15T09:00:00",
    "2024-01-15T09:00:00.",
    "2024-01-15T09:00:00.1234567",
    "2024-01-15T09:00:00.1Z",
    "2024-01-15T09:00:00.1+01",
    "2024-01-15 09:00:00.1",
    " 2024-01-15T09:00:00.1",
    "2024-01-15T09:00:00.1\n",
    "2024-1-15T09:00:00.12",
    "2023-02-29T09:00:00.1",
    "2024-01-15T24:00:00.0",
    "2024-01-15T23:59:60.0",
    "0000-01-01T00:00:00.0",
    "２０２４-01-15T09:00:00.1",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_require_strict_format_and_parse_as_utc(spark, zone):
    text_col = col("text")
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        input_df = spark.createDataFrame(
            [(text,) for text in VALID_TIMES + INVALID_TIMES], "text string"
        )
        parsed = to_rows(
            input_df.select(is_valid_time(text_col), parse_time(text_col, zone))
        )
    assert parsed[: len(VALID_TIMES)] == [
        (True, datetime.fromisoformat(text)) for text in VALID_TIMES
    ]
    assert parsed[len(VALID_TIMES) :] == [(False, None)] * len(INVALID_TIMES)


def test_weeks_start_on_monday_including_before_1970(spark):
    times = [
        datetime(2024, 1, 14, 23, 59, 59, 999999),
        datetime(2024, 1, 15),
        datetime(1969, 12, 28, 5),
    ]
    input_df = spark.createDataFrame(
        [(format_timestamp(time),) for time in times], "text string"
    )
    mondays = [
        (datetime(time.year, time.month, time.day) - timedelta(days=time.weekday()),)
        for time in times
    ]
    assert to_rows(input_df.select(week_start(parse_time(col("text"))))) == mondays


def test_normalize_status_ignores_only_case_and_surrounding_spaces(spark):
    expected = {
        " Delivered  ": "DELIVERED",
        "failed_delivery": "FAILED_DELIVERY",
        "\tdelivered": "UNKNOWN",
        "delivered\u00a0": "UNKNOWN",
        "picked up": "UNKNOWN",
        "": "UNKNOWN",
        None: "UNKNOWN",
    }
    input_df = spark.createDataFrame(
        [(status,) for status in expected], "status string"
    )
    assert (
        dict(to_rows(input_df.select("status", normalize_status(col("status")))))
        == expected
    )


@pytest.fixture(scope="module")
def odd_lines() -> list[str]:
    """Synthetic JSON lines, plus copies truncated or corrupted at random positions."""
    valid_lines = [
        '{"event_id": "e1", "weight_kg": 2.5, "note": null}',
        '{"weight_kg": 12, "event_id": 7001, "status": "created"}',
        '{"weight_kg":"2.5","sealed":true,"count":-12}',
        '{"weight_kg": 1, "weight_kg": "heavy", "a": 1, "a": [2]}',
        '{"key:": 1, "text": "ends in:", "quote": "a\\": \\"b", "brace": "}"}',
        '{"box": {"size": [1, 2]}, "big": 9223372036854775808, "power": 1e2, "whole": 2.0}',
        ' {"caf\\u00e9": "{", "weight_kg": null, "word": "true", "": ""}\t',
    ]
    rng = random.Random(4)
    fuzzed_lines = []
    for line in valid_lines * 400:
        position = rng.randrange(len(line) + 1)
        token = rng.choice(
            [
                "",
                "}",
                "{",
                "]",
                ",",
                '"',
                "'",
                ":",
                " ",
                "1",
                "{}",
                "\\",
                "\t",
                "\\q}",
                "\t}",
            ]
        )
        fuzzed_lines.append(
            line[:position]
            + token
            + rng.choice(["", line[position:], line[position + 1 :]])
        )
    return [
        *valid_lines,
        *fuzzed_lines,
        "{}",
        "{}{}",
        "{},{}",
        "[{}]",
        "1}",
        '"}',
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        " \t",
    ]


def test_field_names_and_types_match_python_json(spark, odd_lines):
    lines_df = spark.createDataFrame(
        list(enumerate(odd_lines)), "line_no bigint, line_text string"
    )
    expected = [
        (line_no, name, _json_type(value), 1)
        for line_no, line in enumerate(odd_lines)
        for name, value in (_parse_json_object(line) or {}).items()
    ]
    assert_same_rows(count_field_types(lines_df, "line_no"), expected)


def test_malformed_line_detection_matches_python_json(spark, odd_lines):
    def get_expected_error(line: str) -> str | None:
        record = _parse_json_object(line)
        if record is None:
            return "NOT_AN_OBJECT" if line.strip(" \t") else None
        return (
            None
            if _json_type(record.get("weight_kg")) in ("null", "integer", "number")
            else "BAD_WEIGHT"
        )

    lines_df = spark.createDataFrame(
        [(line,) for line in odd_lines], "line_text string"
    )
    assert_same_rows(
        malformed_lines(lines_df),
        [
            (line, get_expected_error(line))
            for line in odd_lines
            if get_expected_error(line)
        ],
    )


def test_parse_lines_matches_python_json(spark, odd_lines):
    def get_expected_row(line: str) -> tuple:
        record = _parse_json_object(line) or {}
        event_id = record.get("event_id")
        weight = record.get("weight_kg")
        has_weight = _json_type(weight) in ("integer", "number")
        return (
            line,
            None if event_id is None else str(event_id),
            float(np.float32(weight)) if has_weight else None,
        )

    lines_df = spark.createDataFrame(
        [(line, line) for line in odd_lines], "line string, line_text string"
    )
    parsed_df = parse_lines(
        lines_df, {**TYPE_HINTS, "status": "string", "note": "string"}
    )
    assert_same_rows(
        parsed_df.select("line", "event_id", "weight_kg"),
        map(get_expected_row, odd_lines),
    )


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _json_type(value: object) -> str:
    if type(value) is int and -(2**63) <= value < 2**63:
        return "integer"
    type_names = {
        type(None): "null",
        str: "string",
        dict: "object",
        list: "array",
        bool: "boolean",
    }
    return type_names.get(type(value), "number")
