"""Tests for strict JSON parsing, using Python's parser as the reference. The corrupted payloads are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerworks.functions.payloads import (
    ISO_INSTANT,
    conversion_sql,
    is_json_object,
    parse_json_map,
)
from tellerworks.plans.frames import literal_rows
from tests.rows import values


def make_text_df(spark, items):
    return literal_rows(spark, [(item,) for item in items], "text string")


def parses_as_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid_payload = '{"a": -1.50e2, "b": "x\\": 2.5, \\u00e9\\\\", "c": {"d": [true, null, {"e": 0.1}]}, "f": 10}'
    rng = random.Random(11)
    payloads = [
        "",
        "null",
        "[]",
        "{}",
        " {}\n",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
    ]
    for _ in range(4000):
        mutated = valid_payload
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(["", *'{}[]",:\\.e0 \t'])
                + mutated[pos + rng.randint(0, 2) :]
            )
        payloads.append(mutated)
    parsed_df = make_text_df(spark, payloads).select(
        "text", is_json_object(F.col("text")), parse_json_map(F.col("text")).isNotNull()
    )
    assert [
        row
        for row in values(parsed_df)
        if not row[1] == row[2] == parses_as_json_object(row[0])
    ] == []


def test_parse_json_map_preserves_literal_values(spark):
    long_text = 'say \\"hi\\": 1.5, ' * 20_000
    payload = f'{{"a": 0.12499999999999999999, "b": 1E2, "c": null, "d": {{"x": 1.5}}, "e": "{long_text}", "A": 1.10}}'
    [actual] = values(
        make_text_df(spark, [payload]).select(parse_json_map(F.col("text")))
    )
    assert dict(actual) == {
        "a": "0.12499999999999999999",
        "b": "1E2",
        "c": None,
        "d": '{"x":1.5}',
        "e": 'say "hi": 1.5, ' * 20_000,
        "A": "1.10",
    }


def test_duplicate_json_keys_do_not_raise(spark):
    assert values(
        make_text_df(spark, ['{"a": 1.5, "a": 2}']).select(
            parse_json_map(F.col("text"))["a"]
        )
    ) in (["1.5"], ["2"])


CONVERSIONS = {
    "decimal(4,2)": (
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "+2e1": 20,
            "99.994": Decimal("99.99"),
        }
        | {"0e99": 0, "1e-999999999": 0, "007": 7},
        ["99.995", "1e999999999", "1,5", " 1", "1\n", "", "NaN", "$4", "١"],
    ),
    "int": (
        {"-7": -7, "+7": 7, "2147483647": 2**31 - 1},
        ["2147483648", "2.0", "1e2", "7 "],
    ),
    "boolean": (
        {"true": True, "1": True, "false": False, "0": False},
        ["TRUE", "yes", "1.0", ""],
    ),
    "date": (
        {"2024-02-29": date(2024, 2, 29)},
        ["2025-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29 00:00:00"],
    ),
    "timestamp_ntz": (
        {
            "2025-09-07": datetime(2025, 9, 7),
            "2025-09-07 00:30:00": datetime(2025, 9, 7, 0, 30),
        },
        [
            "2025-09-07 24:00:00",
            "2025-09-07 23:59:60",
            "2025-09-07T00:30:00",
            "2025-09-07 00:30",
        ],
    ),
    ISO_INSTANT: (
        {"2025-09-07T00:30:00Z": datetime(2025, 9, 7, 0, 30)},
        ["2025-09-07T00:30:00", "2025-09-07"],
    ),
}


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_casts_accept_only_documented_formats(spark, data_type):
    valid_cases, invalid_inputs = CONVERSIONS[data_type]
    converted_df = make_text_df(spark, [*valid_cases, *invalid_inputs]).selectExpr(
        "text", conversion_sql("text", data_type)
    )
    assert dict(values(converted_df)) == valid_cases | dict.fromkeys(invalid_inputs)
