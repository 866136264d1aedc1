"""Test column functions against Python's standard library parsers. Malformed inputs are synthetic."""

import csv
import json
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from civitally.functions import geo, text, utc
from civitally.functions.json_values import parse_identifier, json_type, parse_object
from civitally.sources.tables import from_rows
from tests.support import at, rows


def evaluate(spark, function, values, data_type="string"):
    df = from_rows(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in rows(df.select(function(F.col("value"))))]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            text.to_integer,
            {"+7": 7, "007": 7, "-0": 0, "0" * 3000 + "5": 5, str(-(2**63)): -(2**63)},
            [str(2**63), "9" * 3000, "1.0", "1e3", "４２", "-", "", " 1", "1\n", "1L"],
        ),
        (
            text.to_decimal_number,
            {"50": 50.0, "-9.25": -9.25},
            ["5.", ".5", "1e2", "NaN", "5,5"],
        ),
        (
            text.to_finite_number,
            {"5.": 5.0, ".5": 0.5, "-1E2": -100.0},
            ["1e400", "NaN", "Infinity", "1d", "0x10", "."],
        ),
        (
            text.to_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-01-01T00", "17/03/2024", "0000-01-01"],
        ),
        (
            text.to_instant,
            {
                "2025-03-10T02:00:00+02:00": at(),
                "2025-03-10T00:00:00.25Z": at(milliseconds=250),
            },
            [
                "2025-03-10T00:00:00",
                "2025-03-10 00:00:00Z",
                "2025-03-10T24:00:00Z",
                "2025-02-30T00:00:00Z",
                "2025-03-10T00:00Z",
                "2025-03-10T00:00:00+25:00",
            ],
        ),
    ],
)
def test_conversions_are_strict(spark, function, accepted, refused):
    converted = evaluate(spark, function, [*accepted, *refused, None])
    assert converted == [*accepted.values(), *[None] * (len(refused) + 1)]


def test_csv_fields_match_the_csv_module(spark):
    lines = [
        "a,,b,",
        '"a,b","say ""hi""",""',
        ' a ,15" screen',
        '"' + 'x""' * 50_000 + '",y',
    ]
    fields = evaluate(
        spark, lambda line: F.transform(text.split_csv(line), text.csv_value), lines
    )
    assert fields == [
        [field or None for field in record] for record in csv.reader(lines)
    ]


def test_split_csv_returns_null_for_malformed_quoting(spark):
    assert evaluate(spark, text.split_csv, ['a,"open', '"a"b,c', None]) == [None] * 3


def test_json_object_detection_matches_the_json_module(spark):
    rng = random.Random(1)
    valid_json = '{"a":"xy","q":[1,{"z":null}],"m":{"c":12,"v":3.5},"t":"zz"}'
    inputs = [
        "",
        "[]",
        "[{}]",
        "null",
        "{}",
        "{} x",
        "{}{}",
        "{},{}",
        "{'a':1}",
        '{"a":1,"a":2}',
    ]
    inputs += ["{}]", "{},null]", "{},{}]x"]
    for _ in range(20_000):
        mutated = valid_json
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(mutated))
            noise = rng.choice(["", *'{}[]",:x1 \\.-e\t'])
            mutated = mutated[:start] + noise + mutated[start + rng.randint(0, 1) :]
        inputs.append(mutated)

    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    schema = "struct<a variant, m struct<c int, v double>, t string>"
    parsed_flags = evaluate(
        spark, lambda line: parse_object(line, schema).isNotNull(), inputs
    )
    assert [
        line
        for line, is_parsed in zip(inputs, parsed_flags)
        if is_parsed != is_object(line)
    ] == []


def test_distinguishes_json_types(spark):
    cases = {
        '"7"': ("string", "7"),
        '""': ("string", None),
        "7": ("integer", None),
        "7.0": ("number", None),
        "7e0": ("number", None),
        "true": ("boolean", None),
        "null": ("null", None),
        "[1.5]": ("nested", None),
    }

    def get_type_and_identifier(line):
        value = parse_object(line, "struct<v variant>")["v"]
        return F.array(json_type(value), parse_identifier(value))

    actual = evaluate(
        spark, get_type_and_identifier, [f'{{"v": {value}}}' for value in cases]
    )
    assert list(map(tuple, actual)) == list(cases.values())


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        at(microseconds=-1),
        at(),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc),
    ]

    def extract_calendar_fields(ts):
        return F.struct(
            utc.day(ts),
            utc.hour_of_day(ts),
            utc.iso_weekday(ts),
            utc.floor_to(ts, utc.HOUR),
        )

    actual = [
        tuple(record.values())
        for record in evaluate(spark, extract_calendar_fields, timestamps, "timestamp")
    ]
    assert actual == [
        (
            ts.date(),
            ts.hour,
            ts.isoweekday(),
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]


def test_z_order_keys_increase_by_quadrant(spark):
    coordinates = [
        [-45.0, -90.0],
        [-45.0, 90.0],
        [45.0, -90.0],
        [90.0, 180.0],
        [999.0, 0.0],
    ]
    *keys, invalid_key = evaluate(
        spark, lambda p: geo.z_order(p[0], p[1]), coordinates, "array<double>"
    )
    assert keys == sorted(set(keys))
    assert invalid_key is None
