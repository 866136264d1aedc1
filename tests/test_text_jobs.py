"""Tests for the integer and PM10 jobs on real text files. The malformed lines are synthetic."""

import logging
from datetime import date
from pathlib import Path

from civitally.plans import air_quality, integers
from tests.support import DataFolder, assert_same_rows, rows

MAX_INT64 = 2**63 - 1


def test_integer_aggregates_handle_overflow_and_malformed_lines(spark, folder, caplog):
    folder.add_text_file(
        "integer_lines", "a.txt", f"{MAX_INT64}\n{MAX_INT64}\r\n +7\t\n\n1\r2\n"
    )
    folder.add_text_file("integer_lines", "b.txt", f"007\n-0\n{MAX_INT64 + 1}\nseven")
    total = 2 * MAX_INT64 + 14
    with caplog.at_level(logging.INFO, "civitally"):
        assert rows(integers.integer_max(spark, folder.path)) == [(MAX_INT64, 4)]
        assert_same_rows(
            integers.integer_mean(spark, folder.path), [(5, total, total / 5)]
        )
        assert rows(integers.integer_distinct_count(spark, folder.path)) == [(3,)]
    assert caplog.messages == ["Left out 4 lines that hold no integer"] * 2


def test_integer_aggregates_handle_empty_input(spark, folder):
    folder.add_lines("integer_lines", [])
    assert rows(integers.integer_max(spark, folder.path)) == [(None, 0)]
    assert rows(integers.integer_mean(spark, folder.path)) == [(0, None, None)]
    assert rows(integers.integer_distinct(spark, folder.path)) == []
    assert rows(integers.integer_distinct_count(spark, folder.path)) == [(0,)]
    assert rows(integers.integer_distinct_count_approx(spark, folder.path)) == [
        (None, 0)
    ]


def test_integer_distinct_is_idempotent(spark, folder, output, tmp_path):
    folder.add_text_file("integer_lines", "a.txt", "3\n+3\n-5\nx\n03\n")
    assert sorted(rows(integers.integer_distinct(spark, folder.path, output))) == [
        (-5,),
        (3,),
    ]
    rerun_folder = DataFolder(tmp_path / "again")
    for file in Path(output, "distinct_integers").glob("*.txt"):
        rerun_folder.add_text_file("integer_lines", file.name, file.read_text())
    assert sorted(rows(integers.integer_distinct(spark, rerun_folder.path))) == [
        (-5,),
        (3,),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    folder.add_lines("integer_lines", map(str, range(40_000)), "a")
    folder.add_lines("integer_lines", [str(n) for n in range(30_000, 60_000)] * 2, "b")
    folder.add_lines("integer_lines", ["x", None], "c")
    estimates = dict(rows(integers.integer_distinct_count_approx(spark, folder.path)))
    exact = {"a": 40_000, "b": 30_000, "c": 0, None: 60_000}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[name] - count) <= 0.05 * count for name, count in exact.items()
    )


PM10_LINES = """\
north,2024-01-01,50.5
north,2024-01-01,61
 north\t, 2024-01-02 ,70.0\r
North,2024-01-02,51
calm,2024-01-01,50
calm,2024-01-02,-999
north,2024-02-30,80
north,2024-01-03,55,5
,2024-01-03,90
"""


def test_pm10_day_and_reading_counts_over_limit_differ(spark, folder, caplog):
    folder.add_text_file("pm10_lines", "january.txt", PM10_LINES)
    with caplog.at_level(logging.INFO, "civitally"):
        day_counts_df = air_quality.pm10_days_over_limit(spark, folder.path)
    assert caplog.messages == ["Left out 3 invalid lines"]
    assert dict(rows(day_counts_df)) == {"north": 2, "North": 1}
    reading_counts_df = air_quality.pm10_readings_over_limit(spark, folder.path)
    assert dict(rows(reading_counts_df)) == {"north": 3, "North": 1}
    days_over_65_df = air_quality.pm10_days_over_limit(spark, folder.path, threshold=65)
    assert rows(days_over_65_df) == [("north", 1)]


def test_every_pm10_line_is_loaded_or_quarantined(spark, folder, output):
    folder.add_text_file("pm10_lines", "january.txt", PM10_LINES)
    loaded_rows = rows(air_quality.pm10_load(spark, folder.path, output))
    assert len(loaded_rows) == 6
    assert ("calm", date(2024, 1, 2), -999.0) in loaded_rows
    rejected_df = spark.read.parquet(f"{output}/pm10_rejected")
    assert_same_rows(
        rejected_df, [("january.txt", line) for line in PM10_LINES.splitlines()[-3:]]
    )


def test_worst_sensors_top_n_includes_ties(spark, folder):
    days = {"a": 3, "b": 2, "c": 2, "d": 1}
    lines = [
        f"{sensor},2023-01-0{day + 1},60"
        for sensor in days
        for day in range(days[sensor])
    ]
    folder.add_lines("pm10_lines", [*lines, *lines, "d,2024-01-01,60"])
    assert_same_rows(
        air_quality.pm10_worst_sensors_by_year(spark, folder.path, top=2),
        [(2023, "a", 3, 1), (2023, "b", 2, 2), (2023, "c", 2, 2), (2024, "d", 1, 1)],
    )
