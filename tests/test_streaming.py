"""Streams must end at their batch result, whatever the batch sizes and stops on the way."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from civitally.streaming import files, zones
from civitally.streaming.runner import StreamRun, StreamSettings
from tests.support import (
    DataFolder,
    assert_same_rows,
    at,
    intersection,
    query_duckdb,
    make_reading,
    rows,
    run_with_crash_before_commit,
    get_reference_sql,
)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (zones.zone_window_stats_stream, "sensor_readings"),
        (zones.congestion_alerts_stream, "sensor_readings"),
        (zones.zone_hourly_rollup_stream, "sensor_readings"),
        (zones.zone_current_state_stream, "sensor_readings"),
        (zones.top_congested_zones_stream, "sensor_readings"),
        (files.integer_summary_stream, "integer_lines"),
        (files.pm10_days_over_limit_stream, "pm10_lines"),
    ],
)
def test_final_result_matches_sql(side_by_side, tiny_data, tmp_path, job, source):
    def stream(spark, job, source):
        root = tmp_path / job.__name__
        folder = DataFolder(root / "data")
        folder.copy_from(tiny_data, "intersections", "weather_reports")
        return run_with_crash_before_commit(
            spark, job, tiny_data, source, folder, str(root / "output")
        )

    result = side_by_side(stream)
    expected = query_duckdb(tiny_data, get_reference_sql(job))
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


def test_lateness_is_judged_per_reading_and_closed_windows_leave_the_state(
    spark, folder, output, as_if_large
):
    folder.add("intersections", [intersection("a")])
    fast_clock = make_reading("a", at(90), 10.0, delay=-4_500)
    folder.add(
        "sensor_readings",
        [make_reading("a", at(4), 10.0), make_reading("a", at(14), 10.0, delay=0)],
    )
    folder.add(
        "sensor_readings",
        [
            make_reading("a", at(4), 30.0, delay=600),
            make_reading("a", at(4), 99.0, delay=601),
            fast_clock,
        ],
    )
    folder.add("sensor_readings", [make_reading("a", at(15), 10.0)])
    settings = StreamSettings(files_per_batch=1)
    windows = zones.zone_window_stats_stream(spark, folder.path, output, settings)
    means = {at(): 20, at(10): 10, at(15): 10}
    assert dict(rows(windows.select("window_start", "avg_speed"))) == means
    assert rows(
        spark.read.parquet(f"{output}/late_readings").select("avg_speed_kmh")
    ) == [(99,)]
    state = spark.read.format("statestore").load(
        f"{output}/_checkpoints/live_zone_windows"
    )
    assert sorted(rows(state.select("key.window.start"))) == [(at(10),), (at(15),)]


def test_integer_summary_follows_arriving_text_files(spark, folder, output):
    Path(folder.path, "integer_lines").mkdir(parents=True)
    assert rows(files.integer_summary_stream(spark, folder.path, output)) == [
        (0, 0, None, None, 0)
    ]
    folder.add_text_file("integer_lines", "a.txt", "1\n1\n4\n")
    folder.add_text_file("integer_lines", "b.txt", "x\n")
    folder.add_text_file("integer_lines", "c.txt", "+4\n-5\n")
    settings = StreamSettings(files_per_batch=1)
    summary = files.integer_summary_stream(spark, folder.path, output, settings)
    assert rows(summary) == [(5, 1, 4, 1.0, 3)]


def test_state_is_split_as_asked_and_the_session_keeps_its_settings(
    spark, folder, output
):
    folder.add_lines("pm10_lines", ["north,2024-01-01,60"])
    before = spark.conf.getAll
    settings = StreamSettings(state_partitions=2)
    days = files.pm10_days_over_limit_stream(spark, folder.path, output, settings)
    assert rows(days) == [("north", 1)]
    state = spark.read.format("state-metadata").load(
        f"{output}/_checkpoints/pm10_days_over_limit"
    )
    assert state.first().numPartitions == 2
    assert spark.conf.getAll == before


def test_one_failing_query_stops_a_long_running_job(spark, tiny_data, output):
    def fail(batch, batch_id):
        raise OSError("sink is down")

    settings = StreamSettings(trigger_seconds=1)
    with pytest.raises(StreamingQueryException, match="sink is down"):
        with StreamRun(spark, tiny_data, output, settings) as run:
            run.on_batch(
                "healthy", run.read_table("employees"), lambda batch, _: batch.count()
            )
            run.on_batch("failing", run.read_table("employees"), fail)
    assert spark.streams.active == []
