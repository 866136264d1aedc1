"""Test that task count scales with archive size, bounding the windows sorted per task."""

import pytest
from civitally.operators import sizing
from civitally.plans import forecasts
from civitally.session import configured, shuffle_partitions, get_conf_bytes
from civitally.traffic import city
from tests.support import (
    assert_same_rows,
    at,
    intersection,
    max_partition_rows,
    make_reading,
    rows,
    make_sensor_message,
)

ZONES, WINDOWS, ROWS_PER_TASK = 40, 5, 20


@pytest.fixture
def many_zones(folder):
    sensors = [f"s{index}" for index in range(ZONES)]
    folder.add(
        "intersections", [intersection(sensor, f"zone_{sensor}") for sensor in sensors]
    )
    folder.add("weather_reports", [])
    folder.add("incident_reports", [])
    folder.add("topic_messages", [make_sensor_message("s0", at(60), 30.0)])
    readings = [
        make_reading(sensor, at(5 * step), 20.0 + step)
        for sensor in sensors
        for step in range(WINDOWS)
    ]
    folder.add("sensor_readings", readings)
    return folder.path


@pytest.fixture
def task_sizes_of(monkeypatch):
    """Lower the rows per task and return a spy factory that records each result's max partition size."""
    monkeypatch.setattr(sizing, "SORTED_ROWS_PER_TASK", ROWS_PER_TASK)

    def spy_on(module, name):
        original, sizes = getattr(module, name), []

        def wrapper(*args):
            result_df = original(*args)
            sizes.append(max_partition_rows(result_df))
            return result_df

        monkeypatch.setattr(module, name, wrapper)
        return sizes

    return spy_on


@pytest.fixture
def outgrown_shuffle(spark, as_if_large):
    """Configure the session with far too few shuffle partitions for the archive."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    "job", [forecasts.forecast_lag_features, forecasts.forecast_context_features]
)
def test_features_are_unchanged_with_smaller_partitions(
    spark, many_zones, monkeypatch, job
):
    expected = rows(job(spark, many_zones))
    monkeypatch.setattr(sizing, "SORTED_ROWS_PER_TASK", ROWS_PER_TASK)
    repartitioned_df = job(spark, many_zones)
    assert max_partition_rows(repartitioned_df) <= 3 * ROWS_PER_TASK
    assert_same_rows(repartitioned_df, expected)


@pytest.mark.parametrize(
    ("job", "result_rows"),
    [
        (forecasts.congestion_forecast_forest, ZONES * WINDOWS),
        (forecasts.congestion_forecast_hybrid, ZONES * WINDOWS),
        (forecasts.zone_record_export, ZONES * WINDOWS),
    ],
)
def test_archive_aggregation_and_join_use_bounded_partitions(
    spark, many_zones, outgrown_shuffle, task_sizes_of, job, result_rows
):
    sizes_by_step = [
        task_sizes_of(city, "zone_windows"),
        task_sizes_of(city, "with_congestion_index"),
    ]
    assert job(spark, many_zones).count() == result_rows
    assert max(map(max, sizes_by_step)) <= 3 * ROWS_PER_TASK


def test_sized_session_keeps_stricter_conf_without_modifying_parent(spark):
    max_partition_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parent_conf = {
        max_partition_key: "1m",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.session.timeZone": "CET",
    }
    with configured(spark, parent_conf):
        conf_before = spark.conf.getAll
        sized_session = sizing.create_sized_session(spark.range(10))
        assert spark.conf.getAll == conf_before
    assert get_conf_bytes(sized_session, max_partition_key) == 2**20
    assert (
        get_conf_bytes(sized_session, advisory_size_key)
        == sizing.GROUPED_BYTES_PER_TASK
    )
    assert shuffle_partitions(sized_session) == 50
    assert sized_session.conf.get("spark.sql.session.timeZone") == "CET"
