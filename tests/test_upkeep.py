"""Tests for incremental merges into the stored tables across multiple runs."""

from datetime import timedelta

from civitally.plans import upkeep, upkeep_sql
from tests.support import (
    DataFolder,
    assert_same_rows,
    at,
    list_parquet_files,
    split_table,
    intersection,
    query_duckdb,
    make_reading,
    rows,
    make_sensor_message,
)


def test_raw_merge_upserts_and_expires_without_rewriting_other_partitions(
    spark, folder, output
):
    old_ts = at()
    middle_ts = at(days=3)
    recent_ts = at(days=6)
    archive = [make_reading("a", ts, 10.0) for ts in (old_ts, middle_ts, recent_ts)] + [
        make_reading("", recent_ts, 10.0)
    ]
    folder.add(
        "sensor_readings", [*archive, make_reading("b", recent_ts, 10.0, delay=9)]
    )
    folder.add(
        "topic_messages",
        [make_sensor_message(sensor, recent_ts, 20) for sensor in "ab"],
    )

    def run_merge():
        merged_df = upkeep.raw_traffic_merge(spark, folder.path, output)
        return sorted(rows(merged_df.select("sensor_id", "ts", "avg_speed_kmh")))

    expected = [
        ("a", old_ts, 10),
        ("a", middle_ts, 10),
        ("a", recent_ts, 20),
        ("b", recent_ts, 10),
    ]
    assert run_merge() == expected
    files_before = list_parquet_files(f"{output}/raw_traffic/day={middle_ts.date()}")
    folder.add("topic_messages", [make_sensor_message("c", at(days=10), 30, delay=0)])
    assert run_merge() == [*expected[1:], ("c", at(days=10), 30)]
    assert (
        list_parquet_files(f"{output}/raw_traffic/day={middle_ts.date()}")
        == files_before
    )


def test_incident_upsert_handles_out_of_order_and_replayed_batches(
    spark, output, tmp_path
):
    def make_report(incident_id, revision, day, details):
        return incident_id, revision, at(days=day), "Z", None, None, None, details

    batches = [
        [
            make_report(1, 2, 0, "expires"),
            make_report(2, 2, 10, None),
            make_report(3, 1, 5, "expires"),
        ],
        [make_report(2, 1, 100, "lower, but moves the clock")],
        [
            make_report(1, 1, 99, "must not bring it back"),
            make_report(3, 2, 99, "brings it back"),
        ],
    ]
    for batch_id, batch in enumerate([*batches, batches[0]]):
        batch_folder = DataFolder(tmp_path / f"delivery-{batch_id}")
        batch_folder.add("incident_reports", batch)
        current_df = upkeep.incident_reports_upsert(spark, batch_folder.path, output)
    assert_same_rows(current_df, [batches[0][1], batches[2][1]])
    assert (
        spark.read.parquet(f"{output}/incidents")
        .filter("details = 'expires'")
        .isEmpty()
    )


def test_patterns_merge_counts_messages_once_without_rereading_archive(
    spark, tiny_data, output, tmp_path
):
    initial = DataFolder(tmp_path / "first")
    incremental = DataFolder(tmp_path / "later")
    initial.copy_from(tiny_data, "sensor_readings", "intersections")
    initial.add("topic_messages", split_table(tiny_data, "topic_messages", 2)[0])
    incremental.copy_from(tiny_data, "topic_messages", "intersections")
    for batch_folder in (initial, incremental, incremental):
        patterns_df = upkeep.traffic_patterns_merge(spark, batch_folder.path, output)
    assert_same_rows(
        patterns_df, query_duckdb(tiny_data, upkeep_sql.TRAFFIC_PATTERNS_MERGE)
    )


def test_retention_sweep_rerun_is_noop(spark, folder, output):
    now = at(days=40, hours=12)
    ages = [
        timedelta(0),
        timedelta(days=7),
        timedelta(days=7, seconds=1),
        timedelta(days=31),
    ]
    folder.add("intersections", [intersection("a")])
    folder.add(
        "sensor_readings", [make_reading("a", now - age, 9.0, delay=0) for age in ages]
    )
    folder.add("incident_reports", [])
    expected = {
        "raw_traffic_data": (2, 2),
        "aggregated_hourly": (3, 1),
        "traffic_patterns": (3, 0),
        "incident_reports": (0, 0),
    }
    first_run_df = upkeep.retention_sweep(spark, folder.path, output)
    assert_same_rows(
        first_run_df, [(name, *counts) for name, counts in expected.items()]
    )
    files_before = list_parquet_files(output)
    rerun_df = upkeep.retention_sweep(spark, folder.path, output)
    assert_same_rows(
        rerun_df, [(name, retained, 0) for name, (retained, _) in expected.items()]
    )
    assert list_parquet_files(output) == files_before


def test_reruns_include_newly_archived_readings(spark, folder, output):
    def run_sweep(**kwargs):
        counts = rows(upkeep.retention_sweep(spark, folder.path, **kwargs))
        return {name: retained for name, retained, _ in counts}

    folder.add("intersections", [intersection("a")])
    folder.add("topic_messages", [])
    folder.add("incident_reports", [(1, 1, at(days=-85), "Z", None, None, None, "old")])
    folder.add("sensor_readings", [make_reading("a", at(), 10.0)])
    for job in (
        upkeep.raw_traffic_merge,
        upkeep.incident_reports_upsert,
        upkeep.retention_sweep,
    ):
        job(spark, folder.path, output)

    folder.add("sensor_readings", [make_reading("a", at(days=10), 20.0)])
    expected_retained = {
        "raw_traffic_data": 1,
        "aggregated_hourly": 2,
        "traffic_patterns": 2,
        "incident_reports": 0,
    }
    assert run_sweep(output_dir=output) == run_sweep() == expected_retained
    assert spark.read.parquet(f"{output}/raw_traffic").isEmpty()
    assert spark.read.parquet(f"{output}/incidents").first().details is None
    merged_df = upkeep.raw_traffic_merge(spark, folder.path, output)
    assert rows(merged_df.select("ts")) == [(at(days=10),)]


def test_patterns_merge_counts_out_of_order_messages_once(spark, folder, output):
    folder.add("intersections", [intersection("a")])
    folder.add("sensor_readings", [make_reading("a", at(), 10.0)])
    for ids in ([100], [50, 99, -3], []):
        folder.add(
            "topic_messages",
            [(n, *make_sensor_message("a", at(), 20)[1:]) for n in ids],
        )
        patterns_df = upkeep.traffic_patterns_merge(spark, folder.path, output)
    assert rows(patterns_df.select("readings", "avg_speed")) == [(5, 18)]


def test_incident_upsert_rewrites_only_affected_week_partitions(
    spark, output, tmp_path
):
    initial = DataFolder(tmp_path / "first")
    incremental = DataFolder(tmp_path / "second")
    initial.add(
        "incident_reports",
        [(n, 1, at(days=7 * n), "Z", None, None, None, "") for n in range(4)],
    )
    incremental.add(
        "incident_reports", [(2, 2, at(days=22), "Z", None, None, None, "revised")]
    )
    upkeep.incident_reports_upsert(spark, initial.path, output)
    files_before = list_parquet_files(f"{output}/incidents")
    current_df = upkeep.incident_reports_upsert(spark, incremental.path, output)
    assert_same_rows(
        current_df.select("incident_id", "revision"), [(0, 1), (1, 1), (2, 2), (3, 1)]
    )
    assert list_parquet_files(f"{output}/incidents")[:2] == files_before[:2]
