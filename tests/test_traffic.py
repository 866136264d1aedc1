"""Tests for the traffic jobs on hand-built rows. The invalid messages are synthetic."""

import math
import random
import statistics
from pathlib import Path

import pytest

from civitally.plans import feeds, network, zones
from civitally.plans.inputs_sql import ARCHIVE_WINDOWS
from civitally.sources.tables import from_rows
from civitally.streaming.zones import zone_current_state_stream
from civitally.traffic.signals import SignalTimingConfig
from civitally.traffic.summaries import combine, summarize, with_statistics
from tests.support import (
    DataFolder,
    assert_same_rows,
    at,
    list_parquet_files,
    intersection,
    make_message,
    query_duckdb,
    make_reading,
    collect_records,
    rows,
    make_sensor_message,
)


def make_window_readings(sensor, minute, *speeds):
    return [
        make_reading(sensor, at(minute, seconds=i), float(speed))
        for i, speed in enumerate(speeds)
    ]


def test_window_stats_exclude_invalid_readings(spark, folder):
    folder.add(
        "intersections", [intersection("a"), intersection("zoneless", zone=None)]
    )
    invalid = [
        make_reading("a", at(), speed) for speed in (-1.0, 250.5, math.nan, None)
    ]
    invalid += [make_reading("a", None, 30.0), make_reading("a", at(), 30.0, delay=-1)]
    duplicate = make_reading(
        "a", at(5, microseconds=-1), 250.0, vehicles=None, delay=90_000
    )
    unmatched = [make_reading(sensor, at(), 10.0) for sensor in ("A", "zoneless", None)]
    folder.add(
        "sensor_readings",
        [*invalid, duplicate, duplicate, *unmatched, *make_window_readings("a", 5, 0)],
    )
    assert_same_rows(
        zones.zone_window_stats(spark, folder.path),
        [
            ("Z", at(), at(5), 2, 250.0, 0.0, None),
            ("Z", at(5), at(10), 1, 0.0, None, 1),
            ("UNKNOWN", at(), at(5), 3, 10.0, 0.0, 3),
        ],
    )


@pytest.mark.parametrize("job", [zones.zone_window_stats, zones.zone_hourly_rollup])
def test_backfill_overwrites_only_selected_days(spark, folder, output, job):
    timestamps = [at(microseconds=-1), at(), at(days=1)]
    folder.add("intersections", [intersection("a")])
    folder.add("sensor_readings", [make_reading("a", ts, 10.0) for ts in timestamps])
    job(spark, folder.path, output)
    folder.add("sensor_readings", [make_reading("a", ts, 30.0) for ts in timestamps])
    df = job(spark, folder.path, output, first_day="2025-03-10", last_day="2025-03-10")
    assert rows(df.orderBy(df.columns[1]).select("avg_speed")) == [(10,), (20,), (10,)]


@pytest.mark.parametrize("job", [zones.zone_window_stats, zones.zone_hourly_rollup])
def test_backfill_clears_day_without_valid_readings(
    spark, folder, output, tmp_path, job
):
    corrected_folder = DataFolder(tmp_path / "corrected")
    for source, speed in ((folder, 10.0), (corrected_folder, -1.0)):
        source.add("intersections", [intersection("a")])
        source.add(
            "sensor_readings",
            [make_reading("a", at(days=day), speed) for day in (0, 1)],
        )
    job(spark, folder.path, output)
    first_day_file = list_parquet_files(output)[0]
    df = job(spark, corrected_folder.path, output, first_day="2025-03-11")
    assert [row[1] for row in rows(df)] == [at()]
    assert first_day_file.exists()


def test_oversized_number_in_unknown_field_is_ignored(spark, folder):
    *metadata, payload = make_sensor_message("9" * 1_500, at(), 30)
    folder.add(
        "topic_messages", [(*metadata, f'{{"serial": {"7" * 1_500}, {payload[1:]}')]
    )
    assert (
        feeds.unified_observations(spark, folder.path).first().device_id == "9" * 1_500
    )


@pytest.mark.parametrize("spread", [0, 1e-6, 40])
def test_combined_partial_aggregates_match_overall_statistics(spark, spread):
    rng = random.Random(1)
    speeds = [133.3 + spread * rng.random() for _ in range(200)]
    readings = [
        (i, at(), speed, 1, int(math.log(i + 1))) for i, speed in enumerate(speeds)
    ]
    schema = "reading_id long, ts timestamp, avg_speed_kmh double, vehicle_count int, part int"
    partials_df = summarize(from_rows(spark, readings, schema), ["part"])
    combined = with_statistics(combine(partials_df, [])).first()
    assert combined.avg_speed == pytest.approx(statistics.mean(speeds), rel=1e-12)
    assert combined.speed_stddev == pytest.approx(statistics.stdev(speeds), abs=1e-11)


def test_congestion_index_uses_latest_speed_and_highest_limit(spark, folder, any_size):
    intersections = [
        ("a", "Z", 30),
        ("b", "Z", 50),
        ("c", "halt", 50),
        ("d", "unsigned", None),
    ]
    folder.add("intersections", [intersection(*row) for row in intersections])
    tied = [
        make_reading("a", at(1), 10.0, reading_id=2**62),
        make_reading("b", at(1), 30.0, reading_id=-5),
    ]
    earlier = make_reading("b", at(1, microseconds=-1), 20.0, reading_id=2**63 - 1)
    others = (
        make_window_readings("c", 0, 0)
        + make_window_readings("d", 0, 9)
        + make_window_readings("x", 0, 9)
    )
    folder.add("sensor_readings", [*tied, earlier, *others])
    assert_same_rows(
        zones.zone_congestion_index(spark, folder.path).drop("window_start"),
        [
            ("Z", 10.0, 20.0, 50, 1 - 10 / 50 * 1.5),
            ("halt", 0.0, 0.0, 50, None),
            ("unsigned", 9.0, 9.0, None, None),
            ("UNKNOWN", 9.0, 9.0, None, None),
        ],
    )


@pytest.fixture
def alerting(folder):
    folder.add("intersections", [intersection(name, name) for name in "abcd"])
    folder.add(
        "sensor_readings",
        make_window_readings("a", 0, 0, 19)
        + make_window_readings("b", 0, 0, 20)
        + make_window_readings("b", 5, 1)
        + make_window_readings("c", 0, 0, 40)
        + make_window_readings("d", 0, 5, 6),
    )
    return folder.path


def test_alert_thresholds_and_resolution(spark, alerting):
    levels_df = zones.congestion_alerts(spark, alerting).select(
        "zone_id", "alert_level"
    )
    assert dict(rows(levels_df)) == {"a": "severe", "b": "moderate"}
    assert [row.zone_id for row in zones.active_alerts(spark, alerting).collect()] == [
        "a"
    ]


def test_congestion_ranking_top_n_includes_ties(spark, folder, any_size):
    speeds = {"a": 5, "b": 10, "c": 10, "d": 20}
    folder.add("intersections", [intersection(name, name) for name in speeds])
    folder.add(
        "sensor_readings",
        [make_reading(name, at(), speed) for name, speed in speeds.items()],
    )
    ranking_df = zones.zone_congestion_ranking(spark, folder.path, top=2)
    assert dict(rows(ranking_df.select("zone_id", "zone_rank"))) == {
        "a": 1,
        "b": 2,
        "c": 2,
    }


def test_uncongested_or_empty_window_ends_episode(spark, folder):
    speeds_by_minute = {0: (0, 19), 5: (0, 30), 10: (50, 50), 15: (0, 20), 25: (0, 18)}
    folder.add("intersections", [intersection("a")])
    for minute, speeds in speeds_by_minute.items():
        folder.add("sensor_readings", make_window_readings("a", minute, *speeds))
    assert_same_rows(
        zones.congestion_episodes(spark, folder.path),
        [
            ("Z", at(), at(10), 2, 1, 9.5, 4),
            ("Z", at(15), at(20), 1, 0, 10.0, 2),
            ("Z", at(25), at(30), 1, 1, 9.0, 2),
        ],
    )


def test_calibrated_index_does_not_require_speed_limit(spark, folder):
    folder.add("intersections", [intersection("a", limit=None)])
    free_flow = make_window_readings("a", 0, *[40] * 30)
    slow = make_window_readings("a", 5, 10)
    folder.add("sensor_readings", [*free_flow, *slow, *make_window_readings("x", 0, 9)])
    index_df = zones.zone_congestion_index_calibrated(spark, folder.path)
    assert_same_rows(
        index_df.select(
            "zone_id", "window_start", "free_flow_speed", "congestion_index"
        ),
        [("Z", at(), 40, 0), ("Z", at(5), 40, 0.75), ("UNKNOWN", at(), None, None)],
    )


def test_outbox_deduplicates_notifications(spark, folder, alerting, output):
    def make_subscription(user, zone):
        return make_message(
            "alert-subscriptions", at(), {"user_id": user, "zone_id": zone}
        )

    requests = [("u", "a"), ("u", "a"), ("u", "b"), ("", "a"), (7, "a"), ("v", "A")]
    folder.add("topic_messages", [make_subscription(*request) for request in requests])
    notifications_df = zones.alert_subscriber_fanout(spark, alerting, output)
    assert rows(notifications_df) == [("u", "a", at(), "severe")]
    folder.add("topic_messages", [make_subscription("w", "a")])
    zones.alert_subscriber_fanout(spark, alerting, output)
    outbox_df = spark.read.parquet(f"{output}/alert_outbox")
    assert sorted(row.user_id for row in outbox_df.collect()) == ["u", "w"]


def test_incidents_match_only_if_latest_revision_overlaps_window(
    spark, folder, alerting
):
    incidents = [
        (1, 1, "a", at(-900), None),
        (2, 1, "a", at(4), at(6)),
        (3, 1, "a", at(5), None),
        (4, 1, "a", at(-5), at()),
        (5, 1, "a", at(3), at(2)),
        (6, 1, "b", at(), None),
        (6, 2, None, at(), None),
    ]
    reports = [
        (n, revision, at(), zone, None, *span, None)
        for n, revision, zone, *span in incidents
    ]
    folder.add("incident_reports", reports * 2)
    joined_df = zones.alerts_with_incidents(spark, alerting)
    assert_same_rows(joined_df, [("a", at(), 2, 2), ("b", at(), 0, None)])


def test_history_lookup_returns_full_windows_for_one_zone(spark, folder):
    folder.add("intersections", [intersection("a")])
    folder.add(
        "sensor_readings",
        [make_reading(s, at(m), 9.0) for s in "ax" for m in (4, 5, 9, 10)],
    )
    time_range = {"start": "2025-03-10T00:01", "end": "2025-03-10T01:06+01:00"}
    for zone, expected in {
        "Z": [(at(5), 2)],
        "UNKNOWN": [(at(5), 2)],
        "elsewhere": [],
    }.items():
        history_df = zones.zone_history_lookup(spark, folder.path, zone, **time_range)
        assert rows(history_df.select("window_start", "readings")) == expected


def test_approx_free_flow_speed_is_within_rank_error_bounds(spark, sample_data):
    sql = f"WITH {ARCHIVE_WINDOWS} SELECT zone_id, list(speed) AS speeds FROM zoned GROUP BY ALL"
    speeds = {row["zone_id"]: row["speeds"] for row in query_duckdb(sample_data, sql)}
    estimates = rows(zones.zone_free_flow_speed_approx(spark, sample_data))
    assert {zone: count for zone, count, _ in estimates} == {
        z: len(s) for z, s in speeds.items()
    }
    for zone, count, estimate in estimates:
        assert sum(speed <= estimate for speed in speeds[zone]) >= 0.945 * count - 1
        assert sum(speed < estimate for speed in speeds[zone]) <= 0.955 * count + 1


def test_messages_are_parsed_or_quarantined_with_first_validation_error(spark, folder):
    valid = {
        "user_id": "u",
        "timestamp": "2025-03-10T02:00:00+02:00",
        "speed_kmh": 250,
        "lat": "9",
    }
    cases = [
        (None, "malformed"),
        ("[{}]", "malformed"),
        ('{"user_id": "u"', "malformed"),
        ({}, "no_id"),
        ({**valid, "user_id": 7, "speed_kmh": -1}, "no_id"),
        ({**valid, "timestamp": 1741564800}, "bad_time"),
        (
            {**valid, "timestamp": "2025-03-10T00:00:00.001Z", "speed_kmh": None},
            "future_time",
        ),
        ({**valid, "speed_kmh": "30"}, "bad_speed"),
        ({**valid, "speed_kmh": True}, "bad_speed"),
    ]
    measurements = {"vehicle_count": 2**31, "avg_speed_kmh": 0}
    sensor_payload = {
        **valid,
        "sensor_id": " s",
        "location": [],
        "measurements": measurements,
    }
    messages = [
        make_message("mobile-app", at(), payload, n)
        for n, (payload, _) in enumerate(cases, 1)
    ]
    messages += [
        make_message("mobile-app", at(), valid, 50),
        make_message("traffic-sensors", at(), sensor_payload, 51),
    ]
    folder.add("topic_messages", [*messages, make_message("weather", at(), None, 52)])
    assert_same_rows(
        feeds.message_quarantine(spark, folder.path),
        [(row[0], row[1], reason, row[3]) for row, (_, reason) in zip(messages, cases)],
    )
    assert_same_rows(
        feeds.unified_observations(spark, folder.path),
        [
            (50, "app", "u", at(), None, None, 250, None),
            (51, "sensor", " s", at(), None, None, 0, None),
        ],
    )


@pytest.fixture
def square(folder):
    """Build a graph where o reaches t via s (congested) or l (longer, clear); i is unreachable."""
    origin_edges = [("s", 100), ("s", 900), ("l", 200), ("?", 1)]
    folder.add(
        "intersections",
        [
            intersection("o", "west", 36, 45.0, 9.0, origin_edges),
            intersection(
                "s", "jam", 36, 45.001, 9.0, [("t", 100), ("i", 0), ("i", None), None]
            ),
            intersection("l", None, None, 45.0, 9.002, None),
            intersection("t", "east", 36, None, None, [("l", 50)]),
            intersection("i", "island", 36, 45.5, 9.5, []),
        ],
    )
    folder.add(
        "sensor_readings",
        make_window_readings("s", 60, 0, 0, 0, 0, 0, 0, 28)
        + make_window_readings("l", 0, 1),
    )
    return folder.path


def test_fastest_routes_use_recent_speeds_and_fall_back_to_limits(spark, square):
    seconds_to_l = 3.6 * 200 / 33
    assert_same_rows(
        network.fastest_routes(spark, square, "o"),
        [
            ("o", 0, None),
            ("s", 360 / 20.5, "o"),
            ("l", seconds_to_l, "o"),
            ("t", seconds_to_l + 180 / 33, "l"),
        ],
    )


def test_directions_list_stops_in_order(spark, square):
    def get_stops(destination):
        directions_df = network.route_directions(spark, square, "o", destination)
        return sorted(rows(directions_df.select("stop_number", "sensor_id")))

    assert get_stops("s") == [(1, "o"), (2, "s")]
    assert get_stops(None) == [(1, "o"), (2, "l"), (3, "t")]
    assert get_stops("i") == []


def test_alternative_routes_avoid_congestion(spark, square):
    assert_same_rows(
        network.alternative_routes(spark, square, "o"),
        [("o", 0, 0, None), ("s", 1, 100, "o"), ("l", 0, 200, "o"), ("t", 0, 250, "l")],
    )


def test_routes_handle_isolated_or_unknown_origin(spark, square):
    assert rows(network.fastest_routes(spark, square, "i")) == [("i", 0.0, None)]
    assert rows(network.fastest_routes(spark, square, "?")) == []


def test_directions_can_avoid_congestion(spark, square):
    stops_df = network.route_directions(spark, square, "o", "t", avoid_congestion=True)
    assert rows(stops_df) == [
        (1, "o", 0, 0, None),
        (2, "l", 0, 200, "o"),
        (3, "t", 0, 250, "l"),
    ]


def test_route_suggestions_minimize_congestion_and_break_ties_by_stop_id(
    spark, folder, output
):
    grid_size = 5
    congested = {"11", "21", "03", "44"}
    destination = "44"
    coords = {
        f"{x}{y}": (45 + x / 100, 9 + y / 100)
        for x in range(grid_size)
        for y in range(grid_size)
    }
    neighbours = {
        a: [b for b in coords if abs(int(a) - int(b)) in (1, 10)] for a in coords
    }
    grid = [
        intersection(a, a, 50, *coords[a], [(b, 100) for b in neighbours[a]])
        for a in coords
    ]
    folder.add("intersections", [*grid, intersection("island", lat=46.0, lon=9.0)])
    folder.add(
        "sensor_readings",
        [row for a in congested for row in make_window_readings(a, 0, 0, 19)],
    )

    def make_position(user, minute, lat, lon):
        payload = {"user_id": user, "timestamp": at(minute).isoformat(), "speed_kmh": 5}
        return make_message("mobile-app", at(9), {**payload, "lat": lat, "lon": lon})

    origins = ["00", "11", "30", destination]
    stale = [make_position(user, 0, *coords["22"]) for user in [*origins, "lost"]]
    unroutable = [
        make_position("lost", 1, 0.0, 0.0),
        make_position("stranded", 1, 46.0, 9.0),
    ]
    folder.add(
        "topic_messages",
        [make_position(a, 1, *coords[a]) for a in origins] + unroutable + stale,
    )

    best_routes = {destination: (0, 0, [destination])}
    for _ in coords:
        for b, (congested_count, distance, route) in list(best_routes.items()):
            for a in neighbours[b]:
                candidate = (
                    congested_count + (b in congested),
                    distance + 100,
                    [a, *route],
                )
                best_routes[a] = min(best_routes.get(a, candidate), candidate)
    expected = [
        (
            user,
            i,
            stop,
            sum(x in congested for x in best_routes[user][2][1 : i + 1]),
            100 * i,
        )
        for user in origins
        for i, stop in enumerate(best_routes[user][2])
    ]
    zone_current_state_stream(spark, folder.path, output)
    folder.add("sensor_readings", make_window_readings("01", 9, 0, 19))
    paths_before = sorted(Path(output).rglob("*"))
    assert_same_rows(
        network.app_route_suggestions(spark, folder.path, output, destination), expected
    )
    assert sorted(Path(output).rglob("*")) == paths_before


def test_signal_plans_use_best_available_data_for_every_intersection(
    spark, square, folder
):
    flows = {"o": 21, "s": 30, "l": 10}
    folder.add("intersections", [intersection("silent", "west")])
    folder.add(
        "sensor_readings",
        [make_reading(s, at(hours=8), 30.0, n) for s, n in flows.items()] * 3,
    )
    counts = [
        ("north", 2, 9),
        (" North", 2, 540),
        ("north", 2, 65_535),
        ("west", 1, 90),
        ("up", 1, 9),
    ]
    folder.add(
        "approach_counts",
        [(n, "t", x, at(hours=8), *y) for n, (x, *y) in enumerate(counts)],
    )
    plans = {
        row[:1] + row[2:4]: row[4:-1]
        for row in rows(network.signal_timing_plan(spark, square))
    }
    assert len(plans) == 6 * 7 * 24
    assert_same_rows(
        [
            plans[key]
            for key in [
                ("t", 1, 8),
                ("t", 2, 8),
                ("o", 1, 8),
                ("silent", 1, 8),
                ("i", 1, 8),
            ]
        ],
        [
            ("counts", 2, 0.8, 85, 58, 19),
            ("counts_of_other_days", 2, 0.8, 85, 58, 19),
            ("sensor", 3, 0.7, 57, 37, 12),
            ("zone", 3, 0.7, 57, 25, 24),
            ("default", 0, None, 60, 26, 26),
        ],
    )


def test_signal_plans_satisfy_timing_constraints(spark, sample_data):
    config = SignalTimingConfig()
    plans = collect_records(
        network.signal_timing_plan(spark, sample_data).orderBy("flow_ratio")
    )
    assert len(plans) == 7 * 24 * len(
        query_duckdb(sample_data, "SELECT sensor_id FROM intersections")
    )
    cycles = [plan["cycle_seconds"] for plan in plans if plan["basis"] != "default"]
    assert cycles == sorted(cycles)
    assert config.min_cycle <= cycles[0] < cycles[-1] <= config.max_cycle
    for plan in plans:
        green_times = plan["green_north_south"], plan["green_east_west"]
        assert min(green_times) >= config.min_green
        assert sum(green_times) + config.lost_time == plan["cycle_seconds"]
