"""Test query plans for filter pushdown, column pruning, repeated parsing and shuffle counts."""

import re

import pytest

from civitally.plans import business, feeds, forecasts, integers, zones
from civitally.traffic.city import City
from civitally.traffic.windows import summarize_zone_hours

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(job, mode="formatted"):
        job(spark, tiny_data).explain(mode)
        return capsys.readouterr().out

    return explain


def hours(spark, data_dir):
    city = City(spark, data_dir)
    return summarize_zone_hours(city.readings(), city.intersections)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (feeds.unified_observations, 0),
        (feeds.position_zone_match, 0),
        (feeds.readings_with_weather, 0),
        (business.salary_preview, 0),
        (business.department_salary_rank, 0),
        (integers.integer_max, 1),
        (zones.congestion_alerts, 1),
        (hours, 1),
        (zones.congestion_episodes, 2),
        (forecasts.forecast_lag_features, 3),
    ],
)
def test_shuffle_count_after_lookup_tables_are_built(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_readings_are_aggregated_before_joining_large_dimension(plan_of, as_if_large):
    plan = plan_of(zones.congestion_alerts, "simple")
    assert "Broadcast" not in plan
    assert "HashAggregate(keys=[sensor_id" in plan[plan.index("Join [sensor_id") :]


def test_payloads_are_parsed_once_per_topic(plan_of):
    plan = plan_of(feeds.unified_observations)
    assert plan.count("from_json(") == 3
    assert plan.count("PushedFilters: [In(topic") == 1


def test_history_lookup_pushes_down_time_filter_and_prunes_columns(plan_of):
    plan = plan_of(zones.zone_history_lookup)
    assert "GreaterThanOrEqual(ts," in plan
    assert "occupancy_percentage" not in plan


@pytest.mark.parametrize(
    "job",
    [
        business.cheap_electronics,
        business.completed_order_sizes,
        feeds.unified_observations,
    ],
)
def test_parser_codegen_stays_within_jit_limit(plan_of, job):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(job, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_history_lookup_pushes_down_sensor_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(sensor_id", plan_of(zones.zone_history_lookup)
    )
