"""Fixed-time traffic signal plans using Webster's method (Traffic Signal Settings, 1958)."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import geo
from civitally.operators.joins import join_dimension
from civitally.operators.rows import latest_per_key
from civitally.sources.scratch import materialize
from civitally.traffic.routing import build_road_network
from civitally.traffic.windows import PATTERN_KEY, WEEK_HOUR_KEY, with_week_hour
from civitally.traffic.zones import get_sensor_zones, zone_or_unknown

# Sensors count vehicles over 30-second intervals; approach counters use 15-minute intervals.
READINGS_PER_HOUR = 120
COUNTS_PER_HOUR = 4
_APPROACHES = ["north", "south", "east", "west"]
_SENSOR_HOUR_KEY = ["sensor_id", "hour_of_day"]
# A counter's clock falls back to the year 2000 when it is reset.
_MIN_VALID_TIMESTAMP = datetime(2001, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class SignalTimingConfig:
    """Timing parameters for a two-phase signal. Times are in seconds."""

    # Saturation flow rate, in vehicles per lane per hour of green time.
    lane_saturation: float = 1800.0
    lost_time: int = 8
    min_green: int = 10
    min_cycle: int = 40
    max_cycle: int = 120
    default_cycle: int = 60
    # Minimum number of sensor readings needed for a reliable hourly estimate.
    min_readings: int = 3


def build_timing_plan(
    counts: DataFrame,
    readings: DataFrame,
    intersections: DataFrame,
    config: SignalTimingConfig = SignalTimingConfig(),
) -> DataFrame:
    """Compute a cycle length and green split for each registered intersection, weekday and hour.

    ``basis`` is the best available data source and ``observations`` is its sample size. Sources in
    priority order: approach counts for that hour, counts for the same hour on other days, the
    intersection's sensor, its zone's sensors, or none. Sensor data has no direction, so green time
    is then split by the flow at the busiest neighbour on each axis, or evenly if an axis has none.
    """
    valid_readings = with_week_hour(readings.filter(F.col("vehicle_count") >= 0), "ts")
    demand = materialize(
        valid_readings.groupBy("sensor_id", *WEEK_HOUR_KEY).agg(
            F.count("*").alias("readings"),
            (F.avg("vehicle_count") * READINGS_PER_HOUR).alias("vehicles_per_hour"),
        )
    )
    flow_ratios = materialize(_aggregate_flow_ratios(counts, config))
    join_keys = ["sensor_id", *WEEK_HOUR_KEY]
    flow = F.struct("readings", "vehicles_per_hour")
    week_hour_grid = (
        get_sensor_zones(intersections)
        .withColumn("iso_weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    estimates = (
        join_dimension(
            week_hour_grid, _compute_zone_flows(demand, intersections), PATTERN_KEY
        )
        .join(demand.select(*join_keys, flow.alias("sensor")), join_keys, "left")
        .join(_compute_approach_flows(demand, intersections), join_keys, "left")
        .join(
            _average_flow_ratios(flow_ratios, join_keys, "this_hour"), join_keys, "left"
        )
        .join(
            _average_flow_ratios(flow_ratios, _SENSOR_HOUR_KEY, "any_day"),
            _SENSOR_HOUR_KEY,
            "left",
        )
        .withColumn("best", _estimate_phase_demand(config))
    )
    flow_ratio = F.col("best.load")
    total_green = F.col("cycle_seconds") - config.lost_time
    cycle = F.when(flow_ratio.isNull(), config.default_cycle).otherwise(
        _optimal_cycle_length(flow_ratio, config)
    )
    green_north_south = _clamp_and_round_seconds(
        total_green * F.coalesce("best.share", F.lit(0.5)),
        F.lit(config.min_green),
        total_green - config.min_green,
    )
    return estimates.withColumn("cycle_seconds", cycle).select(
        "sensor_id",
        zone_or_unknown(F.col("zone_id")),
        *WEEK_HOUR_KEY,
        F.coalesce("best.basis", F.lit("default")).alias("basis"),
        F.zeroifnull("best.observations").alias("observations"),
        flow_ratio.alias("flow_ratio"),
        "cycle_seconds",
        green_north_south.alias("green_north_south"),
        (total_green - green_north_south).alias("green_east_west"),
        (flow_ratio * F.col("cycle_seconds") / total_green).alias(
            "degree_of_saturation"
        ),
    )


def _estimate_phase_demand(config: SignalTimingConfig) -> Column:
    """Estimate the sum of both phases' critical flow ratios and its north-south share."""

    def build_estimate(
        basis: Column, observations: Column, flow_ratio: Column, share: Column
    ) -> Column:
        fields = {
            "basis": basis,
            "observations": observations,
            "load": flow_ratio,
            "share": share,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    north, south, east, west = (
        F.coalesce(f"this_hour.{approach}", f"any_day.{approach}", F.lit(0.0))
        for approach in _APPROACHES
    )
    flow_ratio = F.greatest(north, south) + F.greatest(east, west)
    count_estimate = build_estimate(
        F.when(F.isnull("this_hour"), "counts_of_other_days").otherwise("counts"),
        F.coalesce("this_hour.counts", "any_day.counts"),
        flow_ratio,
        F.try_divide(F.greatest(north, south), flow_ratio),
    )

    def estimate_from_sensors(scope: str) -> Column:
        # Assume that each phase's flow is split evenly across two opposing lanes.
        flow_ratio = F.col(f"{scope}.vehicles_per_hour") / (2 * config.lane_saturation)
        share = F.try_divide("north_south", F.col("north_south") + F.col("east_west"))
        reading_count = F.col(f"{scope}.readings")
        return F.when(
            reading_count >= config.min_readings,
            build_estimate(F.lit(scope), reading_count, flow_ratio, share),
        )

    preferred_estimate = F.when(F.isnotnull("any_day"), count_estimate)
    return F.coalesce(
        preferred_estimate,
        estimate_from_sensors("sensor"),
        estimate_from_sensors("zone"),
    )


def _aggregate_flow_ratios(counts: DataFrame, config: SignalTimingConfig) -> DataFrame:
    """Sum the flow ratios (flow / saturation flow) per approach and hour of the week.

    Counts and their corrections are deduplicated, keeping the latest plausible record.
    """
    flow_ratio = (
        F.try_divide("vehicles", "lanes") * COUNTS_PER_HOUR / config.lane_saturation
    )
    normalized = counts.withColumns(
        {"approach": F.lower(F.trim("approach")), "load": flow_ratio}
    )
    is_plausible = (
        (F.col("lanes") > 0)
        & F.col("load").between(0, 2)
        & (F.col("ts") >= _MIN_VALID_TIMESTAMP)
    )
    valid_counts = normalized.filter(is_plausible & F.col("approach").isin(_APPROACHES))
    latest_counts = latest_per_key(
        valid_counts, ["sensor_id", "approach", "ts"], ["count_id"]
    )
    by_hour = with_week_hour(latest_counts, "ts").groupBy(
        "sensor_id", *WEEK_HOUR_KEY, "approach"
    )
    return by_hour.agg(F.sum("load").alias("loads"), F.count("*").alias("counts"))


def _average_flow_ratios(
    flow_ratios: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    def sum_for_approach(column: str, approach: str) -> Column:
        return F.sum(F.when(F.col("approach") == approach, F.col(column)))

    means = [
        (
            sum_for_approach("loads", approach) / sum_for_approach("counts", approach)
        ).alias(approach)
        for approach in _APPROACHES
    ]
    return flow_ratios.groupBy(*keys).agg(
        F.struct(F.sum("counts").alias("counts"), *means).alias(output_col)
    )


def _compute_zone_flows(demand: DataFrame, intersections: DataFrame) -> DataFrame:
    reading_count = F.sum("readings")
    weighted_mean = (
        F.sum(F.col("vehicles_per_hour") * F.col("readings")) / reading_count
    )
    flow = F.struct(
        reading_count.alias("readings"), weighted_mean.alias("vehicles_per_hour")
    )
    zoned = demand.join(get_sensor_zones(intersections).dropna(), "sensor_id")
    return materialize(zoned.groupBy(*PATTERN_KEY).agg(flow.alias("zone")))


def _compute_approach_flows(demand: DataFrame, intersections: DataFrame) -> DataFrame:
    """Return the maximum flow among each intersection's neighbours on each axis."""
    geolocated = intersections.filter(geo.is_valid_position(F.col("lat"), F.col("lon")))
    edges = build_road_network(
        intersections, geolocated.select("sensor_id", "lat", "lon")
    )
    delta_lat = F.col("at_target.lat") - F.col("at_source.lat")
    delta_lon = (
        F.pmod(F.col("at_target.lon") - F.col("at_source.lon") + 180, F.lit(360)) - 180
    )
    is_north_south = F.abs(delta_lat) >= F.abs(delta_lon) * F.cos(
        F.radians("at_source.lat")
    )
    approaches = edges.select(
        "source", F.col("target").alias("sensor_id"), is_north_south.alias("meridional")
    )
    flow = F.col("vehicles_per_hour")
    return (
        join_dimension(approaches, demand, ["sensor_id"], "inner")
        .groupBy(F.col("source").alias("sensor_id"), *WEEK_HOUR_KEY)
        .agg(
            F.max(F.when(F.col("meridional"), flow)).alias("north_south"),
            F.max(F.when(~F.col("meridional"), flow)).alias("east_west"),
        )
    )


def _optimal_cycle_length(flow_ratio: Column, config: SignalTimingConfig) -> Column:
    """Return the cycle length that minimizes delay, or the maximum if demand exceeds capacity."""
    optimum = F.when(
        flow_ratio < 1, (1.5 * config.lost_time + 5) / (1 - flow_ratio)
    ).otherwise(config.max_cycle)
    return _clamp_and_round_seconds(
        optimum, F.lit(config.min_cycle), F.lit(config.max_cycle)
    )


def _clamp_and_round_seconds(
    seconds: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    return F.round(F.least(F.greatest(seconds, lower_bound), upper_bound)).cast("int")
