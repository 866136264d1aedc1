"""Congestion alerts, the congestion index and rankings computed from zone windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions import utc
from civitally.operators.ordering import with_descending_rank
from civitally.operators.sizing import fits_broadcast
from civitally.sources.scratch import materialize
from civitally.traffic.windows import WINDOW_DURATION, WINDOW_KEY, window_end
from civitally.traffic.zones import compute_free_flow_speeds, get_sensor_zones

# Thresholds in km/h for stop-and-go traffic: a low mean speed with a high standard deviation.
CONGESTED_BELOW_SPEED = 20
CONGESTED_ABOVE_STDDEV = 10
SEVERE_BELOW_SPEED = 10

RANKING_DECIMALS = 6


def alert_level() -> Column:
    """Return ``severe`` or ``moderate`` if congested, else null. A single reading never alerts."""
    speed = F.col("avg_speed")
    is_congested = (speed < CONGESTED_BELOW_SPEED) & (
        F.col("speed_stddev") > CONGESTED_ABOVE_STDDEV
    )
    severity = F.when(speed < SEVERE_BELOW_SPEED, "severe").otherwise("moderate")
    return F.when(is_congested, severity).alias("alert_level")


def alerts(windows: DataFrame) -> DataFrame:
    """Return the congested windows with their severity."""
    metric_columns = ["avg_speed", "speed_stddev", "total_vehicles"]
    return windows.select(*WINDOW_KEY, *metric_columns, alert_level()).filter(
        F.isnotnull("alert_level")
    )


def sessionize_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate each zone's consecutive alerts into sessions with a time range and severity.

    Uses gaps-and-islands: the time slot minus the row number is constant within a session and
    serves as its ID. Skew is bounded, as a zone has at most one alert per time window.
    """
    window_spec = Window.partitionBy("zone_id").orderBy("window_start")
    session_id = utc.slot("window_start", WINDOW_DURATION) - F.row_number().over(
        window_spec
    )
    return (
        alerts.withColumn("run", session_id)
        .groupBy("zone_id", "run")
        .agg(
            F.min("window_start").alias("started_at"),
            window_end(F.max("window_start")).alias("ended_at"),
            F.count("*").alias("windows"),
            F.count_if(F.col("alert_level") == "severe").alias("severe_windows"),
            F.min("avg_speed").alias("lowest_speed"),
            F.sum("total_vehicles").alias("total_vehicles"),
        )
        .drop("run")
    )


def with_congestion_index(windows: DataFrame, intersections: DataFrame) -> DataFrame:
    """Apply ``with_free_flow_index`` using each zone's speed limit as its free-flow speed."""
    return with_free_flow_index(windows, compute_free_flow_speeds(intersections))


def with_free_flow_index(windows: DataFrame, zone_speeds: DataFrame) -> DataFrame:
    """Add the zone's ``free_flow_speed`` and ``congestion_index``, which is 1 at a standstill.

    The index is ``1 - (current / free flow) * (1 + stddev / mean)``. It is not clamped, and is
    null unless both the free-flow speed and the mean speed are positive.
    """
    free_flow_speed = F.col("free_flow_speed")
    avg_speed = F.col("avg_speed")
    dispersion = 1 + F.coalesce("speed_stddev", F.lit(0.0)) / avg_speed
    congestion_index = 1 - F.col("current_speed") / free_flow_speed * dispersion
    return windows.join(zone_speeds, "zone_id", "left").withColumn(
        "congestion_index",
        F.when((free_flow_speed > 0) & (avg_speed > 0), congestion_index),
    )


def prepare_for_ranking(scored_windows: DataFrame) -> DataFrame:
    """Drop null congestion indexes and round the rest so floating-point error cannot break ties."""
    rounded_index = F.round("congestion_index", RANKING_DECIMALS).alias(
        "congestion_index"
    )
    return scored_windows.filter(F.isnotnull("congestion_index")).select(
        *WINDOW_KEY, rounded_index
    )


def rank_zones(
    scored_windows: DataFrame, intersections: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Add ``zone_rank``, where 1 is the most congested and ties share a rank.

    Each partition has at most one row per known zone, so a plain window function is sufficient
    unless the sensor dimension is large.
    """
    zones = prepare_for_ranking(scored_windows)
    if fits_broadcast(get_sensor_zones(intersections)):
        window_spec = Window.partitionBy(*partition_by).orderBy(
            F.desc("congestion_index")
        )
        return zones.withColumn("zone_rank", F.rank().over(window_spec))
    ranked = with_descending_rank(
        materialize(zones), partition_by, "congestion_index", "zone_rank"
    )
    return ranked.withColumn("zone_rank", F.col("zone_rank").cast("int"))


def top_zones(scored_windows: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` most congested rows, ranked; each task emits only its local top N."""
    sort_keys = [F.desc("congestion_index"), "zone_id"]
    top_rows = prepare_for_ranking(scored_windows).orderBy(*sort_keys).limit(top)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("zone_rank"), "*"
    )
