"""Zone traffic by five minutes, by hour and by hour of the week, on batches and streams alike."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import utc
from civitally.operators.joins import join_dimension, split_by_keys
from civitally.operators.rows import latest_per_key
from civitally.sources.scratch import materialize
from civitally.traffic.summaries import (
    MOMENT_COLUMNS,
    summarize_by_zone,
    with_statistics,
)
from civitally.traffic.zones import UNKNOWN_ZONE, get_sensor_zones, with_zone

WINDOW_DURATION = timedelta(minutes=5)
_MAX_LISTED_SENSORS = 1_000

WINDOW_KEY = ["zone_id", "window_start"]
HOUR_KEY = ["zone_id", "hour_start"]
WEEK_HOUR_KEY = ["iso_weekday", "hour_of_day"]
PATTERN_KEY = ["zone_id", *WEEK_HOUR_KEY]

STATISTIC_COLUMNS = ["readings", "avg_speed", "speed_stddev", "total_vehicles"]
WINDOW_COLUMNS = [*WINDOW_KEY, "window_end", *STATISTIC_COLUMNS]
WINDOW_FIELDS = """zone_id string, window_start timestamp, window_end timestamp, readings bigint,
    avg_speed double, speed_stddev double, total_vehicles bigint"""
HOUR_COLUMNS = [*HOUR_KEY, "windows", "readings", "avg_speed", "total_vehicles"]


def with_window(rows: DataFrame) -> DataFrame:
    """Add the clock-aligned ``window`` of ``ts``."""
    return rows.withColumn(
        "window", F.window("ts", f"{WINDOW_DURATION.total_seconds():.0f} seconds")
    )


def window_end(start: Column) -> Column:
    """The first instant after the window that begins at ``start``."""
    return F.timestamp_seconds(
        F.unix_seconds(start) + int(WINDOW_DURATION.total_seconds())
    )


def with_week_hour(rows: DataFrame, time: str) -> DataFrame:
    """Add ``iso_weekday`` and ``hour_of_day``."""
    return rows.withColumns(
        {"iso_weekday": utc.iso_weekday(time), "hour_of_day": utc.hour_of_day(time)}
    )


def zone_windows(
    readings: DataFrame, intersections: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """The summary and statistics of each zone and window. Columns not selected cost nothing.

    Past readings in ``history`` tell a stream which sensors are hot, and do not affect its result.
    """
    if readings.isStreaming:
        # Only a window column lets the watermark close a group. A plain time is faster to group by.
        timed = with_window(readings)
        summaries = summarize_by_zone(timed, intersections, ["window"], history=history)
        summaries = summaries.withColumn("window_start", F.col("window.start"))
    else:
        timed = readings.withColumn("window_start", utc.floor_to("ts", WINDOW_DURATION))
        summaries = summarize_by_zone(timed, intersections, ["window_start"])
    return with_statistics(summaries).withColumn(
        "window_end", window_end(F.col("window_start"))
    )


def get_zone_history(
    readings: DataFrame,
    intersections: DataFrame,
    zone: str,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """The whole windows of one zone that start in ``[start, end)``.

    The time range and the zone's sensors reach the scan; a zone with too many sensors to list is
    picked out after the join.
    """
    first, after_last = (
        bound + (utc.EPOCH - bound) % WINDOW_DURATION for bound in (start, end)
    )
    in_range = readings.filter((F.col("ts") >= first) & (F.col("ts") < after_last))
    register = get_sensor_zones(intersections)
    if zone != UNKNOWN_ZONE:
        register = materialize(register.filter(F.col("zone_id") == zone))
        sensors = [row.sensor_id for row in register.take(_MAX_LISTED_SENSORS + 1)]
        if len(sensors) <= _MAX_LISTED_SENSORS:
            in_range = in_range.filter(F.col("sensor_id").isin(sensors))
    return zone_windows(in_range, register).filter(F.col("zone_id") == zone)


def get_latest_zone_windows(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Each zone's latest window. It is found first, so that no other window is summarised."""
    # As a struct, a null sensor is a key like any other.
    turn = F.struct("sensor_id", utc.slot("ts", WINDOW_DURATION).alias("slot")).alias(
        "turn"
    )
    last_heard = readings.groupBy("sensor_id").agg(F.max("ts").alias("ts"))
    sensors = with_zone(last_heard, intersections, even=True).select("zone_id", turn)
    sensors = materialize(sensors.withColumn("slot", F.col("turn.slot")))
    zones = materialize(sensors.groupBy("zone_id").agg(F.max("slot").alias("slot")))
    current = materialize(
        join_dimension(sensors, zones, ["zone_id", "slot"], "inner").select("turn")
    )
    marked = readings.select("*", turn)
    likely, _ = split_by_keys(marked, current, ["turn"])
    return zone_windows(
        join_dimension(materialize(likely), current, ["turn"], "inner"), intersections
    )


def latest_windows(windows: DataFrame) -> DataFrame:
    """Each zone's latest window."""
    return latest_per_key(windows, ["zone_id"], ["window_start"])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each zone's latest window; of several versions of it, the one with the most readings."""
    return latest_per_key(versions, ["zone_id"], ["window_start", "readings"])


def roll_up_hourly(windows: DataFrame) -> DataFrame:
    """Roll windows up to hours, weighting every reading equally rather than every window."""
    # A stream must regroup by its window column, which carries the watermark.
    hour = F.window("window" if windows.isStreaming else "window_start", "1 hour")
    return (
        windows.groupBy("zone_id", hour.alias("hour"))
        .agg(
            F.count("*").alias("windows"),
            F.sum("readings").alias("readings"),
            (F.sum("speed_sum") / F.sum("readings")).alias("avg_speed"),
            F.sum("total_vehicles").alias("total_vehicles"),
        )
        .withColumn("hour_start", F.col("hour.start"))
        .select(*HOUR_COLUMNS)
    )


def summarize_zone_hours(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """The ``hourly_rollup`` of a batch's ``zone_windows``, without shuffling the windows.

    All that an hour needs to know about its windows is which of them have readings: one bit each.
    """
    place = F.pmod(
        utc.slot("ts", WINDOW_DURATION), F.lit(utc.HOUR // WINDOW_DURATION)
    ).cast("int")
    timed = readings.withColumns(
        {
            "hour_start": utc.floor_to("ts", utc.HOUR),
            "filled": F.call_function("shiftleft", F.lit(1), place),
        }
    )
    filled = F.bit_or("filled").alias("filled")
    hours = with_statistics(
        summarize_by_zone(timed, intersections, ["hour_start"], filled)
    )
    return hours.withColumn("windows", F.bit_count("filled").cast("bigint")).select(
        *HOUR_COLUMNS
    )


def compute_weekly_patterns(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """The summary of each zone, weekday and hour over all weeks."""
    summaries = summarize_by_zone(
        with_week_hour(readings, "ts"), intersections, WEEK_HOUR_KEY
    )
    return summaries.select(*PATTERN_KEY, *MOMENT_COLUMNS)
