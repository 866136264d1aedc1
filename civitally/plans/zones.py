"""Jobs that compute per-zone traffic metrics from the sensor archive, including late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions import utc
from civitally.operators.joins import join_dimension
from civitally.sources.scratch import materialize, resolve_output_folder
from civitally.sources.stored import StoredTable, by_day
from civitally.traffic import congestion, free_flow
from civitally.traffic.city import City
from civitally.traffic.incidents import overlapping_incidents
from civitally.traffic.messages import parse_subscriptions
from civitally.traffic.store import Patterns, hourly_table
from civitally.traffic.windows import (
    PATTERN_KEY,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    get_zone_history,
    summarize_zone_hours,
    zone_windows,
)
from civitally.traffic.zones import UNKNOWN_ZONE

_INDEX_COLUMNS = [
    *WINDOW_KEY,
    "current_speed",
    "avg_speed",
    "free_flow_speed",
    "congestion_index",
]


def zone_window_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Backfill speed and vehicle statistics per zone and five-minute window.

    Overwrites the partitions from ``first_day`` to ``last_day`` inclusive (all days by default).
    """
    city = City(spark, data_dir)
    readings_df = _filter_date_range(city.readings(), first_day, last_day)
    windows_df = zone_windows(readings_df, city.intersections).select(*WINDOW_COLUMNS)
    path = f"{resolve_output_folder(spark, output_dir)}/zone_windows"
    table = StoredTable(spark, path, windows_df.schema, by_day("window_start"))
    _overwrite_date_range(table, windows_df, first_day, last_day)
    return table.read()


def zone_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Roll up the five-minute statistics by hour, weighting every reading equally.

    Overwrites the partitions from ``first_day`` to ``last_day`` inclusive (all days by default).
    """
    city = City(spark, data_dir)
    readings_df = _filter_date_range(city.readings(), first_day, last_day)
    table = hourly_table(spark, resolve_output_folder(spark, output_dir))
    _overwrite_date_range(
        table,
        summarize_zone_hours(readings_df, city.intersections),
        first_day,
        last_day,
    )
    return table.read()


def traffic_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the permanent table of traffic patterns by zone, weekday and hour."""
    city = City(spark, data_dir)
    patterns = Patterns(spark, resolve_output_folder(spark, output_dir))
    patterns.rebuild(city.readings(), city.intersections)
    metric_cols = ["readings", "avg_speed", "speed_stddev", "avg_vehicles"]
    return patterns.read().select(*PATTERN_KEY, *metric_cols)


def zone_history_lookup(
    spark: SparkSession,
    data_dir: str,
    zone: str = "ZN_000000",
    start: str = "2025-03-10",
    end: str = "2025-03-24",
) -> DataFrame:
    """Return a zone's five-minute history from ``start`` (inclusive) to ``end`` (exclusive)."""
    city = City(spark, data_dir)
    time_range = utc.parse_instant(start), utc.parse_instant(end)
    return get_zone_history(
        city.readings(), city.intersections, zone, *time_range
    ).select(*WINDOW_COLUMNS)


def zone_free_flow_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's exact 95th percentile speed, used to calibrate the congestion index."""
    city = City(spark, data_dir)
    return free_flow.compute_p95_speed(city.readings(), city.intersections)


def zone_free_flow_speed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's 95th percentile speed in a single pass with bounded memory."""
    city = City(spark, data_dir)
    return free_flow.estimate_p95_speed(city.readings(), city.intersections)


def zone_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion index and its input speeds for each zone and window."""
    return City(spark, data_dir).indexed_windows().select(*_INDEX_COLUMNS)


def zone_congestion_index_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion index from measured free-flow speeds instead of speed limits.

    Useful for zones where traffic never reaches the speed limit or no limit is recorded.
    """
    city = City(spark, data_dir)
    p95_df = free_flow.compute_p95_speed(city.readings(), city.intersections)
    known_zones_df = p95_df.filter(F.col("zone_id") != UNKNOWN_ZONE)
    free_flow_df = materialize(
        known_zones_df.select("zone_id", F.col("p95_speed").alias("free_flow_speed"))
    )
    return congestion.with_free_flow_index(city.windows(), free_flow_df).select(
        *_INDEX_COLUMNS
    )


def zone_congestion_ranking(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Rank zones by congestion within each window, optionally keeping only ranks up to ``top``."""
    city = City(spark, data_dir)
    ranked_df = congestion.rank_zones(
        city.indexed_windows(), city.intersections, ["window_start"]
    )
    if top is not None:
        ranked_df = ranked_df.filter(F.col("zone_rank") <= top)
    return ranked_df.select("window_start", "zone_id", "congestion_index", "zone_rank")


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with a severity level for each congested zone and window."""
    return congestion.alerts(City(spark, data_dir).windows())


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's consecutive alerts into episodes with a start, end and severity."""
    return congestion.sessionize_alerts(congestion_alerts(spark, data_dir))


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the zones that are congested in their latest window."""
    return City(spark, data_dir).active_alerts()


def alerts_with_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the overlapping incidents and special events in its zone."""
    city = City(spark, data_dir)
    return overlapping_incidents(
        congestion.alerts(city.windows()), city.incident_reports
    )


def alert_subscriber_fanout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out active alerts to each zone's subscribers, writing to the outbox idempotently."""
    city = City(spark, data_dir)
    alerts_df = materialize(city.active_alerts().select(*WINDOW_KEY, "alert_level"))
    subscriber_alerts_df = join_dimension(
        parse_subscriptions(city.messages), alerts_df, ["zone_id"], "inner"
    )
    notifications_df = materialize(
        subscriber_alerts_df.select("user_id", *alerts_df.columns)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/alert_outbox"
    outbox = StoredTable(spark, path, notifications_df.schema, by_day("window_start"))
    outbox.insert_missing(notifications_df, ["user_id", *WINDOW_KEY])
    return notifications_df


def _overwrite_date_range(
    table: StoredTable, df: DataFrame, first_day: str | None, last_day: str | None
) -> None:
    first, last = (
        day and utc.parse_day(day).date().isoformat() for day in (first_day, last_day)
    )
    target_partitions = {
        day for day in table.partitions() if (first or day) <= day <= (last or day)
    }
    table.replace_partitions(df, recomputed=target_partitions)


def _filter_date_range(
    readings_df: DataFrame, first_day: str | None, last_day: str | None
) -> DataFrame:
    if first_day:
        readings_df = readings_df.filter(F.col("ts") >= utc.parse_day(first_day))
    if last_day:
        readings_df = readings_df.filter(
            F.col("ts") < utc.parse_day(last_day) + utc.DAY
        )
    return readings_df
