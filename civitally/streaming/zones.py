"""Streaming jobs that aggregate on-time sensor readings into per-zone traffic metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civitally.sources.scratch import materialize, resolve_output_folder
from civitally.sources.stored import StoredTable, by_day, by_hash, single_partition
from civitally.streaming.runner import CATCH_UP, StreamRun, StreamSettings, has_started
from civitally.traffic import congestion
from civitally.traffic.city import City
from civitally.traffic.readings import is_on_time, filter_on_time, get_usable_readings
from civitally.traffic.windows import (
    WINDOW_COLUMNS,
    WINDOW_FIELDS,
    WINDOW_KEY,
    roll_up_hourly,
    latest_versions,
    latest_windows,
    zone_windows,
)


def zone_window_stats_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Upsert five-minute zone statistics, open windows included; store late readings separately."""
    with StreamRun(spark, data_dir, output_dir, settings) as run:
        windows = _stream_zone_windows(run, City(spark, data_dir)).select(
            *WINDOW_COLUMNS
        )
        table = run.upsert_windows("live_zone_windows", windows, WINDOW_KEY)
        late_readings = get_usable_readings(run.read_table("sensor_readings")).filter(
            ~is_on_time()
        )
        run.append("late_readings", late_readings)
    return table.read()


def congestion_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Publish one alert for each congested zone and window as the window closes."""
    with StreamRun(spark, data_dir, output_dir, settings) as run:
        alerts = congestion.alerts(_stream_zone_windows(run, City(spark, data_dir)))
        table = run.append("published_alerts", alerts)
    return table.read()


def zone_hourly_rollup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Roll up five-minute windows to hourly aggregates, appending each hour once it closes."""
    with StreamRun(spark, data_dir, output_dir, settings) as run:
        hourly_stats = roll_up_hourly(_stream_zone_windows(run, City(spark, data_dir)))
        table = run.append("closed_hours", hourly_stats, by_day("hour_start"))
    return table.read().drop("day")


def zone_current_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Maintain the latest window per zone; an older window never overwrites a newer one."""
    with StreamRun(spark, data_dir, output_dir, settings) as run:
        windows = _stream_zone_windows(run, City(spark, data_dir)).select(
            *WINDOW_COLUMNS
        )
        state_table = _zone_state_table(spark, run.folder)
        merge_latest = partial(state_table.merge, combine=latest_versions)
        run.on_change("zone_state", windows, merge_latest, condense=latest_windows)
    return state_table.read()


def top_congested_zones_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    top: int = 10,
) -> DataFrame:
    """Maintain the ``top`` zones, ranked by the congestion index of their latest window."""
    city = City(spark, data_dir)
    with StreamRun(spark, data_dir, output_dir, settings) as run:
        windows = _stream_zone_windows(run, city).select(
            *WINDOW_COLUMNS, "current_speed"
        )
        # Store every zone, since any of them may enter the top N when congestion eases elsewhere.
        candidates_table = run.table("top_zone_candidates", windows, by_hash("zone_id"))

        def compute_top_zones() -> DataFrame:
            scored_windows = congestion.with_congestion_index(
                candidates_table.read(), city.intersections
            )
            return congestion.top_zones(scored_windows, top)

        def update_ranking(changed: DataFrame) -> None:
            candidates_table.merge(changed, latest_versions)
            ranking_table.overwrite(compute_top_zones())

        ranking_table = run.table("top_zones", compute_top_zones(), single_partition())
        run.on_change("top_zones", windows, update_ranking, condense=latest_windows)
    return ranking_table.read()


def load_zone_state(city: City, output_dir: str | None) -> DataFrame:
    """Return a zone state snapshot, running ``zone_current_state_stream`` if it never started."""
    folder = resolve_output_folder(city.spark, output_dir)
    if not has_started(city.spark, folder, "zone_state"):
        zone_current_state_stream(city.spark, city.data_dir, folder)
    return materialize(_zone_state_table(city.spark, folder).read())


def _zone_state_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = StructType.fromDDL(WINDOW_FIELDS)
    return StoredTable(spark, f"{folder}/zone_state", schema, by_hash("zone_id"))


def _stream_zone_windows(run: StreamRun, city: City) -> DataFrame:
    readings = filter_on_time(get_usable_readings(run.read_table("sensor_readings")))
    return zone_windows(
        readings, city.intersections, run.read_arrived("sensor_readings")
    )
