"""Persisted zone traffic aggregates that combine road sensor, bus and app feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions import utc
from civitally.operators.joins import join_dimension, prune_dimension
from civitally.operators.rows import union_all
from civitally.session import run_concurrently
from civitally.sources.scratch import materialize
from civitally.sources.stored import StoredTable, by_hash
from civitally.sources.timed import WindowTable
from civitally.traffic.congestion import alert_level
from civitally.traffic.messages import FEEDS, SENSORS
from civitally.traffic.summaries import (
    MOMENT_FIELDS,
    MOMENT_COLUMNS,
    combine,
    summarize,
    with_statistics,
)
from civitally.traffic.windows import (
    STATISTIC_COLUMNS,
    WINDOW_DURATION,
    WINDOW_KEY,
    latest_versions,
)
from civitally.traffic.zones import (
    build_intersection_index,
    get_sensor_zones,
    with_zone,
    zone_or_unknown,
)

# Parsed message columns required by the window aggregation.
OBSERVATION_COLUMNS = [
    "message_id",
    "source",
    "device_id",
    "ts",
    "lat",
    "lon",
    "speed_kmh",
    "vehicle_count",
]
MESSAGE_COUNT_COLUMNS = [f"{feed.source}_messages" for feed in FEEDS]

_READING_COLUMN_MAP = {
    "message_id": "reading_id",
    "device_id": "sensor_id",
    "speed_kmh": "avg_speed_kmh",
}
_KEY_FIELDS = "zone_id string, window_start timestamp"
_STATUS_FIELDS = f"""{_KEY_FIELDS}, readings bigint, avg_speed double, speed_stddev double,
    total_vehicles bigint, alert_level string"""


class CombinedWindows:
    """Aggregates per zone and five-minute window, with all observations weighted equally."""

    def __init__(self, path: str, intersections: DataFrame):
        count_fields = ", ".join(f"{name} bigint" for name in MESSAGE_COUNT_COLUMNS)
        schema = StructType.fromDDL(
            f"{_KEY_FIELDS}, {MOMENT_FIELDS}, {count_fields}, batch bigint"
        )
        self._table = WindowTable(
            intersections.sparkSession, path, schema, "window_start"
        )
        self._register = get_sensor_zones(intersections)
        self._sites = build_intersection_index(intersections)

    def add(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently merge a materialized batch and return the affected windows."""
        windowed = self._zoned(observations).withColumn(
            "window_start", utc.floor_to("ts", WINDOW_DURATION)
        )
        message_counts = [
            F.count_if(F.col("source") == feed.source).alias(name)
            for feed, name in zip(FEEDS, MESSAGE_COUNT_COLUMNS)
        ]
        aggregates = summarize(windowed, WINDOW_KEY, *message_counts)
        aggregates = materialize(
            aggregates.select(*WINDOW_KEY, *MOMENT_COLUMNS, *MESSAGE_COUNT_COLUMNS)
        )
        self._table.add_once(aggregates, WINDOW_KEY, batch_id, _merge_aggregates)
        return with_statistics(
            self._table.read_beside(aggregates).join(
                aggregates, WINDOW_KEY, "left_semi"
            )
        )

    def read(self) -> DataFrame:
        """Read all windows with their statistics."""
        return with_statistics(self._table.read())

    def _zoned(self, observations: DataFrame) -> DataFrame:
        readings = observations.withColumnsRenamed(_READING_COLUMN_MAP)
        is_sensor = F.col("source") == SENSORS.source
        sensor_readings = readings.filter(is_sensor)
        mobile_readings = self._sites.attach(readings.filter(~is_sensor), few=True)
        return union_all(
            [
                with_zone(
                    sensor_readings,
                    prune_dimension(self._register, sensor_readings, ["sensor_id"]),
                ),
                mobile_readings.select(
                    *readings.columns, zone_or_unknown(F.col("site.zone_id"))
                ),
            ]
        )


class CombinedMonitor:
    """Maintains the ``windows``, ``state`` (latest window per zone) and ``alerts`` tables.

    An alert is deleted if later observations show that its window is no longer congested.
    """

    def __init__(self, folder: str, intersections: DataFrame):
        spark = intersections.sparkSession
        schema = StructType.fromDDL(_STATUS_FIELDS)
        self._windows = CombinedWindows(f"{folder}/windows", intersections)
        self._state = StoredTable(spark, f"{folder}/state", schema, by_hash("zone_id"))
        self._alerts = WindowTable(spark, f"{folder}/alerts", schema, "window_start")

    def add(self, observations: DataFrame, batch_id: int) -> None:
        """Idempotently apply a materialized batch to all tables."""
        windows = self._windows.add(observations, batch_id)
        changed = materialize(
            windows.select(*WINDOW_KEY, *STATISTIC_COLUMNS, alert_level())
        )
        run_concurrently(
            changed.sparkSession,
            lambda: self._state.merge(changed, latest_versions),
            lambda: self._alerts.upsert(
                changed, WINDOW_KEY, keep=F.isnotnull("alert_level")
            ),
        )

    def report(self) -> DataFrame:
        """Return all windows with their alert level, flagging each zone's current window."""
        current_windows = self._state.read().select(
            "zone_id", F.col("window_start").alias("current")
        )
        is_current = (
            F.col("window_start").eqNullSafe(F.col("current")).alias("is_current")
        )
        windows = join_dimension(self._windows.read(), current_windows, ["zone_id"])
        report_df = windows.select(
            *WINDOW_KEY, *STATISTIC_COLUMNS, alert_level(), is_current
        )
        return report_df.withColumnRenamed("readings", "observations")


def _merge_aggregates(parts: DataFrame, key: list[str], *more: Column) -> DataFrame:
    return combine(
        parts, key, *(F.sum(name).alias(name) for name in MESSAGE_COUNT_COLUMNS), *more
    )
