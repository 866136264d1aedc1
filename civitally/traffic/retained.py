"""Long-running store for the traffic monitor that enforces retention as readings are ingested."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions import utc
from civitally.operators.joins import prune_dimension
from civitally.operators.rows import union_all
from civitally.session import run_concurrently
from civitally.sources import filesystem
from civitally.sources.scratch import materialize
from civitally.sources.stored import PartitionSpec, StoredTable
from civitally.sources.timed import WindowTable
from civitally.traffic.readings import ALLOWED_LATENESS, is_on_time, get_usable_readings
from civitally.traffic.store import HOURLY_RETENTION, PATTERN_FIELDS, RAW_RETENTION
from civitally.traffic.summaries import (
    MOMENT_FIELDS,
    MOMENT_COLUMNS,
    combine,
    summarize,
)
from civitally.traffic.windows import HOUR_KEY, PATTERN_KEY, with_week_hour
from civitally.traffic.zones import get_sensor_zones, with_zone

_RAW_SCHEMA = """reading_id bigint, sensor_id string, zone_id string, ts timestamp, received_at timestamp,
    vehicle_count int, avg_speed_kmh double, occupancy_percentage double, batch bigint"""
_HOURLY_SCHEMA = f"zone_id string, hour_start timestamp, {MOMENT_FIELDS}, batch bigint"
_PATTERNS_SCHEMA = f"{PATTERN_FIELDS}, {MOMENT_FIELDS}, batch bigint"


class TrafficRetentionStore:
    """Retains ``raw_readings`` 7 days, ``aggregated_hourly`` 30 days, ``traffic_patterns`` forever.

    Each batch appends to the raw table, rewrites the open hours and today's patterns, and trims
    each expiring partition. An hour's raw files are compacted when the hour closes.
    """

    def __init__(self, spark: SparkSession, folder: str, intersections: DataFrame):
        raw_schema, hourly_schema, patterns_schema = map(
            StructType.fromDDL, (_RAW_SCHEMA, _HOURLY_SCHEMA, _PATTERNS_SCHEMA)
        )
        by_weekday = PartitionSpec("weekday", "int", F.col("iso_weekday"))
        self._spark, self._clock = spark, f"{folder}/_now"
        self._register = get_sensor_zones(intersections)
        self._raw = WindowTable(spark, f"{folder}/raw_readings", raw_schema, "ts")
        self._hours = WindowTable(
            spark, f"{folder}/aggregated_hourly", hourly_schema, "hour_start"
        )
        self._patterns = StoredTable(
            spark, f"{folder}/traffic_patterns", patterns_schema, by_weekday
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of sensor readings and enforce retention. Replays are idempotent."""
        previous_time, now = self._advance_clock(
            utc.get_max_timestamp(batch_df, "received_at")
        )
        readings = materialize(
            get_usable_readings(batch_df).filter(is_on_time()), reader=self._spark
        )
        zoned = with_zone(
            readings, prune_dimension(self._register, readings, ["sensor_id"])
        )
        windowed = zoned.withColumn("hour_start", utc.floor_to("ts", utc.HOUR))
        hourly_summaries = materialize(
            summarize(windowed, HOUR_KEY).select(*HOUR_KEY, *MOMENT_COLUMNS)
        )

        def update_raw() -> None:
            self._raw.append_once(
                zoned.filter(F.col("ts") >= now - RAW_RETENTION), batch_id
            )
            self._raw.expire(now - RAW_RETENTION)
            self._raw.compact(
                previous_time - ALLOWED_LATENESS,
                min(previous_time + utc.HOUR, now - ALLOWED_LATENESS),
            )

        def update_hourly() -> None:
            recent = hourly_summaries.filter(
                F.col("hour_start") >= now - HOURLY_RETENTION
            )
            self._hours.add_once(recent, HOUR_KEY, batch_id, combine)
            self._hours.expire(now - HOURLY_RETENTION)

        def update_patterns() -> None:
            patterns = combine(
                with_week_hour(hourly_summaries, "hour_start"), PATTERN_KEY
            )
            self._patterns.add_once(patterns, PATTERN_KEY, batch_id, combine)

        run_concurrently(self._spark, update_raw, update_hourly, update_patterns)

    def contents_by_zone(self) -> DataFrame:
        """Return per-zone counts for each table and the mean speed from the hourly aggregates."""
        hourly_cols = [
            F.lit(1).alias("hours"),
            F.col("readings").alias("hourly_readings"),
            "speed_sum",
        ]
        table_dfs = [
            self._raw.read().select("zone_id", F.lit(1).alias("raw_readings")),
            self._hours.read().select("zone_id", *hourly_cols),
            self._patterns.read().select(
                "zone_id", F.col("readings").alias("pattern_readings")
            ),
        ]
        *counts, pattern_readings = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_readings", "hours", "hourly_readings", "pattern_readings")
        )
        avg_speed = (F.sum("speed_sum") / F.sum("hourly_readings")).alias(
            "hourly_avg_speed"
        )
        return (
            union_all(table_dfs)
            .groupBy("zone_id")
            .agg(*counts, avg_speed, pattern_readings)
        )

    def _advance_clock(self, batch_time: datetime) -> tuple[datetime, datetime]:
        marker = filesystem.read_marker(self._spark, self._clock)
        previous_time = datetime.fromisoformat(marker) if marker else batch_time
        filesystem.write_marker(
            self._spark, self._clock, max(previous_time, batch_time).isoformat()
        )
        return previous_time, max(previous_time, batch_time)
