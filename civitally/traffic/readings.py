"""Speed reading validation and sensor health metrics.

A readings DataFrame has ``reading_id``, ``sensor_id``, ``ts`` (event time), ``received_at``,
``avg_speed_kmh``, ``vehicle_count`` and ``occupancy_percentage``, whether it comes from the archive
or from the broker.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions import utc
from civitally.traffic.zones import zone_or_unknown

MAX_SPEED_KMH = 250
ALLOWED_LATENESS = timedelta(minutes=10)
LATENCY_TARGET = timedelta(minutes=1)


def flatten_archive(archive: DataFrame) -> DataFrame:
    """Flatten the sensor archive into readings, including invalid ones."""
    return archive.select(
        "reading_id", "sensor_id", "ts", "received_at", "measurements.*"
    )


def is_plausible_speed(speed: Column) -> Column:
    """Check that a speed is in range, which excludes error codes such as -1, 999 and NaN."""
    return speed.between(0, MAX_SPEED_KMH)


def is_usable() -> Column:
    """Check that a reading has a plausible speed and an event time no later than its arrival."""
    return (F.col("ts") <= F.col("received_at")) & is_plausible_speed(
        F.col("avg_speed_kmh")
    )


def is_on_time() -> Column:
    """Check that a usable reading arrived within the stream's allowed lateness."""
    return _delay_seconds() <= ALLOWED_LATENESS.total_seconds()


def get_usable_readings(archive: DataFrame) -> DataFrame:
    """Return the usable readings from the sensor archive, without deduplicating."""
    return flatten_archive(archive).filter(is_usable())


def filter_on_time(readings: DataFrame) -> DataFrame:
    """Drop late rows from usable readings and set a matching watermark for streaming input.

    Lateness is computed from each row's event and arrival times before the watermark is applied.
    If rows are processed in arrival order, the watermark drops nothing and only evicts state, so
    results do not depend on micro-batch boundaries.
    """
    watermark_delay = f"{ALLOWED_LATENESS.total_seconds():.0f} seconds"
    return readings.filter(is_on_time()).withWatermark("ts", watermark_delay)


def compute_feed_health(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Compute volume, validity and latency metrics for each reporting or registered sensor."""
    is_delayed = is_usable() & (_delay_seconds() >= LATENCY_TARGET.total_seconds())
    sensor_metrics = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.count_if(is_usable()).alias("usable"),
        F.count_if(is_delayed).alias("slow"),
        F.max(F.when(is_usable(), F.col("ts"))).alias("last_ts"),
    )
    registry = intersections.select("sensor_id", "zone_id", F.lit(True).alias("listed"))
    return sensor_metrics.join(registry, "sensor_id", "full").select(
        "sensor_id",
        F.isnotnull("listed").alias("registered"),
        zone_or_unknown(F.col("zone_id")),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("readings", "usable", "slow")
        ],
        "last_ts",
    )


def _delay_seconds() -> Column:
    return utc.seconds_between("ts", "received_at")
