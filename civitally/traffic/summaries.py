"""Mergeable summaries of readings.

A summary stores counts, sums and the sum of squared deviations rather than means. Merging partial
summaries of sensors, windows or batches is therefore equivalent to summarizing all their readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.sizing import fits_broadcast
from civitally.traffic.zones import get_sensor_zones, with_zone

MOMENT_COLUMNS = [
    "readings",
    "speed_sum",
    "speed_m2",
    "total_vehicles",
    "vehicle_readings",
]
MOMENT_FIELDS = """readings bigint, speed_sum double, speed_m2 double, total_vehicles bigint,
    vehicle_readings bigint"""


def summarize(readings: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Aggregate ``MOMENT_COLUMNS``, the latest speed (``current_speed``) and ``more`` per key."""
    speed = F.col("avg_speed_kmh")
    # Pack (timestamp, id) into one number: a struct would force a sort-based aggregation.
    recency = F.unix_micros("ts").cast("decimal(19,0)") * F.expr(f"{2**64}BD") + F.col(
        "reading_id"
    )
    return (
        readings.withColumn("recency", recency)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("readings"),
            F.sum(speed).alias("speed_sum"),
            (F.var_pop(speed) * F.count("*")).alias("speed_m2"),
            F.sum("vehicle_count").alias("total_vehicles"),
            F.count("vehicle_count").alias("vehicle_readings"),
            *_latest_speed_aggregates(speed),
            *more,
        )
    )


def combine(summaries: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Merge the summaries' ``MOMENT_COLUMNS`` per key, adding any aggregates in ``more``."""
    partial_mean = F.col("speed_sum") / F.col("readings")
    overall_mean = F.sum("speed_sum") / F.sum("readings")
    # Compute sum(n * (partial_mean - overall_mean)^2) using Spark's online covariance. The naive
    # sum-of-squares formula suffers catastrophic cancellation when speeds are nearly equal.
    between_group_m2 = F.count("*") * (
        F.covar_pop("speed_sum", partial_mean)
        - overall_mean * F.covar_pop("readings", partial_mean)
    )
    return summaries.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("speed_sum").alias("speed_sum"),
        (F.sum("speed_m2") + F.greatest(between_group_m2, F.lit(0.0))).alias(
            "speed_m2"
        ),
        F.sum("total_vehicles").alias("total_vehicles"),
        F.sum("vehicle_readings").alias("vehicle_readings"),
        *more,
    )


def summarize_by_zone(
    readings: DataFrame,
    intersections: DataFrame,
    period_cols: list[str],
    *more: Column,
    history: DataFrame | None = None,
) -> DataFrame:
    """Summarize readings by ``zone_id`` and ``period_cols``.

    If the zone lookup is too large to broadcast, readings are pre-aggregated per sensor to avoid
    join skew. The aggregates in ``more`` are then applied to their own partial results, so they
    must support re-aggregation (e.g. max). For streaming input, skew is instead handled by
    splitting the hot sensor keys found in ``history``.
    """
    keys = ["zone_id", *period_cols]
    if readings.isStreaming or fits_broadcast(get_sensor_zones(intersections)):
        zoned = with_zone(readings, intersections, history=history)
        return summarize(zoned, keys, *more).drop("recency")
    sensor_summaries = summarize(readings, ["sensor_id", *period_cols], *more)
    zoned = with_zone(sensor_summaries, intersections, even=True)
    return combine(
        zoned, keys, *_latest_speed_aggregates(F.col("current_speed")), *more
    ).drop("recency")


def with_statistics(summaries: DataFrame) -> DataFrame:
    """Add ``avg_speed``, ``speed_stddev`` (sample standard deviation) and ``avg_vehicles``."""
    return summaries.withColumns(
        {
            "avg_speed": F.col("speed_sum") / F.col("readings"),
            "speed_stddev": F.sqrt(F.try_divide("speed_m2", F.col("readings") - 1)),
            "avg_vehicles": F.try_divide("total_vehicles", "vehicle_readings"),
        }
    )


def _latest_speed_aggregates(speed: Column) -> list[Column]:
    return [
        F.max_by(speed, "recency").alias("current_speed"),
        F.max("recency").alias("recency"),
    ]
