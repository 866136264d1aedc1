"""Observed free-flow speed per zone, derived from readings rather than speed limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.quantiles import exact_quantile
from civitally.traffic.zones import with_zone

FREE_FLOW_QUANTILE = 0.95
# The approximate percentile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def compute_p95_speed(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Return the ``readings`` count and exact ``p95_speed`` for each zone."""
    sensor_speed_counts = readings.groupBy("sensor_id", "avg_speed_kmh").count()
    zone_speed_counts = (
        with_zone(sensor_speed_counts, intersections)
        .groupBy("zone_id", "avg_speed_kmh")
        .agg(F.sum("count").alias("count"))
    )
    quantiles = exact_quantile(
        zone_speed_counts, ["zone_id"], "avg_speed_kmh", FREE_FLOW_QUANTILE
    )
    return quantiles.withColumnsRenamed({"total": "readings", "quantile": "p95_speed"})


def estimate_p95_speed(readings: DataFrame, intersections: DataFrame) -> DataFrame:
    """Approximate ``compute_p95_speed`` using a mergeable quantile sketch per zone."""
    p95_speed = F.percentile_approx(
        "avg_speed_kmh", FREE_FLOW_QUANTILE, SKETCH_ACCURACY
    )
    by_zone = with_zone(readings, intersections).groupBy("zone_id")
    return by_zone.agg(F.count("*").alias("readings"), p95_speed.alias("p95_speed"))
