"""Assign sensors and arbitrary coordinates to zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.joins import join_dimension
from civitally.operators.nearest import NearestSiteIndex

UNKNOWN_ZONE = "UNKNOWN"
MATCH_RADIUS_M = 500.0


def zone_or_unknown(zone_id: Column) -> Column:
    """Replace a null ``zone_id`` with ``UNKNOWN_ZONE`` so unmatched traffic is still reported."""
    return F.coalesce(zone_id, F.lit(UNKNOWN_ZONE)).alias("zone_id")


def get_sensor_zones(intersections: DataFrame) -> DataFrame:
    """Return the lookup table that maps ``sensor_id`` to ``zone_id``."""
    return intersections.select("sensor_id", "zone_id")


def with_zone(
    df: DataFrame,
    intersections: DataFrame,
    even: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``zone_id`` by joining on ``sensor_id``.

    Set ``even`` if the key cannot be skewed. For streams, ``history`` is used to detect hot keys.
    """
    sensor_zones = get_sensor_zones(intersections)
    if even:
        joined = df.join(sensor_zones, "sensor_id", "left")
    else:
        joined = join_dimension(df, sensor_zones, ["sensor_id"], history=history)
    return joined.withColumn("zone_id", zone_or_unknown(F.col("zone_id")))


def build_intersection_index(
    intersections: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> NearestSiteIndex:
    """Build a spatial index to look up the ``sensor_id`` and ``zone_id`` nearest to a position."""
    sites = intersections.select(
        "lat", "lon", F.struct("sensor_id", "zone_id").alias("site")
    )
    return NearestSiteIndex(sites, radius_m)


def with_nearest_intersection(
    positions: DataFrame, intersections: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Add ``sensor_id``, ``zone_id`` and ``distance_m`` of the nearest intersection in range."""
    joined = build_intersection_index(intersections, radius_m).attach(positions)
    zone_id = zone_or_unknown(F.col("site.zone_id"))
    return joined.select(*positions.columns, "site.sensor_id", zone_id, "distance_m")


def compute_free_flow_speeds(intersections: DataFrame) -> DataFrame:
    """Compute each known zone's ``free_flow_speed`` as its highest intersection speed limit."""
    zoned = intersections.filter(F.col("zone_id") != UNKNOWN_ZONE)
    return zoned.groupBy("zone_id").agg(
        F.max("speed_limit_kmh").alias("free_flow_speed")
    )
