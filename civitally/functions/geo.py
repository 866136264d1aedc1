"""Geospatial functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Return whether both coordinates are in range; false for null and NaN."""
    return (lat.between(-90, 90) & lon.between(-180, 180)).eqNullSafe(True)


def to_cartesian(lat: Column, lon: Column) -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return [
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    ]


def arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(chord_m / (2 * EARTH_RADIUS_M))


def z_order(lat: Column, lon: Column, bits: int = 24) -> Column:
    """Compute a Z-order key that clusters nearby positions; null for an invalid position."""

    def dilate_bits(normalized: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return F.conv(F.bin(F.floor(normalized * (2**bits - 1))), 4, 10).cast("bigint")

    interleaved = 2 * dilate_bits((lat + 90) / 180) + dilate_bits((lon + 180) / 360)
    return F.when(is_valid_position(lat, lon), interleaved)
