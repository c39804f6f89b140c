"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees; null on any null input."""
    hav_lat = _haversine(F.radians(lat_b) - F.radians(lat_a))
    hav_long = _haversine(F.radians(long_b) - F.radians(long_a))
    hav_angle = hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_long
    # Rounding error can push the sum above 1 for near-antipodal points. least and greatest would
    # clamp null and NaN to a bound, so add hav_angle * 0.0 to propagate them.
    clipped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0)) + hav_angle * 0.0
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clipped))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
