"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def great_circle_km(
    from_latitude: str, from_longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Return the haversine distance in km between points in degrees, or null unless all coordinates are finite."""
    haversine = f"""nanvl(
        pow(sin(radians({to_latitude} - {from_latitude}) / 2), 2)
        + cos(radians({from_latitude})) * cos(radians({to_latitude}))
        * pow(sin(radians({to_longitude} - {from_longitude}) / 2), 2), NULL)"""
    # Clamp to [0, 1] to guard against rounding error. `least` and `greatest` skip nulls, so check for null separately.
    angle = f"2 * asin(sqrt(least(greatest({haversine}, 0), 1)))"
    return expr(f"IF({haversine} IS NULL, NULL, {EARTH_RADIUS_KM} * {angle})")
